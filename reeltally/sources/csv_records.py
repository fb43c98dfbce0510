"""Read raw CSV records, splitting large files across tasks even when quoted fields contain line breaks.

Whether a line continues a quoted field depends on all preceding lines. However, a line can only preserve, toggle
or reset the quote state, so running aggregates can compute that state without scanning the file sequentially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.csv_record import (
    has_malformed_closing_quote,
    has_unclosed_quote,
)
from reeltally.operators.joins import union_by_name
from reeltally.operators.running import max_before, sum_before, with_running_aggregates
from reeltally.sources.scratch import ScratchTable, materialize


class UnclosedQuoteError(ValueError):
    """Raised when a quoted field reaches the end of the file or a malformed closing quote."""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty record as ``file``, a sortable ``position`` and ``record`` without its trailing LF or CRLF."""
    raw_lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    ).alias("position")
    indexed_lines = raw_lines.select(
        F.col("_metadata.file_path").alias("file"), position, "value"
    )
    lines = ScratchTable(
        indexed_lines.withColumn("opens", has_unclosed_quote(F.col("value"))),
        open=F.count_if("opens"),
    )
    records = _join_continued_lines(lines.rows) if lines.metrics["open"] else lines.rows
    record = F.regexp_replace("value", r"\r\z", "").alias("record")
    return records.filter(~F.col("value").isin("", "\r")).select(
        "file", "position", record
    )


def get_first_records(records: DataFrame) -> DataFrame:
    """Return the first record of each file from the output of :func:`read_records`."""
    # min() on a struct forces a sort of all rows, so first reduce to one row per file split using a numeric min().
    splits = records.groupBy("file", "position.file_block_start").agg(
        F.min("position.line").alias("line")
    )
    first_positions = splits.groupBy("file").agg(
        F.min(F.struct("file_block_start", "line")).alias("position")
    )
    return records.join(F.broadcast(first_positions), ["file", "position"])


def _join_continued_lines(lines: DataFrame) -> DataFrame:
    multiline_files = materialize(lines.filter("opens").select("file").distinct())
    passthrough_lines, lines_to_merge = (
        lines.join(multiline_files, "file", how) for how in ("left_anti", "left_semi")
    )

    # A quote transition sorts directly after its own line, so each line picks up the latest preceding transition.
    events = union_by_name(
        lines_to_merge.withColumn("is_turn", F.lit(False)),
        _find_quote_transitions(lines_to_merge).withColumn("is_turn", F.lit(True)),
    )
    transition = F.when(F.col("is_turn"), F.struct("position", "is_inside"))
    lines_with_state = with_running_aggregates(
        events, ["file"], ["position", "is_turn"], turn=max_before(transition)
    ).filter(~F.col("is_turn"))
    record_start = F.when(F.col("turn.is_inside"), F.col("turn.position")).otherwise(
        F.col("position")
    )
    record_lines = lines_with_state.select(
        "file",
        record_start.alias("position"),
        F.struct("position", "value").alias("line"),
    )
    record_text = F.array_join(F.sort_array(F.collect_list("line"))["value"], "\n")
    return union_by_name(
        passthrough_lines,
        record_lines.groupBy("file", "position").agg(record_text.alias("value")),
    )


def _find_quote_transitions(lines: DataFrame) -> DataFrame:
    """Return the lines that change the quote state. ``is_inside`` is true if the line ends inside a quoted field."""
    opens_quote = F.col("opens")
    stays_open = F.col("stays_open")
    continuation_line = F.concat(F.lit('"'), "value")
    continuation_flags = has_unclosed_quote(continuation_line).alias(
        "stays_open"
    ), has_malformed_closing_quote(continuation_line).alias("bad")
    lines_with_quotes = lines.filter(F.col("value").contains('"')).select(
        "file", "position", opens_quote, *continuation_flags
    )
    with_toggle_count = with_running_aggregates(
        lines_with_quotes,
        ["file"],
        ["position"],
        swaps=sum_before((opens_quote & ~stays_open).cast("int")),
    )
    state_reset = F.when(
        opens_quote == stays_open,
        F.struct("position", (opens_quote.cast("int") - F.col("swaps")).alias("shift")),
    )
    with_last_reset = with_running_aggregates(
        with_toggle_count, ["file"], ["position"], setting=max_before(state_reset)
    )
    was_inside = (F.col("swaps") + F.zeroifnull("setting.shift")) % 2 == 1
    is_inside = F.when(was_inside, stays_open).otherwise(opens_quote)
    quote_states = materialize(
        with_last_reset.withColumns({"was_inside": was_inside, "is_inside": is_inside})
    )

    is_malformed = F.max_by("is_inside", "position") | F.bool_or(
        F.col("was_inside") & F.col("bad")
    )
    if (
        malformed := quote_states.groupBy("file")
        .agg(is_malformed.alias("is_broken"))
        .filter("is_broken")
        .first()
    ):
        raise UnclosedQuoteError(
            f"A quoted field in {malformed['file']} is never closed."
        )
    return quote_states.filter(F.col("was_inside") != F.col("is_inside")).select(
        "file", "position", "is_inside"
    )
