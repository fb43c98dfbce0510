"""Conversations from messages that quote one another, as in mail and forums. Only built-in functions are used.

Lines that begin with ``>`` are quotes, and the number of marks is their level. Every line and sentence is normalised
and hashed. A quoted passage points to the message that first wrote it, which makes a tree of replies. The messages,
without their quotes, are then put in reply order: each is followed by its replies and theirs, oldest first.

A conversation may be of any size. No step gathers one in a task, and ordering takes logarithmically many joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.staging import StagedTable
from reeltally.operators.joins import skew_join, union_by_name
from reeltally.operators.running import (
    max_before,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from reeltally.sources.scratch import scratch_scope

MESSAGES_PER_PART = 64
TEMPLATE = "<|%s|>\n%s\n"

_THREAD_COLUMNS = ("position", "depth", "parent_turn", "quote_level")
_QUOTE_PREFIX = r"\A[ \t]*+>[> \t]*+"
# A line such as "On Monday, Ana wrote:" directly above a quote.
_ATTRIBUTION = r"(?md)^[^\n]*\bwrote:[ \t]*+\n(?=\s*+>)"
_SENTENCE_BOUNDARY = r"(?<=[.!?])\s+"


def link_replies(messages: DataFrame) -> DataFrame:
    """For rows of ``conv_id``, ``turn``, ``role`` and ``text``, each message without quotes and its place in the tree.

    Added are ``position`` in reply order and ``depth``, both from 0, ``parent_turn``, and the ``quote_level`` that
    gave the parent. The parent is the earlier message that is quoted at the lowest level, then most, then last. A
    message without a traceable quote answers the turn before it, and has no quote level.

    A repeated row counts once. Messages that tie on their turn get a fixed order, and a null turn comes first. Rows
    without ``conv_id`` form one conversation. A null text counts as empty, and texts are read whole. Other columns
    are ignored, and an empty table gives an empty result.
    """
    rows = messages.select("conv_id", "turn", "role", "text")
    rows = rows.withColumn(
        "message", F.unhex(F.md5(F.to_json(F.struct(*rows.columns))))
    )
    with scratch_scope() as scope:
        places = scope.keep(StagedTable(_places(rows)))

    own_text = F.btrim(
        F.regexp_replace(
            _text_at_quote_level(_parse_lines(), F.lit(0)), r"\n{3,}", "\n\n"
        ),
        F.lit(" \t\n"),
    )
    placed = (
        rows.withColumn("text", own_text)
        .dropDuplicates(["message"])
        .join(places.rows, "message")
    )
    return placed.select("conv_id", "turn", "role", "text", *_THREAD_COLUMNS)


def format_conversations(
    replies: DataFrame,
    template: str = TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """The result of :func:`link_replies` as training text. A long conversation goes on in further parts.

    Each row has ``conv_id``, ``part`` from 0, the arrays ``turns``, ``parent_turns`` and ``quote_levels`` in reply
    order, and the ``text``: the role and text of each message put into ``template``. A null role is "unknown".
    """
    rendered = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "text"
    ).alias("rendered")
    messages = F.sort_array(
        F.collect_list(
            F.struct("position", "turn", "parent_turn", "quote_level", rendered)
        )
    )
    part = F.floor(F.col("position") / messages_per_part).alias("part")
    parts = replies.groupBy("conv_id", part).agg(messages.alias("messages"))
    lists = (
        F.col(f"messages.{name}").alias(f"{name}s")
        for name in ("turn", "parent_turn", "quote_level")
    )
    return parts.select(
        "conv_id", "part", *lists, F.array_join("messages.rendered", "").alias("text")
    )


def _places(rows: DataFrame) -> DataFrame:
    """The place of each ``message`` in its tree. Only hashes and numbers are shuffled for this, and no text."""
    keys = StagedTable(rows.select("conv_id", "turn", "message").distinct())
    one = F.lit(1)
    counted = with_running_aggregates(
        keys.rows,
        ["conv_id"],
        ["turn", "message"],
        index=sum_before(one),
        later=sum_after(one),
    )
    numbered = StagedTable(
        counted.withColumn("size", F.col("index") + F.col("later") + 1).drop("later")
    )

    quoted = _find_quoted_parents(
        rows.select("message", "text").join(numbered.lookup, "message")
    )
    previous = F.when(F.col("index") > 0, F.col("index") - 1)
    linked = skew_join(numbered.rows, quoted, ["conv_id", "index"], "left")
    tree = StagedTable(
        linked.withColumn("parent", F.coalesce("parent", previous)),
        largest=F.max("size"),
    )

    parents = numbered.rows.select(
        "conv_id", F.col("index").alias("parent"), F.col("turn").alias("parent_turn")
    )
    ordered = skew_join(_compute_reply_order(tree), tree.rows, ["conv_id", "index"])
    return skew_join(ordered, parents, ["conv_id", "parent"], "left").select(
        "message", *_THREAD_COLUMNS
    )


def _parse_lines() -> Column:
    """The lines of ``text`` as structs of their quote ``level`` and their ``words`` after the marks."""

    def parsed(line: Column) -> Column:
        level = F.length(
            F.translate(F.regexp_extract(line, _QUOTE_PREFIX, 0), " \t", "")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_PREFIX, "").alias("words"),
        )

    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"\r\n?", "\n")
    return F.transform(F.split(F.regexp_replace(text, _ATTRIBUTION, ""), "\n"), parsed)


def _text_at_quote_level(lines: Column, level: Column) -> Column:
    return F.array_join(
        F.filter(lines, lambda line: line["level"] == level)["words"], "\n"
    )


def _find_quoted_parents(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``index``, ``parent`` and ``quote_level`` of the messages that quote an earlier one."""
    levels = messages.withColumn("lines", _parse_lines()).withColumn(
        "level", F.explode(F.array_distinct("lines.level"))
    )
    bodies = levels.select(
        "conv_id",
        "index",
        "level",
        _text_at_quote_level(F.col("lines"), F.col("level")).alias("body"),
    )
    # Lines match a quote that was cut short, and sentences one that was wrapped anew.
    cuts = F.array_union(F.split("body", "\n"), F.split("body", _SENTENCE_BOUNDARY))
    normalised = F.regexp_replace(F.lower("cut"), r"[^\p{L}\p{N}]+", "")
    spelled = bodies.withColumn("cut", F.explode(cuts)).withColumn(
        "letters", normalised
    )
    hashed = spelled.withColumns(
        {"passage": F.xxhash64("letters"), "length": F.length("letters")}
    )
    passages = StagedTable(
        hashed.select("conv_id", "index", "level", "passage", "length")
    ).rows.filter(F.col("length") > 0)

    originals = (
        passages.filter(F.col("level") == 0)
        .groupBy("conv_id", "passage")
        .agg(F.min("index").alias("parent"))
    )
    quotes = passages.filter(F.col("level") > 0)
    traced = skew_join(quotes, originals, ["conv_id", "passage"]).filter(
        F.col("parent") < F.col("index")
    )
    votes = traced.groupBy("conv_id", "index", "level", "parent").agg(
        F.sum("length").alias("length")
    )
    best = F.max(
        F.struct((-F.col("level")).alias("nearness"), "length", "parent")
    ).alias("best")
    chosen = votes.groupBy("conv_id", "index").agg(best)
    return chosen.select(
        "conv_id",
        "index",
        "best.parent",
        (-F.col("best.nearness")).alias("quote_level"),
    )


def _compute_reply_order(tree: StagedTable) -> DataFrame:
    """``conv_id``, ``index``, ``position`` and ``depth``, by counting along a walk around each tree.

    Every step of the walk knows the step before it. Each join doubles how far back it has counted the messages
    entered and left. Conversations drop out as soon as that covers their whole walk.
    """
    steps = StagedTable(_build_euler_tour(tree.rows))
    reach = 1
    finished = []
    sums = {
        name: F.col(name) + F.zeroifnull(f"earlier.{name}")
        for name in ("entered", "left")
    }
    while reach < 2 * (tree.metrics["largest"] or 0) - 2:
        is_covered = 2 * F.col("size") - 2 <= reach
        finished.append(steps.rows.filter(is_covered))
        earlier = steps.lookup.filter(~is_covered).select(
            "conv_id",
            F.col("step").alias("before"),
            F.struct("before", *sums).alias("earlier"),
        )
        joined = skew_join(
            steps.rows.filter(~is_covered), earlier, ["conv_id", "before"], "left"
        )
        steps = StagedTable(
            joined.withColumns({"before": F.col("earlier.before"), **sums}).drop(
                "earlier"
            )
        )
        reach *= 2

    entries = union_by_name(*finished, steps.rows).filter(F.col("step") % 2 == 0)
    position = F.col("entered") - 1
    index = F.shiftright("step", 1).alias("index")
    return entries.select(
        "conv_id",
        index,
        position.alias("position"),
        (position - F.col("left")).alias("depth"),
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Step ``2i`` enters message ``i`` and step ``2i + 1`` leaves it, after all its replies."""
    index = F.col("index")
    links = tree.select("conv_id", "index", "parent", "size")
    siblings = with_running_aggregates(
        links, ["conv_id", "parent"], ["index"], elder=max_before(index)
    )
    last_replies = (
        links.groupBy("conv_id", "parent")
        .agg(F.max(index))
        .toDF("conv_id", "index", "last_reply")
    )

    def step(leaves: int, before: Column) -> Column:
        entered = F.lit(1 - leaves).cast("bigint").alias("entered")
        left = F.lit(leaves).cast("bigint").alias("left")
        return F.struct(
            (2 * index + leaves).alias("step"), before.alias("before"), entered, left
        )

    enter = step(0, F.coalesce(2 * F.col("elder") + 1, 2 * F.col("parent")))
    leave = step(1, F.coalesce(2 * F.col("last_reply") + 1, 2 * index))
    family = skew_join(siblings, last_replies, ["conv_id", "index"], "left")
    return family.select("conv_id", "size", F.inline(F.array(enter, leave)))
