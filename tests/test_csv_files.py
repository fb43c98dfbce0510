import csv
import io
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reeltally.feeds import MOVIES, TAGS
from reeltally.operators.messages import parse_csv_lines
from reeltally.sources.csv_files import read_feed_files, write_csv
from reeltally.sources.csv_records import UnclosedQuoteError
from reeltally.sources.inputs import LINE_SCHEMA
from tests.support import (
    assert_same_rows,
    read_csv_files,
    make_line_rows,
    create_df,
    collect_rows,
    session_settings,
)

CHARACTERS = 'a1 ,"\\\n\r\t#\u00e9\U0001f37f'
TEXTS = st.text(CHARACTERS, max_size=8)

# Synthetic, intentionally ragged CSV lines mapped to their expected fields.
RAGGED_LINES = {
    "1,2,funny,3": ("1", "2", "funny", "3"),
    " 1 ,02,,": (" 1 ", "02", "", ""),
    '"1","2","","3"': ("1", "2", "", "3"),
    '1,2,"a, ""b"" \\",3': ("1", "2", 'a, "b" \\', "3"),
    "1,2,": ("1", "2", "", None),
    "1": ("1", None, None, None),
    "1,2,funny,3,surplus": ("1", "2", "funny", "3"),
    "   ": ("   ", None, None, None),
    '1,2,12" single,3': ("1", "2", '12" single', "3"),
}


@given(rows=st.lists(st.tuples(TEXTS, TEXTS, TEXTS), min_size=100, max_size=100))
def test_line_parser_round_trips_csv_writer_output(spark, rows):
    def to_csv_line(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    lines_df = create_df(
        spark, LINE_SCHEMA, make_line_rows(MOVIES, "movies.csv", map(to_csv_line, rows))
    )
    assert_same_rows(parse_csv_lines(lines_df, MOVIES).select("fields.*"), rows)


def test_line_parser_distinguishes_empty_from_missing_fields(spark):
    lines_df = create_df(
        spark, LINE_SCHEMA, make_line_rows(TAGS, "tags.csv", ["", *RAGGED_LINES])
    )
    assert_same_rows(
        parse_csv_lines(lines_df, TAGS).select("fields.*"), RAGGED_LINES.values()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "broken_line", [{}, {'1,2,"two\nlines",3': ("1", "2", "two\nlines", "3")}]
)
def test_file_reader_matches_line_parser(spark, tmp_path, broken_line, line_end):
    cases = RAGGED_LINES | broken_line
    (tmp_path / "tags.csv").write_bytes(
        line_end.join([",".join(TAGS.wire_names), "", *cases, ""]).encode()
    )
    assert_same_rows(
        read_feed_files(spark, str(tmp_path), TAGS).select("fields.*"), cases.values()
    )


def test_fields_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(
        "title,year,movieId,note\nUp,2009,7,\n,,8,x\nShort\nA,1,9,x,surplus\n"
    )
    fields_df = read_feed_files(spark, str(tmp_path), MOVIES).select("fields.*")
    assert_same_rows(
        fields_df,
        [("7", "Up", None), ("8", "", None), (None, "Short", None), ("9", "A", None)],
    )


@pytest.mark.parametrize(
    ("field", "title"), [("Up", "Up"), ('12" single', '12" single'), ('"a\nb"', "a\nb")]
)
def test_large_file_is_split_across_partitions(spark, tmp_path, field, title):
    (tmp_path / "movies.csv").write_text(
        "movieId,title,genres\n" + f'1,"Up, up",Drama\n2,{field},Drama\n' * 500
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_partition_conf):
        actual = collect_rows(
            read_feed_files(spark, str(tmp_path), MOVIES).select(
                "fields.title", F.spark_partition_id()
            )
        )
    assert (
        Counter(row[0] for row in actual) == {"Up, up": 500, title: 500}
        and len({partition_id for _, partition_id in actual}) > 3
    )


def test_file_reader_round_trips_csv_writer_output(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        tuple("".join(rng.choices(CHARACTERS, k=rng.randrange(8))) for _ in range(3))
        for _ in range(2_000)
    ]
    with open(tmp_path / "movies.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([MOVIES.wire_names, *rows])
    assert_same_rows(
        read_feed_files(spark, str(tmp_path), MOVIES).select("fields.*"), rows
    )


@pytest.mark.parametrize("later_line", ["3,Up,Drama", '3,"Up, up",Drama'])
def test_unclosed_quote_raises_error(spark, tmp_path, later_line):
    (tmp_path / "movies.csv").write_text(
        f'movieId,title,genres\n1,"Open,Drama\n2,Lost,Drama\n{later_line}\n'
    )
    with pytest.raises(UnclosedQuoteError, match="movies.csv"):
        read_feed_files(spark, str(tmp_path), MOVIES)


@given(
    rows=st.lists(
        st.tuples(st.integers(0, 2**62), st.none() | TEXTS, TEXTS),
        min_size=100,
        max_size=100,
    )
)
def test_write_csv_round_trips_rows(spark, output_dir, rows):
    rows = [
        *rows,
        (None, None, None),
        (1, "", ""),
        (2, "null", '""'),
        (3, "long " * 20_000, " "),
    ]
    assert_same_rows(write_csv(create_df(spark, MOVIES.schema, rows), output_dir), rows)


@pytest.mark.parametrize(("single_file", "file_count"), [(True, 1), (False, 3)])
def test_every_file_has_a_header(spark, output_dir, single_file, file_count):
    write_csv(spark.range(0, 9, 1, 3), output_dir, single_file=single_file)
    assert [file[0] for file in read_csv_files(output_dir)] == [["id"]] * file_count


def test_overwrite_with_empty_dataframe_leaves_only_header(spark, output_dir):
    write_csv(spark.range(9), output_dir)
    write_csv(create_df(spark, MOVIES.schema, []), output_dir)
    assert read_csv_files(output_dir) == [[MOVIES.columns]]
