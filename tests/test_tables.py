from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reeltally.sources import tables
from reeltally.sources.scratch import ScratchTable, iterate, get_shared_folder
from reeltally.sources.tables import AppendTable, TotalsTable, UpsertTable
from tests.support import assert_same_rows, create_df

SCHEMA = "name string, amount bigint"


def commit(table, version, **amounts):
    table.commit(create_df(table.spark, SCHEMA, amounts.items()), version)


def test_commit_overwrites_latest_version_and_rejects_earlier_versions(
    spark, output_dir
):
    table = AppendTable(spark, output_dir, SCHEMA)
    for version, amount in ((0, 1), (1, 2), (1, 3)):
        commit(table, version, a=amount)
    assert_same_rows(table.read(), [("a", 1), ("a", 3)])
    assert_same_rows(table.read(before=1), [("a", 1)])
    with pytest.raises(ValueError, match="past version 0"):
        commit(table, 0, a=4)


def test_read_ignores_partially_written_version(spark, output_dir):
    table = AppendTable(spark, output_dir, SCHEMA)
    commit(table, 0, a=1)
    Path(output_dir, "version=1").mkdir()
    Path(output_dir, "version=1", "part-0.parquet").write_text(
        "half a file, made up for the test"
    )
    assert table.next_version() == 1
    assert_same_rows(table.read(), [("a", 1)])


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (UpsertTable, {"a": 4, "b": 2, "c": 5, "d": 1}),
        (TotalsTable, {"a": 8, "b": 3, "c": 5, "d": 1}),
    ],
)
def test_versions_merge_by_key_across_snapshots(
    spark, output_dir, monkeypatch, kind, expected
):
    monkeypatch.setattr(tables, "VERSIONS_PER_SNAPSHOT", 3)
    table = kind(spark, output_dir, SCHEMA, ["name"])
    commit(table, 0, a=1, b=1, d=1)
    commit(table, 1, b=2)
    commit(table, 2, a=3)
    commit(table, 3, d=99)
    commit(table, 3, a=4)
    commit(table, 4, c=5)
    assert_same_rows(table.read(), expected.items())
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "version=2",
        "version=3",
        "version=4",
    }


def test_scratch_table_is_stored_in_shared_folder_until_replaced(spark):
    original = ScratchTable(spark.range(4), total=F.sum("id"))
    folder = Path(original.rows.inputFiles()[0].removeprefix("file://")).parent
    assert original.metrics == {"total": 6} and folder.is_relative_to(
        get_shared_folder(spark).removeprefix("file:")
    )
    replacement = original.replace(original.rows.filter("id > 1"))
    assert not folder.exists()
    assert_same_rows(replacement.rows, [(2,), (3,)])


@pytest.mark.parametrize("times", [0, 1, 7])
def test_iterate_applies_step_given_number_of_times(spark, times):
    doubled_df = iterate(
        lambda df: df.withColumn("id", F.col("id") * 2), spark.range(1, 2), times
    )
    assert_same_rows(doubled_df, [(2**times,)])


def test_multilevel_compaction_limits_version_folders_read(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(tables, "VERSIONS_PER_SNAPSHOT", 2)
    table = TotalsTable(spark, output_dir, SCHEMA, ["name"])
    for version in range(1, 7):
        commit(table, version, a=version, b=(-1) ** version)
    assert_same_rows(table.read(), [("a", 21)])
    assert_same_rows(table.read(before=4), [("a", 6), ("b", -1)])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "version=3",
        "version=5",
        "version=6",
    }
