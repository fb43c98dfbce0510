"""Tests for running jobs by name from the CLI. The chat turns are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from reeltally.llm.__main__ import JOBS, main
from tests.support import create_df, collect_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_saves_result(spark, tmp_path, output_dir):
    turns = [(1, 0, "user", "Tea?"), (1, 1, "assistant", "> Tea?\nYes.")]
    conversations = create_df(
        spark, "conv_id bigint, turn bigint, role string, text string", turns
    )
    conversations.write.parquet(f"{tmp_path}/conversations.parquet")
    main(["format_chats", "--data", str(tmp_path), "--save", output_dir])
    assert collect_rows(spark.read.parquet(output_dir).select("text")) == [
        ("<|user|>\nTea?\n<|assistant|>\nYes.\n",)
    ]


def test_does_not_overwrite_existing_output_dir(spark, data_root, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(
            [
                "extract_articles",
                "--data",
                str(data_root / "sf0.001"),
                "--save",
                str(tmp_path),
            ]
        )
