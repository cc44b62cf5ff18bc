"""Tests for the corpus query CLI."""

from blotter.llm.__main__ import main
from tests.llm.corpora import read_rows


def test_runs_query_and_writes_output(spark, sample_dir, tmp_path):
    main(["secret_spans", f"--data-dir={sample_dir}", f"--output={tmp_path}"])
    assert spark.read.parquet(str(tmp_path)).count() == len(
        read_rows(sample_dir, "documents", "doc_id")
    )
