"""Tests for the command-line interface of the corpus jobs."""

import pytest
from pyarrow import parquet

from carestrata.llm.__main__ import main


def test_help_lists_jobs_but_not_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["-h"])
    help_text = capsys.readouterr().out
    assert "near_duplicate_documents" in help_text and "read_table" not in help_text


def test_job_writes_output(spark, small_tables, tmp_path):
    main(["document_licenses", small_tables, str(tmp_path / "licenses")])
    document_count = parquet.read_metadata(f"{small_tables}/documents.parquet").num_rows
    assert len(parquet.read_table(tmp_path / "licenses")) == document_count
