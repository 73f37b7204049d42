"""Tests for listing and running individual jobs from the command line."""

from pyarrow import parquet

from carestrata import cli
from carestrata.plans.context import AS_OF_SETTING
from tests.support import settings


def test_lists_all_jobs_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.get_jobs().keys()
    assert descriptions["variant_hotspots"].startswith("Find the five genes")


def test_job_uses_as_of_date_for_ages_and_saves_output(spark, small_tables, tmp_path):
    with settings(spark, {AS_OF_SETTING: "2000-01-01"}):
        args = [
            "job",
            "unify_patients",
            small_tables,
            "--as-of",
            "2500-01-01",
            "--save",
            f"{tmp_path}/out",
        ]
        assert cli.main(args) == 0
    assert (
        min(parquet.read_table(tmp_path / "out")["age_years"].drop_null().to_pylist())
        > 400
    )


def test_job_fails_when_input_tables_are_missing(spark, tmp_path):
    with settings(spark, {AS_OF_SETTING: "2000-01-01"}):
        assert cli.main(["job", "variant_hotspots", str(tmp_path)]) == 1
