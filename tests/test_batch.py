"""End-to-end tests for the batch pipeline on a small delivery. All failures are simulated."""

import hashlib
import json
from pathlib import Path

import pytest
from pyarrow import parquet

from carestrata import cli
from tests.site_files import write_source_files
from tests.support import AS_OF


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    return write_source_files(tmp_path_factory.mktemp("sites") / "a delivery")


@pytest.fixture(scope="module")
def lake_dir(spark, delivery, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("undisturbed") / "the lake"
    assert (
        cli.main(
            ["batch", str(delivery), str(output_dir), "--as-of", AS_OF.isoformat()]
        )
        == 0
    )
    return output_dir


def test_raw_zone_files_and_checksums_match_source(delivery, lake_dir):
    source_files = {
        str(file.relative_to(delivery)): file.read_bytes()
        for file in delivery.rglob("*.*")
    }
    assert {
        name: (lake_dir / "raw/files" / name).read_bytes() for name in source_files
    } == source_files
    manifest_entries = json.loads((lake_dir / "raw/manifest.json").read_text())["files"]
    assert {entry["file"]: entry["sha256"] for entry in manifest_entries} == {
        name: hashlib.sha256(content).hexdigest()
        for name, content in source_files.items()
    }


def test_malformed_input_fails_before_writing_to_lake(spark, tmp_path):
    input_dir = write_source_files(tmp_path / "input")
    (input_dir / "reference/gene_reference.json").write_text('{"G1": {"full_na')
    assert cli.main(["batch", str(input_dir), str(tmp_path / "lake")]) == 1
    assert not (tmp_path / "lake").exists()
