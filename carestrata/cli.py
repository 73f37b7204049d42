"""Command-line interface to build, load, verify and compare lakes, erase patients, or run a single job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import posixpath
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from carestrata import plans
from carestrata.functions.text import trim_whitespace
from carestrata.lake.batch import LakeBatch
from carestrata.lake.diff import diff_releases
from carestrata.lake.erasure import erase_patients
from carestrata.lake.loads import IncrementalLake
from carestrata.lake.manifest import verify_zone
from carestrata.lake.merge import open_zone
from carestrata.lake.releases import Lake
from carestrata.plans.context import AS_OF_SETTING
from carestrata.session import build_session
from carestrata.sources.deliveries import DeliveryFolder
from carestrata.workspace import scratch_space

log = logging.getLogger(__name__)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions in ``carestrata.plans``, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name not in ("context", "sql")
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: job_fn
        for module in modules
        for name, job_fn in inspect.getmembers(module, inspect.isfunction)
        if job_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status, which is 1 on any failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carestrata").setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except Exception:
        log.exception("The run failed.")
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carestrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    batch_parser = add_command("batch", _batch)
    load_parser = add_command("load", _load)
    for ingest_parser in (batch_parser, load_parser):
        ingest_parser.add_argument(
            "input_dir", help="folder of the sites' CSV, JSON and Parquet files"
        )
        ingest_parser.add_argument(
            "lake_dir", help="folder of the lake; it gets a new release"
        )
        ingest_parser.add_argument(
            "--lookup-folder",
            help="subfolder that holds the lookups, if not `lookups` or `reference`",
        )

    add_command("verify", _verify).add_argument(
        "folder", help="a lake, or one of its zones"
    )
    add_command("releases", _releases).add_argument(
        "lake_dir", help="folder of the lake"
    )

    erase_parser = add_command("erase", _erase)
    erase_parser.add_argument(
        "lake_dir", help="folder of the lake; it gets a new release"
    )
    erase_parser.add_argument(
        "request", help="text file, or folder of them, with one patient id on each line"
    )

    diff_parser = add_command("diff", _diff)
    diff_parser.add_argument(
        "old_dir", help="a lake, or the folder of one of its releases"
    )
    diff_parser.add_argument("new_dir", help="another one")
    diff_parser.add_argument(
        "output_dir", help="where the rows that differ are written"
    )

    add_command("list", _list)

    job_parser = add_command("job", _job)
    job_parser.add_argument(
        "name",
        choices=get_jobs(),
        metavar="name",
        help="one of the jobs that `list` shows",
    )
    job_parser.add_argument(
        "data_dir", help="folder of the feeds and lookups as Parquet tables"
    )
    job_parser.add_argument(
        "--output-dir", help="where a job that stores tables puts them"
    )
    job_parser.add_argument(
        "--save",
        help="write the result to this new Parquet table instead of showing its first rows",
    )

    for subparser in (batch_parser, load_parser, erase_parser, job_parser):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="day on which ages are taken; else today",
        )
    return parser


def _batch(arguments: argparse.Namespace) -> int:
    """Build a new release of the whole lake from the sites' files, and publish it."""
    paths = arguments.input_dir, arguments.lake_dir
    LakeBatch(
        build_session(), *paths, arguments.as_of, lookup_folder=arguments.lookup_folder
    ).run()
    return 0


def _load(arguments: argparse.Namespace) -> int:
    """Merge one delivery into an incrementally loaded lake, and publish a release if anything has changed."""
    spark = build_session()
    with scratch_space(spark):
        delivery = DeliveryFolder(
            spark, arguments.input_dir, lookup_folder=arguments.lookup_folder
        )
        delivery.check()
        IncrementalLake(spark, arguments.lake_dir).load(delivery, arguments.as_of)
    return 0


def _releases(arguments: argparse.Namespace) -> int:
    """List the paths of the current and superseded releases."""
    lake = Lake(build_session(), arguments.lake_dir)
    print(f"{'current':16}{lake.current().path}")
    for release in lake.superseded():
        print(f"{'superseded':16}{release.path}")
    return 0


def _erase(arguments: argparse.Namespace) -> int:
    """Erase patients from the refined and consumption zones, and exclude them from future releases."""
    spark = build_session()
    patient_ids = (
        spark.read.text(arguments.request)
        .toDF("patient_id")
        .filter(trim_whitespace("patient_id") != "")
    )
    erase_patients(spark, arguments.lake_dir, patient_ids, arguments.as_of)
    return 0


def _diff(arguments: argparse.Namespace) -> int:
    """Write the rows that differ between two releases, and print their counts."""
    counts = diff_releases(
        build_session(), arguments.old_dir, arguments.new_dir, arguments.output_dir
    )
    for table, change_type, columns, row_count in sorted(counts.collect()):
        print(f"{table:24}{change_type:12}{row_count:12}  {columns}")
    return 0


def _verify(arguments: argparse.Namespace) -> int:
    """Check a lake's current release, or a zone, against its manifests, and fail unless every table is intact."""
    spark, (parent_dir, zone_name) = build_session(), posixpath.split(
        arguments.folder.rstrip("/")
    )
    if (lake := Lake(spark, arguments.folder)).latest_number():
        report = lake.current().verify()
    elif (lake := Lake(spark, parent_dir or ".")).latest_number():
        report = verify_zone(open_zone(spark, f"{lake.current().path}/{zone_name}"))
    else:
        report = verify_zone(open_zone(spark, arguments.folder))
    results = sorted(report.collect())
    for result in results:
        print(f"{result.status:16}{result.table_name}")
    return 0 if all(result.status == "ok" for result in results) else 1


def _list(_: argparse.Namespace) -> int:
    """List the available jobs with their descriptions."""
    for name, job_fn in get_jobs().items():
        print(f"{name:32}{inspect.getdoc(job_fn).splitlines()[0]}")
    return 0


def _job(arguments: argparse.Namespace) -> int:
    """Run one job on stored feed tables."""
    job_fn = get_jobs()[arguments.name]
    writes_tables = "output_dir" in inspect.signature(job_fn).parameters
    spark = build_session(settings={AS_OF_SETTING: arguments.as_of.isoformat()})
    result = job_fn(
        spark,
        arguments.data_dir,
        **({"output_dir": arguments.output_dir} if writes_tables else {}),
    )
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=False)
    return 0
