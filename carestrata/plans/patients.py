"""Patient-level jobs: population summaries, longitudinal records, identity resolution and de-identification."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carestrata.clinical import master, patients
from carestrata.clinical.cleaning import PATIENT_CLEANERS
from carestrata.clinical.history import build_patient_history
from carestrata.clinical.identity import build_identity_clusters
from carestrata.clinical.privacy import ContactTokenizer, Tokens, build_research_extract
from carestrata.clinical.records import FACT_TABLES, FactTable
from carestrata.operators.joins import with_join_hint
from carestrata.operators.reshape import union_all
from carestrata.plans.context import open_records, output_folder, output_zone
from carestrata.sources.tables import TableFolder
from carestrata.workspace import materialize, run_concurrently, scratch_space

SECRET_ENV_VAR = "CARESTRATA_TOKEN_SECRET"


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the patient population by age statistics, age band, sex and site."""
    return patients.summarize_population(open_records(spark, data_dir).patients)


def patient_record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient with record counts for each domain."""
    records = open_records(spark, data_dir)
    return patients.summarize_patient_records(records.events, records.patient_ids)


def patient_care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's records into one timeline and sessionise it into episodes of care."""
    return patients.build_care_episodes(open_records(spark, data_dir).events)


def patient_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each patient's record with its validity period (SCD Type 2)."""
    tables = TableFolder(spark, data_dir)
    registrations = union_all(
        cleaner.standardise(tables.feed(cleaner.feed)) for cleaner in PATIENT_CLEANERS
    )
    return output_zone(spark, output_dir, "refined").write(
        "patient_history", build_patient_history(registrations)
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient IDs that belong to the same person, linking them transitively by shared identifiers."""
    return build_identity_clusters(open_records(spark, data_dir).patients)


def master_patient_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one master record per person, the master patient index, and all fact tables with person IDs added."""
    records = open_records(spark, data_dir)
    zone = output_zone(spark, output_dir, "master")
    with scratch_space(spark):
        patients_df = materialize(records.patients, "patients")
        index = with_join_hint(
            zone.write(
                "person_index",
                master.person_index(build_identity_clusters(patients_df)),
            )
        )

        def write_facts(table: FactTable) -> tuple[str, DataFrame]:
            linked = master.with_person_id(
                table.cleaner.clean_stored(records.source.feed(table.cleaner.feed)),
                index,
            )
            return table.name, zone.write(table.name, linked, table.partition_by)

        facts = dict(
            run_concurrently(
                spark, [partial(write_facts, table) for table in FACT_TABLES]
            )
        )
        return zone.write(
            "persons", master.build_master_records(patients_df, index, facts)
        )


def patient_contact_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Publish patients with tokenised contact details, and write the originals to the restricted zone.

    ``secret`` defaults to the ``CARESTRATA_TOKEN_SECRET`` environment variable.
    """
    tokenizer = ContactTokenizer(spark, secret or os.environ.get(SECRET_ENV_VAR, ""))
    folder = output_folder(spark, output_dir)
    df = open_records(spark, data_dir).patients
    tokenized_patients, _ = run_concurrently(
        spark,
        [
            lambda: output_zone(spark, folder, "consumption").write(
                "patient_tokens", tokenizer.analytics_table(df)
            ),
            lambda: output_zone(spark, folder, "restricted").write(
                "contact_vault", tokenizer.vault_table(df)
            ),
        ],
    )
    return tokenized_patients


def deidentified_research_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Publish all five domains with patient IDs tokenised, dates as day offsets, and rare demographics suppressed.

    ``secret`` is resolved as in ``patient_contact_tokens``.
    """
    tokenizer = Tokens(spark, secret or os.environ.get(SECRET_ENV_VAR, ""))
    zone = output_zone(spark, output_dir, "research")
    with scratch_space(spark):
        return zone.write(
            "extract", build_research_extract(open_records(spark, data_dir), tokenizer)
        )
