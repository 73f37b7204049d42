"""Identity resolution: cluster patient ids that belong to one person, based on shared identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    lower,
    zeroifnull,
)

from carestrata.functions.nulls import not_null
from carestrata.functions.text import digits_only, empty_as_null
from carestrata.operators.components import component_roots
from carestrata.operators.joins import join_skewed
from carestrata.operators.reshape import unpivot_expressions
from carestrata.workspace import materialize

MAX_IDS_PER_IDENTIFIER = 20
"""Identifiers shared by more ids than this, such as a front desk phone number, are ignored as placeholders."""


def normalize_contacts() -> dict[str, Column]:
    """Return expressions that normalise phone and e-mail address for matching; missing values become null."""
    return {
        "phone": empty_as_null(digits_only("contact_phone")),
        "email": empty_as_null(lower("contact_email")),
    }


def build_identity_clusters(
    patients: DataFrame, max_ids_per_identifier: int = MAX_IDS_PER_IDENTIFIER
) -> DataFrame:
    """Return each patient id with its cluster id (the minimum id in the cluster) and cluster size.

    Clusters are connected components of ids that share a phone, e-mail address, or full name and birth date.
    Each id is linked only to the minimum id with the same identifier, so the number of edges grows linearly.
    """
    first_name, last_name = (
        empty_as_null(lower(name)) for name in ("first_name", "last_name")
    )
    # The length prefix distinguishes "ann marie" + "lee" from "ann" + "marie lee". Any null part makes the key null.
    full_name = concat(
        length(first_name).cast("string"), lit(":"), first_name, last_name
    )
    name_dob_key = concat(col("date_of_birth").cast("string"), full_name)
    identifiers = {**normalize_contacts(), "name_and_birth": name_dob_key}
    patient_identifiers = materialize(
        patients.filter(not_null("patient_id"))
        .select("patient_id", unpivot_expressions(identifiers, "kind", "identifier"))
        .distinct(),
        "patient-identifiers",
    )
    non_null_identifiers = patient_identifiers.filter(not_null("kind", "identifier"))
    shared_identifiers = (
        non_null_identifiers.groupBy("kind", "identifier")
        .agg(F.min("patient_id").alias("least_holder"), count("*").alias("ids"))
        .filter(col("ids").between(2, max_ids_per_identifier))
    )
    roots = component_roots(
        join_skewed(non_null_identifiers, shared_identifiers, ["kind", "identifier"]),
        "patient_id",
        "least_holder",
    )

    cluster_members = (
        patient_identifiers.select("patient_id")
        .distinct()
        .join(roots.withColumnRenamed("node", "patient_id"), "patient_id", "left")
        .select("patient_id", coalesce("root", "patient_id").alias("cluster_id"))
    )
    non_root_counts = roots.groupBy(col("root").alias("cluster_id")).agg(
        count("*").alias("followers")
    )
    return join_skewed(cluster_members, non_root_counts, ["cluster_id"], "left").select(
        "patient_id", "cluster_id", (zeroifnull("followers") + 1).alias("cluster_size")
    )
