"""Patient record history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from carestrata.clinical.patients import PATIENT_KEY, PATIENT_SCHEMA
from carestrata.feeds import RECEIVED_AT, SEQ
from carestrata.functions.nulls import not_null
from carestrata.operators.sequences import Ordering, with_sequence


def build_patient_history(registrations: DataFrame) -> DataFrame:
    """Return one row per version of a patient's record, valid from its arrival until the next version arrives.

    ``registrations`` holds standardised rows that are not deduplicated. A row starts a new version when it differs
    from the previous row, so consecutive duplicates are ignored but reverting to earlier values creates a version.
    """
    tracked_columns = [name for name in PATIENT_SCHEMA.names if name not in PATIENT_KEY]
    feed_order = Ordering(PATIENT_KEY)
    changes = (
        with_sequence(
            registrations.filter(not_null("patient_id")),
            feed_order,
            carry=tracked_columns,
        )
        .filter(~struct(*tracked_columns).eqNullSafe(col("previous")))
        .select(*PATIENT_SCHEMA.names, SEQ, RECEIVED_AT)
    )
    return with_sequence(changes, feed_order, carry=[RECEIVED_AT]).select(
        *PATIENT_SCHEMA.names,
        (col("position") + 1).cast("int").alias("version_no"),
        col(RECEIVED_AT).alias("valid_from"),
        col("next")[RECEIVED_AT].alias("valid_to"),
        isnull("next").alias("is_current"),
    )
