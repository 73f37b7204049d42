"""Sums collected as observed metrics during an existing action, which stay exact when tasks are re-executed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from carestrata.functions.quoting import make_unique_name

_ROW_BITS = 33
"""Number of low bits that ``monotonically_increasing_id`` uses for the row index. Higher bits hold the partition id."""


class Tally:
    """Sums ``metrics``, given as boolean or integer SQL expressions, using an ``Observation``.

    Build the query on the ``rows`` attribute, run one action that consumes every row, then call ``totals``.

    Spark discards the metrics of failed tasks, but double-counts a successful task that is re-executed after its
    executor and shuffle files are lost. Each task therefore also reports its partition. If a partition appears twice,
    ``totals`` falls back to a regular aggregation.
    """

    def __init__(self, rows: DataFrame, metrics: Mapping[str, str]):
        self._source = rows
        self._observation = Observation()
        self._sums = [
            F.expr(f"coalesce(sum(CAST({expr} AS LONG)), 0) AS {name}")
            for name, expr in metrics.items()
        ]
        row_id_col = make_unique_name("_serial", rows.columns)
        first_row_ids = (
            f"collect_list(IF({row_id_col} % {1 << _ROW_BITS} = 0, {row_id_col}, NULL))"
        )
        rerun_count = F.expr(
            f"size({first_row_ids}) - size(array_distinct({first_row_ids})) AS _repeats"
        )
        with_row_id = rows.withColumn(row_id_col, monotonically_increasing_id())
        self.rows = with_row_id.observe(
            self._observation, rerun_count, *self._sums
        ).drop(row_id_col)

    def totals(self) -> dict[str, int]:
        """Return the sums by metric name. Blocks until the action completes."""
        # No metrics are reported if the optimizer prunes the observe node, as it does when its input is empty.
        observed = (
            self._observation.get if self._observation._jo.getRow().length() else {}
        )
        if observed.pop("_repeats", None) == 0:
            return observed
        return self._source.agg(*self._sums).first().asDict()
