"""What a job does with a record it cannot use.

* ``fail`` (the jobs' default): the first bad record fails the job.  The
  check is a ``raise_error`` inside the filter condition, so the optimizer
  cannot drop it the way it drops an unused ``assert_true`` column.
* ``drop``: bad records are skipped.
* ``quarantine``: bad records are skipped here and written aside by the
  caller (see the ``quarantine_*`` reports), so nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLICIES = ("fail", "drop", "quarantine")


def apply_policy(df: DataFrame, on_error: str, status_col: str = "status", ok: str = "ok") -> DataFrame:
    """Rows of ``df`` whose ``status_col`` is ``ok``, handling the rest by policy."""
    if on_error not in POLICIES:
        raise ValueError(f"on_error must be one of {POLICIES}, got {on_error!r}")
    status = F.col(status_col)
    if on_error == "fail":
        message = F.concat(
            F.lit("rejected record: partition "), F.col("src_partition").cast("string"),
            F.lit(" offset "), F.col("src_offset").cast("string"), F.lit(" status "), status,
        )
        return df.where(F.when(status == ok, F.lit(True)).otherwise(F.raise_error(message)))
    return df.where(status == ok)
