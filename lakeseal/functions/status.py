"""Helpers for the ``status`` column, which records per-row errors instead of failing the job.

Planning marks each row ``READY`` or gives the reason it cannot be processed. Execution then
replaces ``READY`` with ``OK`` or a failure status.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when


def first_matching_status(otherwise: str | None = None, **conditions: str) -> Column:
    """Return the name of the first matching SQL condition, or ``otherwise`` if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    fallback = "NULL" if otherwise is None else f"'{otherwise}'"
    return expr(f"CASE {branches} ELSE {fallback} END")


def finalize_status(**failures: str) -> Column:
    """Return the status with ``READY`` replaced by the first matching failure, or by ``OK``."""
    return coalesce(
        if_ready(first_matching_status(otherwise="OK", **failures)), "status"
    )


def if_ready(col: Column) -> Column:
    """Evaluate ``col`` only for ``READY`` rows, returning null for the rest."""
    return when(expr("status = 'READY'"), col)


def if_ok(col: Column | str) -> Column:
    """Return ``col`` for ``OK`` rows and null otherwise. A column name is reused as the alias."""
    if isinstance(col, str):
        return expr(f"if(status = 'OK', {col}, NULL) AS {col}")
    return when(expr("status = 'OK'"), col)
