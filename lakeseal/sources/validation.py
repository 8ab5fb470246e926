"""Validation warnings for job configuration files."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

ROWS_PER_WARNING = 20


def warn_if_any_rows(df: DataFrame, message: str) -> None:
    """Log a warning if ``df`` is not empty, substituting sample rows for ``%s`` in ``message``."""
    rows = df.take(ROWS_PER_WARNING + 1)
    if sample := sorted(
        row[0] if len(row) == 1 else tuple(row) for row in rows[:ROWS_PER_WARNING]
    ):
        log.warning(
            message, f"{sample} and more" if len(rows) > len(sample) else sample
        )
