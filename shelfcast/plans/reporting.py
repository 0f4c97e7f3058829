"""Helpers for writing small results to the job log."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("shelfcast")

MAX_LOGGED_ROWS = 50


def log_rows(title: str, df: DataFrame, level: int = logging.INFO) -> None:
    """Log up to ``MAX_LOGGED_ROWS`` rows of a stored result, plus the total row count if truncated."""
    if not log.isEnabledFor(level):
        return
    first_rows = df.take(MAX_LOGGED_ROWS + 1)
    for row in first_rows[:MAX_LOGGED_ROWS]:
        fields = (
            f"{name}={_format_value(value)}" for name, value in row.asDict().items()
        )
        log.log(level, "%s: %s", title, ", ".join(fields))
    if len(first_rows) > MAX_LOGGED_ROWS:
        log.log(
            level,
            "%s: %d of %d rows shown; the stored table has all",
            title,
            MAX_LOGGED_ROWS,
            df.count(),
        )


def _format_value(value: object) -> str:
    return f"{value:.4f}" if isinstance(value, float) else str(value)
