"""Helpers for building small test inputs and collecting results."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import FEATURES
from shelfcast.models.linear import LinearModel
from shelfcast.operators.calendars import Calendar
from shelfcast.sources import tables
from shelfcast.sources.files import create_text
from shelfcast.sources.readers import create_local_dataframe


def nth_day(n: int) -> date:
    """Return the date of day ``n``, where day 1 is Monday, 2 January 2023."""
    return date(2023, 1, 1) + timedelta(n)


def make_sales_df(
    spark: SparkSession, **quantities_by_sku: Iterable[float | None]
) -> DataFrame:
    """Build single-category sales from each SKU's quantities on days 1, 2, ...; ``None`` omits that day's row."""
    rows = [
        (nth_day(n), sku_id, "Food", float(quantity))
        for sku_id, quantities in quantities_by_sku.items()
        for n, quantity in enumerate(quantities, start=1)
        if quantity is not None
    ]
    return create_local_dataframe(spark, rows, tables.SALES.schema)


def make_calendar(
    spark: SparkSession,
    holidays: Sequence[int] = (-10, 1000),
    periods: Sequence[tuple[int, int]] = (),
) -> Calendar:
    events_df = create_local_dataframe(
        spark,
        [(nth_day(n), "Feast", 1) for n in holidays],
        tables.CALENDAR_EVENTS.schema,
    )
    return Calendar(
        events_df,
        create_local_dataframe(
            spark,
            [("Fast", nth_day(start), nth_day(end)) for start, end in periods],
            tables.FASTING_PERIODS.schema,
        ),
    )


def make_linear_model(
    intercept: float = 0.0, fill_value: float = 0.0, **weights: float
) -> LinearModel:
    return LinearModel(
        intercept,
        dict.fromkeys(FEATURES, 0.0) | weights,
        dict.fromkeys(FEATURES, fill_value),
    )


def write_files(output_dir: Path, lines_by_name: dict[str, list[str]]) -> None:
    for name, lines in lines_by_name.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )


def fail_on_nth_commit(
    n: int, fail_after_write: bool = False, mentioning: str = ""
) -> Callable:
    """Return a ``create_text`` stub that raises once, on the nth commit whose text contains ``mentioning``."""
    commit_counter = count(1)

    def create_text_stub(spark: SparkSession, path: str, text: str) -> None:
        should_fail = mentioning in text and next(commit_counter) == n
        if fail_after_write or not should_fail:
            create_text(spark, path, text)
        if should_fail:
            raise InterruptedError

    return create_text_stub


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [row[column] for row in df.orderBy(*(order_by or [column])).collect()]
