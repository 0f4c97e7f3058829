"""Date range utilities."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc, lit

from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.readers import SchemaError

# Up to this many days, a narrow table with one row per day stays within a few megabytes.
MAX_BROADCAST_DAYS = 100_000

# Later dates are sentinel values for "unknown" or "never" and leave no room for a forecast horizon.
MAX_DATE = date(9899, 12, 31)


@dataclass(frozen=True)
class Span:
    """An inclusive date range from ``first`` to ``last``. It is empty if ``first`` is after ``last``."""

    first: date
    last: date

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    @classmethod
    def of(
        cls, rows: DataFrame, column: str = "sale_date", last_column: str | None = None
    ) -> "Span":
        """Return the span from the min of ``column`` to the max of ``last_column or column``. Triggers a Spark job."""
        return cls.between(
            *rows.agg(F.min(column), F.max(last_column or column)).first()
        )

    @classmethod
    def between(cls, first: date | None, last: date | None) -> "Span":
        return EMPTY_SPAN if first is None or last is None else cls(first, last)

    def with_a_future(self, source_column: str) -> "Span":
        """Return this span, or raise a ``SchemaError`` naming ``source_column`` if it ends after ``MAX_DATE``."""
        if self.last > MAX_DATE:
            raise SchemaError(
                f"{source_column} holds the placeholder date {self.last}; correct or remove those rows"
            )
        return self

    def widened(self, before: int = 0, after: int = 0) -> "Span":
        """Return this span extended by the given number of days at each end. Negative values shrink it."""
        return (
            Span(self.first - timedelta(before), self.last + timedelta(after))
            if self
            else self
        )

    def since(self, day: date) -> "Span":
        return Span(max(self.first, day), self.last)

    def before(self, day: date) -> "Span":
        return Span(self.first, min(self.last, day - timedelta(1)))

    def newest(self, n_days: int) -> "Span":
        return self.widened(before=min(n_days - len(self), 0))

    def overlap(self, other: "Span") -> "Span":
        return Span(max(self.first, other.first), min(self.last, other.last))

    def contains(self, day: Column | str) -> Column:
        return (col(day) if isinstance(day, str) else day).between(
            date_literal(self.first), date_literal(self.last)
        )

    def days(self, spark: SparkSession, column: str) -> DataFrame:
        """Return a DataFrame with one row per day in the span."""
        offsets = spark.range(
            len(self), numPartitions=1 + len(self) // MAX_BROADCAST_DAYS
        )
        return offsets.select(
            date_add(date_literal(self.first), col("id").cast("int")).alias(column)
        )

    def broadcast_if_short(self, daily_df: DataFrame) -> DataFrame:
        """Hint a broadcast join for a table with one row per day, or a sort-merge join if the span is too long."""
        return daily_df.hint(
            "broadcast" if len(self) <= MAX_BROADCAST_DAYS else "merge"
        )


EMPTY_SPAN = Span(date(1970, 1, 2), date(1970, 1, 1))


def collect_latest_dates(
    rows: DataFrame, n_dates: int, column: str = "sale_date"
) -> list[date]:
    """Return the latest ``n_dates`` distinct dates in a column, in ascending order. Triggers a Spark job."""
    return sorted(
        day
        for (day,) in rows.select(column)
        .dropna()
        .distinct()
        .orderBy(desc(column))
        .take(n_dates)
    )


def date_literal(day: date) -> Column:
    """Build a date literal that, unlike ``lit``, bypasses the JVM's legacy calendar."""
    return lit(day.isoformat()).cast("date")


def spread_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, ahead of a step with high fan-out.

    Adaptive query execution sizes tasks by shuffle bytes. Without an explicit partition count it would
    coalesce these partitions, since it cannot know that each row is about to expand into hundreds.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
