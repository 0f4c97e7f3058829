"""Jobs that build and refresh the train and test tables."""

import logging
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, trunc

from shelfcast.defaults import SPLIT_DATE
from shelfcast.operators.calendars import Calendar
from shelfcast.operators.changes import apply_changes, feature_changes
from shelfcast.operators.encoding import (
    build_model_inputs_from_grid,
    build_model_inputs_from_table,
)
from shelfcast.operators.features import Splits, split_train_test, train_and_test_rows
from shelfcast.operators.panel import (
    get_span_from_categories,
    materialize_sales_by_sku,
    sku_category_map,
)
from shelfcast.operators.spans import Span
from shelfcast.plans.reporting import log, log_rows
from shelfcast.session import run_concurrently, saving_disk
from shelfcast.sources.readers import Inputs, conform_to_schema
from shelfcast.sources.store import (
    UNPARTITIONED,
    MissingOutputError,
    Snapshot,
    Store,
    Transaction,
)
from shelfcast.sources.tables import (
    CALENDAR_EVENTS,
    FASTING_PERIODS,
    TEST,
    TRAIN,
    Table,
)

SKU_CATEGORIES = "sku_categories"
REJECTED_SKUS = "rejected_skus"
FEATURE_CHANGES = "feature_changes"

_IMPORTED_TABLES_KEY = "imported_tables"


def read_calendar(inputs: Inputs) -> Calendar:
    return Calendar(inputs.read(CALENDAR_EVENTS), inputs.read(FASTING_PERIODS))


def read_both_splits(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(TRAIN).unionByName(snapshot.read(TEST))


def is_imported(snapshot: Snapshot, *tables: Table) -> bool:
    """Return whether any of these feature tables was imported, in which case nothing can be assumed about its rows."""
    return any(
        table.name in snapshot.progress.get(_IMPORTED_TABLES_KEY, ())
        for table in tables
    )


def stored_inputs(snapshot: Snapshot, *tables: Table) -> DataFrame:
    """Build model inputs from the stored train table, test table or both."""
    df = reduce(DataFrame.unionByName, map(snapshot.read, tables))
    return (
        build_model_inputs_from_table(df)
        if is_imported(snapshot, *tables)
        else build_model_inputs_from_grid(df)
    )


def record_categories(txn: Transaction, sales: DataFrame) -> Span:
    """Write the SKU-to-category mapping, report SKUs rejected for category conflicts, and return the panel's date range."""
    categories = txn.replace(SKU_CATEGORIES, sku_category_map(sales))
    rejected = txn.replace(
        REJECTED_SKUS,
        categories.filter("is_conflict").select("sku_id", "category", "n_rows"),
    )
    if n_rejected := rejected.select("sku_id").distinct().count():
        log.warning(
            "%d SKUs are rejected; all are listed in %s",
            n_rejected,
            *txn.folders(REJECTED_SKUS).values(),
        )
        log_rows(
            "Rejected SKU, sold under several categories",
            rejected.orderBy("sku_id", "category"),
            logging.WARNING,
        )
    return get_span_from_categories(categories)


def build_feature_splits(
    sales: DataFrame,
    calendar: Calendar,
    store: Store,
    split_date: date = SPLIT_DATE,
    by_month: bool = False,
) -> None:
    """Overwrite the train, test, SKU category and rejected SKU tables.

    Set ``by_month`` to partition tables that will be refreshed incrementally. This costs a sort up front,
    which is otherwise deferred to the first refresh.
    """
    with store.transaction() as txn:
        sales_by_sku = materialize_sales_by_sku(sales)

        def build_and_write_splits() -> None:
            splits = Splits.of_sales(sales_by_sku, calendar, split_date)
            write_splits(
                txn,
                *train_and_test_rows(sales_by_sku, calendar, splits),
                by_month=by_month,
            )

        run_concurrently(
            store.spark,
            [build_and_write_splits, partial(record_categories, txn, sales_by_sku)],
        )
        txn.progress["split_date"] = split_date.isoformat()


def write_splits(
    txn: Transaction, train: DataFrame, test: DataFrame, by_month: bool = False
) -> None:
    write = partial(_replace_month_partitions, txn) if by_month else txn.replace
    run_concurrently(
        txn.spark, [partial(write, TRAIN, train), partial(write, TEST, test)]
    )
    txn.progress.pop(_IMPORTED_TABLES_KEY, None)


def _replace_month_partitions(
    txn: Transaction, table: Table, rows: DataFrame, months: list[str] | None = None
) -> None:
    txn.drop_parts(table, months)
    txn.replace_parts(table, rows, _month_partition(), order=["sku_id", "sale_date"])


def _month_partition() -> Column:
    return trunc("sale_date", "month")


def refresh_feature_splits(
    sales: DataFrame,
    calendar: Calendar,
    store: Store,
    received_since: datetime | None = None,
) -> DataFrame:
    """Incrementally update the stored train and test tables and return the changed rows.

    The sales are scanned four times so that only rows near a change are shuffled by day. Only the affected month
    partitions are rewritten. See :func:`~shelfcast.operators.changes.feature_changes` for ``received_since``.
    """
    with store.transaction() as txn:
        if is_imported(txn, TRAIN, TEST):
            raise MissingOutputError(
                f"{store.root} has imported feature tables; build them from sales to refresh them"
            )
        record_categories(txn, sales)
        existing = read_both_splits(txn)
        split_date = date.fromisoformat(txn.progress["split_date"])
        changes = txn.replace(
            FEATURE_CHANGES,
            feature_changes(existing, sales, calendar, split_date, received_since),
        )
        changes_by_table = zip((TRAIN, TEST), split_train_test(changes), strict=True)
        run_concurrently(
            store.spark,
            [partial(_apply_changes_to_table, txn, *args) for args in changes_by_table],
        )
    log_rows("Feature changes", changes.groupBy("change_type").count())
    return changes


def _apply_changes_to_table(txn: Transaction, table: Table, changes: DataFrame) -> None:
    if changed_months := [
        month
        for (month,) in changes.select(_month_partition().cast("string"))
        .distinct()
        .collect()
    ]:
        months = None if UNPARTITIONED in txn.folders(table) else changed_months
        _replace_month_partitions(
            txn, table, apply_changes(txn.read(table, months), changes), months
        )


def import_feature_splits(inputs: Inputs, store: Store) -> None:
    """Overwrite the stored ``train`` and ``test`` tables with any found in ``inputs``, such as another team's CSV files.

    The data is imported as is: days may be missing or duplicated, and values may be rounded, modified or missing;
    see :func:`~shelfcast.operators.encoding.build_model_inputs_from_table`. A missing column or an unparseable value
    aborts the import and leaves the stored tables unchanged.
    """
    input_tables = [table for table in (TRAIN, TEST) if inputs.has(table)]
    with store.transaction() as txn, saving_disk(store.spark):

        def import_table(table: Table) -> None:
            split_df = inputs.as_stored(table).withColumn("split_name", lit(table.name))
            txn.replace(table, conform_to_schema(split_df, table, inputs.date_format))

        run_concurrently(
            store.spark, [partial(import_table, table) for table in input_tables]
        )
        txn.progress[_IMPORTED_TABLES_KEY] = sorted(
            {
                *txn.progress.get(_IMPORTED_TABLES_KEY, ()),
                *(table.name for table in input_tables),
            }
        )
