"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast import defaults
from shelfcast.models import recursion, smoothing
from shelfcast.models.boosting import BoostingSettings
from shelfcast.models.common import ModelError, NoTrainingRowsError
from shelfcast.operators.comparison import get_latest_runs
from shelfcast.operators.running import RUNNING_TABLES
from shelfcast.operators.spans import Span
from shelfcast.plans import (
    evaluation,
    exploration,
    features,
    forecasting,
    full_run,
    ingest,
    nightly,
    planning,
    training,
)
from shelfcast.plans.explaining import explain_backtest
from shelfcast.plans.reporting import log
from shelfcast.queries import accuracy, calendars, forecasts, loading, profiles, series
from shelfcast.queries import features as feature_queries
from shelfcast.queries import planning as planning_queries
from shelfcast.queries import training as training_queries
from shelfcast.session import build_session
from shelfcast.sources import tables
from shelfcast.sources.lines import read_lines
from shelfcast.sources.readers import CSV_OPTIONS, Inputs, SchemaError
from shelfcast.sources.store import MissingOutputError, Store
from shelfcast.streaming import jobs as streams
from shelfcast.streaming.runner import Pace

Handler = Callable[[Namespace, Inputs, Store], None]

_COMMANDS: dict[str, tuple[Handler, dict[str, dict]]] = {}

_USER_ERRORS = (
    FileNotFoundError,
    SchemaError,
    MissingOutputError,
    ModelError,
    NoTrainingRowsError,
    ingest.LoadError,
)

_SPLIT_OPTIONS = {
    "--split-date": dict(
        type=date.fromisoformat, default=defaults.SPLIT_DATE, help="first test day"
    )
}
_MODEL_PATH_OPTIONS = {
    "--models": dict(
        metavar="FOLDER",
        help="folder of a model saved elsewhere (default: the one trained here)",
    )
}
_MODEL_OPTIONS = {
    "--model-type": dict(
        choices=defaults.MODEL_TYPES, default=defaults.TREE_MODEL_TYPE
    ),
    **_MODEL_PATH_OPTIONS,
}
_MODEL_KINDS = ("boosted", "tuned", "linear", "per-category", "two-stage", "quantile")
_BOOSTING_OPTIONS = {
    "--max-depth": dict(type=int, default=BoostingSettings.max_depth),
    "--max-trees": dict(type=int, default=BoostingSettings.max_trees),
    "--learning-rate": dict(type=float, default=BoostingSettings.learning_rate),
    "--stopping-share": dict(
        type=float,
        default=BoostingSettings.stopping_share,
        help="rows held back for early stopping; 0 grows all trees",
    ),
}
_OUTPUT_OPTIONS = {
    "--to": dict(
        metavar="FOLDER",
        help="write all rows to this new folder instead of showing the first",
    ),
    "--format": dict(choices=("csv", "parquet"), default="csv"),
}


def command(
    name: str, options: dict[str, dict] | None = None
) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand with the given options. Its docstring is used as the help text."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options or {}
        return handler

    return register


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = accuracy, calendars, forecasts, loading, profiles, series
    return {
        name: function
        for module in (*modules, feature_queries, planning_queries, training_queries)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _table_and_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if not path:
        raise argparse.ArgumentTypeError(f"expected TABLE=PATH, not {text!r}")
    return table, path


def _build_boosting_settings(args: Namespace) -> BoostingSettings:
    return BoostingSettings(
        args.max_depth,
        args.learning_rate,
        args.max_trees,
        stopping_share=args.stopping_share,
    )


def _get_saved_models(args: Namespace, store: Store) -> Inputs | None:
    return Inputs(store.spark, args.models) if args.models else None


def _import_named_splits(inputs: Inputs, store: Store) -> None:
    """Import the tables passed as ``--input train=PATH`` or ``--input test=PATH`` into the store."""
    if inputs.locations.keys() & {tables.TRAIN.name, tables.TEST.name}:
        features.import_feature_splits(replace(inputs, folder=None), store)


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.to is None:
        df.show(40, truncate=40)
    elif args.format == "csv":
        df.write.options(**CSV_OPTIONS).csv(args.to)
    else:
        df.write.parquet(args.to)


@command("validate")
def _validate(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Validate the raw input schemas and count rows with data quality issues."""
    exploration.validate_inputs(
        inputs, store, with_products=inputs.has(tables.PRODUCTS)
    )


@command("explore")
def _explore(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Write the source tables for the exploratory charts."""
    exploration.exploration_report(inputs, store)


@command(
    "features",
    {
        **_SPLIT_OPTIONS,
        "--by-month": dict(
            action="store_true", help="part the tables for cheap refreshes"
        ),
    },
)
def _features(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Build the train and test tables from sales and calendars."""
    sales_df = inputs.read(tables.SALES)
    calendar = features.read_calendar(inputs)
    features.build_feature_splits(
        sales_df, calendar, store, args.split_date, args.by_month
    )


@command(
    "refresh",
    {"--received-since": dict(type=_utc_time, help="time of the last build, in UTC")},
)
def _refresh(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Refresh the train and test tables with new and late-arriving sales."""
    sales_df = inputs.read(
        tables.RECEIVED_SALES if args.received_since else tables.SALES
    )
    features.refresh_feature_splits(
        sales_df, features.read_calendar(inputs), store, args.received_since
    )


@command("train", {"kind": dict(choices=_MODEL_KINDS), **_BOOSTING_OPTIONS})
def _train(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Fit a model on the train table and save it."""
    _import_named_splits(inputs, store)
    load_model_inputs = partial(features.stored_inputs, store.current())
    match args.kind:
        case "boosted":
            training.train_boosted_model(store, _build_boosting_settings(args))
        case "tuned":
            training.tune_boosted_model(
                load_model_inputs(tables.TRAIN),
                store,
                settings=_build_boosting_settings(args),
            )
        case "linear":
            training.train_linear_model(store)
        case "per-category":
            training.train_category_models(
                load_model_inputs(tables.TRAIN, tables.TEST), store
            )
        case "two-stage":
            training.train_two_stage_model(
                load_model_inputs(tables.TRAIN, tables.TEST), store
            )
        case "quantile":
            training.train_quantile_models(
                load_model_inputs(tables.TRAIN, tables.TEST), store
            )


@command("score", _MODEL_OPTIONS)
def _score(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Write every train and test row with its features and prediction."""
    _import_named_splits(inputs, store)
    evaluation.score_tables(store, args.model_type, _get_saved_models(args, store))


@command("explain", _MODEL_PATH_OPTIONS)
def _explain(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Compute feature contributions to the tree model's monthly backtest predictions."""
    _import_named_splits(inputs, store)
    explain_backtest(store, _get_saved_models(args, store))


@command("backtest", _MODEL_OPTIONS)
def _backtest(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Score the test period one day ahead and compare it with actual demand by month."""
    _import_named_splits(inputs, store)
    evaluation.walk_forward_backtest(
        store, args.model_type, _get_saved_models(args, store)
    )


@command(
    "forecast",
    {
        **_MODEL_OPTIONS,
        "--horizon": dict(
            type=int, nargs="+", default=[defaults.HORIZON_DAYS], metavar="DAYS"
        ),
        "--as-trained": dict(
            action="store_true", help="time lags and weekends exactly as in training"
        ),
    },
)
def _forecast(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Forecast recursively from the end of the train period."""
    _import_named_splits(inputs, store)
    calendar = features.read_calendar(inputs)
    models = _get_saved_models(args, store)
    timing = recursion.AS_TRAINED if args.as_trained else recursion.FRESHEST
    forecasting.forecast_test_period(
        store, calendar, args.model_type, args.horizon, models, timing
    )


@command(
    "forecast-ahead",
    {
        **_MODEL_OPTIONS,
        "--horizon": dict(type=int, default=defaults.HORIZON_DAYS, metavar="DAYS"),
    },
)
def _forecast_ahead(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Forecast the days after the latest sale."""
    sales_df = inputs.read(tables.SALES)
    calendar = features.read_calendar(inputs)
    forecasting.forecast_coming_days(
        sales_df,
        calendar,
        store,
        args.model_type,
        args.horizon,
        _get_saved_models(args, store),
    )


@command(
    "forecast-new", {**_SPLIT_OPTIONS, "--model-type": _MODEL_OPTIONS["--model-type"]}
)
def _forecast_new(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Extend the stored forecast to cold-start products, using their nearest neighbors by category and price."""
    products_df = inputs.read(tables.PRODUCTS)
    sales_df = inputs.read(tables.SALES)
    planning.forecast_new_products(
        products_df, sales_df, store, args.model_type, args.split_date
    )


@command(
    "reconcile",
    {
        "--issued": dict(
            action="store_true", help="take issued_forecasts, not those made here"
        )
    },
)
def _reconcile(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Reconcile SKU, category and shop forecasts into one coherent, non-negative plan."""
    planning.reconcile_forecasts(
        store,
        get_latest_runs(inputs.read(tables.ISSUED_FORECASTS)) if args.issued else None,
    )


@command("clean")
def _clean(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Write a demand history with stockouts imputed and spikes capped."""
    planning.clean_demand_history(
        inputs.read(tables.SALES), inputs.read(tables.CALENDAR_EVENTS), store
    )


@command(
    "smooth",
    {
        **_SPLIT_OPTIONS,
        "--horizon": dict(
            type=int, default=smoothing.SMOOTHING_HORIZON_DAYS, metavar="DAYS"
        ),
    },
)
def _smooth(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Fit an exponential smoothing model per SKU and forecast from the split date."""
    forecasting.forecast_by_smoothing(
        inputs.read(tables.SALES), store, args.split_date, args.horizon
    )


@command(
    "nightly",
    {
        "run_date": dict(
            type=date.fromisoformat,
            help="knows the sales before it and forecasts the day after it",
        ),
        "--through": dict(
            type=date.fromisoformat,
            metavar="DATE",
            help="also run every later night up to this one",
        ),
        **_MODEL_OPTIONS,
    },
)
def _nightly(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Add next-day forecasts to the forecast log, using only the sales received as of each run date."""
    sales_df = inputs.read(tables.RECEIVED_SALES)
    calendar = features.read_calendar(inputs)
    run_dates = Span(args.run_date, args.through or args.run_date)
    nightly.run_nightly_forecasts(
        sales_df,
        calendar,
        store,
        run_dates,
        args.model_type,
        _get_saved_models(args, store),
    )


@command("settle")
def _settle(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Join the forecast log with the latest actual demand."""
    nightly.join_forecast_log_with_actuals(inputs.read(tables.SALES), store)


@command(
    "compare",
    {
        "--model-type": dict(nargs="+", help="default: every type that has forecasts"),
        "--issued": dict(
            action="store_true",
            help="compare the input issued_forecasts, not those made here",
        ),
        "--forecast": dict(
            action="append",
            type=_table_and_path,
            metavar="MODEL=PATH",
            help="compare this table",
        ),
    },
)
def _compare(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Compare forecasts with actual demand by day and by month."""
    issued_df = (
        get_latest_runs(inputs.read(tables.ISSUED_FORECASTS)) if args.issued else None
    )
    external_df = (
        evaluation.read_forecast_files(inputs, dict(args.forecast))
        if args.forecast
        else issued_df
    )
    _import_named_splits(inputs, store)
    evaluation.compare_forecasts(store, args.model_type, forecasts=external_df)


@command(
    "report",
    {
        "subject": dict(choices=("backtest", "forecast")),
        "--sku": dict(help="the sample SKU (default: the first by code)"),
        "--top": dict(type=int, default=5, help="number of top SKUs"),
    },
)
def _report(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Break down monthly errors by month, category and SKU."""
    job = (
        evaluation.report_backtest_errors
        if args.subject == "backtest"
        else evaluation.report_forecast_errors
    )
    job(store, args.sku, args.top)


@command(
    "run",
    {
        **_SPLIT_OPTIONS,
        **_BOOSTING_OPTIONS,
        "--name": dict(
            default=full_run.RunSettings.name,
            help="a run resumes only under the same name",
        ),
        "--stage": dict(choices=full_run.STAGES, help="run only this stage"),
    },
)
def _run(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Run the full pipeline from raw sales to forecast comparison, skipping completed stages."""
    settings = full_run.RunSettings(
        args.name, args.split_date, boosting=_build_boosting_settings(args)
    )
    full_run.run_all(inputs, store, settings, args.stage)


@command("publish")
def _publish(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Publish the issued forecast runs as daily and monthly tables."""
    forecasting.publish_forecasts(inputs.read(tables.ISSUED_FORECASTS), store)


@command(
    "ingest",
    {
        "kind": dict(choices=("sales", "products")),
        "--modified-after": dict(
            type=_utc_time,
            help="skip files last written before this UTC time (default: none)",
        ),
    },
)
def _ingest(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Load new and corrected CSV files from sales_export or product_export, quarantining invalid lines."""
    job, export_table = {
        "sales": (ingest.ingest_sales, tables.SALES_EXPORT),
        "products": (ingest.ingest_products, tables.PRODUCT_EXPORT),
    }[args.kind]
    job(
        read_lines(
            store.spark,
            inputs.location(export_table),
            export_table,
            args.modified_after,
        ),
        store,
    )


@command(
    "merge",
    {
        "delivery": dict(
            help="the delivery's name; rows that were merged under it are skipped"
        )
    },
)
def _merge(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Merge sku_sales as one delivery into the stored daily sales."""
    ingest.merge_delivery(store, args.delivery, inputs.read(tables.RECEIVED_SALES))


@command(
    "stream",
    {
        "job": dict(choices=("ingest", "daily-sales", "latest-features", "tracking")),
        "--every": dict(
            metavar="INTERVAL", help="such as '5 minutes' (default: catch up, then end)"
        ),
        "--max-files": dict(type=int, help="files per batch"),
    },
)
def _stream(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Run a streaming job that updates a table as sales files arrive."""
    trigger = Pace(args.every, args.max_files)
    source = inputs.location(
        tables.SALES_EXPORT if args.job == "ingest" else tables.SALES
    )
    match args.job:
        case "ingest":
            query = streams.ingest_sales_files(source, store, trigger)
        case "daily-sales":
            query = streams.maintain_daily_sales(source, store, trigger)
        case "latest-features":
            query = streams.maintain_latest_features(source, store, trigger)
        case _:
            query = streams.track_forecasts(
                source, inputs.read(tables.ISSUED_FORECASTS), store, trigger
            )
    query.awaitTermination()


@command(
    "query",
    {
        "name": dict(
            choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
        ),
        **_OUTPUT_OPTIONS,
    },
)
def _query(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Run a predefined query on the --data folder."""
    _output_result(discover_queries()[args.name](store.spark, args.data), args)


@command("show", {"table": dict(nargs="?"), **_OUTPUT_OPTIONS})
def _show(args: Namespace, inputs: Inputs, store: Store) -> None:
    """Show or export a stored table; without a name, list all tables and their current folders."""
    snapshot = store.current()
    if args.table:
        running_table = (
            RUNNING_TABLES.get(args.table) if snapshot.has(args.table) else None
        )
        _output_result(
            (
                running_table.read(snapshot)
                if running_table
                else snapshot.read(args.table)
            ),
            args,
        )
        return
    for name in sorted(snapshot.tables):
        print(name, *sorted(snapshot.folders(name).values()), sep="\n    ")
    for name in sorted(snapshot.models):
        print(name, snapshot.model_path(name), sep="\n    ")


@command("superseded")
def _superseded(args: Namespace, inputs: Inputs, store: Store) -> None:
    """List the folders of superseded table versions. These are never deleted automatically."""
    for folder in store.superseded_folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail demand analysis and forecasting."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            handler=handler, input=[], output=None, date_format=None, multiline=None
        )
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
        subparser.add_argument(
            "--data",
            metavar="FOLDER",
            required=name == "query",
            help="folder of the input tables",
        )
        if name != "query":
            subparser.add_argument(
                "--input",
                action="append",
                type=_table_and_path,
                metavar="TABLE=PATH",
                help="an input kept elsewhere",
            )
            subparser.add_argument(
                "--date-format",
                metavar="PATTERN",
                help="of dates in CSV tables, such as M/d/yyyy",
            )
            subparser.add_argument(
                "--multiline",
                action=argparse.BooleanOptionalAction,
                help="whether quoted CSV fields hold line breaks (default: search the files for them)",
            )
            subparser.add_argument(
                "--output",
                metavar="FOLDER",
                required=True,
                help="folder of the stored tables and models",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    store = Store(spark, args.output) if args.output else Store.temporary(spark)
    try:
        args.handler(
            args,
            Inputs(
                spark, args.data, dict(args.input), args.date_format, args.multiline
            ),
            store,
        )
    except _USER_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
