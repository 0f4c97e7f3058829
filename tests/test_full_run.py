"""End-to-end tests for the pipeline and CLI."""

from dataclasses import replace

import pandas as pd
import pytest

from shelfcast import cli
from shelfcast.defaults import TREE_MODEL_TYPE
from shelfcast.sources import tables
from shelfcast.sources.readers import read_table
from shelfcast.sources.store import Store
from tests.builders import nth_day, write_files
from tests.expectations import assert_tables_equal


def test_cli_runs_end_to_end_from_csv_input_to_csv_report(spark, tmp_path, capsys):
    # Demand increases by 1 each day and resets after Sunday, so a linear model can fit it exactly.
    base_demand = {"A": 1, "B": 9}
    sales = [
        f"{nth_day(n)},{sku},Food,{base_demand[sku] + nth_day(n).weekday()}"
        for n in range(1, 141)
        for sku in base_demand
    ]
    raw_files = {
        "raw/calendar_events.csv": [
            "date,event_name,is_holiday",
            f"{nth_day(1)},Feast,1",
            f"{nth_day(200)},Feast,1",
        ],
        "raw/fasting_periods.csv": [
            "fasting_name,start_date,end_date",
            f"Fast,{nth_day(50)},{nth_day(60)}",
        ],
        "tills.csv": ["date,sku_id,category,quantity", *sales],
    }
    write_files(tmp_path, raw_files)
    path_args = f"--data {tmp_path}/raw --input sku_sales={tmp_path}/tills.csv --output {tmp_path}/out"
    for command in (
        f"features --split-date {nth_day(100)}",
        "train linear",
        "forecast --model-type linear --horizon 14 --as-trained",
        "compare",
        "report forecast --sku B",
        f"show forecast_metrics --to {tmp_path}/metrics",
        f"show train --to {tmp_path}/train",
        "show",
    ):
        assert cli.main(f"{command} {path_args}".split()) == 0

    assert "forecast_report" in capsys.readouterr().out
    metrics = pd.concat(
        map(pd.read_csv, (tmp_path / "metrics").glob("*.csv"))
    ).set_index("grain")
    assert (metrics.n_pairs["daily"], metrics.mae["daily"]) == (28, 0)
    exported_df = read_table(spark, f"{tmp_path}/train", tables.TRAIN)
    assert_tables_equal(exported_df, Store(spark, f"{tmp_path}/out").read(tables.TRAIN))

    for table in ("test", "daily_forecast"):
        assert (
            cli.main(f"show {table} --to {tmp_path}/{table} {path_args}".split()) == 0
        )
    for command in (
        f"train linear --input train={tmp_path}/train",
        f"compare --input test={tmp_path}/test --forecast linear={tmp_path}/daily_forecast",
    ):
        assert cli.main(f"{command} --output {tmp_path}/from_csv".split()) == 0
    for table in (tables.DAILY_COMPARISON.name, tables.LINEAR_FIT.name):
        output_dfs = (
            Store(spark, f"{tmp_path}/{output_dir}").read(table)
            for output_dir in ("out", "from_csv")
        )
        assert_tables_equal(*(df.drop("horizon_days", "weight") for df in output_dfs))

    cases = {
        "rounded": (
            exported_df.withColumn("qty_roll_7", exported_df.qty_roll_7.cast("int")),
            0,
        )
    }
    cases["incomplete"] = exported_df.drop("qty_lag_7"), 1
    for name, (df, exit_code) in cases.items():
        df.write.parquet(f"{tmp_path}/{name}")
        command = f"score --model-type linear --input train={tmp_path}/{name} --output {tmp_path}/from_csv"
        assert cli.main(command.split()) == exit_code


@pytest.mark.parametrize(
    "command, table",
    [
        ("run --stage validate", "validation_report"),
        ("ingest products", "loaded_products"),
        ("merge first", "merged_daily_sales"),
        ("publish", "published_monthly"),
        ("stream latest-features", "latest_sku_features"),
        ("forecast-ahead --horizon 2 --models {shop}", "demand_forecast"),
    ],
)
def test_command_populates_output_table(spark, awkward_shop, tmp_path, command, table):
    args = command.format(shop=awkward_shop).split()
    assert cli.main([*args, "--data", awkward_shop, "--output", str(tmp_path)]) == 0
    assert not Store(spark, str(tmp_path)).read(table).isEmpty()


def test_query_command_prints_rows(spark, awkward_shop, capsys):
    assert cli.main(["query", "event_timeline", "--data", awkward_shop]) == 0
    assert "Labour Day" in capsys.readouterr().out


def test_command_reports_missing_upstream_table(spark, tmp_path, caplog):
    assert cli.main(["backtest", "--output", str(tmp_path)]) == 1
    assert "has no table 'stored_trees' yet" in caplog.text


def test_commands_write_quantiles_explanations_and_alternative_forecasts(
    spark, awkward_shop, tmp_path
):
    steps = [
        (["features"], "test"),
        (["train", "quantile"], "quantile_holdout"),
        (["explain", "--models", awkward_shop], "backtest_explanation"),
        (["smooth", "--horizon", "7"], "smoothing_forecast"),
        (["nightly", "2023-10-02", "--models", awkward_shop], "forecast_log"),
        (["settle"], "settled_forecasts"),
    ]
    for command, table in steps:
        assert (
            cli.main([*command, "--data", awkward_shop, "--output", str(tmp_path)]) == 0
        )
        assert not Store(spark, str(tmp_path)).read(table).isEmpty()
