"""Test training and forecasting from externally edited train and test tables."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.defaults import LABEL
from shelfcast.plans import features
from shelfcast.queries.features_sql import FEATURE_SPLITS
from shelfcast.sources.readers import Inputs
from shelfcast.sources.store import MissingOutputError, Store
from shelfcast.sources.tables import TEST, TRAIN
from tests.builders import make_calendar, nth_day, make_sales_df
from tests.expectations import run_duckdb_query
from tests.plain_features import add_reference_features


@pytest.fixture(scope="module")
def edited(awkward_shop) -> pd.DataFrame:
    """Return sampled, shuffled feature rows with deliberate rounding, nulls and duplicates."""
    df = run_duckdb_query(
        f"{FEATURE_SPLITS} ORDER BY sku_id, sale_date", awkward_shop
    ).to_pandas()
    df = df[(df.sku_id != "A") | (df.sale_date < nth_day(220))].sample(
        frac=0.9, random_state=0
    )
    df = df.round({"qty_roll_7": 1, "qty_roll_14": 6}).replace(
        {"sku_id": {"": None}, "category": {"": None}}
    )
    rng = np.random.default_rng(0)
    for column, null_fraction in {
        "qty_lag_7": 0.05,
        "days_to_holiday": 0.02,
        LABEL: 0.02,
        "daily_qty": 0.002,
    }.items():
        df[column] = df[column].mask(rng.random(len(df)) < null_fraction)
    df.loc[(df.sku_id == "007") & (df.sale_date > nth_day(180)), "category"] = "Tea"
    df.loc[df.index[df.sku_id == "a"][0], "sale_date"] = None
    return pd.concat([df, df[df.sku_id == "all"].head(20)], ignore_index=True)


@pytest.fixture(scope="module")
def expected(edited) -> pd.DataFrame:
    return add_reference_features(edited)


@pytest.fixture(scope="module")
def store(spark, edited, tmp_path_factory) -> Store:
    input_dir = tmp_path_factory.mktemp("edited")
    store = Store.temporary(spark)
    for name, split_df in edited.rename(columns={"sale_date": "date"}).groupby(
        "split_name"
    ):
        split_df[sorted(split_df.columns)].drop(columns="split_name").to_csv(
            input_dir / f"{name}.csv", index=False
        )
    features.import_feature_splits(Inputs(spark, str(input_dir)), store)
    return store


def test_unparseable_value_fails_import_and_leaves_store_unchanged(
    spark, store, edited, tmp_path
):
    edited.head(3).assign(qty_lag_1="n/a").to_csv(tmp_path / "train.csv", index=False)
    before = store.current().tables
    with pytest.raises(Exception, match="train.qty_lag_1 is not a double: n/a"):
        features.import_feature_splits(Inputs(spark, str(tmp_path)), store)
    assert store.current().tables == before


def test_imported_tables_require_rebuild_before_refresh(spark, edited, tmp_path):
    edited.head(3).to_csv(tmp_path / "test.csv", index=False)
    store = Store.temporary(spark)
    sales_df = make_sales_df(spark, A=[1] * 20)
    calendar = make_calendar(spark)
    features.import_feature_splits(Inputs(spark, str(tmp_path)), store)
    with pytest.raises(MissingOutputError, match="imported"):
        features.refresh_feature_splits(sales_df, calendar, store)
    features.build_feature_splits(sales_df, calendar, store)
    assert not features.is_imported(store.current(), TRAIN, TEST)
