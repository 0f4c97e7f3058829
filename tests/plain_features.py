"""Reference implementations of the rolling mean, rolling standard deviation, target encoding and least-squares fit."""

import numpy as np
import pandas as pd

from shelfcast.defaults import FEATURES, LABEL


def add_reference_features(df: pd.DataFrame) -> pd.DataFrame:
    """Add rolling SKU statistics and category target encoding from each split's preceding rows, ordered by date and SKU."""
    feature_rows = []
    for _, split_df in df.sort_values(["sale_date", "sku_id"]).groupby("split_name"):
        quantities_by_sku = {}
        category_stats = {}
        mean_label = split_df[LABEL].mean()
        for row in split_df.to_dict("records"):
            history = (
                []
                if pd.isna(row["sku_id"])
                else quantities_by_sku.setdefault(row["sku_id"], [])
            )
            window = np.array(history[-28:] if len(history) >= 28 else [np.nan] * 2)
            label_sum, n_labels = category_stats.get(row["category"], (0.0, 0))
            encoding = label_sum / n_labels if n_labels else mean_label
            feature_rows.append(
                row
                | {
                    "sku_avg_28d": window.mean(),
                    "sku_std_28d": window.std(ddof=1),
                    "category_te": encoding,
                }
            )
            history.append(row["daily_qty"])
            if pd.notna(row["category"]) and pd.notna(row[LABEL]):
                category_stats[row["category"]] = label_sum + row[LABEL], n_labels + 1
    return pd.DataFrame(feature_rows)


def add_linear_predictions(df: pd.DataFrame) -> pd.DataFrame:
    """Fit least squares on labelled training rows and predict all rows, imputing missing features with training medians."""
    features = df[list(FEATURES)].astype(float)
    train_mask = (df.split_name == "train") & df[LABEL].notna()
    design_matrix = features.fillna(features[train_mask].median()).assign(intercept=1.0)
    weights = np.linalg.lstsq(
        design_matrix[train_mask], df[LABEL][train_mask], rcond=None
    )[0]
    return df.assign(
        n_filled=features.isna().sum(axis=1), predicted_qty=design_matrix @ weights
    )


def assert_columns_close(
    actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str]
) -> None:
    sort_keys = ["sku_id", "sale_date", "category_te"]
    actual, expected = (
        df.sort_values(sort_keys)[columns].astype(float) for df in (actual, expected)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-6)
