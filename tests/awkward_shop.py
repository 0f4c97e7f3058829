"""A small synthetic retail dataset covering edge cases in the input tables."""

import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.defaults import FEATURES
from shelfcast.sources import tables
from shelfcast.sources.tables import Table

FIRST_DAY = date(2023, 4, 3)
LAST_DAY = date(2024, 2, 20)

# SKU ID, category, base quantity and daily sale probability. The last two IDs sort differently by
# code point than by UTF-16 code unit.
REGULAR_SKUS = (
    ("A", "Bakery", 12, 1.0),
    ("a", "Bakery", 2, 0.6),
    ("A ", "Bakery", 3, 0.3),
    ("007", "Bakery ", 5, 0.9),
    ("7", "Dairy", 1, 0.1),
    ("", "", 2, 0.5),
    ("all", "Tea", 4, 0.8),
    ("caf\u00e9", "Tea", 7, 0.7),
    ("cafe\u0301", "Spices", 2, 0.4),
    ("\uff5e", "Dairy", 3, 0.6),
    ("\U0001f95b", "Dairy", 9, 0.9),
)

EVENTS = [
    (date(2023, 9, 27), "Harvest", 1),
    (date(2023, 9, 27), "Harvest", 1),
    (date(2023, 9, 27), "Market day", 0),
    (date(2023, 9, 27), None, None),
    (date(2023, 4, 4), "\U0001f338" * 20, 1),
    (date(2023, 5, 1), "Labour Day", 1),
    (date(2023, 5, 3), "Founders' Day", 1),
    (date(2023, 6, 17), "Midsummer", 1),
    (date(2023, 7, 10), "Closing day", 1),
    (date(2023, 8, 8), "Odd flag", 2),
    (date(2024, 1, 19), "Winter feast", 1),
    (date(2024, 6, 1), "Summer fair", 0),
    (None, "Undated", 1),
]

PERIODS = [
    ("Spring", date(2023, 3, 20), date(2023, 4, 15)),
    ("Overlap", date(2023, 4, 10), date(2023, 4, 25)),
    ("Summer", date(2023, 8, 7), date(2023, 8, 22)),
    ("Summer", date(2023, 8, 7), date(2023, 8, 22)),
    (None, date(2023, 11, 25), date(2024, 1, 6)),
    ("One day", date(2023, 10, 4), date(2023, 10, 4)),
    ("Reversed", date(2023, 6, 9), date(2023, 6, 2)),
    ("No end", date(2023, 7, 1), None),
    ("No start", None, date(2023, 7, 1)),
    ("Long ago", date(2019, 1, 1), date(2019, 1, 9)),
    ("Open", date(2024, 2, 15), date(2031, 1, 1)),
]

# Synthetic export lines, including deliberately malformed records.
SALES_FILES = {
    "till 1+1.csv": [
        "date,sku_id,category,quantity",
        "2023-01-05,007,Bakery,2",
        "2023-01-05,007,Bakery,2",
        '"2023-01-06 23:59:59"," A ","Snacks ""To Go"", cold","-1.25"',
        "",
        'NA,"NaN",,""',
        '2024-02-29,"""",na,0',
        "date,sku_id,category,quantity",
        " ",
        "2023-01-05,A,Bakery",
        "2023-01-05,A,Bakery,1,5",
        '2023-01-05,A,"Bakery, fine",1' * 2_000,
    ],
    "till 100%.csv": [
        "2023-02-29,A,Bakery,1",
        "2023-1-5,A,Bakery,x",
        "05/01/2023,A,Bakery,1",
        "0000-01-01,A,Bakery,1",
        "2023-01-05 24:00:00,A,Bakery,1",
        "2023-01-05T10:00:00,A,Bakery,1",
        '"date","sku_id","category","quantity"',
        *(
            f"2023-01-05,A,Bakery,{text}"
            for text in ("1e3", "+1", ".5", "1.", " 1", "2 pcs", "\u0663", "1\u2028")
        ),
    ],
    "only header.csv": ["date,sku_id,category,quantity", ""],
}

PRODUCT_FILES = {
    "plain.csv": [
        "SKU ID,product category,price in birr",
        "007,Bakery,12.5",
        "",
        "NA,,NaN",
        "A,Tea",
        "A,Tea,free",
    ],
    "shuffled.csv": [
        'price in birr,remark,"SKU ID",product category',
        '-3,"cool, ""dry""", A,Tea',
        '"1,250",,A,Tea',
    ],
    "no price.csv": ["SKU ID,product category", "A,Tea"],
    "twice.csv": ["SKU ID,SKU ID,product category,price in birr", "A,A,Tea,1"],
    "blank header.csv": ["", "SKU ID,product category,price in birr", "A,Tea,1"],
}


def utc_datetime(day: date, hour: int = 12) -> datetime:
    return datetime.combine(day, time(hour), UTC)


def make_sales_rows() -> list[tuple]:
    rng = random.Random(7)
    rows = []
    for offset in range((LAST_DAY - FIRST_DAY).days + 1):
        day = FIRST_DAY + timedelta(offset)
        for sku_id, category, base_qty, sale_probability in REGULAR_SKUS:
            if day == date(2023, 7, 10) or rng.random() > sale_probability:
                continue
            quantity = (
                rng.randint(2 * base_qty, 6 * base_qty)
                / 4
                * (2 if day.weekday() == 5 else 1)
            )
            quantity = rng.choices([quantity, 0.0, -quantity, None], [91, 3, 3, 3])[0]
            delay = timedelta(rng.choices([0, 1, 45], [92, 4, 4])[0])
            sale = (
                day,
                sku_id,
                category,
                quantity,
                utc_datetime(day + delay, rng.choice([0, 13, 23])),
            )
            rows += [sale] * rng.choices([1, 2], [9, 1])[0]

    june, january = date(2023, 6, 1), date(2024, 1, 1)
    return rows + [
        *(
            (june + timedelta(n), "flat", "Tea", 1.5, utc_datetime(june + timedelta(n)))
            for n in range(130)
        ),
        *(
            (
                june + timedelta(n),
                "brief",
                "Tea",
                float(n % 3),
                utc_datetime(june + timedelta(n)),
            )
            for n in range(13)
        ),
        *[(june, "bulk", "Dairy", 40.0, utc_datetime(june))] * 700,
        *[(None, "undated", "Never dated", 1.0, utc_datetime(june))] * 400,
        (june, "returned", "Returns", -2.0, utc_datetime(june)),
        (june + timedelta(2), "returned", "Returns", 2.0, utc_datetime(june)),
        (june, "moved", "Tea", 1.0, utc_datetime(june)),
        (january, "moved", "Dairy", 1.0, utc_datetime(january, 0)),
        (january, "new", "Tea", 3.0, utc_datetime(january)),
        (june, "unweighed", "Spices", None, utc_datetime(june)),
        (date(2020, 12, 30), "uncategorised", None, 5.0, utc_datetime(june)),
        (june, None, "Tea", 2.0, utc_datetime(june)),
        (None, None, None, None, utc_datetime(june)),
    ]


def _make_product_rows() -> list[tuple]:
    prices = (0.0, 50.0, 50.25, 100.0, 1000.0, 1001.0, -5.0, None, 75.0)
    regular_rows = [
        (sku[0], sku[1], price)
        for sku, price in zip(REGULAR_SKUS, prices, strict=False)
    ]
    unsold_rows = [(f"unsold {n}", "Tea", 20.0 + n) for n in range(9)]
    return [
        *regular_rows,
        *unsold_rows,
        regular_rows[1],
        ("A", "Cakes", 30.0),
        (None, "Tea", 9.0),
        ("flat", None, 60.0),
    ]


def _make_issued_forecast_rows() -> list[tuple]:
    rng = random.Random(11)
    start_date = date(2023, 9, 12)
    sku_ids = [sku[0] for sku in REGULAR_SKUS]
    runs = (
        ("hist_gbr", 1, [*sku_ids, "flat"], range(60)),
        ("hist_gbr", 2, [*sku_ids[1:], "never sold", "moved"], range(150)),
        ("linear", 3, [*sku_ids[:-1], "returned"], range(-3, 40)),
        ("by hand/2 = 50%", 3, sku_ids[:3], range(0, 80, 7)),
    )
    return [
        (
            sku_id,
            start_date + timedelta(offset),
            rng.randint(-1, 9),
            model_type,
            utc_datetime(start_date, hour),
        )
        for model_type, hour, run_sku_ids, offsets in runs
        for sku_id in run_sku_ids
        for offset in offsets
    ]


def make_weight_rows() -> list[tuple]:
    rng = random.Random(13)
    scale = {
        "day_of_year": 0.01,
        "days_to_holiday": 0.02,
        "days_since_holiday": -0.1,
        "is_fasting": -9,
    }
    terms = [
        (name, rng.uniform(0.05, 0.2) * scale.get(name, 1), rng.randint(0, 9) / 2)
        for name in FEATURES
    ]
    return [*reversed(terms), ("intercept", 0.31, 0.0)]


def make_tree_rows() -> list[tuple]:
    rng = random.Random(17)
    thresholds = {
        "day_of_year": [300.0],
        "days_to_holiday": [0.0, 40.0],
        "sku_std_28d": [5e-7, 2.01],
    }

    def make_split_node(position: int) -> dict:
        feature = rng.choice(FEATURES)
        default_thresholds = [0.0] if feature.startswith("is_") else [1.0, 2.0, 4.5]
        threshold = rng.choice(thresholds.get(feature, default_thresholds))
        return {
            "feature": feature,
            "threshold": threshold,
            "left_pos": 2 * position + 2,
            "right_pos": 2 * position + 1,
        }

    def make_tree(depth: int) -> list[dict]:
        leaves = [{"leaf_value": rng.randint(-3, 5) / 4} for _ in range(2**depth)]
        return [*map(make_split_node, range(2**depth - 1)), *leaves]

    return [(100 - 7 * n, make_tree(n % 5)) for n in range(15)]


def _make_export_rows(lines_by_name: dict[str, list[str]]) -> list[tuple]:
    numbered_lines = [
        (name, 10 * n, text)
        for name, lines in lines_by_name.items()
        for n, text in enumerate(lines, start=1)
    ]
    return numbered_lines[::-1]


def write_table(path: Path, table: Table, rows: list[tuple]) -> None:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_edge_case_dataset(output_dir: Path, **overrides: list[tuple]) -> str:
    """Write all nine input tables. ``overrides`` replaces the default rows by table name."""
    default_tables = (
        (tables.RECEIVED_SALES, make_sales_rows()),
        (tables.PRODUCTS, _make_product_rows()),
        (tables.CALENDAR_EVENTS, EVENTS),
        (tables.FASTING_PERIODS, PERIODS),
        (tables.SALES_EXPORT, _make_export_rows(SALES_FILES)),
        (tables.PRODUCT_EXPORT, _make_export_rows(PRODUCT_FILES)),
        (tables.ISSUED_FORECASTS, _make_issued_forecast_rows()),
        (tables.WEIGHTS, make_weight_rows()),
        (tables.TREE_NODES, make_tree_rows()),
    )
    for table, rows in default_tables:
        write_table(
            output_dir / f"{table.name}.parquet", table, overrides.get(table.name, rows)
        )
    return str(output_dir)
