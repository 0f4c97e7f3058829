from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def forbid_python_tasks(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Fail the test if any Parquet write, including intermediate ones, runs Python on the executors.

    Cartesian products and nested loop joins in the physical plan also fail the test.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    yield
    assert plans
    assert not [
        name
        for name in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        if name in "".join(plans)
    ]
