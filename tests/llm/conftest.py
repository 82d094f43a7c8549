import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tables():
    """Return the directory of the smallest sample dataset."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    captured_plans = []
    df_class = type(spark.range(0))
    original_write = df_class.write

    def capture_plan(df):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write.fget(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return captured_plans
