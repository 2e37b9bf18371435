"""Fixtures for the corpus operators."""

import pytest

from rimewatch import runtime
from rimewatch.partitioning import joins


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the join strategy used for tables too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def stored_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame materialized during the test."""
    plans, original_store = [], runtime._store

    def capture_plan_and_store(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df)

    monkeypatch.setattr(runtime, "_store", capture_plan_and_store)
    return plans
