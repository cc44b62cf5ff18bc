"""Fixtures that exercise the code paths the operators use on very large corpora."""

import pytest

from blotter.llm import chosen_path
from blotter.operators import joins
from blotter.session import temporary_settings


@pytest.fixture(params=["small", "as_if_huge"])
def either_scale(request, spark, monkeypatch):
    """Run a test with defaults, then with auto-broadcast disabled, salted keys and nodes too large for one task."""
    if request.param == "small":
        yield
        return
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(chosen_path, "TASK_NODE_SIZE", 100)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
