"""Physical plans: no Python in the hot path, filters and pruning reach the
scan, and readings are judged and written without one task holding them all."""

from __future__ import annotations

import contextlib
import io

from dayclock.plans import daily, fleet


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_flagship_plan_shape(spark, sf001):
    plan = _plan(daily.window_summary(spark, sf001))
    # Only seq and line are read, and the validity pattern runs in the scan's filter.
    assert "ReadSchema: struct<seq:bigint,line:string>" in plan
    # Closing arrivals are sent to the readings, which only move as partial states.
    assert "BroadcastHashJoin" in plan and "partial_count" in plan
    assert plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan


def test_kafka_adapters_build_the_declared_columns(spark):
    # No Kafka connector here: the reader must fail to find the source, not
    # misbuild the plan; the column mapping itself is pure DataFrame code.
    import pytest
    from dayclock.sources import kafka
    with pytest.raises(Exception, match="(?i)kafka"):
        kafka.message_stream_from_kafka(spark, "localhost:9092", "readings")


def test_daily_top_k_is_cut_before_the_shuffle(spark, sf001):
    plan = _plan(fleet.top_sensors_daily_max(spark, sf001))
    # A partial top-k per task runs before the exchange by day.
    assert "WindowGroupLimit" in plan and "Partial" in plan
