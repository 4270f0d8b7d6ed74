"""Checks on physical plans: pushdown, pruning and join strategies."""

import contextlib
import io
from tessera.plans import devices, store, weblog


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_day_filter_and_columns_reach_the_scan(spark, base):
    plan = plan_of(weblog.pv_uv(weblog.access_log(spark, base, ["2026-03-02"]).select("day", "url", "ip")))
    assert "PushedFilters: [IsNotNull(day), EqualTo(day,2026-03-02)]" in plan
    assert "ReadSchema: struct<ip:string,url:string,day:string>" in plan


def test_first_hits_use_aggregation_not_windows(spark, base):
    plan = plan_of(weblog.daily_active(weblog.access_log(spark, base)))
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert "Window" not in plan
    assert "Window" not in plan_of(devices.peak_reading_per_equipment(spark, base))


def test_key_filters_reach_the_cell_scan(spark, base):
    plan = plan_of(store.cells_row_filter(spark, base))
    assert "LessThan(row_key,m000005000)" in plan
    plan = plan_of(store.cells_prefix_filter(spark, base))
    assert "StringStartsWith(row_key,m0000000)" in plan


def test_join_strategies(spark, base):
    from tessera.plans import relational
    from tests.compare import rows_of_spark
    merge = relational.orders_with_customer(spark, base, strategy="merge")
    assert "SortMergeJoin" in plan_of(merge)
    bcast = relational.orders_with_customer(spark, base, strategy="broadcast")
    assert "BroadcastHashJoin" in plan_of(bcast)
    assert rows_of_spark(merge) == rows_of_spark(bcast)
