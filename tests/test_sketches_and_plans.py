"""Approximate aggregates within their stated error, and plan shapes that hold at scale."""

import contextlib
import inspect
import io
import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoscope import jobs
from cargoscope.plans import analytics


def test_distinct_shipments_estimate_within_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ev = jobs.sources(spark, folder, ["delivery_events"])["delivery_events"]
    got = {r["employee_id"]: (r["events"], r["shipments_approx"]) for r in analytics.approx_distinct_shipments_per_employee(ev).collect()}
    exact_events, exact_ships = defaultdict(int), defaultdict(set)
    for r in ev.collect():
        if r["employee_id"] is not None:
            exact_events[r["employee_id"]] += 1
            exact_ships[r["employee_id"]].add(r["shipment_id"])
    assert set(got) == set(exact_events)
    close = 0
    for e, (n, approx) in got.items():
        assert n == exact_events[e]
        err = abs(approx - len(exact_ships[e])) / len(exact_ships[e])
        assert err <= 0.10
        close += err <= 0.05
    assert close >= 0.95 * len(got)


def test_transit_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tables = jobs.dwh(spark, folder)
    got = {r["route_key"]: r for r in analytics.approx_transit_quantiles_by_route(tables).collect()}
    values = defaultdict(list)
    for f in tables["fact_shipments"].collect():
        if f["route_key"] is not None and f["days_in_transit"] is not None:
            values[f["route_key"]].append(f["days_in_transit"])
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[k][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (k, q)
        assert got[k]["measured"] == n


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_report_plans_have_no_python_udfs_or_cartesian_products(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for name in ["monthly_revenue", "route_efficiency", "client_segmentation", "top_clients", "employee_workload",
                 "route_performance", "geography_hierarchy", "client_frequency_history", "event_chain_check"]:
        plan = _plan(getattr(jobs, name)(spark, folder))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_monthly_revenue_pushes_its_year_bound_into_the_scan(spark, data_dir):
    plan = _plan(jobs.monthly_revenue(spark, f"{data_dir}/sf0.001"))
    pushed = [line for line in plan.splitlines() if line.strip().startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(issued_date_key,20240101)" in line for line in pushed)


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.employee_workload(spark, f"{data_dir}/sf0.001"))
    schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas
    for line in schemas:
        assert "notes" not in line and "location" not in line and "email" not in line


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _fed_by_aggregate(node) -> bool:
    """Whether every path from `node` down to a leaf passes through an aggregate."""
    if "Aggregate" in node.nodeName():
        return True
    kids = _children(node)
    return bool(kids) and all(_fed_by_aggregate(k) for k in kids)


def _global_windows_over_rows(df) -> list[str]:
    """Windows without a partition key whose input is not an aggregate (they would run in one task)."""
    found = []

    def walk(node):
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            if not all(_fed_by_aggregate(k) for k in _children(node)):
                found.append(node.toString()[:200])
        for k in _children(node):
            walk(k)

    walk(df._jdf.queryExecution().sparkPlan())
    return found


def test_the_window_check_sees_a_global_window_over_rows(spark):
    df = spark.range(100).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert _global_windows_over_rows(df)


def test_no_job_runs_a_global_window_over_table_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = [
        n
        for n, f in vars(jobs).items()
        if inspect.isfunction(f)
        and f.__module__ == jobs.__name__
        and not n.startswith("_")
        and list(inspect.signature(f).parameters) == ["spark", "source_dir"]
    ]
    assert len(names) > 60
    for name in names:
        df = getattr(jobs, name)(spark, folder)
        if isinstance(df, DataFrame):
            assert _global_windows_over_rows(df) == [], name
