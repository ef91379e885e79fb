"""Overdue patterns, client segments and unusual months against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from cargoscope import jobs
from cargoscope.plans import analytics, patterns
from cargoscope.sources.tables import read_table

AS_OF = dt.date(2026, 6, 1)


@pytest.fixture(scope="module")
def plain(spark, data_dir):
    tables = jobs.dwh(spark, f"{data_dir}/odd")
    found = {n: [r.asDict() for r in tables[n].collect()] for n in ("fact_shipments", "fact_invoices", "dim_client", "dim_status", "dim_vehicle", "dim_vehicle_type")}
    found["items"] = [r.asDict() for r in read_table(spark, f"{data_dir}/odd", "shipment_items").collect()]
    found["client_of"] = {r["client_key"]: r["client_id"] for r in found["dim_client"]}
    return found


def test_overdue_patterns_match_a_plain_count(spark, data_dir, plain):
    status = {r["status_key"]: r["status_name"] for r in plain["dim_status"]}
    types = {r["vehicle_type_key"]: r["type_name"] for r in plain["dim_vehicle_type"]}
    type_of = {r["vehicle_key"]: types[r["vehicle_type_key"]] for r in plain["dim_vehicle"]}
    marked = {m: {r["shipment_id"] for r in plain["items"] if r[f"is_{m}"]} for m in ("fragile", "hazardous")}
    traits = {}
    for r in plain["fact_shipments"]:
        named = [("status", status[r["status_key"]]), ("client", plain["client_of"][r["client_key"]]), ("vehicle_type", type_of.get(r["vehicle_key"])),
                 ("route", r["route_key"]), ("origin", r["origin_warehouse_key"]), ("dest", r["dest_warehouse_key"])]
        traits[r["shipment_id"]] = [f"{n}={v}" for n, v in named if v is not None] + [m for m in marked if r["shipment_id"] in marked[m]]
    everything, late = Counter(), Counter()
    joined = [(traits[r["shipment_id"]], status[r["status_key"]] == "overdue") for r in plain["fact_invoices"] if r["shipment_id"] in traits]
    for mine, overdue in joined:
        sets = [" & ".join(s) for k in range(1, len(mine) + 1) for s in combinations(mine, k)]
        everything.update(sets)
        late.update(sets if overdue else [])
    total = sum(overdue for _, overdue in joined)
    want = {p: (p.count("&") + 1, n, everything[p]) for p, n in late.items() if n * 100 >= total}
    got = {r["pattern"]: r for r in jobs.overdue_patterns(spark, f"{data_dir}/odd").collect()}
    assert {p: (r["attributes"], r["overdue"], r["invoices"]) for p, r in got.items()} == want and max(v[0] for v in want.values()) > 2
    for r in got.values():
        assert r["overdue_rate"] == pytest.approx(r["overdue"] / r["invoices"]) and r["lift"] == pytest.approx(r["overdue_rate"] / (total / len(joined)))


def test_no_overdue_invoices_give_no_patterns(spark, data_dir):
    tables = jobs.dwh(spark, f"{data_dir}/odd")
    items = read_table(spark, f"{data_dir}/odd", "shipment_items")
    assert patterns.overdue_patterns({**tables, "fact_invoices": tables["fact_invoices"].limit(0)}, items).collect() == []


def test_client_segments_match_plain_ranks(spark, data_dir, plain):
    last, count, value = defaultdict(int), Counter(), Counter()
    for r in plain["fact_shipments"]:
        if r["scheduled_date_key"] <= 20260601:
            client = plain["client_of"][r["client_key"]]
            last[client] = max(last[client], r["scheduled_date_key"])
            count[client] += 1
    for r in plain["fact_invoices"]:
        if r["issued_date_key"] <= 20260601:
            value[plain["client_of"][r["client_key"]]] += r["amount"]
    got = {r["client_id"]: r for r in jobs.client_value_segments(spark, f"{data_dir}/odd").collect()}
    score = lambda measure, client: 1 + 5 * sum(measure[c] < measure[client] for c in count) // len(count)
    assert {c: (int(r["last_shipment"].strftime("%Y%m%d")), r["shipments"], r["invoiced"]) for c, r in got.items()} == {c: (last[c], count[c], value[c]) for c in count}
    for client, r in got.items():
        assert r["segment"] == "".join(str(score(m, client)) for m in (last, count, value))


def _plain_months(counts):
    """counts: (year, month) -> shipments of one series."""
    year = {y: median(n for (other, _), n in counts.items() if other == y) for y, _ in counts}
    level = {k: n / year[k[0]] for k, n in counts.items()}
    expected = {}
    for y, m in counts:
        others = [v for (other, month), v in level.items() if month == m and other != y]
        expected[y, m] = year[y] * median(others) if others else None
    gaps = {k: abs(n - expected[k]) for k, n in counts.items() if expected[k] is not None}
    return {k: (n, expected[k], k in gaps and gaps[k] - 5 * median(gaps.values()) > 0.001) for k, n in counts.items()}


def test_unusual_months_match_plain_medians(spark, data_dir, plain):
    series = defaultdict(Counter)
    for r in plain["fact_shipments"]:
        day = r["scheduled_date_key"]
        if day < 20260601:
            for key in {None, r["origin_warehouse_key"]}:
                series[key][day // 10000, day // 100 % 100] += 1
    want = {(key, *k): v for key, counts in series.items() for k, v in _plain_months(counts).items()}
    rows = jobs.unusual_shipment_months(spark, f"{data_dir}/odd").collect()
    assert {(r[0], r["month"].year, r["month"].month): r["shipments"] for r in rows} == {k: v[0] for k, v in want.items()} and len(rows) == len(want)
    for r in rows:
        _, expected, unusual = want[r[0], r["month"].year, r["month"].month]
        assert r["unusual"] == unusual and r["expected"] == (None if expected is None else pytest.approx(expected))


def test_a_planted_month_stands_out_and_a_steady_series_has_none(spark):
    days = [y * 10000 + m * 100 + 1 for y in range(2020, 2025) for m in range(1, 13)]
    counts = [(1, d, 10) for d in days] + [(2, d, 90 if d == 20230701 else 10 + i * 7 % 5) for i, d in enumerate(days)]  # invented
    ships = spark.createDataFrame(counts, "origin_warehouse_key long, scheduled_date_key int, n int").select("origin_warehouse_key", "scheduled_date_key", F.explode(F.sequence(F.lit(1), "n")))
    rows = patterns.unusual_shipment_months({"fact_shipments": ships}, AS_OF).where("unusual").collect()
    assert {(r[0], r["month"]) for r in rows} == {(2, dt.date(2023, 7, 1)), (None, dt.date(2023, 7, 1))}


def test_ageing_bands_and_frequency_grains(spark, data_dir, plain):
    tables = jobs.dwh(spark, f"{data_dir}/odd")
    rows = analytics.overdue_category(tables, bounds=(10, 400)).collect()
    band = lambda d: "not_overdue" if not d or d <= 0 else "1-10" if d <= 10 else "11-400" if d <= 400 else "over_400"
    assert all(r["overdue_category"] == band(r["days_overdue"]) for r in rows) and len({r["overdue_category"] for r in rows}) > 2
    want = Counter()
    for r in plain["fact_shipments"]:
        want[plain["client_of"][r["client_key"]], r["scheduled_date_key"] // 10000, (r["scheduled_date_key"] // 100 % 100 + 2) // 3] += 1
    history = tables["dim_client"].where("client_id > 0")
    for grain, place in [("quarter", 3), ("year", 2)]:
        totals = Counter()
        for key, n in want.items():
            totals[key[:place]] += n
        got = Counter()
        for r in analytics.client_frequency_history(tables["fact_shipments"], tables["dim_client"], history, grain).collect():
            got[tuple(r[:place])] += r["shipments"]
            earlier = [k for k in totals if k[0] == r[0] and k[1:] < tuple(r[1:place])]
            assert r["prev_shipments"] == (totals[max(earlier)] if earlier else None)
        assert got == totals
