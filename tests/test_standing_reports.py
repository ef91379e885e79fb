"""The six standing reports, against plain Python over the collected tables."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from cargoscope import jobs
from cargoscope.sources.tables import read_tables


def rounded(value, places):
    """Half away from zero, from an exact fraction."""
    if value is None:
        return None
    scaled = abs(Fraction(value)) * 10**places
    whole = int(scaled + Fraction(1, 2))
    return Decimal(whole if value >= 0 else -whole).scaleb(-places)


def mean(values):
    known = [Fraction(v) for v in values if v is not None]
    return sum(known) / len(known) if known else None


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def plain(df):
    return [tuple(r) for r in df.collect()]


def text_order(value):
    return value is not None, value or ""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def src(spark, folder):
    names = ["client_accounts", "shipments", "invoices", "routes", "employees", "delivery_events"]
    return {name: df.collect() for name, df in read_tables(spark, folder, names).items()}


def test_top_clients(spark, folder, src):
    ships, invoices, accounts = by(src["shipments"], "client_id"), by(src["invoices"], "client_id"), defaultdict(int)
    for a in src["client_accounts"]:
        accounts[a["client_id"], a["company_name"], a["city"]] += 1
    rows = []
    for (client, name, city), copies in accounts.items():
        weights = [s["total_weight_kg"] for s in ships[client]] * copies if client is not None else []
        if weights:
            invoiced = total(i["amount"] for i in invoices[client])
            rows.append((client, name, city, len(weights), total(weights), None if invoiced is None else invoiced * len(weights), rounded(mean(weights), 2)))
    rows.sort(key=lambda r: (-r[3], r[0], text_order(r[1]), text_order(r[2])))
    assert plain(jobs.top_clients(spark, folder)) == rows[:10]


def test_route_performance(spark, folder, src):
    used, rows = by(src["shipments"], "route_id"), []
    for r in src["routes"]:
        ships = used[r["route_id"]] if r["route_id"] is not None else []
        outcome = [sum(s["status"] == kind for s in ships) for kind in ("delivered", "cancelled", "returned")]
        days = [
            Fraction((s["delivered_at"] - dt.datetime.combine(s["scheduled_date"], dt.time())) // dt.timedelta(microseconds=1), 86_400_000_000)
            for s in ships
            if s["delivered_at"] and s["scheduled_date"]
        ]
        rate = rounded(Fraction(100 * outcome[0], len(ships)), 1) if ships else None
        rows.append((r["route_id"], r["name"], r["origin_city"], r["dest_city"], r["distance_km"], len(ships), *outcome, rate, rounded(mean(days), 1)))
    got = plain(jobs.route_performance(spark, folder))
    assert sorted(got, key=str) == sorted(rows, key=str)
    assert [r[5] for r in got] == sorted((r[5] for r in rows), reverse=True)


def test_employee_workload(spark, folder, src):
    events, rows = by(src["delivery_events"], "employee_id"), []
    for e in src["employees"]:
        mine = events[e["employee_id"]] if e["employee_id"] is not None else []
        if mine:
            times = [x["occurred_at"] for x in mine if x["occurred_at"]]
            kinds = [sum(x["event_type"] == kind for x in mine) for kind in ("delivered", "failed_attempt")]
            name = f"{e['first_name']} {e['last_name']}" if e["first_name"] is not None and e["last_name"] is not None else None
            shipments = {x["shipment_id"] for x in mine} - {None}
            rows.append((e["employee_id"], name, e["role"], len(mine), len(shipments), *kinds, min(times).date(), max(times).date()))
    rows.sort(key=lambda r: (-r[3], r[0]))
    assert plain(jobs.employee_workload(spark, folder)) == rows[:20]


def test_monthly_revenue(spark, folder):
    dwh = {name: jobs.dwh(spark, folder)[name].collect() for name in ("dim_status", "fact_invoices")}
    status = {s["status_key"]: s["status_name"] for s in dwh["dim_status"]}
    months = defaultdict(list)
    for i in dwh["fact_invoices"]:
        months[dt.datetime.strptime(str(i["issued_date_key"]), "%Y%m%d").replace(day=1)].append(i)
    rows = []
    for month, issued in sorted(months.items()):
        if month.year >= 2024:
            late = [i["amount"] for i in issued if status[i["status_key"]] == "overdue"]
            paid = sum(status[i["status_key"]] == "paid" for i in issued)
            money = [rounded(total(v), 2) for v in ([i["amount"] for i in issued], late)]
            rows.append((month.year, month.month, month.strftime("%B"), len(issued), money[0], paid, len(late), money[1], rounded(mean(i["days_to_pay"] for i in issued), 1)))
    assert plain(jobs.monthly_revenue(spark, folder)) == rows


def test_route_efficiency(spark, folder):
    dwh = {name: jobs.dwh(spark, folder)[name].collect() for name in ("dim_route", "dim_geography", "dim_status", "fact_shipments")}
    status = {s["status_key"]: s["status_name"] for s in dwh["dim_status"]}
    city, used, rows = {g["geography_key"]: g["city"] for g in dwh["dim_geography"]}, by(dwh["fact_shipments"], "route_key"), []
    for r in dwh["dim_route"]:
        ships = used[r["route_key"]]
        outcome = [sum(status[s["status_key"]] == kind for s in ships) for kind in ("delivered", "cancelled")]
        sums = [rounded(total(s[c] for s in ships), places) for c, places in (("total_weight_kg", 0), ("declared_value_total", 2))]
        days, rate = rounded(mean(s["days_in_transit"] for s in ships), 1), rounded(Fraction(100 * outcome[0], len(ships)), 1) if ships else None
        ends = city[r["origin_geography_key"]], city[r["dest_geography_key"]]
        rows.append((r["route_key"], r["name"], *ends, r["distance_km"], r["estimated_hours"], len(ships), days, *sums, *outcome, rate))
    got = plain(jobs.route_efficiency(spark, folder))
    assert sorted(got) == sorted(rows)
    assert [r[7] for r in got] == sorted((r[7] for r in rows), key=lambda days: (days is None, -(days or 0)))


def test_client_segmentation(spark, folder):
    dwh = {name: jobs.dwh(spark, folder)[name].collect() for name in ("dim_client", "dim_geography", "dim_status", "fact_shipments", "fact_invoices")}
    ships, invoices = by(dwh["fact_shipments"], "client_key"), by(dwh["fact_invoices"], "client_key")
    places = {g["geography_key"]: (g["city"], g["country"]) for g in dwh["dim_geography"]}
    status = {s["status_key"]: s["status_name"] for s in dwh["dim_status"]}
    pairs = defaultdict(lambda: ([], [], []))
    for c in dwh["dim_client"]:
        if c["is_current"]:
            s, i = ships[c["client_key"]], invoices[c["client_key"]]
            found = pairs[c["client_id"], c["company_name"], *places[c["geography_key"]]]
            found[0].append(len(s))
            found[1].extend([x["declared_value_total"] for x in s] * max(len(i), 1))
            found[2].extend(i * max(len(s), 1))
    rows = []
    for group, (n, values, billed) in pairs.items():
        paid, overdue = (sum(status[x["status_key"]] == kind for x in billed) for kind in ("paid", "overdue"))
        rate = rounded(Fraction(100 * paid, len(billed)), 1) if billed else None
        money = [rounded(total(v), 2) for v in (values, [x["amount"] for x in billed])]
        rows.append((*group, sum(n), *money, len(billed), paid, overdue, rate, rounded(mean(x["days_to_pay"] for x in billed), 1)))
    rows.sort(key=lambda r: (r[6] is None, -(r[6] or 0), r[0], r[1]))
    assert plain(jobs.client_segmentation(spark, folder)) == rows[:20]
