"""Billing problems, late payment risks and fastest connections, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cargoscope import jobs
from cargoscope.plans import billing, connections
from cargoscope.sources.tables import read_tables


def test_billing_audit(spark, data_dir):
    folder = f"{data_dir}/odd"
    src = read_tables(spark, folder, ["shipments", "invoices"])
    moved = F.when(F.col("invoice_id") % 40 == 1, F.col("shipment_id") + 1).when(F.col("invoice_id") % 90 == 1, 10**9).otherwise(F.col("shipment_id"))
    src["invoices"] = src["invoices"].withColumn("shipment_id", moved)  # so that there are several problems of each kind
    bills, want = defaultdict(list), {}
    for i in sorted(src["invoices"].collect(), key=lambda i: i["invoice_id"]):
        if i["status"] != "cancelled":
            bills[i["shipment_id"]].append(i)
    ids = lambda invoices: [i["invoice_id"] for i in invoices]
    for s in src["shipments"].collect():
        mine = bills.pop(s["shipment_id"], [])
        if not mine and s["status"] != "cancelled" and s["scheduled_date"] <= dt.date(2026, 6, 1):
            want[s["shipment_id"], "not_billed"] = []
        if len(mine) > 1:
            want[s["shipment_id"], "billed_twice"] = ids(mine)
        if other := [i for i in mine if i["client_id"] != s["client_id"]]:
            want[s["shipment_id"], "wrong_client"] = ids(other)
    want |= {(shipment, "unknown_shipment"): ids(mine) for shipment, mine in bills.items()}
    got = billing.billing_audit(src["shipments"], src["invoices"], dt.date(2026, 6, 1)).collect()
    assert {(r["shipment_id"], r["problem"]): r["invoice_ids"] for r in got} == want and len(got) == len(want)
    assert min(Counter(p for _, p in want).values()) > 1 and len({p for _, p in want}) == 4


def test_late_payment_risk_beats_the_common_rate(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    invoices = [i for i in read_tables(spark, folder, ["invoices"])["invoices"].collect() if i["status"] != "cancelled"]
    late = {i["invoice_id"]: i["paid_at"] is None or i["paid_at"] > i["due_at"] for i in invoices}
    known = [late[i["invoice_id"]] for i in invoices if i["due_at"] < dt.date(2026, 1, 1)]
    risk = {r["invoice_id"]: r["late_risk"] for r in jobs.late_payment_risk(spark, folder).collect()}
    assert set(risk) == {i["invoice_id"] for i in invoices if i["issued_at"] >= dt.date(2026, 1, 1)} and all(0 <= p <= 1 for p in risk.values())
    settled = [i["invoice_id"] for i in invoices if i["invoice_id"] in risk and i["due_at"] < dt.date(2026, 6, 1)]
    error = lambda guess: sum((guess(i) - late[i]) ** 2 for i in settled)
    assert error(risk.get) < 0.95 * error(lambda i: sum(known) / len(known))


def test_late_payment_risk_without_history_or_payments(spark, data_dir):
    src = read_tables(spark, f"{data_dir}/odd", ["shipments", "invoices"])
    since = dt.date(2026, 1, 1)
    risk = lambda invoices: {r[0]: r[1] for r in billing.late_payment_risk(invoices, src["shipments"], since).collect()}
    unpaid = src["invoices"].withColumn("paid_at", F.when(F.col("issued_at") < F.lit(since), F.col("paid_at")))
    assert risk(unpaid) == pytest.approx(risk(src["invoices"]))
    assert set(risk(src["invoices"].where(F.col("issued_at") >= F.lit(since))).values()) == {0.5}


def test_fastest_connections(spark, data_dir):
    src = read_tables(spark, f"{data_dir}/odd", ["routes", "shipments"])
    chain = spark.createDataFrame([(9000 + i, f" Stop{i}", f"stop{i + 1}", 1) for i in range(12)], "route_id long, origin_city string, dest_city string, h int")
    more = chain.withColumn("estimated_hours", F.col("h").cast("decimal(6,2)")).drop("h")
    routes = src["routes"].select(*more.columns).unionByName(more)
    legs, direct, best = [], {}, {}
    for r in routes.collect():
        ends = tuple(r[c].strip(" ").lower() if r[c] else None for c in ("origin_city", "dest_city"))
        if all(ends) and ends[0] != ends[1] and r["estimated_hours"] and r["estimated_hours"] > 0:
            legs.append((*ends, r["estimated_hours"], r["route_id"]))
            direct[ends] = min(direct.get(ends, r["estimated_hours"]), r["estimated_hours"])
    best = {ends: (hours, 1) for ends, hours in direct.items()}
    cities = {c for ends in best for c in ends}
    for middle in cities:
        for start in cities:
            for end in cities - {start}:
                if (start, middle) in best and (middle, end) in best:
                    through = tuple(a + b for a, b in zip(best[start, middle], best[middle, end], strict=True))
                    best[start, end] = min(best.get((start, end), through), through)
    used, shipped, saved = Counter(s["route_id"] for s in src["shipments"].collect()), Counter(), defaultdict(Decimal)
    for start, end, hours, route in legs:
        shipped[start, end] += used[route]
        saved[start, end] += used[route] * (hours - best[start, end][0])
    got = {tuple(r[:2]): tuple(r[2:]) for r in connections.faster_connections(routes, src["shipments"]).collect()}
    assert got == {ends: (*found, direct.get(ends), shipped[ends], saved[ends]) for ends, found in best.items()}
    assert got["stop0", "stop12"] == (12, 12, None, 0, 0)
