"""Erased clients and reassigned vehicles, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cargoscope import jobs
from cargoscope.plans import dispatch, erasure
from cargoscope.plans.warehouse import ERROR_LOG_COLUMNS
from cargoscope.sources.store import TableStore
from cargoscope.sources.tables import read_tables

NOW = dt.datetime(2026, 6, 1)


def rows(df):
    return [r.asDict() for r in df.collect()]


def values(found):
    return Counter(tuple(r.values()) for r in found)


def erased(row, former):
    """The row as it should be after the erasure."""
    if row["client_id"] not in former:
        return row
    new = row | {c: None for c in ("contact_name", "phone", "address") if c in row} | {"email": f"erased-{row['client_id']}"}
    if new != row and "version" in row:
        new |= {"version": row["version"] + 1, "updated_at": NOW}
    return new


def test_former_clients_lose_their_details_everywhere(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    src = read_tables(spark, folder, ["client_accounts", "account_revisions", "shipments"])
    former = erasure.former_clients(src["client_accounts"], src.pop("shipments"), dt.date(2025, 6, 1))
    ids = {r["client_id"] for r in former.collect()}
    revised = {r["client_id"] for r in src["account_revisions"].collect()}
    gone = min(ids)
    detail = '{"client_id":%d,"email":"a \\"b\\" \\\\","company_name":"say \\"phone\\":\\"1\\"","phone":"+7 1","contact_name":null}'  # invented
    log = spark.createDataFrame(
        [(n, "r", NOW, f"public.{table}", str(i), "t", "22001", "m", detail % i) for n, (table, i) in enumerate([("client_accounts", gone), ("client_accounts", -1), ("invoices", gone), (None, gone)])],
        "error_id long, run_id string, migrated_at timestamp_ntz, source_table string, source_id string, target_table string, error_code string, error_msg string, error_detail string",
    )
    tables = src | {"dim_client": jobs.dwh(spark, folder)["dim_client"], "client_history": jobs.client_history_scd2(spark, folder), "migration_errors": log}
    assert ids & revised and any(r["client_id"] in ids and not r["is_current"] for r in tables["client_history"].collect())
    store = TableStore(spark, scratch)
    got = {r["client_id"]: tuple(r)[1:] for r in erasure.erase_clients(tables, former, store, NOW).collect()}
    counts = [Counter(r["client_id"] for r in tables[name].select("client_id").collect()) for name in ("client_accounts", "account_revisions", "dim_client")]
    assert got == {i: tuple(c[i] for c in counts) for i in ids}
    after = {name: store.read(name) for name in tables}
    for name in set(tables) - {"migration_errors"}:
        assert values(rows(after[name])) == values(erased(r, ids) for r in rows(tables[name])), name
    assert after["migration_errors"].columns == log.select(ERROR_LOG_COLUMNS[0], *log.columns[1:]).columns
    texts = {r["error_id"]: r["error_detail"] for r in after["migration_errors"].collect()}
    assert texts[0] == '{"client_id":%d,"email":"erased-%d","company_name":"say \\"phone\\":\\"1\\"","phone":null,"contact_name":null}' % (gone, gone)
    assert [texts[1], texts[2], texts[3]] == [detail % -1, detail % gone, detail % gone]
    erasure.erase_clients(after, former, store, NOW + dt.timedelta(days=1))
    for name in tables:
        assert values(rows(store.read(name))) == values(rows(after[name])), name


def check_plan(upcoming, vehicles, plan):
    """Every rule of a vehicle plan, over plain rows."""
    size = {r["shipment_id"]: r for r in upcoming}
    room = {v["vehicle_id"]: (int(v["capacity_kg"] * 1000), int(v["capacity_m3"] * 1000)) for v in vehicles if v["is_available"]}
    assert Counter(p["shipment_id"] for p in plan) == Counter(list(size))
    loads = defaultdict(list)
    for p in plan:
        before = size[p["shipment_id"]]["vehicle_id"]
        assert (p["outcome"] == "kept") == (before in room) and (p["outcome"] == "unplaced") == (p["vehicle_id"] is None)
        assert p["vehicle_id"] == before if p["outcome"] == "kept" else p["vehicle_id"] in room or p["vehicle_id"] is None
        if p["vehicle_id"] is not None:
            loads[p["scheduled_date"], p["vehicle_id"]].append(p)

    def holds(load, vehicle):
        found = [size[p["shipment_id"]] for p in load]
        return len({r["route"] for r in found}) == 1 and all(sum(r[c] for r in found) <= most for c, most in zip(("kg", "m3"), room[vehicle], strict=True))

    for (_, vehicle), load in loads.items():
        assert all(p["outcome"] == "kept" for p in load) or holds(load, vehicle)
    for p in plan:
        if p["outcome"] == "unplaced":
            assert not any(holds([*loads[p["scheduled_date"], v], p], v) for v in room)
    return Counter(p["outcome"] for p in plan)


@pytest.mark.parametrize("group_size", [20_000, 7])
def test_crowded_days_leave_no_shipment_that_still_fits(spark, scratch, group_size):
    day = dt.date(2026, 6, 2)  # invented shipments and vehicles
    upcoming = [
        (i, day + dt.timedelta(days=i % 7 // 5), "none" if i % 5 == 0 else str(i % 3), 900 + i if i % 4 == 0 else None, i * 7919 % 9000, i * 104729 % 5000) for i in range(120)
    ]
    vehicles = [(900 + i, i % 3 > 0, 4 + i % 9, 3 + i % 5) for i in range(30)]
    up = spark.createDataFrame(upcoming, "shipment_id long, scheduled_date date, route string, vehicle_id long, kg long, m3 long")
    cars = spark.createDataFrame(vehicles, "vehicle_id long, is_available boolean, capacity_kg int, capacity_m3 int")
    plan = dispatch.assign_vehicles(up, cars, TableStore(spark, scratch), group_size)
    assert min(check_plan(rows(up), rows(cars), rows(plan))[o] for o in ("kept", "assigned", "unplaced")) > 0
    assert dispatch.assign_vehicles(up.limit(0), cars, TableStore(spark, scratch)).collect() == []
    alone = dispatch.assign_vehicles(up, cars.limit(0), TableStore(spark, scratch), group_size)
    assert {r["outcome"] for r in alone.collect()} == {"unplaced"}


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_reassigned_vehicles_are_written(spark, data_dir, scratch, folder):
    src = read_tables(spark, f"{data_dir}/{folder}", ["shipments", "shipment_items", "vehicles"])
    store = TableStore(spark, scratch)
    plan = rows(dispatch.reassign_vehicles(src, store, NOW.date(), NOW))
    due = {r["shipment_id"]: r for r in rows(src["shipments"]) if r["status"] == "pending" and r["scheduled_date"] >= NOW.date()}
    items = {tuple(r) for r in src["shipment_items"].join(spark.createDataFrame([(i,) for i in due], "shipment_id long"), "shipment_id", "left_semi").select(src["shipment_items"].columns).collect()}
    columns = src["shipment_items"].columns
    sums = defaultdict(lambda: [0, 0])
    for item in (dict(zip(columns, r, strict=True)) for r in items):
        for n, c in enumerate(("weight_kg", "volume_m3")):
            sums[item["shipment_id"]][n] += int((item[c] or 0) * 1000) * (item["quantity"] or 0)
    upcoming = [{"shipment_id": i, "route": r["route_id"], "vehicle_id": r["vehicle_id"], "kg": max(sums[i][0], 0), "m3": max(sums[i][1], 0)} for i, r in due.items()]
    check_plan(upcoming, rows(src["vehicles"]), plan)
    new = {p["shipment_id"]: p["vehicle_id"] for p in plan}
    changed = lambda r: r["shipment_id"] in new and new[r["shipment_id"]] != r["vehicle_id"]
    want = [r | {"vehicle_id": new[r["shipment_id"]], "version": r["version"] + 1, "updated_at": NOW} if changed(r) else r for r in rows(src["shipments"])]
    assert any(map(changed, rows(src["shipments"].filter(F.col("shipment_id").isin(list(due))))))
    assert values(want) == values(rows(store.read("shipments")))
