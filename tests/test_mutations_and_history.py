"""Batch changes and client history against sequential reference implementations in Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cargoscope import jobs
from cargoscope.operators import mutate
from cargoscope.plans.analytics import client_frequency_history
from cargoscope.schema import ACCOUNT_FIELDS
from cargoscope.sources.store import TableStore
from cargoscope.sources.tables import read_tables

NOW = dt.datetime(2026, 6, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _ordered_revisions(revisions):
    return sorted(revisions, key=lambda r: (r["client_id"], r["changed_at"], r["revision_id"]))


def test_optimistic_outcomes_match_sequential_fold(spark, folder):
    src = read_tables(spark, folder, ["client_accounts", "account_revisions"])
    accounts = [r.asDict() for r in src["client_accounts"].collect()]
    revisions = [r.asDict() for r in src["account_revisions"].collect()]
    stored = {}
    for a in accounts:
        stored[a["client_id"]] = max(stored.get(a["client_id"], a["version"]), a["version"])
    expected = {}
    for r in _ordered_revisions(revisions):
        v = stored.get(r["client_id"])
        if v is None:
            expected[r["revision_id"]] = (r["client_id"], "unknown_client", None, None)
        elif r["expected_version"] == v:
            stored[r["client_id"]] = v + 1
            expected[r["revision_id"]] = (r["client_id"], "applied", v, v + 1)
        else:
            expected[r["revision_id"]] = (r["client_id"], "conflict", v, v)
    updated, outcomes, conflicts = mutate.optimistic_update(src["client_accounts"], src["account_revisions"], NOW)
    got = {r["revision_id"]: (r["client_id"], r["outcome"], r["version_before"], r["version_after"]) for r in outcomes.collect()}
    assert got == expected
    assert conflicts.count() == sum(1 for v in expected.values() if v[1] == "conflict")
    final = {r["client_id"]: r["version"] for r in updated.collect()}
    for cid, v in stored.items():
        if any(e[0] == cid and e[1] == "applied" for e in expected.values()):
            assert final[cid] == v


def _fold_reference(clients, revisions):
    stored = {}
    for cid, v in clients:
        stored[cid] = max(stored.get(cid, v), v)
    out = {}
    for rid, cid, e, _ in sorted(revisions, key=lambda r: (r[1], r[3], r[0])):
        v = stored.get(cid)
        if v is None:
            out[rid] = ("unknown_client", None, None)
        elif e == v:
            stored[cid] = v + 1
            out[rid] = ("applied", v, v + 1)
        else:
            out[rid] = ("conflict", v, v)
    return out


@pytest.mark.parametrize("partitions", [1, 3, 8, 37, 128])
def test_optimistic_fold_carries_hot_client_across_partitions(spark, partitions):
    # Made-up revisions: client 1 holds most of them, so with many partitions
    # its run crosses many partition boundaries; client 9 is unknown.
    rnd = random.Random(7)
    clients = [(1, 3), (1, 5), (2, 1), (3, 2)]
    revisions, rid, t0 = [], 0, dt.datetime(2026, 1, 1)
    for cid, count in [(1, 300), (2, 40), (3, 5), (9, 4)]:
        v = {1: 5, 2: 1, 3: 2}.get(cid, 1)
        for i in range(count):
            rid += 1
            e = rnd.choice([v, v, v + 1, v - 1, None]) if rnd.random() < 0.9 else rnd.randint(0, 400)
            revisions.append((rid, cid, e, t0 + dt.timedelta(minutes=i * 10 + rnd.randint(0, 12))))
            if e == v:
                v += 1
    cdf = spark.createDataFrame(clients, "client_id long, version int")
    rdf = spark.createDataFrame(revisions, "revision_id long, client_id long, expected_version int, changed_at timestamp_ntz")
    expected = _fold_reference(clients, revisions)
    got = mutate.optimistic_outcomes(cdf, rdf, partitions).collect()
    assert len(got) == len(revisions)
    assert {r["revision_id"]: (r["outcome"], r["version_before"], r["version_after"]) for r in got} == expected
    assert sum(1 for o in expected.values() if o[0] == "applied") > 100


def test_versioned_update_applies_every_revision_in_order(spark):
    accounts = spark.createDataFrame(
        [(1, "A", None, "a@x", None, None, None, "KZ", NOW, None, 3), (1, "A", None, "a@x", None, None, None, "KZ", NOW, None, 2),
         (2, "B", None, "b@x", None, None, None, "KZ", NOW, None, 1)],
        "client_id long, company_name string, contact_name string, email string, phone string, address string, city string, "
        "country string, created_at timestamp_ntz, updated_at timestamp_ntz, version int",
    )
    revs = spark.createDataFrame(
        [(10, 1, "A2", "c", "a@x", None, None, None, "KZ", dt.datetime(2026, 1, 2)),
         (11, 1, "A3", None, "a@x", None, None, None, "KZ", dt.datetime(2026, 1, 1)),
         (12, 9, "Z", None, "z@x", None, None, None, "KZ", dt.datetime(2026, 1, 1))],
        "revision_id long, client_id long, company_name string, contact_name string, email string, phone string, "
        "address string, city string, country string, changed_at timestamp_ntz",
    )
    out = sorted(tuple(r) for r in mutate.versioned_update(accounts, revs, "client_id", ACCOUNT_FIELDS, ["changed_at", "revision_id"], NOW).collect())
    assert [(r[0], r[1], r[2], r[-1]) for r in out] == [(1, "A2", "c", 4), (1, "A2", "c", 5), (2, "B", None, 1)]
    assert all(r[9] == NOW for r in out if r[0] == 1)


def _scd2_reference(dim_rows, revisions, geo):
    """Apply revisions one at a time, exactly as the history rules read."""
    geo_key = {(g["city"], g["country"]): g["geography_key"] for g in geo}
    current = defaultdict(list)
    for r in dim_rows:
        if r["is_current"]:
            current[r["client_id"]].append(r)
    rows = [dict(r) for r in dim_rows]
    by_id = {id(r): r for r in rows}
    state = {cid: next(x for x in rows if x["client_id"] == cid and x["is_current"]) for cid, cur in current.items() if len(cur) == 1}
    tracked = ["company_name", "contact_name", "email", "phone", "geography_key"]
    for rev in _ordered_revisions(revisions):
        cid = rev["client_id"]
        if cid not in state:
            continue
        g = geo_key.get((rev["city"] if rev["city"] is not None else "Almaty", rev["country"]))
        if g is None:
            continue
        cur = state[cid]
        new = {k: rev[k] for k in tracked if k != "geography_key"}
        new["geography_key"] = g
        if all(cur[k] == new[k] for k in tracked):
            continue
        day = rev["changed_at"].date()
        cur["valid_to"], cur["is_current"] = day, False
        nxt = dict(cur, **new, valid_from=day, valid_to=None, is_current=True, scd_version=cur["scd_version"] + 1, client_key=None)
        rows.append(nxt)
        state[cid] = nxt
    del by_id
    return rows


def test_scd2_matches_sequential_application(spark, folder):
    tables = jobs.dwh(spark, folder)
    dim = tables["dim_client"]
    revisions = read_tables(spark, folder, ["account_revisions"])["account_revisions"]
    got = mutate.scd2_apply(dim, revisions, tables["dim_geography"]).collect()
    expected = _scd2_reference([r.asDict() for r in dim.collect()], [r.asDict() for r in revisions.collect()],
                               [r.asDict() for r in tables["dim_geography"].collect()])
    strip = lambda r: tuple((k, v) for k, v in sorted(r.items()) if k != "client_key")
    assert Counter(strip(r.asDict()) for r in got) == Counter(strip(r) for r in expected)
    keys = [r["client_key"] for r in got]
    assert len(keys) == len(set(keys))
    current = Counter(r["client_id"] for r in got if r["is_current"])
    before = Counter(r["client_id"] for r in dim.collect() if r["is_current"])
    assert current == before


def test_revisions_applied_twice_or_in_parts_change_nothing_twice(spark, folder, scratch):
    tables = jobs.dwh(spark, folder)
    revisions = read_tables(spark, folder, ["account_revisions"])["account_revisions"]
    assert not revisions.groupBy("client_id").count().where("count > 2").isEmpty()
    update = lambda name, batch: mutate.update_client_history(TableStore(spark, f"{scratch}/{name}"), tables["dim_client"], batch, tables["dim_geography"])
    values = lambda df: Counter(map(tuple, df.drop("client_key").collect()))
    want = values(mutate.scd2_apply(tables["dim_client"], revisions, tables["dim_geography"]))
    assert values(update("twice", revisions)) == want == values(update("twice", revisions))
    middle = sorted(r[0] for r in revisions.select("changed_at").collect())[revisions.count() // 2]
    update("parts", revisions.where(F.col("changed_at") < F.lit(middle)))
    assert values(update("parts", revisions)) == want


def test_frequency_history_matches_range_lookup(spark, folder):
    tables = jobs.dwh(spark, folder)
    revisions = read_tables(spark, folder, ["account_revisions"])["account_revisions"]
    history = mutate.scd2_apply(tables["dim_client"], revisions, tables["dim_geography"])
    got = Counter(tuple(r) for r in client_frequency_history(tables["fact_shipments"], tables["dim_client"], history).collect())
    versions = defaultdict(list)
    for h in history.collect():
        versions[h["client_id"]].append(h)
    client_of = {r["client_key"]: r["client_id"] for r in tables["dim_client"].collect()}
    per = Counter()
    for f in tables["fact_shipments"].collect():
        cid = client_of[f["client_key"]]
        k = f["scheduled_date_key"]
        day = dt.date(k // 10000, k // 100 % 100, k % 100)
        match = [h["scd_version"] for h in versions[cid]
                 if (h["scd_version"] == 1 or h["valid_from"] <= day) and (h["valid_to"] is None or day < h["valid_to"])]
        assert len(set(match)) == 1, (cid, day, match)
        per[(cid, day.year, day.month, match[0])] += 1
    month_total = Counter()
    for (cid, y, m, _), n in per.items():
        month_total[(cid, y, m)] += n
    months = defaultdict(list)
    for cid, y, m in sorted(month_total):
        months[cid].append((y, m))
    prev = {}
    for cid, ms in months.items():
        for i, ym in enumerate(ms):
            prev[(cid, *ym)] = month_total[(cid, *ms[i - 1])] if i else None
    expected = Counter()
    for (cid, y, m, v), n in per.items():
        p = prev[(cid, y, m)]
        expected[(cid, y, m, v, n, p, None if p is None else month_total[(cid, y, m)] - p)] += 1
    assert got == expected


def test_insert_new_clients_is_idempotent(spark, folder):
    src = read_tables(spark, folder, ["client_accounts", "account_revisions"])
    once = mutate.insert_if_missing_clients(src["client_accounts"], src["account_revisions"])
    twice = mutate.insert_if_missing_clients(once, src["account_revisions"])
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())


def test_set_null_bumps_versions_only_of_versioned_rows(spark, folder):
    src = read_tables(spark, folder, ["employees", "vehicles", "delivery_events"])
    gone = src["employees"].filter("not is_active").select("employee_id")
    tables, changes = mutate.delete_set_null(src, gone, NOW)
    gone_ids = {r[0] for r in gone.collect()}
    assert not gone_ids & {r["employee_id"] for r in tables["employees"].collect()}
    assert not gone_ids & {r["assigned_driver"] for r in tables["vehicles"].collect()}
    assert not gone_ids & {r["employee_id"] for r in tables["delivery_events"].collect()}
    assert tables["delivery_events"].count() == src["delivery_events"].count()
    for r in changes.collect():
        assert (r["version_after"] is None) == (r["table_name"] == "delivery_events")
