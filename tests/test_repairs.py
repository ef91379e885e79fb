"""CSV loads, incremental facts, repaired rejects and merged clients, against plain Python."""

import csv
import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cargoscope import jobs
from cargoscope.plans import repairs
from cargoscope.plans.facts import fact_shipments
from cargoscope.schema import TABLES
from cargoscope.sources.store import TableStore
from cargoscope.sources.tables import read_table, read_tables

NOW = dt.datetime(2026, 6, 1)


def rows(df):
    return [r.asDict() for r in df.collect()]


def _tagged(spark, root, name):
    return rows(spark.read.parquet(f"{root}/{name}"))


def _check_references(tagged):
    """A row breaks a reference exactly if the parent row it names wasn't accepted."""
    accepted = {name: [r for r in found if r["_status"] == "accepted"] for name, found in tagged.items()}
    broken = 0
    for name, found in tagged.items():
        for fk in TABLES[name].foreign_keys:
            parents = {r[fk.parent_column] for r in accepted[fk.parent]}
            for r in found:
                orphan = r[fk.column] is not None and r[fk.column] not in parents
                assert (f"foreign_key:{fk.column}" in r["_rules"]) == orphan, (name, r)
                broken += orphan
    return broken


def test_refreshed_facts_equal_a_rebuild(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    dwh, items = jobs.dwh(spark, folder), read_table(spark, folder, "shipment_items")
    before = read_table(spark, folder, "shipments")
    late, lost = F.col("shipment_id") % 7 == 0, F.col("shipment_id") % 50 == 3
    after = before.withColumn("status", F.when(lost, "no such status").otherwise(F.col("status"))).withColumn("total_weight_kg", F.when(lost | late, 5).otherwise(F.col("total_weight_kg")).cast("decimal(10,2)"))
    rebuilt = lambda ships: fact_shipments(ships, items, dwh).where("_error_code is null")
    store = TableStore(spark, scratch)
    old = store.write("fact_shipments", rebuilt(before.where("shipment_id % 11 > 0")).withColumn("shipment_fact_id", F.col("shipment_fact_id") * 3))
    ids = {r["shipment_id"]: r["shipment_fact_id"] for r in old.collect()}
    changed = after.where(late | lost | (F.col("shipment_id") % 11 == 0))
    values = lambda df: Counter(map(tuple, df.select([c for c in dwh["fact_shipments"].columns if c != "shipment_fact_id"]).collect()))
    got = repairs.refresh_shipment_facts(store, changed, items, dwh, NOW)
    assert values(got) == values(rebuilt(after))
    found, applied = rows(got), {r["shipment_id"] for r in changed.collect()}
    for r in found:
        stored = r["shipment_id"] in ids
        assert r["change"] == ("kept" if r["shipment_id"] not in applied else "updated" if stored else "inserted")
        assert not stored or r["shipment_fact_id"] == ids[r["shipment_id"]]
    assert len({r["shipment_fact_id"] for r in found}) == len(found)
    rejected = {r["source_id"] for r in spark.read.parquet(f"{scratch}/migration_errors").collect()}
    assert rejected == {str(i) for i in applied - {r["shipment_id"] for r in found}} and rejected
    again = repairs.refresh_shipment_facts(store, changed, items, dwh, NOW)
    assert Counter(map(tuple, again.drop("change").collect())) == Counter(map(tuple, got.drop("change").collect()))


def test_repaired_rejects(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = Counter(map(tuple, jobs.repair_and_reload_rejects(spark, folder).collect()))
    src = {name: rows(df) for name, df in read_tables(spark, folder).items()}
    newest = {}
    for r in src["client_accounts"]:
        if r["client_id"] not in newest or r["version"] > newest[r["client_id"]]["version"]:
            newest[r["client_id"]] = {**r, "country": r["country"] or "Kazakhstan"}
    repaired = repairs.repaired_tables(read_tables(spark, folder))
    assert Counter(tuple(r.items()) for r in rows(repaired["client_accounts"])) == Counter(tuple(r.items()) for r in newest.values())
    normal = lambda text: text.strip(" ").lower().replace(" ", "_").replace("-", "_")
    for table, column in [("employees", "role"), ("vehicles", "type"), ("shipments", "status"), ("invoices", "status")]:
        assert Counter(tuple(r.values()) for r in rows(repaired[table])) == Counter(tuple({**r, column: normal(r[column])}.values()) for r in src[table])
    before = jobs.warehouse(spark, folder)
    assert got.total() == before.errors().select("target_table", "source_id", "error_code").distinct().count()
    # by hand: a shipment whose client had two rows is accepted if nothing else is wrong with it
    twice = {i for i, n in Counter(r["client_id"] for r in src["client_accounts"]).items() if n > 1}
    client_of = {str(r["shipment_id"]): r["client_id"] for r in src["shipments"]}
    ambiguous = [(i, after) for table, i, code, after in got if table == "dwh.fact_shipments" and code == "P0003"]
    assert ambiguous and all(client_of[i] in twice for i, _ in ambiguous) and Counter(a for _, a in ambiguous)[None] > len(ambiguous) // 2
    log = before.table("migration_errors")
    assert log.select("run_id").distinct().count() >= 2 and jobs.warehouse(spark, folder).run_id == before.run_id


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_merged_clients(spark, data_dir, scratch, folder):
    src = read_tables(spark, f"{data_dir}/{folder}", ["client_accounts", "shipments", "invoices"])
    odd = {3: " ", 4: "", 5: "  ", 6: " SHARED@example.org", 7: "shared@example.org  ", 9: "Shared@Example.org"}  # invented
    email = F.coalesce(*[F.when(F.col("client_id") == i, F.lit(e)) for i, e in odd.items()], F.col("email"))
    src["client_accounts"] = src["client_accounts"].withColumn("email", email)
    store = TableStore(spark, scratch)
    got = {r["client_id"]: r for r in repairs.merge_duplicate_clients(src, store, NOW).collect()}
    plain = {name: rows(df) for name, df in src.items()}
    newest = {}
    for r in plain["client_accounts"]:
        if r["client_id"] not in newest or r["version"] > newest[r["client_id"]]["version"]:
            newest[r["client_id"]] = r
    groups = defaultdict(list)
    for i, r in newest.items():
        groups[r["email"].strip(" ").lower() or i].append(i)
    master = {i: min(g) for g in groups.values() for i in g}
    assert {i: r["master_client_id"] for i, r in got.items()} == master and master[9] == 6
    assert {i: r["source_rows"] for i, r in got.items()} == Counter(r["client_id"] for r in plain["client_accounts"])
    for table in ("shipments", "invoices"):
        moved = lambda r: master.get(r["client_id"], r["client_id"]) != r["client_id"]
        counts = Counter(r["client_id"] for r in plain[table] if moved(r))
        assert {i: r[f"{table}_moved"] for i, r in got.items() if r[f"{table}_moved"]} == counts
        want = [{**r, "client_id": master[r["client_id"]], "version": r["version"] + 1, "updated_at": NOW} if moved(r) else r for r in plain[table]]
        assert Counter(tuple(r.values()) for r in want) == Counter(map(tuple, store.read(table).collect()))
    assert Counter(map(tuple, store.read("client_accounts").collect())) == Counter(tuple(r.values()) for i, r in newest.items() if master[i] == i)
