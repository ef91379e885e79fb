"""Constraint checks and the two loaders, against a row-by-row check in plain Python."""

import datetime as dt
from collections import Counter

import pytest

from cargoscope.operators import integrity
from cargoscope.operators.integrity import apply_defaults, check_table, duplicate_keys, tag_rules, validate_tables
from cargoscope.schema import TABLES
from cargoscope.sources.tables import read_tables


def brute_force_violations(rows_by_table: dict[str, list[dict]]) -> Counter:
    out = Counter()
    for name, rows in rows_by_table.items():
        spec = TABLES[name]
        for r in rows:
            rid = r[spec.key]
            for c in spec.required:
                if r[c] is None:
                    out[(name, rid, f"not_null:{c}", "23502")] += 1
            for c, values in spec.domains.items():
                if r[c] is not None and r[c] not in values:
                    out[(name, rid, f"domain:{c}", "23514")] += 1
            for c in spec.positive:
                if r[c] is not None and r[c] <= 0:
                    out[(name, rid, f"domain:{c}", "23514")] += 1
            for c, n in spec.lengths.items():
                if r[c] is not None and len(r[c]) > n:
                    out[(name, rid, f"length:{c}", "22001")] += 1
        for keys in spec.unique:
            seen = Counter(tuple(r[k] for k in keys) for r in rows if all(r[k] is not None for k in keys))
            for r in rows:
                key = tuple(r[k] for k in keys)
                if seen.get(key, 0) > 1:
                    out[(name, r[spec.key], f"unique:{','.join(keys)}", "23505")] += 1
        for fk in spec.foreign_keys:
            parents = {p[fk.parent_column] for p in rows_by_table[fk.parent]}
            for r in rows:
                if r[fk.column] is not None and r[fk.column] not in parents:
                    out[(name, r[spec.key], f"foreign_key:{fk.column}", "23503")] += 1
    return out


def test_validate_matches_row_by_row_check_on_odd_tables(spark, data_dir):
    tables = read_tables(spark, f"{data_dir}/odd")
    rows = {n: [r.asDict() for r in df.collect()] for n, df in tables.items()}
    got = Counter(tuple(r) for r in validate_tables(tables).collect())
    assert got == brute_force_violations(rows)


def test_hand_built_employees(spark):
    # made-up employee rows, each breaking known rules
    rows = [
        (1, "Ana", "Lee", "driver", "a@x", None, dt.date(2020, 1, 1), True, None, 1),
        (2, None, "Kim", "Driver", "b@x", None, dt.date(2020, 1, 1), True, None, 1),
        (2, "Bo", "K" * 101, "driver", "A@X", "1" * 21, dt.date(2020, 1, 1), True, None, 1),
        (3, "Cy", "Ng", "manager", "a@x", None, None, True, None, 1),
    ]
    df = spark.createDataFrame(rows, TABLES["employees"].schema)
    got = Counter((r["row_id"], r["rule"]) for r in check_table("employees", df).collect())
    assert got == Counter(
        {
            (2, "not_null:first_name"): 1,
            (2, "domain:role"): 1,
            (2, "length:last_name"): 1,
            (2, "length:phone"): 1,
            (2, "unique:employee_id"): 2,
            (1, "unique:email"): 1,
            (3, "unique:email"): 1,
            (3, "not_null:hired_at"): 1,
        }
    )


def test_key_check_is_spread_over_all_partitions(spark):
    df = spark.range(1000).selectExpr("if(id = 7, 8, id) id")
    repeated = duplicate_keys(df, ("id",))
    assert [r["id"] for r in repeated.collect()] == [8]
    assert repeated.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def _items_and_shipments(spark):
    # made-up items: number 3 comes twice, number 4 names a shipment that doesn't exist
    items = spark.createDataFrame([(1, 1), (2, None), (3, 1), (3, 2), (4, 9)], "item_id long, shipment_id long")
    items = items.selectExpr("*", "'x' description", "1 quantity", "1 weight_kg", "1 volume_m3", "false is_fragile", "false is_hazardous", "1 declared_value")
    return items, spark.createDataFrame([(1,), (2,)], "shipment_id long")


@pytest.mark.parametrize("sent", [0, integrity.SENT_VALUES])
def test_few_and_many_broken_values_give_the_same_rules(spark, monkeypatch, sent):
    monkeypatch.setattr(integrity, "SENT_VALUES", sent)
    items, shipments = _items_and_shipments(spark)
    got = sorted((r["item_id"], r["shipment_id"] or 0, r["_rules"]) for r in tag_rules(items, "shipment_items", {"shipments": shipments}).collect())
    assert got == [
        (1, 1, []),
        (2, 0, ["not_null:shipment_id"]),
        (3, 1, ["unique:item_id"]),
        (3, 2, ["unique:item_id"]),
        (4, 9, ["foreign_key:shipment_id"]),
    ]


def test_apply_defaults_fills_only_absent_columns(spark):
    now = dt.datetime(2026, 6, 1)
    short = spark.createDataFrame([(1, "A", None, "a@x", None, None, None), (2, "B", "C", "b@x", "1", "addr", "Almaty")],
                                  "client_id long, company_name string, contact_name string, email string, phone string, address string, city string")
    out = apply_defaults(short, TABLES["client_accounts"], now).collect()
    assert out[0].asDict() == {"client_id": 1, "company_name": "A", "contact_name": None, "email": "a@x", "phone": None,
                               "address": None, "city": None, "country": "Kazakhstan", "created_at": now, "updated_at": None, "version": 1}
    present_null = short.withColumn("country", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("string"))
    out2 = apply_defaults(present_null, TABLES["client_accounts"], now).collect()
    assert out2[0]["country"] is None


@pytest.mark.parametrize("name", ["warehouses", "routes"])
def test_clean_fixed_tables_have_no_row_rule_breaks(spark, data_dir, name):
    tables = read_tables(spark, f"{data_dir}/sf0.01", [name])
    assert check_table(name, tables[name]).filter("rule like 'not_null%'").isEmpty()


def test_rows_are_tagged_without_a_shuffle(spark, capsys):
    items, shipments = _items_and_shipments(spark)
    tag_rules(items, "shipment_items", {"shipments": shipments}).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
