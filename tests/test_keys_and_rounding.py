"""Surrogate keys, lookups and exact rounding."""

import decimal
import random

from pyspark.sql import functions as F

from cargoscope.functions.numeric import round_ratio
from cargoscope.operators.keys import assign_surrogate_keys, insert_if_absent, optional_lookup, strict_lookup


def _pairs():
    rows = [("Almaty", "Kazakhstan"), ("almaty", "Kazakhstan"), (" Almaty ", "Kazakhstan"), ("Қарабұлақ", "Kazakhstan"),
            ("Aqtau", None), (None, "Kazakhstan"), ("Almaty", "Kazakhstan"), ("Zhezqazgan", "Kazakhstan")]
    rows += [(f"City{i:03d}", "Kazakhstan") for i in range(60)]
    random.Random(7).shuffle(rows)
    return rows


def test_keys_follow_sort_order_without_gaps_for_any_partitioning(spark):
    df = spark.createDataFrame(_pairs(), "city string, country string")
    # NULLs first, then by UTF-8 bytes, which is Unicode code point order
    expected = sorted(_pairs(), key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, (r[1] or "").encode()))
    for buckets in (1, 3, 8, 50):
        keyed = assign_surrogate_keys(df.repartition(5), ["city", "country"], "k", buckets=buckets)
        got = sorted((r["k"], r["city"], r["country"]) for r in keyed.collect())
        assert [k for k, _, _ in got] == list(range(1, len(expected) + 1))
        assert [(c, n) for _, c, n in got] == expected


def test_keys_continue_after_start(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "v int")
    got = sorted(r["k"] for r in assign_surrogate_keys(df, ["v"], "k", start=100).collect())
    assert got == list(range(101, 111))


def test_strict_lookup_reports_none_one_or_several_without_multiplying(spark):
    facts = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, None)], "id int, client_id int")
    dim = spark.createDataFrame([(100, 10), (200, 20), (201, 20)], "key int, client_id int")
    out = {r["id"]: (r["client_matches"], r["client_key"]) for r in strict_lookup(facts, dim, {"client_id": "client_id"}, "key", "client").collect()}
    assert out == {1: (1, 100), 2: (2, None), 3: (0, None), 4: (0, None)}


def test_optional_lookup_takes_at_most_one(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    dim = spark.createDataFrame([(5, "a"), (3, "a")], "key int, name string")
    out = sorted(tuple(r) for r in optional_lookup(facts, dim, {"name": "name"}, "key", "k").collect())
    assert out == [(1, "a", 3), (2, "b", None)]


def test_insert_if_absent_is_idempotent(spark):
    existing = spark.createDataFrame([("truck",)], "name string")
    incoming = spark.createDataFrame([("truck",), ("van",), ("van",)], "name string")
    once = insert_if_absent(existing, incoming, ["name"])
    assert sorted(r[0] for r in once.collect()) == ["van"]
    again = insert_if_absent(existing.unionByName(once), incoming, ["name"])
    assert again.count() == 0


def _half_up(num: int, den: int, places: int) -> decimal.Decimal:
    q = decimal.Decimal(num) / decimal.Decimal(den)
    return q.quantize(decimal.Decimal(1).scaleb(-places), rounding=decimal.ROUND_HALF_UP)


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rnd = random.Random(11)
    cases = [(5, 2), (-5, 2), (1, 3), (2, 3), (-2, 3), (25, 1000), (35, 1000), (7, 0), (0, 5)]
    cases += [(rnd.randint(-10**12, 10**12), rnd.randint(1, 10**6)) for _ in range(300)]
    df = spark.createDataFrame(cases, "num long, den long")
    got = df.select("num", "den", round_ratio(F.col("num"), F.col("den"), 1).alias("r")).collect()
    for r in got:
        if r["den"] == 0:
            assert r["r"] is None
        else:
            assert r["r"] == _half_up(r["num"], r["den"], 1), (r["num"], r["den"])
