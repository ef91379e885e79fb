"""What stands out: recurring traits of overdue invoices, client value segments, months out of season."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoscope.functions.dates import date_key
from cargoscope.operators.keys import assign_surrogate_keys
from cargoscope.plans.analytics import month_of, year_of
from cargoscope.session import cut_lineage


def _invoice_traits(dwh: dict[str, DataFrame], items: DataFrame) -> tuple[DataFrame, list[str]]:
    """Joined invoices with `overdue` and a text column for each trait of their shipment; returns also the traits' order."""
    status = dwh["dim_status"].select("status_key", "domain", "status_name")
    named = lambda domain: F.broadcast(status.where(F.col("domain") == domain).drop("domain"))  # nine rows at most
    marked = items.groupBy("shipment_id").agg(F.max("is_fragile").alias("_fragile"), F.max("is_hazardous").alias("_hazardous"))
    types = dwh["dim_vehicle"].join(dwh["dim_vehicle_type"], "vehicle_type_key").select("vehicle_key", F.col("type_name").alias("_type"))
    ships = dwh["fact_shipments"].join(named("shipment"), "status_key").join(marked, "shipment_id", "left").join(types, "vehicle_key", "left")
    ships = ships.join(dwh["dim_client"].select("client_key", "client_id"), "client_key")
    traits = {"status": "status_name", "client": "client_id", "vehicle_type": "_type", "route": "route_key", "origin": "origin_warehouse_key", "dest": "dest_warehouse_key"}
    texts = {t: F.concat(F.lit(f"{t}="), F.col(c).cast("string")) for t, c in traits.items()}
    texts |= {t: F.when(F.col(f"_{t}"), F.lit(t)) for t in ("fragile", "hazardous")}
    ships = ships.select("shipment_id", *[text.alias(t) for t, text in texts.items()])
    invoices = dwh["fact_invoices"].join(named("invoice"), "status_key").select("shipment_id", (F.col("status_name") == "overdue").cast("long").alias("overdue"))
    return invoices.join(ships, "shipment_id").drop("shipment_id"), list(texts)


def overdue_patterns(dwh: dict[str, DataFrame], items: DataFrame, support: float = 0.01) -> DataFrame:
    """Sets of shipment traits that at least `support` of all overdue invoices share, with their overdue rates.

    A set can't be more frequent than any trait in it. So rare traits are
    dropped first, which leaves few distinct combinations however many invoices
    there are; these are counted, and only the counts are spread over the
    subsets of each combination.
    """
    joined, traits = _invoice_traits(dwh, items)
    joined = cut_lineage(joined)
    total = joined.agg(F.coalesce(F.sum("overdue"), F.lit(0)).alias("overdue"), F.count("*").alias("invoices")).first()
    least = max(total["overdue"] * support, 1)
    single = joined.where("overdue = 1").select(F.explode(F.array_compact(F.array(*traits))).alias("trait")).groupBy("trait").count()
    common = [r["trait"] for r in single.where(F.col("count") >= least).collect()]  # 1 / support a column at most
    counted = joined.groupBy(*[F.when(F.col(t).isin(common), F.col(t)).alias(t) for t in traits]).agg(F.sum("overdue").alias("overdue"), F.count("*").alias("invoices"))
    present = counted.where("overdue > 0 or invoices > 0").select("overdue", "invoices", F.array_compact(F.array(*traits)).alias("traits"))
    chosen = lambda mask: F.filter("traits", lambda t, i: F.getbit(mask, i) == 1)
    masks = F.expr("sequence(1, shiftleft(1, size(traits)) - 1)")
    subsets = present.where(F.size("traits") > 0).select("overdue", "invoices", F.explode(F.transform(masks, chosen)).alias("traits"))
    sets = subsets.groupBy("traits").agg(F.sum("overdue").alias("overdue"), F.sum("invoices").alias("invoices")).where(F.col("overdue") >= least)
    rate = F.col("overdue") / F.col("invoices")
    return sets.select(
        F.array_join("traits", " & ").alias("pattern"), F.size("traits").alias("attributes"), "overdue", "invoices",
        rate.alias("overdue_rate"), (rate / F.lit(total["overdue"] / total["invoices"] if total["overdue"] else 1.0)).alias("lift"),
    )


def _scored(clients: DataFrame, measure: str, score: str, everyone: int) -> DataFrame:
    """Add a score of 1 to 5: which fifth of all clients has a smaller value.

    Ranks come from one distributed ordering; equal values share the first rank.
    """
    ranked = assign_surrogate_keys(clients.select(measure), [measure], "_rank")
    worse = ranked.groupBy(measure).agg((F.min("_rank") - 1).alias("_worse"))
    return clients.join(worse, measure).withColumn(score, (1 + F.floor(5 * F.col("_worse") / everyone)).cast("int")).drop("_worse")


def client_value_segments(dwh: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Recency, frequency and value scores of every client with a shipment scheduled up to `as_of`."""
    ids, until = dwh["dim_client"].select("client_key", "client_id"), date_key(F.lit(as_of))
    ships = dwh["fact_shipments"].where(F.col("scheduled_date_key") <= until).groupBy("client_key").agg(F.max("scheduled_date_key").alias("_last"), F.count("*").alias("_n"))
    bills = dwh["fact_invoices"].where(F.col("issued_date_key") <= until).groupBy("client_key").agg(F.sum(F.col("amount").cast("decimal(38,2)")).alias("_amount"))
    invoiced = bills.join(ids, "client_key").groupBy("client_id").agg(F.sum("_amount").cast("decimal(38,2)").alias("invoiced"))
    clients = ships.join(ids, "client_key").groupBy("client_id").agg(F.max("_last").alias("_last"), F.sum("_n").alias("shipments"))
    clients = clients.join(invoiced, "client_id", "left").select(
        "client_id", F.to_date(F.col("_last").cast("string"), "yyyyMMdd").alias("last_shipment"), "shipments",
        F.coalesce("invoiced", F.lit(0).cast("decimal(38,2)")).alias("invoiced"),
    )
    clients = cut_lineage(clients)
    everyone = clients.count()
    for measure, score in [("last_shipment", "recency_score"), ("shipments", "frequency_score"), ("invoiced", "value_score")]:
        clients = _scored(clients, measure, score, everyone)
    scores = ["recency_score", "frequency_score", "value_score"]
    return clients.select("client_id", "last_shipment", "shipments", "invoiced", *scores, F.concat(*[F.col(s).cast("string") for s in scores]).alias("segment"))


def _median(values: Column) -> Column:
    """Median of an array of numbers, NULL if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = lambda i: F.get(ordered, F.floor(i).cast("int"))
    return F.when(n > 0, (middle((n - 1) / 2) + middle(n / 2)) / 2)


def unusual_shipment_months(dwh: dict[str, DataFrame], before: dt.date, times: float = 5.0) -> DataFrame:
    """Months in which a warehouse, or the whole company (NULL key), shipped far more or less than its season explains.

    A month is expected to reach its year's median times the median level that
    the same calendar month had in other years; it is unusual if it misses that
    by more than `times` the series' median gap. Facts are counted by month
    first; the calendar bounds each series.
    """
    ships = dwh["fact_shipments"].where(F.col("scheduled_date_key") < date_key(F.lit(before)))
    monthly = ships.groupBy("origin_warehouse_key", year_of("scheduled_date_key").alias("y"), month_of("scheduled_date_key").alias("m")).agg(F.count("*").alias("shipments"))
    company = monthly.groupBy("y", "m").agg(F.sum("shipments").alias("shipments")).withColumn("origin_warehouse_key", F.lit(None).cast("bigint"))
    series = monthly.where("origin_warehouse_key is not null").unionByName(company)
    key = "origin_warehouse_key"
    typical = series.withColumn("_year", F.median("shipments").over(Window.partitionBy(key, "y")))
    levels = typical.withColumn("_level", F.col("shipments") / F.col("_year"))
    alike = F.collect_list(F.struct("y", "_level")).over(Window.partitionBy(key, "m"))  # one entry a year
    others = F.transform(F.filter(alike, lambda o: o["y"] != F.col("y")), lambda o: o["_level"])
    expected = levels.withColumn("_others", others).withColumn("expected", F.col("_year") * _median(F.col("_others")))
    gaps = expected.withColumn("_gap", F.abs(F.col("shipments") - F.col("expected")))
    unusual = F.col("_gap") - times * F.median("_gap").over(Window.partitionBy(key)) > 0.001
    return gaps.select(key, F.make_date("y", "m", F.lit(1)).alias("month"), "shipments", "expected", F.coalesce(unusual, F.lit(False)).alias("unusual"))
