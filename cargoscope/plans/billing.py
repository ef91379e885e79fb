"""Invoices against shipments: what is billed wrongly, and which invoices are likely to be paid late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Invoices that a group needs before its own rate outweighs the common one.
_PRIOR = 20


def billing_audit(shipments: DataFrame, invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Shipments not billed, billed twice or to another client, and bills for unknown shipments: shipment_id, problem, invoice_ids.

    Cancelled invoices don't count. Each problem lists its invoices in
    ascending order. Invoices are gathered by the shipment they bill.
    """
    bills = invoices.where("status <> 'cancelled'").groupBy("shipment_id").agg(F.array_sort(F.collect_list(F.struct("invoice_id", "client_id"))).alias("bills"))
    ships = shipments.select("shipment_id", F.col("client_id").alias("_client"), "status", "scheduled_date")
    both = ships.join(bills, "shipment_id", "full")
    listed = F.coalesce("bills", F.array().cast(bills.schema["bills"].dataType))
    strange = F.filter(listed, lambda b: b["client_id"] != F.col("_client"))
    known = F.col("_client").isNotNull()
    due = (F.col("status") != "cancelled") & (F.col("scheduled_date") <= F.lit(as_of))

    def problem(name: str, found: Column, which: Column) -> Column:
        return F.when(found, F.struct(F.lit(name).alias("problem"), F.transform(which, lambda b: b["invoice_id"]).alias("invoice_ids")))

    problems = F.array(
        problem("not_billed", known & due & (F.size(listed) == 0), listed),
        problem("billed_twice", known & (F.size(listed) > 1), listed),
        problem("wrong_client", known & (F.size(strange) > 0), strange),
        problem("unknown_shipment", ~known, listed),
    )
    return both.select("shipment_id", F.explode(F.array_compact(problems)).alias("found")).select("shipment_id", "found.*")


def late_payment_risk(invoices: DataFrame, shipments: DataFrame, since: dt.date) -> DataFrame:
    """Probability that each invoice issued from `since` on is paid late: invoice_id, late_risk.

    Learns from the invoices due before `since`. The common odds are moved by
    what the shipment's status and the payment term each add to them; groups
    with few invoices stay near the common rate. Payments of the invoices
    judged aren't used. Without earlier invoices every risk is a half.
    """
    ships = shipments.select("shipment_id", F.col("status").alias("_shipment_status"))
    rows = invoices.where("status <> 'cancelled'").join(ships, "shipment_id", "left")
    late = (F.col("paid_at").isNull() | (F.col("paid_at") > F.col("due_at"))).cast("int")
    rows = rows.select("invoice_id", "issued_at", "due_at", "_shipment_status", F.datediff("due_at", "issued_at").alias("_term"), late.alias("_late"))
    learnt = rows.where(F.col("due_at") < F.lit(since))
    total = learnt.agg(F.count("*").alias("n"), F.coalesce(F.sum("_late"), F.lit(0)).alias("late")).first()
    common = (total["late"] + 1) / (total["n"] + 2)
    odds = lambda rate: F.log(rate / (1 - rate))
    judged, added = rows.where(F.col("issued_at") >= F.lit(since)), F.lit(0.0)
    for group in ("_shipment_status", "_term"):
        rate = (F.sum("_late") + _PRIOR * common) / (F.count("*") + _PRIOR)
        rates = learnt.groupBy(F.col(group).alias("_group")).agg((odds(rate) - odds(F.lit(common))).alias(f"{group}_adds"))
        judged = judged.join(rates, judged[group].eqNullSafe(rates["_group"]), "left").drop("_group")
        added = added + F.coalesce(f"{group}_adds", F.lit(0.0))
    return judged.select("invoice_id", (1 / (1 + F.exp(-(odds(F.lit(common)) + added)))).alias("late_risk"))
