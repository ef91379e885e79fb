"""Keeping the warehouse right after its source rows changed: incremental facts, repaired rejects, merged clients."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.plans.facts import fact_shipments
from cargoscope.plans.warehouse import COLUMNS, Warehouse, log_rejects
from cargoscope.schema import HOME_COUNTRY
from cargoscope.sources.store import TableStore


def refresh_shipment_facts(store: TableStore, changed: DataFrame, items: DataFrame, dwh: dict[str, DataFrame], now: dt.datetime) -> DataFrame:
    """Apply created and changed shipments to the stored table `fact_shipments`; returns it with `change`.

    Only the given shipments and their items are computed anew. Their facts
    replace the stored ones and keep their shipment_fact_id; new ones get ids
    past the largest. A shipment that is now rejected loses its fact and is
    logged under a run id of its own. `change` is inserted, updated or kept.
    The result equals a full rebuild, and applying the same rows again alters
    no fact. Each shipment must be given once.
    """
    columns = COLUMNS["fact_shipments"]
    stored = store.read("fact_shipments").select(*columns)
    top = stored.agg(F.max("shipment_fact_id")).first()[0] or 0
    ids = changed.select("shipment_id")
    applied = store.write("applied_shipments", fact_shipments(changed, items.join(ids, "shipment_id", "left_semi"), dwh, top))
    log_rejects(store.spark, store.root, str(uuid.uuid4()), now, [("fact_shipments", store.current_path("applied_shipments"))])
    known = stored.select("shipment_id", F.col("shipment_fact_id").alias("_known"))
    fresh = applied.where("_error_code is null").join(known, "shipment_id", "left")
    fresh = fresh.withColumn("shipment_fact_id", F.coalesce("_known", "shipment_fact_id"))
    change = F.when(F.col("_known").isNull(), F.lit("inserted")).otherwise(F.lit("updated"))
    kept = stored.join(applied.select("shipment_id"), "shipment_id", "left_anti")
    facts = fresh.select(*columns, change.alias("change")).unionByName(kept.select(*columns, F.lit("kept").alias("change")))
    return store.write("fact_shipments", facts)


def newest_accounts(clients: DataFrame) -> DataFrame:
    """Each client's row with the highest version; copies count once."""
    newest = clients.groupBy("client_id").agg(F.max_by(F.struct(*clients.columns), "version").alias("_row"))
    return newest.select(*[F.col(f"_row.{c}").alias(c) for c in clients.columns])


def _normal_name(column: str):
    """A value of a fixed list as the list writes it: lower case, underscores for spaces and hyphens inside."""
    return F.translate(F.lower(F.trim(column)), " -", "__")


def repaired_tables(src: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The operational tables with the mistakes mended that make a warehouse build reject rows.

    Outdated and repeated client rows go, a missing country becomes the home
    country, and roles, vehicle types and statuses are written as their lists
    have them. Nothing else changes.
    """
    clients = newest_accounts(src["client_accounts"]).withColumn("country", F.coalesce("country", F.lit(HOME_COUNTRY)))
    named = {"employees": "role", "vehicles": "type", "shipments": "status", "invoices": "status"}
    return {**src, "client_accounts": clients, **{t: src[t].withColumn(c, _normal_name(c)) for t, c in named.items()}}


def reject_outcomes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Every row that a build rejected, with the code it gets from a later build, NULL if it is now accepted."""
    key = ["target_table", "source_id"]
    still = after.errors().groupBy(*key).agg(F.min("error_code").alias("error_code_after"))
    return before.errors().select(*key, "error_code").distinct().join(still, key, "left")


def merge_duplicate_clients(src: dict[str, DataFrame], store: TableStore, now: dt.datetime) -> DataFrame:
    """Merge clients that share an email; returns each client's master and what moved to it.

    A client's account is its row with the highest version. Emails are
    compared without case and outer spaces; blank ones join nothing. The
    smallest client id of an email stays. Shipments and invoices of the others
    are pointed to it as versioned updates. The merged clients, shipments and
    invoices are written to the store.
    """
    accounts = newest_accounts(src["client_accounts"])
    email = F.lower(F.trim("email"))
    masters = accounts.where(email != "").groupBy(email.alias("_email")).agg(F.min("client_id").alias("_master"))
    merged = accounts.select("client_id", email.alias("_email")).join(masters, "_email", "left")
    merged = store.write("client_masters", merged.select("client_id", F.coalesce("_master", "client_id").alias("master_client_id")))
    store.write("client_accounts", accounts.join(merged.where("client_id = master_client_id").select("client_id"), "client_id", "left_semi"))
    counts = {"source_rows": src["client_accounts"].groupBy("client_id").agg(F.count("*").alias("source_rows"))}
    moves = merged.where("client_id <> master_client_id").withColumnRenamed("master_client_id", "_master")
    for table in ("shipments", "invoices"):
        moved = F.col("_master").isNotNull()
        rows = src[table].join(moves, "client_id", "left").select(
            *[c for c in src[table].columns if c not in ("client_id", "version", "updated_at")],
            F.coalesce("_master", "client_id").alias("client_id"),
            F.when(moved, F.col("version") + 1).otherwise(F.col("version")).alias("version"),
            F.when(moved, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("updated_at")).alias("updated_at"),
        )
        store.write(table, rows.select(*src[table].columns))
        counts[f"{table}_moved"] = src[table].join(moves, "client_id", "left_semi").groupBy("client_id").agg(F.count("*").alias(f"{table}_moved"))
    result = merged
    for name, rows in counts.items():
        result = result.join(rows, "client_id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return result
