"""Erasing the personal details of former clients wherever they are stored, while their business records stay."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoscope.plans.concurrent import run_together
from cargoscope.plans.warehouse import SOURCE_TABLE
from cargoscope.sources.store import TableStore

#: Details that become NULL; the email is replaced, as it may not be missing.
_EMPTIED = ("contact_name", "phone", "address")
_JSON_TEXT = r'"(?:[^"\\]++|\\.)*+"'


def former_clients(clients: DataFrame, shipments: DataFrame, since: dt.date) -> DataFrame:
    """Ids of the clients without a shipment scheduled on or after `since`."""
    active = shipments.filter(F.col("scheduled_date") >= F.lit(since)).select("client_id").distinct()
    return clients.select("client_id").dropna().distinct().join(active, "client_id", "left_anti")


def _replacement(client_id: Column) -> Column:
    return F.concat(F.lit("erased-"), client_id.cast("string"))


def without_details(rows: DataFrame, former: DataFrame, now: dt.datetime) -> DataFrame:
    """Rows with a client_id, the details of former clients erased.

    Where rows have a version and an updated_at, erasing counts as an update.
    Rows that hold no details any more are left alone.
    """
    email = _replacement(F.col("client_id"))
    emptied = [c for c in _EMPTIED if c in rows.columns]
    clean = reduce(lambda a, c: a & F.col(c).isNull(), emptied, F.col("email").eqNullSafe(email))
    erase = F.col("_former").isNotNull() & ~clean
    new = {
        **{c: F.lit(None).cast("string") for c in emptied},
        "email": email,
        "version": F.col("version") + 1 if "version" in rows.columns else None,
        "updated_at": F.lit(now).cast("timestamp_ntz"),
    }
    marked = rows.join(former.select("client_id", F.lit(True).alias("_former")), "client_id", "left")
    return marked.select(*[F.when(erase, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in rows.columns])


def log_without_details(log: DataFrame, former: DataFrame) -> DataFrame:
    """The error log, with the details of former clients erased from the rows that describe their accounts."""
    account = F.col("source_table").eqNullSafe(SOURCE_TABLE["dim_client"])
    ids = former.select(F.col("client_id").cast("string").alias("source_id"), F.lit(True).alias("_former"))
    detail = F.regexp_replace("error_detail", F.lit(f'"email":{_JSON_TEXT}'), F.concat(F.lit('"email":"'), _replacement(F.col("source_id")), F.lit('"')))
    for name in _EMPTIED:
        detail = F.regexp_replace(detail, f'"{name}":{_JSON_TEXT}', f'"{name}":null')
    accounts = log.filter(account).join(ids, "source_id", "left")
    accounts = accounts.withColumn("error_detail", F.when(F.col("_former"), detail).otherwise(F.col("error_detail")))
    return log.filter(~account).unionByName(accounts.select(*log.columns))


def erase_clients(tables: dict[str, DataFrame], former: DataFrame, store: TableStore, now: dt.datetime) -> DataFrame:
    """Erase the details of `former` clients in all given tables; returns the rows that each client has in them.

    `tables` has client_accounts, account_revisions, dim_client and
    migration_errors, and may have more tables with client details, such as the
    client history. Their new versions are committed to the store together, so
    that a stopped run erases nothing. Erasing the new versions again changes
    nothing. The versions read stay as they are: delete them once no one
    needs them.
    """
    former = store.write("former_clients", former)
    paths = {name: store.new_version_path(name) for name in tables}

    def rewrite(name: str) -> None:
        rows = log_without_details(tables[name], former) if name == "migration_errors" else without_details(tables[name], former, now)
        rows.write.parquet(paths[name])

    run_together({name: (lambda name=name: rewrite(name)) for name in tables})
    store.commit_many(paths)
    result = former
    for name, column in [("client_accounts", "account_rows"), ("account_revisions", "revision_rows"), ("dim_client", "dimension_rows")]:
        counts = tables[name].groupBy("client_id").agg(F.count("*").alias(column))
        result = result.join(counts, "client_id", "left").withColumn(column, F.coalesce(column, F.lit(0)).cast("bigint"))
    return result
