"""Batch changes to operational tables and to client history.

Each function takes DataFrames of current rows and of changes and returns
new DataFrames; callers write them as new snapshots (Parquet tables are not
updated in place). Changes are first reduced to one row per key, then joined
to the table once, so a table is scanned once however many changes a key has.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoscope.operators import folds
from cargoscope.operators.keys import assign_surrogate_keys, optional_lookup
from cargoscope.schema import ACCOUNT_FIELDS, DEFAULT_CITY, TABLES
from cargoscope.session import cut_lineage
from cargoscope.sources.store import TableStore


def versioned_update(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    fields: list[str],
    order_by: list[str],
    now: dt.datetime,
) -> DataFrame:
    """Apply every change of a key in `order_by` order to all rows with that key.

    After k changes a row holds the last change's `fields` (NULLs included),
    version + k and updated_at = now, even if no value changed. Changes to
    absent keys do nothing; rows without changes are unchanged.
    """
    order = F.struct(*order_by)
    last = changes.groupBy(key).agg(
        F.count(F.lit(1)).alias("_k"), F.max_by(F.struct(*fields), order).alias("_last")
    )
    j = df.join(last, key, "left")
    hit = F.col("_k").isNotNull()
    cols = []
    for c in df.columns:
        if c in fields:
            cols.append(F.when(hit, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c))
        elif c == "version":
            cols.append(F.when(hit, F.col("version") + F.col("_k")).otherwise(F.col("version")).cast("int").alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, F.lit(now)).otherwise(F.col("updated_at")).cast("timestamp_ntz").alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


# The fold runs in Python workers; shipping its module by value means executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(folds)

_OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("version_before", T.IntegerType()),
        T.StructField("version_after", T.IntegerType()),
    ]
)


def optimistic_outcomes(clients: DataFrame, revisions: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per revision: applied, conflict or unknown_client, with versions before and after.

    A revision applies when its expected version equals the client's stored
    version at that point (the largest version among its rows, raised by one
    per applied revision). The dependency is sequential per client, yet no
    client is folded in one task: revisions are range-partitioned and sorted
    by (client, changed_at, revision_id), so a client with many revisions
    spans several partitions. Only clients crossing a partition boundary (at
    most one per boundary) need their version carried across: the run of such
    a client in each partition is summarised by its transfer map (entering to
    leaving version), maps are composed pairwise up a tree of partition
    blocks and walked back down, giving the version each run starts from.
    Those starting versions (at most one per partition) are passed to the
    fold, which then runs in every partition independently.
    """
    spark = revisions.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = clients.groupBy("client_id").agg(F.max("version").alias("_stored"))
    r = revisions.join(stored, "client_id", "left").select(
        "client_id", "revision_id", "expected_version", "changed_at", "_stored"
    )
    order = [F.col(c).asc_nulls_first() for c in ("client_id", "changed_at", "revision_id")]
    ordered = cut_lineage(r.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_range", F.spark_partition_id()))
    spans = (
        ordered.filter(F.col("_stored").isNotNull())
        .groupBy("client_id")
        .agg(F.min("_range").alias("_first"), F.max("_range").alias("_last"), F.max("_stored").alias("_stored"))
        .filter(F.col("_last") > F.col("_first"))
    )
    entering = _entering_versions(ordered, cut_lineage(spans))
    return ordered.mapInPandas(folds.optimistic_fold(entering), _OUTCOME_SCHEMA)


def _entering_versions(ordered: DataFrame, spans: DataFrame) -> dict[tuple[int, int], int]:
    """(client, partition) -> version at the start of that run, for runs continuing from an earlier partition."""
    widest = spans.agg(F.max(F.col("_last") - F.col("_first"))).collect()[0][0]
    if not widest:
        return {}
    maps = ordered.mapInPandas(folds.edge_transfer_maps, "client_id long, _range int, v_in long, v_out long")
    block = spans.select("client_id", "_first")
    levels = [
        cut_lineage(maps.join(block, "client_id").select("client_id", (F.col("_range") - F.col("_first")).cast("long").alias("_b"), "v_in", "v_out"))
    ]
    depth = int(widest).bit_length()
    for _ in range(depth):
        prev = levels[-1]
        left = prev.filter(F.col("_b") % 2 == 0).select("client_id", F.shiftright("_b", 1).alias("_b"), "v_in", F.col("v_out").alias("_mid"))
        right = prev.filter(F.col("_b") % 2 == 1).select(
            "client_id", F.shiftright("_b", 1).alias("_b"), F.col("v_in").alias("_mid"), F.col("v_out").alias("_out")
        )
        through = left.join(right, ["client_id", "_b", "_mid"], "left").select(
            "client_id", "_b", "v_in", F.coalesce("_out", "_mid").alias("v_out")
        )
        right_only = right.join(left.select("client_id", "_b", F.col("v_in").alias("_mid")), ["client_id", "_b", "_mid"], "left_anti").select(
            "client_id", "_b", F.col("_mid").alias("v_in"), F.col("_out").alias("v_out")
        )
        levels.append(cut_lineage(through.unionByName(right_only)))
    cur = spans.select("client_id", F.lit(0).cast("long").alias("_b"), F.col("_stored").cast("long").alias("_v"),
                       "_first", (F.col("_last") - F.col("_first")).cast("long").alias("_width"))
    for level in range(depth, 0, -1):
        below = levels[level - 1].select("client_id", F.col("_b").alias("_lb"), F.col("v_in").alias("_v"), F.col("v_out").alias("_to"))
        to_left = cur.withColumn("_b", F.col("_b") * 2)
        to_right = (
            cur.filter(F.shiftleft(F.col("_b") * 2 + 1, level - 1) <= F.col("_width"))
            .withColumn("_lb", F.col("_b") * 2)
            .join(below, ["client_id", "_lb", "_v"], "left")
            .select("client_id", (F.col("_lb") + 1).alias("_b"), F.coalesce("_to", "_v").alias("_v"), "_first", "_width")
        )
        cur = cut_lineage(to_left.unionByName(to_right))
    return {
        (int(r["client_id"]), int(r["_first"] + r["_b"])): int(r["_v"])
        for r in cur.filter(F.col("_b") > 0).collect()
    }


def optimistic_update(
    clients: DataFrame, revisions: DataFrame, now: dt.datetime
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(updated clients, outcome per revision, conflicting revisions).

    A client with an applied revision takes the last applied revision's
    values on all its rows, version = final stored version, updated_at = now.
    """
    outcomes = cut_lineage(optimistic_outcomes(clients, revisions))  # the fold runs once for all three results
    applied = outcomes.filter(F.col("outcome") == "applied").join(
        revisions.select("revision_id", "changed_at", *ACCOUNT_FIELDS), "revision_id"
    )
    last = applied.groupBy("client_id").agg(
        F.max("version_after").alias("_v"),
        F.max_by(F.struct(*ACCOUNT_FIELDS), F.struct("changed_at", "revision_id")).alias("_last"),
    )
    j = clients.join(last, "client_id", "left")
    hit = F.col("_v").isNotNull()
    cols = []
    for c in clients.columns:
        if c in ACCOUNT_FIELDS:
            cols.append(F.when(hit, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c))
        elif c == "version":
            cols.append(F.when(hit, F.col("_v")).otherwise(F.col("version")).cast("int").alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, F.lit(now)).otherwise(F.col(c)).cast("timestamp_ntz").alias(c))
        else:
            cols.append(F.col(c))
    conflicts = outcomes.filter(F.col("outcome") == "conflict")
    return j.select(*cols), outcomes, conflicts


def insert_if_missing_clients(clients: DataFrame, revisions: DataFrame) -> DataFrame:
    """Client rows for revisions naming an absent client: its first revision, as version 1.

    Existing rows are untouched; running again on the result adds nothing.
    """
    missing = revisions.join(clients.select("client_id").distinct(), "client_id", "left_anti")
    first = missing.groupBy("client_id").agg(
        F.min_by(F.struct(*ACCOUNT_FIELDS, "changed_at"), F.struct("changed_at", "revision_id")).alias("_r")
    )
    new_rows = first.select(
        "client_id",
        *[F.col(f"_r.{c}").alias(c) for c in ACCOUNT_FIELDS],
        F.col("_r.changed_at").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(1).alias("version"),
    )
    return clients.unionByName(new_rows)


_TRACKED = ["company_name", "contact_name", "email", "phone", "geography_key"]


def _single_current(dim: DataFrame) -> DataFrame:
    """Current rows of the clients that have exactly one."""
    current = dim.filter(F.col("is_current"))
    single = current.groupBy("client_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 1).drop("_n")
    return current.join(single, "client_id", "left_semi")


def comparable_revisions(dim: DataFrame, revisions: DataFrame, geography: DataFrame, default_city: str = DEFAULT_CITY) -> DataFrame:
    """Revisions that can be compared with their client's current row, with their geography resolved.

    Those of unknown clients, of clients without exactly one current row, or
    naming an unknown geography are left out.
    """
    located = optional_lookup(
        revisions.withColumn("_city", F.coalesce(F.col("city"), F.lit(default_city))),
        geography,
        {"_city": "city", "country": "country"},
        "geography_key",
        "geography_key",
    ).filter(F.col("geography_key").isNotNull())
    return located.join(_single_current(dim), "client_id", "left_semi").select("client_id", "changed_at", "revision_id", *_TRACKED)


def update_client_history(store: TableStore, dim: DataFrame, revisions: DataFrame, geography: DataFrame) -> DataFrame:
    """Bring the stored client history up to date with the revisions not yet compared.

    The store keeps a ledger of the revisions that were compared with their
    client's row, so a batch that comes again, or overlaps an earlier one,
    changes nothing twice. The history starts from `dim`. Both are committed
    together.
    """
    paths = store.current_paths()
    ledger = [path for name, path in paths.items() if name.startswith("compared_revisions/")]
    history = store.read("client_history")
    if ledger:
        revisions = revisions.join(store.spark.read.parquet(*ledger), "revision_id", "left_anti")
    before = dim if history is None else history
    fresh = cut_lineage(comparable_revisions(before, revisions, geography))
    if history is not None and fresh.isEmpty():
        return history
    part = f"compared_revisions/{len(ledger)}"
    written = {"client_history": store.new_version_path("client_history"), part: store.new_version_path("compared_revisions")}
    open_versions(before, fresh).write.parquet(written["client_history"])
    fresh.select("revision_id").write.parquet(written[part])
    store.commit_many(written)
    return store.read("client_history")


def scd2_apply(
    dim: DataFrame,
    revisions: DataFrame,
    geography: DataFrame,
    default_city: str = DEFAULT_CITY,
) -> DataFrame:
    """Client history after a batch of revisions that were never compared before; see `comparable_revisions`, `open_versions`."""
    return open_versions(dim, comparable_revisions(dim, revisions, geography, default_city))


def open_versions(dim: DataFrame, rev: DataFrame) -> DataFrame:
    """Client history: each changing revision closes the current version and opens the next.

    Comparable revisions apply in (changed_at, revision_id) order with
    effective date = date(changed_at).
    Since an unchanged revision equals the state before it, the state a
    revision is compared with is simply the previous eligible revision (or
    the current row for the first), so change detection needs no sequential
    fold. The previous row is found by position: rows get gap-free positions
    in (client, time, revision) order from range-partitioned key assignment,
    and each row is joined to position - 1. New versions are numbered the same
    way. Nothing is grouped or windowed by client, so a client with a large
    share of all revisions is spread over many tasks.
    """
    tracked = _TRACKED
    base = _single_current(dim).join(rev.select("client_id").distinct(), "client_id", "left_semi")  # the others keep their version
    seq = rev.select(
        "client_id",
        F.col("changed_at"),
        F.col("revision_id"),
        *tracked,
    ).unionByName(
        base.select(
            "client_id",
            F.lit(None).cast("timestamp_ntz").alias("changed_at"),
            F.lit(None).cast("bigint").alias("revision_id"),
            *tracked,
        )
    )
    positioned = assign_surrogate_keys(seq, ["client_id", "changed_at", "revision_id"], "_seq")
    prev = positioned.select((F.col("_seq") + 1).alias("_seq"), *[F.col(c).alias(f"_prev_{c}") for c in tracked])
    with_prev = positioned.join(prev, "_seq", "left")
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_prev_{c}")) for c in tracked])
    changes = with_prev.filter(F.col("revision_id").isNotNull() & changed).select(
        "client_id", "changed_at", "revision_id", *tracked
    )
    top = dim.agg(F.max("client_key")).collect()[0][0] or 0
    opened = assign_surrogate_keys(changes, ["client_id", "changed_at", "revision_id"], "client_key", start=int(top))
    first_key = opened.groupBy("client_id").agg(
        F.min("client_key").alias("_first"), F.min_by(F.to_date("changed_at"), F.col("client_key")).alias("_close")
    )
    following = opened.select((F.col("client_key") - 1).alias("client_key"), F.col("client_id").alias("_next_client"),
                              F.to_date("changed_at").alias("_next_day"))
    opened = (
        opened.join(first_key, "client_id")
        .join(following, "client_key", "left")
        .withColumn("_n", F.col("client_key") - F.col("_first") + 1)
        .withColumn("_next", F.when(F.col("_next_client") == F.col("client_id"), F.col("_next_day")))
    )
    first_change = first_key.select("client_id", "_close")
    base_version = base.select("client_id", F.col("scd_version").alias("_v0"))
    new_rows = opened.join(base_version, "client_id").select(
        "client_key",
        "client_id",
        "company_name",
        "contact_name",
        "email",
        "phone",
        "geography_key",
        F.to_date("changed_at").alias("valid_from"),
        F.col("_next").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        (F.col("_v0") + F.col("_n")).cast("int").alias("scd_version"),
    )
    closed = dim.join(first_change, "client_id", "left").select(
        "client_key",
        "client_id",
        "company_name",
        "contact_name",
        "email",
        "phone",
        "geography_key",
        "valid_from",
        F.when(F.col("is_current") & F.col("_close").isNotNull(), F.col("_close")).otherwise(F.col("valid_to")).alias("valid_to"),
        (F.col("is_current") & F.col("_close").isNull()).alias("is_current"),
        "scd_version",
    )
    return closed.unionByName(new_rows)


def delete_cascade(tables: dict[str, DataFrame], shipment_ids: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Delete shipments and, transitively, their items, those items' inventory and their events.

    Returns table -> (kept rows, deleted rows) for the four tables. Each step
    is a semi/anti join on a distinct key set.
    """
    ids = shipment_ids.select("shipment_id").distinct()
    out = {}
    ships = tables["shipments"]
    out["shipments"] = (ships.join(ids, "shipment_id", "left_anti"), ships.join(ids, "shipment_id", "left_semi"))
    items = tables["shipment_items"]
    out["shipment_items"] = (items.join(ids, "shipment_id", "left_anti"), items.join(ids, "shipment_id", "left_semi"))
    gone_items = out["shipment_items"][1].select("item_id").distinct()
    inv = tables["warehouse_inventory"]
    out["warehouse_inventory"] = (inv.join(gone_items, "item_id", "left_anti"), inv.join(gone_items, "item_id", "left_semi"))
    ev = tables["delivery_events"]
    out["delivery_events"] = (ev.join(ids, "shipment_id", "left_anti"), ev.join(ids, "shipment_id", "left_semi"))
    return out


def delete_set_null(
    tables: dict[str, DataFrame], employee_ids: DataFrame, now: dt.datetime
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete employees; NULL the references to them, bumping versions of versioned rows.

    Returns the new employees, vehicles and delivery_events tables and one
    row per changed row (table_name, row_id, old_employee_id, version_after).
    """
    ids = employee_ids.select(F.col("employee_id").alias("_gone")).distinct().withColumn("_hit", F.lit(True))
    out = {"employees": tables["employees"].join(ids.select(F.col("_gone").alias("employee_id")), "employee_id", "left_anti")}
    changes = []
    for name, column, row_id in (("vehicles", "assigned_driver", "vehicle_id"), ("delivery_events", "employee_id", "event_id")):
        df = tables[name]
        j = df.join(ids, df[column] == ids["_gone"], "left")
        hit = F.coalesce(F.col("_hit"), F.lit(False))
        cols = []
        for c in df.columns:
            if c == column:
                cols.append(F.when(hit, F.lit(None).cast("bigint")).otherwise(F.col(c)).alias(c))
            elif c == "version" and TABLES[name].versioned:
                cols.append(F.when(hit, F.col(c) + 1).otherwise(F.col(c)).cast("int").alias(c))
            elif c == "updated_at" and TABLES[name].versioned:
                cols.append(F.when(hit, F.lit(now)).otherwise(F.col(c)).cast("timestamp_ntz").alias(c))
            else:
                cols.append(F.col(c))
        out[name] = j.select(*cols)
        version_after = (F.col("version") + 1).cast("int") if TABLES[name].versioned else F.lit(None).cast("int")
        changes.append(
            j.filter(hit).select(
                F.lit(name).alias("table_name"),
                F.col(row_id).alias("row_id"),
                F.col(column).alias("old_employee_id"),
                version_after.alias("version_after"),
            )
        )
    return out, changes[0].unionByName(changes[1])


def delete_restrict_blockers(tables: dict[str, DataFrame], client_ids: DataFrame) -> DataFrame:
    """Rows that block deleting the given clients: their shipments and invoices."""
    ids = client_ids.select("client_id").distinct()
    ships = tables["shipments"].join(ids, "client_id", "left_semi").select(
        "client_id", F.lit("shipments").alias("blocking_table"), F.col("shipment_id").alias("blocking_id")
    )
    invs = tables["invoices"].join(ids, "client_id", "left_semi").select(
        "client_id", F.lit("invoices").alias("blocking_table"), F.col("invoice_id").alias("blocking_id")
    )
    return ships.unionByName(invs)


def revision_audit(clients: DataFrame, revisions: DataFrame) -> DataFrame:
    """Outcomes of optimistic revisions per source.

    Conflicts are split by the version the revision expected: below the
    stored one (stale), above it (ahead), or none given (missing_version);
    with applied and unknown_client the counts add up to all revisions.
    """
    outcomes = optimistic_outcomes(clients, revisions)
    j = outcomes.join(revisions.select("revision_id", "source", "expected_version"), "revision_id")
    conflict = F.col("outcome") == "conflict"
    return j.groupBy("source").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_if(F.col("outcome") == "applied").alias("applied"),
        F.count_if(conflict & (F.col("expected_version") < F.col("version_before"))).alias("stale"),
        F.count_if(conflict & (F.col("expected_version") > F.col("version_before"))).alias("ahead"),
        F.count_if(conflict & F.col("expected_version").isNull()).alias("missing_version"),
        F.count_if(F.col("outcome") == "unknown_client").alias("unknown_client"),
    )
