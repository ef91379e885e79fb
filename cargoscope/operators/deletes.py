"""Deletes that follow the delete action declared for each reference.

A reference to a deleted row takes its own row with it (cascade), is cleared
(set_null), or keeps the row from being deleted (restrict). The actions are
read from the tables' declarations, so they are stated nowhere else.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoscope.plans.concurrent import run_together
from cargoscope.schema import LOAD_ORDER, TABLES
from cargoscope.sources.store import TableStore


def _flagged(rows: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """Rows with a boolean column: whether `column` is among the distinct `ids`."""
    known = ids.select(F.col(ids.columns[0]).alias("_id"), F.lit(True).alias("_known"))
    joined = rows.join(known, rows[column] == known["_id"], "left")
    return joined.withColumn(flag, F.coalesce("_known", F.lit(False))).drop("_id", "_known")


def delete_requested(tables: dict[str, DataFrame], requested: dict[str, Column], store: TableStore, now: dt.datetime) -> DataFrame:
    """Delete the requested rows and store every table that this changes.

    `requested` has a condition on the rows of each table to delete from. Each
    requested row stands alone: one that a restricting reference names is
    refused and stays, the others go. Restrictions are checked for requested
    rows, not for rows that a cascade reaches. Tables are handled parents
    first, and the ids deleted from each are stored for its children. A row
    with cleared references gets a new version for each and `now` as its time
    of change, if its table has these columns.

    Returns table_name, row_id, outcome (deleted, refused or cleared) and
    version_after (if cleared), one row for each row affected.
    """
    deleted: dict[str, DataFrame] = {}
    outcomes: list[DataFrame] = []
    remaining: dict[str, DataFrame] = {}
    for name in [n for n in LOAD_ORDER if n in tables]:
        spec, rows = TABLES[name], tables[name]
        followed = [fk for fk in spec.foreign_keys if fk.parent in deleted and fk.on_delete != "restrict"]
        if name not in requested and not followed:
            continue
        rows = rows.withColumn("_asked", F.coalesce(requested.get(name, F.lit(False)), F.lit(False)))
        blocking = [(c, fk) for c in tables for fk in TABLES[c].foreign_keys if fk.parent == name and fk.on_delete == "restrict"]
        if name in requested and blocking:
            asked = rows.where("_asked").select(spec.key).distinct()
            named = [asked.join(tables[c], asked[spec.key] == tables[c][fk.column], "left_semi") for c, fk in blocking]
            rows = _flagged(rows, spec.key, store.write(f"refused_{name}", reduce(DataFrame.union, named).distinct()), "_blocked")
        else:
            rows = rows.withColumn("_blocked", F.lit(False))
        for fk in followed:
            rows = _flagged(rows, fk.column, deleted[fk.parent], f"_gone_{fk.column}")
        cascades = [F.col(f"_gone_{fk.column}") for fk in followed if fk.on_delete == "cascade"]
        gone = reduce(Column.__or__, cascades, F.col("_asked") & ~F.col("_blocked"))
        cleared = {fk.column: F.col(f"_gone_{fk.column}") for fk in followed if fk.on_delete == "set_null"}
        n_cleared = reduce(Column.__add__, [c.cast("int") for c in cleared.values()], F.lit(0))
        rows = rows.withColumns({"_gone": gone, "_n_cleared": n_cleared})

        changed = {c: F.when(~hit, F.col(c)) for c, hit in cleared.items()}
        if spec.versioned:
            changed["version"] = (F.col("version") + F.col("_n_cleared")).cast("int")
            changed["updated_at"] = F.when(F.col("_n_cleared") > 0, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("updated_at"))
        remaining[name] = rows.where("not _gone").select(*[changed.get(c, F.col(c)).alias(c) for c in tables[name].columns])

        kinds = F.array(
            F.when(F.col("_gone"), "deleted"),
            F.when(F.col("_asked") & F.col("_blocked") & ~F.col("_gone"), "refused"),
            F.when(~F.col("_gone") & (F.col("_n_cleared") > 0), "cleared"),
        )
        version = changed["version"] if spec.versioned else F.lit(None).cast("int")
        affected = rows.select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_id"), version.alias("_version"), F.explode(F.array_compact(kinds)).alias("outcome"))
        affected = affected.select("table_name", "row_id", "outcome", F.when(F.col("outcome") == "cleared", F.col("_version")).alias("version_after"))
        outcomes.append(store.write(f"affected_{name}", affected))
        deleted[name] = outcomes[-1].where("outcome = 'deleted' and row_id is not null").select("row_id").distinct()

    result = store.write("delete_outcomes", reduce(DataFrame.unionByName, outcomes))
    touched = [r["table_name"] for r in result.where("outcome <> 'refused'").select("table_name").distinct().collect()]  # ten names at most
    paths = {name: store.new_version_path(name) for name in touched}
    run_together({name: (lambda name=name: remaining[name].write.parquet(paths[name])) for name in touched})
    store.commit_many(paths)
    return result
