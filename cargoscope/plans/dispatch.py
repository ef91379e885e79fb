"""Vehicles for upcoming shipments: each day, a vehicle serves one route and carries no more than it can."""

from __future__ import annotations

import datetime as dt
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoscope.sources.store import TableStore

_PLACED = "shipment_id long, scheduled_date date, route string, kg long, m3 long, vehicle_id long"

# Shipping this module by value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def place(waiting: pd.DataFrame, loads: pd.DataFrame) -> pd.DataFrame:
    """Put one day's shipments, heaviest first, into loads; those that fit nowhere get no vehicle.

    A load that serves the route already is preferred to an empty one, and
    the tightest to roomier ones, which leaves large vehicles for large shipments.
    """
    waiting = waiting.sort_values(["kg", "m3", "shipment_id"], ascending=[False, False, True])
    loads = loads.sort_values("vehicle_id")
    routes = pd.factorize(pd.concat([waiting["route"], loads["route"]]))[0]  # -1: an empty load
    serves = routes[len(waiting) :].copy()
    kg, m3 = loads["free_kg"].to_numpy("int64", copy=True), loads["free_m3"].to_numpy("int64", copy=True)
    chosen = np.full(len(waiting), -1)
    for i, (route, need_kg, need_m3) in enumerate(zip(routes[: len(waiting)], waiting["kg"], waiting["m3"], strict=True)):
        room = (kg >= need_kg) & (m3 >= need_m3)
        fits = np.flatnonzero(room & (serves == route))
        if not len(fits):
            fits = np.flatnonzero(room & (serves == -1))
        if len(fits):
            best = fits[np.argmin(kg[fits])]
            kg[best], m3[best], serves[best], chosen[i] = kg[best] - need_kg, m3[best] - need_m3, route, best
    vehicles = pd.array(loads["vehicle_id"].to_numpy("int64"), dtype="Int64")
    found = vehicles.take(chosen, allow_fill=True)
    return waiting.assign(vehicle_id=found)[["shipment_id", "scheduled_date", "route", "kg", "m3", "vehicle_id"]]


def _thousandths(amount: Column) -> Column:
    """A weight or volume as a whole number of thousandths; what exceeds any vehicle by far is cut to 10^12."""
    return F.least(F.greatest(F.coalesce(amount, F.lit(0)) * 1000, F.lit(0)), F.lit(10**12)).cast("long")


def upcoming_shipments(shipments: DataFrame, items: DataFrame, since: dt.date) -> DataFrame:
    """Pending shipments from `since` on, with their route as text and the weight and volume of their items."""
    due = shipments.filter((F.col("status") == "pending") & (F.col("scheduled_date") >= F.lit(since)))
    due = due.select("shipment_id", "scheduled_date", F.coalesce(F.col("route_id").cast("string"), F.lit("none")).alias("route"), "vehicle_id")
    total = lambda c: F.sum(F.col(c) * F.col("quantity"))
    sizes = (
        items.join(due.select("shipment_id"), "shipment_id", "left_semi")
        .distinct()
        .groupBy("shipment_id")
        .agg(total("weight_kg").alias("_kg"), total("volume_m3").alias("_m3"))
    )
    return due.join(sizes, "shipment_id", "left").select(*due.columns, _thousandths(F.col("_kg")).alias("kg"), _thousandths(F.col("_m3")).alias("m3"))


def open_loads(vehicles: DataFrame, days: list[dt.date], placed: DataFrame) -> DataFrame:
    """What each available vehicle can still take on each day: free_kg, free_m3 and its route, NULL if it is empty.

    Vehicles that serve several routes on a day take nothing more and are left out.
    """
    used = placed.groupBy("scheduled_date", "vehicle_id").agg(
        F.sum("kg").alias("_kg"), F.sum("m3").alias("_m3"), F.min("route").alias("route"), F.max("route").alias("_other")
    )
    each_day = F.explode(F.array(*[F.lit(d) for d in days])).alias("scheduled_date")
    free = lambda capacity, taken: (_thousandths(F.col(capacity)) - F.coalesce(taken, F.lit(0))).alias(f"free_{capacity[9:]}")
    return (
        vehicles.filter("is_available")
        .select("vehicle_id", "capacity_kg", "capacity_m3", each_day)
        .join(used, ["scheduled_date", "vehicle_id"], "left")
        .filter(F.col("route").eqNullSafe(F.col("_other")))
        .select("scheduled_date", "vehicle_id", "route", free("capacity_kg", "_kg"), free("capacity_m3", "_m3"))
    )


def _group(key: str, groups: int, shift: int = 0) -> Column:
    return F.pmod(F.xxhash64(key) % groups + shift, F.lit(groups))


def assign_vehicles(upcoming: DataFrame, vehicles: DataFrame, store: TableStore, group_size: int = 20_000) -> DataFrame:
    """The upcoming shipments with a vehicle_id, NULL where no vehicle has room, and the outcome.

    A shipment whose vehicle is available keeps it. The others of a day, and
    the vehicles, are dealt into groups of about `group_size` rows. In each
    pass a group of shipments meets another group of vehicles, until each has
    met all. Loads only fill up, so a shipment that a load once refused would
    still be refused at the end: nothing left over fits anywhere.
    """
    available = vehicles.filter("is_available").select("vehicle_id", F.lit(True).alias("_kept"))
    known = store.write("upcoming_shipments", upcoming.join(available, "vehicle_id", "left"))
    columns = ["shipment_id", "scheduled_date", "route", "kg", "m3", "vehicle_id"]
    kept, waiting = known.filter("_kept").select(*columns), known.filter("_kept is null").select(*columns)
    per_day = {r[0]: r[1] for r in waiting.groupBy("scheduled_date").count().collect()}  # one row for each day of the plan
    groups = 1 + max([available.count(), *per_day.values()]) // group_size
    assigned, passes = waiting.limit(0), []
    for turn in range(groups if per_day else 0):
        meeting = waiting.withColumn("group", _group("shipment_id", groups, turn)).groupBy("scheduled_date", "group")
        loads = open_loads(vehicles, list(per_day), kept.unionByName(assigned)).withColumn("group", _group("vehicle_id", groups))
        passes.append(store.new_version_path("placed_shipments"))
        meeting.cogroup(loads.groupBy("scheduled_date", "group")).applyInPandas(place, _PLACED).write.parquet(passes[-1])
        assigned = store.spark.read.parquet(*passes).filter("vehicle_id is not null")
        waiting = store.spark.read.parquet(passes[-1]).filter("vehicle_id is null")
        if waiting.isEmpty():
            break
    outcomes = [df.select("shipment_id", "scheduled_date", "vehicle_id", F.lit(name).alias("outcome")) for name, df in [("kept", kept), ("assigned", assigned), ("unplaced", waiting)]]
    return reduce(DataFrame.unionByName, outcomes)


def reassign_vehicles(src: dict[str, DataFrame], store: TableStore, since: dt.date, now: dt.datetime) -> DataFrame:
    """Plan the vehicles of all shipments pending from `since` on, and write the shipments with them to the store.

    Returns each planned shipment's vehicle and whether it was kept, assigned
    or unplaced. A changed vehicle counts as an update of the shipment.
    """
    upcoming = upcoming_shipments(src["shipments"], src["shipment_items"], since)
    plan = store.write("vehicle_plan", assign_vehicles(upcoming, src["vehicles"], store))
    changed = F.col("outcome").isNotNull() & ~F.col("vehicle_id").eqNullSafe(F.col("_vehicle"))
    new = {"vehicle_id": F.col("_vehicle"), "version": F.col("version") + 1, "updated_at": F.lit(now).cast("timestamp_ntz")}
    rows = src["shipments"].join(plan.select("shipment_id", F.col("vehicle_id").alias("_vehicle"), "outcome"), "shipment_id", "left")
    store.write("shipments", rows.select(*[F.when(changed, new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in src["shipments"].columns]))
    return plan
