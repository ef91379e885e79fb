"""Fastest connections between cities over one or more routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoscope.session import cut_lineage

_HOURS = "decimal(38,2)"


def fastest_connections(legs: DataFrame) -> DataFrame:
    """Best hours, and the fewest legs at that, for every ordered pair of linked cities.

    `legs` has origin_city, dest_city and hours. Each round joins the best
    connections found so far end to end, so chains double in length until
    nothing gets better. The table holds a row for each pair of cities at most.
    """

    def best(found: DataFrame) -> DataFrame:
        shortest = found.where("origin_city <> dest_city").groupBy("origin_city", "dest_city").agg(F.min(F.struct("best_hours", "legs")).alias("best"))
        return cut_lineage(shortest.select("origin_city", "dest_city", "best.*"))

    found = best(legs.select("origin_city", "dest_city", F.col("hours").cast(_HOURS).alias("best_hours"), F.lit(1).alias("legs")))
    state = None
    while state != (state := tuple(found.agg(F.count("*"), F.sum("best_hours"), F.sum("legs")).first())):
        onward = found.select(F.col("origin_city").alias("dest_city"), F.col("dest_city").alias("_end"), F.col("best_hours").alias("_hours"), F.col("legs").alias("_legs"))
        joined = found.join(onward, "dest_city").select(
            "origin_city", F.col("_end").alias("dest_city"), (F.col("best_hours") + F.col("_hours")).cast(_HOURS).alias("best_hours"), (F.col("legs") + F.col("_legs")).alias("legs")
        )
        found = best(found.unionByName(joined))
    return found


def faster_connections(routes: DataFrame, shipments: DataFrame) -> DataFrame:
    """The fastest connection of all linked cities, and the hours that shipments on slower routes would save.

    Cities are compared without case and outer spaces. Routes without a
    positive duration, or from a city to itself, are left out.
    """
    city = lambda c: F.lower(F.trim(c)).alias(c)
    legs = routes.select("route_id", city("origin_city"), city("dest_city"), F.col("estimated_hours").alias("hours"))
    legs = legs.where("hours > 0 and origin_city <> dest_city")
    used = shipments.groupBy("route_id").agg(F.count("*").alias("_n"))
    pair = ["origin_city", "dest_city"]
    direct = legs.join(used, "route_id", "left").groupBy(*pair).agg(
        F.min("hours").alias("direct_hours"), F.sum(F.coalesce("_n", F.lit(0))).alias("_shipments"), F.sum(F.col("hours") * F.col("_n")).cast(_HOURS).alias("_spent")
    )
    shipped = F.coalesce("_shipments", F.lit(0)).cast("bigint")
    saved = F.coalesce(F.col("_spent") - shipped * F.col("best_hours"), F.lit(0)).cast(_HOURS)
    return fastest_connections(legs).join(direct, pair, "left").select(*pair, "best_hours", "legs", "direct_hours", shipped.alias("shipments"), saved.alias("hours_saved"))
