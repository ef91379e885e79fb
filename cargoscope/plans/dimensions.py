"""Warehouse dimensions built from the operational tables.

Each builder returns a *tagged* DataFrame: the dimension's columns plus the
first failed check of every source row (`_error_code`, `_error_msg`,
`_source_id`, `_error_detail`, all NULL for an accepted row). The build runner
materialises it once and splits it into stored rows and logged errors, so a
row is examined by exactly one plan and counted consistently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoscope.operators.keys import assign_surrogate_keys, optional_lookup
from cargoscope.schema import DEFAULT_CITY, HOME_COUNTRY
from cargoscope.session import cut_lineage

ERROR_COLUMNS = ["_error_code", "_error_msg", "_source_id", "_error_detail"]


def tag_errors(
    df: DataFrame,
    checks: list[tuple[Column, str, Column]],
    source_id: Column,
    detail: list[str | Column],
) -> DataFrame:
    """Add the first failing check of each row as error columns, in the order given."""
    if checks:
        code = reduce(lambda acc, c: acc.when(c[0], F.lit(c[1])), checks[1:], F.when(checks[0][0], F.lit(checks[0][1])))
        msg = reduce(lambda acc, c: acc.when(c[0], c[2]), checks[1:], F.when(checks[0][0], checks[0][2]))
    else:
        code, msg = F.lit(None).cast("string"), F.lit(None).cast("string")
    payload = F.to_json(
        F.struct(*[F.col(c) if isinstance(c, str) else c for c in detail]), {"ignoreNullFields": "false"}
    )
    return (
        df.withColumn("_error_code", code)
        .withColumn("_error_msg", msg)
        .withColumn("_source_id", F.when(F.col("_error_code").isNotNull(), source_id))
        .withColumn("_error_detail", F.when(F.col("_error_code").isNotNull(), payload))
    )


def shown(col: Column) -> Column:
    """A value as message text, NULL printed as <NULL>."""
    return F.coalesce(col.cast("string"), F.lit("<NULL>"))


def too_long(col: str, limit: int) -> Column:
    return F.coalesce(F.char_length(F.col(col)) > limit, F.lit(False))


def dim_geography(
    clients: DataFrame,
    warehouses: DataFrame,
    routes: DataFrame,
    home_country: str = HOME_COUNTRY,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Distinct non-NULL (city, country) from clients, warehouses and both route ends.

    Route cities are in the home country. Strings are compared exactly. Keys
    number the pairs in (city, country) order; on top of an existing
    dimension only absent pairs are added, keyed after the largest key.
    """
    pairs = (
        clients.select("city", "country")
        .unionByName(warehouses.select("city", "country"))
        .unionByName(routes.select(F.col("origin_city").alias("city"), F.lit(home_country).alias("country")))
        .unionByName(routes.select(F.col("dest_city").alias("city"), F.lit(home_country).alias("country")))
        .dropna()
        .distinct()
    )
    start: int | Column = 0
    if existing is not None:
        pairs = pairs.join(existing.select("city", "country"), ["city", "country"], "left_anti")
        top = existing.agg(F.coalesce(F.max("geography_key"), F.lit(0))).collect()[0][0]
        start = int(top)
    keyed = assign_surrogate_keys(pairs, ["city", "country"], "geography_key", start=start)
    return keyed.select("geography_key", "city", "country")


def dim_client(
    clients: DataFrame,
    geography: DataFrame,
    default_city: str = DEFAULT_CITY,
    start_key: int = 0,
) -> DataFrame:
    """First-version client rows, one per account row (repeats included).

    A NULL city is looked up as the default city but never inserted into the
    geography; a pair not already known rejects the row (P0001). Over-long
    names, contacts, emails or phones reject it next (22001).
    """
    order = ["client_id", "version", "created_at", "company_name", "contact_name", "email", "phone", "address", "city", "country", "updated_at"]
    keyed = assign_surrogate_keys(clients, order, "client_key", start=start_key)
    looked = optional_lookup(
        keyed.withColumn("_lookup_city", F.coalesce(F.col("city"), F.lit(default_city))),
        geography,
        {"_lookup_city": "city", "country": "country"},
        "geography_key",
        "geography_key",
    )
    checks = [
        (
            F.col("geography_key").isNull(),
            "P0001",
            F.format_string("No geography row for city %s in country %s", shown(F.col("_lookup_city")), shown(F.col("country"))),
        ),
        (
            too_long("company_name", 200) | too_long("contact_name", 100) | too_long("email", 150) | too_long("phone", 20),
            "22001",
            F.lit("value too long for a client column"),
        ),
    ]
    tagged = tag_errors(looked, checks, F.col("client_id").cast("string"), ["client_id", "company_name", "city"])
    return tagged.select(
        "client_key",
        "client_id",
        "company_name",
        "contact_name",
        "email",
        "phone",
        "geography_key",
        F.to_date("created_at").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.lit(1).alias("scd_version"),
        *ERROR_COLUMNS,
    )


def _key_taken(df: DataFrame, key: str, passed: Column, order: list[str], existing: DataFrame | None, existing_key: str) -> DataFrame:
    """Flag `_dup` on passing rows whose key is already taken by an earlier passing row or a stored row.

    "Earlier" is `order` order, ties broken by a row id fixed once by a
    lineage cut. The first passing row of each key comes from a `min`
    aggregate, which is combined map-side, and is joined back; so a key
    shared by a large share of the rows is never sorted in one task.
    """
    rows = cut_lineage(df.withColumn("_passed", passed).withColumn("_rid", F.monotonically_increasing_id()))
    first = (
        rows.filter(F.col("_passed"))
        .groupBy(F.col(key).alias("_first_key"))
        .agg(F.min(F.struct(*[F.col(c) for c in order], F.col("_rid"))).alias("_first"))
    )
    out = rows.join(first, rows[key].eqNullSafe(first["_first_key"]), "left")
    out = out.withColumn("_dup", F.col("_passed") & (F.col("_first._rid") != F.col("_rid"))).drop("_first_key", "_first", "_rid")
    if existing is not None:
        taken = existing.select(F.col(existing_key).alias("_taken_key")).distinct().withColumn("_taken", F.lit(True))
        out = out.join(taken, out[key] == taken["_taken_key"], "left").drop("_taken_key")
        out = out.withColumn("_dup", F.col("_dup") | (F.col("_passed") & F.coalesce(F.col("_taken"), F.lit(False)))).drop("_taken")
    return out.drop("_passed")


def dim_warehouse(warehouses: DataFrame, geography: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Sites keyed by their id, with geography; inactive ones included."""
    looked = optional_lookup(warehouses, geography, {"city": "city", "country": "country"}, "geography_key", "geography_key")
    flagged = _key_taken(looked, "warehouse_id", F.col("geography_key").isNotNull(), ["name", "address", "city", "country"], existing, "warehouse_key")
    checks = [
        (F.col("geography_key").isNull(), "P0002", F.lit("query returned no rows")),
        (F.col("_dup"), "23505", F.lit("duplicate key value violates unique constraint on warehouse_key")),
    ]
    tagged = tag_errors(flagged, checks, F.col("warehouse_id").cast("string"), ["warehouse_id", "city"])
    return tagged.select(
        F.col("warehouse_id").alias("warehouse_key"), "name", "geography_key", "capacity_m3", *ERROR_COLUMNS
    )


def dim_vehicle(vehicles: DataFrame, vehicle_types: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Vehicles keyed by their id, with the type resolved by exact name."""
    types = F.broadcast(vehicle_types.select(F.col("type_name").alias("_type"), "vehicle_type_key"))
    looked = vehicles.join(types, vehicles["type"] == types["_type"], "left").drop("_type")
    flagged = _key_taken(looked, "vehicle_id", F.col("vehicle_type_key").isNotNull(), ["plate_number", "model"], existing, "vehicle_key")
    checks = [
        (F.col("vehicle_type_key").isNull(), "P0001", F.format_string('Unknown vehicle type: "%s"', shown(F.col("type")))),
        (F.col("_dup"), "23505", F.lit("duplicate key value violates unique constraint on vehicle_key")),
    ]
    tagged = tag_errors(flagged, checks, F.col("vehicle_id").cast("string"), ["vehicle_id", "type", "plate_number"])
    return tagged.select(
        F.col("vehicle_id").alias("vehicle_key"),
        "plate_number",
        "model",
        "vehicle_type_key",
        "capacity_kg",
        "capacity_m3",
        F.col("year").cast("smallint").alias("manufacture_year"),
        *ERROR_COLUMNS,
    )


def dim_employee(employees: DataFrame, roles: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Employees keyed by their id; full name is first, space, last; role by exact name."""
    roles_b = F.broadcast(roles.select(F.col("role_name").alias("_role"), "role_key"))
    looked = employees.join(roles_b, employees["role"] == roles_b["_role"], "left").drop("_role")
    looked = looked.withColumn("full_name", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))
    passed = F.col("role_key").isNotNull() & ~too_long("full_name", 200)
    flagged = _key_taken(looked, "employee_id", passed, ["email"], existing, "employee_key")
    checks = [
        (F.col("role_key").isNull(), "P0001", F.format_string('Unknown employee role: "%s"', shown(F.col("role")))),
        (too_long("full_name", 200), "22001", F.lit("value too long for full_name (200)")),
        (F.col("_dup"), "23505", F.lit("duplicate key value violates unique constraint on employee_key")),
    ]
    tagged = tag_errors(flagged, checks, F.col("employee_id").cast("string"), ["employee_id", "role"])
    return tagged.select(
        F.col("employee_id").alias("employee_key"), "full_name", "role_key", F.col("hired_at").alias("hired_date"), *ERROR_COLUMNS
    )


def dim_route(routes: DataFrame, geography: DataFrame, home_country: str = HOME_COUNTRY, existing: DataFrame | None = None) -> DataFrame:
    """Routes keyed by their id, both ends resolved to home-country geography."""
    r = routes.withColumn("_home", F.lit(home_country))
    r = optional_lookup(r, geography, {"origin_city": "city", "_home": "country"}, "geography_key", "origin_geography_key")
    r = optional_lookup(r, geography, {"dest_city": "city", "_home": "country"}, "geography_key", "dest_geography_key")
    passed = F.col("origin_geography_key").isNotNull() & F.col("dest_geography_key").isNotNull()
    flagged = _key_taken(r, "route_id", passed, ["name"], existing, "route_key")
    checks = [
        (F.col("origin_geography_key").isNull(), "P0002", F.lit("query returned no rows")),
        (F.col("dest_geography_key").isNull(), "P0002", F.lit("query returned no rows")),
        (F.col("_dup"), "23505", F.lit("duplicate key value violates unique constraint on route_key")),
    ]
    tagged = tag_errors(flagged, checks, F.col("route_id").cast("string"), ["route_id", "origin_city", "dest_city"])
    return tagged.select(
        F.col("route_id").alias("route_key"),
        "name",
        "origin_geography_key",
        "dest_geography_key",
        "distance_km",
        "estimated_hours",
        *ERROR_COLUMNS,
    )
