"""Constraint checks of the operational tables, as DataFrame operations.

Violations are reported as (table_name, row_id, rule, error_code), one row
per offending row occurrence and broken rule; codes are SQLSTATEs. Rules are
named `kind:column` (`unique:warehouse_id,item_id` for a composite key).

Row-local rules (not NULL, value lists, lengths, positive quantities) are
evaluated together in one projection that emits an array of broken rules per
row. Key rules need other rows. They are checked on the key columns alone: the
values that repeat, and those that no parent row has, are found and stored
first. A table has few of them, so they are sent to its rows, which are read
once more and needn't be shuffled.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoscope.plans.concurrent import run_together
from cargoscope.schema import NOW, TABLES, TODAY, ForeignKey, TableSpec
from cargoscope.session import cut_lineage

NOT_NULL, DOMAIN, LENGTH, UNIQUE, FOREIGN_KEY = "23502", "23514", "22001", "23505", "23503"
OVERFLOW, BAD_NUMBER, BAD_DATE, BAD_ROW = "22003", "22P02", "22007", "22P04"
#: Column of typed text rows with the rules that their values broke.
UNREADABLE = "_unreadable"
#: So many broken values of a key, about 100 MB, are sent to every executor; where there are more, the rows are shuffled to them.
SENT_VALUES = 2_000_000
VIOLATION_COLUMNS = ["table_name", "row_id", "rule", "error_code"]


def _rule(cond: Column, rule: str, code: str) -> Column:
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(code).alias("error_code")))


def row_rules(spec: TableSpec) -> list[Column]:
    """One nullable struct per row-local rule; non-NULL where the row breaks it."""
    out = [_rule(F.col(c).isNull(), f"not_null:{c}", NOT_NULL) for c in spec.required]
    for c, values in spec.domains.items():
        out.append(_rule(F.coalesce(~F.col(c).isin(values), F.lit(False)), f"domain:{c}", DOMAIN))
    for c in spec.positive:
        out.append(_rule(F.coalesce(F.col(c) <= 0, F.lit(False)), f"domain:{c}", DOMAIN))
    for c, n in spec.lengths.items():
        out.append(_rule(F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)), f"length:{c}", LENGTH))
    return out


def typed_rows(text: DataFrame, spec: TableSpec, bad_fields: str) -> DataFrame:
    """Rows of text as the table's types, with `_unreadable`, the rules that values broke: rule, error_code, text.

    A number too large for its column breaks `overflow:column`, any other value
    that doesn't fit its type `type:column`; both become NULL. A row where
    `bad_fields` isn't NULL breaks `fields`.
    """
    broken = [F.when(F.col(bad_fields).isNotNull(), F.struct(F.lit("fields").alias("rule"), F.lit(BAD_ROW).alias("error_code"), F.col(bad_fields).alias("text")))]
    for column, dtype in spec.columns:
        lost = F.col(column).isNotNull() & F.col(column).try_cast(dtype).isNull()
        numeric = isinstance(dtype, T.NumericType)
        large = F.col(column).try_cast("double").isNotNull() if numeric else F.lit(False)
        rule = F.when(large, F.lit(f"overflow:{column}")).otherwise(F.lit(f"type:{column}"))
        code = F.when(large, F.lit(OVERFLOW)).otherwise(F.lit(BAD_NUMBER if numeric or dtype == T.BooleanType() else BAD_DATE))
        if dtype != T.StringType():
            broken.append(F.when(lost, F.struct(rule.alias("rule"), code.alias("error_code"), F.col(column).alias("text"))))
    return text.select(*[F.col(c).try_cast(t).alias(c) for c, t in spec.columns], F.array_compact(F.array(*broken)).alias(UNREADABLE))


def duplicate_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Key values held by more than one row (NULL keys never collide).

    Nearly all keys differ, so counting them before the shuffle would only hold
    them in memory; a stated number of partitions isn't lowered for short rows.
    """
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.filter(present).select(*keys).repartition(partitions, *keys)
    return spread.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")


def missing_keys(df: DataFrame, fk: ForeignKey, parent: DataFrame) -> DataFrame:
    """Values of a reference that no row of the parent table has."""
    keys = parent.select(F.col(fk.parent_column).alias("_pk"))
    return df.filter(F.col(fk.column).isNotNull()).select(fk.column).join(keys, F.col(fk.column) == F.col("_pk"), "left_anti").distinct()


def _broken_keys(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> list[tuple[tuple[str, ...], str, str, DataFrame]]:
    """Every key rule that the table breaks: its columns, name and code, and the values that break it."""
    checks = [(keys, f"unique:{','.join(keys)}", UNIQUE, duplicate_keys(df, keys)) for keys in spec.unique]
    for fk in spec.foreign_keys:
        if fk.parent in parents:
            checks.append(((fk.column,), f"foreign_key:{fk.column}", FOREIGN_KEY, missing_keys(df, fk, parents[fk.parent])))
    if not checks:
        return []
    each = [values.withColumn("_check", F.lit(i)) for i, (*_, values) in enumerate(checks)]
    found = cut_lineage(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), each))
    sizes = {r["_check"]: r["count"] for r in found.groupBy("_check").count().collect()}
    out = []
    for i, (keys, rule, code, _) in enumerate(checks):
        if i in sizes:
            values = found.filter(F.col("_check") == i).select(*keys)
            out.append((keys, rule, code, F.broadcast(values) if sizes[i] <= SENT_VALUES else values))
    return out


def _with_broken(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame], keep: list[str]) -> DataFrame:
    """The columns `keep` of every row with `_broken`, the array of all rules the row breaks.

    Row-local rules are evaluated first, so that the joins for keys and
    references carry only `keep` and the columns they join on.
    """
    broken_keys = _broken_keys(df, spec, parents)
    joined_on = {c for keys, *_ in broken_keys for c in keys}
    carried = [c for c in df.columns if c in joined_on or c in keep]
    local = F.array_compact(F.array(*row_rules(spec)))
    if UNREADABLE in df.columns:  # a value that can't be read isn't missing
        unread = F.transform(UNREADABLE, lambda r: F.struct(r["rule"].alias("rule"), r["error_code"].alias("error_code")))
        columns = F.transform(UNREADABLE, lambda r: F.concat(F.lit("not_null:"), F.substring_index(r["rule"], ":", -1)))
        local = F.concat(unread, F.filter(local, lambda r: ~F.array_contains(columns, r["rule"])))
    tagged = df.select(*carried, local.alias("_local"))
    flags: list[Column] = []
    for i, (keys, rule, code, values) in enumerate(broken_keys):
        tagged = tagged.join(values.withColumn(f"_broken{i}", F.lit(True)), list(keys), "left")
        flags.append(_rule(F.col(f"_broken{i}").isNotNull(), rule, code))
    broken = F.concat("_local", F.array_compact(F.array(*flags))) if flags else F.col("_local")
    return tagged.select(*keep, broken.alias("_broken"))


def check_table(
    name: str,
    df: DataFrame,
    parents: dict[str, DataFrame] | None = None,
    spec: TableSpec | None = None,
) -> DataFrame:
    """All violations of one table; foreign keys are checked against `parents` when given."""
    spec = spec or TABLES[name]
    broken = _with_broken(df, spec, parents or {}, [spec.key]).select(F.col(spec.key).cast("bigint").alias("row_id"), F.explode("_broken").alias("v"))
    return broken.select(F.lit(name).alias("table_name"), "row_id", "v.rule", "v.error_code")


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation across a set of tables, foreign keys checked within the set."""
    checked = run_together({name: (lambda name=name, df=df: check_table(name, df, tables)) for name, df in tables.items()})
    return reduce(DataFrame.unionByName, checked.values())


def tag_rules(df: DataFrame, name: str, parents: dict[str, DataFrame], spec: TableSpec | None = None) -> DataFrame:
    """The table's rows with `_rules`, the array of every rule each row breaks.

    Used to split a table into accepted and quarantined rows in one pass: key
    and reference checks become joins that add flag columns, row-local rules
    an array expression.
    """
    spec = spec or TABLES[name]
    kept = [c for c in [*spec.column_names, UNREADABLE] if c in df.columns]
    tagged = _with_broken(df, spec, parents, kept)
    return tagged.select(*kept, F.transform("_broken", lambda x: x["rule"]).alias("_rules"))


def apply_defaults(df: DataFrame, spec: TableSpec, now: dt.datetime) -> DataFrame:
    """Add the table's absent columns with their declared defaults, in table order.

    Only absent columns are filled; a present column keeps its NULLs.
    """
    cols = []
    for name, dtype in spec.columns:
        if name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
            continue
        default = spec.defaults.get(name)
        value = now if default == NOW else now.date() if default == TODAY else default
        cols.append(F.lit(value).cast(dtype).alias(name))
    return df.select(*cols)
