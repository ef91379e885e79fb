"""Scan every version of a text for secrets, each distinct text once.

Texts are blobs named by their SHA-256. A ledger records, for every blob, which
versions of which rules have scanned it and what they found. A run scans only
the pairs of blob and rule version that the ledger lacks; the findings are then
joined back to all paths that hold the blob.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoscope.llm.common import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern` count if `group` has `least` characters. A changed rule gets a new version."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Java patterns. A run of fewer than 16 or 32 characters can't hold a longer match, so access and hex state their length in the pattern.
RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, "AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", 1, "[0-9a-f]{32,}", 0, 32),
)

SPAN = T.StructType([T.StructField("rule", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
LEDGER = T.StructType([T.StructField("blob_id", T.StringType()), T.StructField("scanned", T.ArrayType(T.StringType())), T.StructField("spans", T.ArrayType(SPAN))])


#: Matches folded into one list; longer lists are put together from such runs.
_RUN = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often `use` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def rule_spans(text: Column, rule: Rule) -> Column:
    """Spans of one rule's matches, in characters, end exclusive.

    The pieces between matches and the matches themselves make up the text, so
    their lengths give each match's place.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = matches if rule.group == 0 else F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    none = F.array().cast(T.ArrayType(SPAN))
    length = lambda part: (F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))).cast("long")
    total = lambda lengths: F.aggregate(lengths, F.lit(0).cast("long"), lambda done, n: done + n)

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(F.lit(rule.name).alias("rule"), start.alias("start"), end.alias("end"))
        found = F.when(F.length(part["value"]) >= rule.least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    def fold(run: Column, at: Column) -> Column:
        return F.aggregate(run, F.struct(at.alias("at"), none.alias("spans")), add, lambda done: done["spans"])

    def by_run(parts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(parts), F.lit(_RUN))
        runs = F.transform(starts, lambda i: F.slice(parts, i, _RUN))
        return _with(runs, lambda rs: _with(F.transform(rs, lambda r: total(F.transform(r, length))), lambda sizes: F.flatten(
            F.transform(rs, lambda r, i: fold(r, total(F.slice(sizes, 1, i))))
        )))

    return F.when(F.size(matches) > 0, _with(parts, by_run)).otherwise(none)


def scan_new(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for what the ledger lacks: blob_id, scanned (rule versions), spans.

    `versions` has a column text; a null text is the empty blob. One copy of
    each distinct text is kept before anything is scanned. Blobs without
    findings get a row too, so that they aren't scanned again.
    """
    blobs = versions.select(blob_id(F.col("text")).alias("blob_id"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = blobs.groupBy("blob_id").agg(F.first("text").alias("text"))
    wanted = F.array(*[F.lit(r.name) for r in rules])
    if ledger is None:
        todo = blobs.withColumn("scanned", wanted)
    else:
        seen = ledger.groupBy("blob_id").agg(F.flatten(F.collect_set("scanned")).alias("_seen"))
        unseen = F.array_except(wanted, F.coalesce("_seen", F.array().cast("array<string>")))
        todo = blobs.join(seen, "blob_id", "left").select("blob_id", "text", unseen.alias("scanned")).where(F.size("scanned") > 0)
    spans = [F.when(F.array_contains("scanned", r.name), rule_spans(F.col("text"), r)).otherwise(F.array().cast(T.ArrayType(SPAN))) for r in rules]
    return todo.select("blob_id", "scanned", F.concat(*spans).alias("spans"))


def findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of `versions` with `spans`: its blob's findings under the given rules, by start, then in the rules' order."""
    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))])
    current = F.filter(F.flatten(F.collect_list("spans")), lambda s: F.array_contains(F.array(*[F.lit(r.name) for r in rules]), s["rule"]))
    keyed = F.array_sort(F.transform(current, lambda s: F.struct(s["start"], rank[s["rule"]].alias("rank"), s["end"], s["rule"])))
    found = ledger.where(F.size("spans") > 0).groupBy("blob_id").agg(keyed.alias("spans"))
    joined = versions.drop("spans").withColumn("_blob", blob_id(F.col("text"))).join(found, F.col("_blob") == F.col("blob_id"), "left")
    none = F.array().cast(found.schema["spans"].dataType)
    return joined.drop("_blob", "blob_id").withColumn("spans", F.coalesce("spans", none))


def document_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in every document, scanned with a new ledger.

    One row per document: counts by kind, and all spans as kind:start:end joined
    by commas, with the SHA-256 of that string. Offsets are characters. Null
    texts have no secrets. Repeated rows and rows without an id each get their
    own result.
    """
    ledger = stored(scan_new(documents.select("text")), "secret_ledger")
    found = findings(documents.select("doc_id", "text"), ledger)
    kind = lambda s: F.substring_index(s["rule"], "@", 1)
    count = lambda name: F.size(F.filter("spans", lambda s: kind(s) == name)).cast("long").alias(f"n_{name}")
    joined = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(r.kind) for r in RULES], F.sha2(joined.cast("binary"), 256).alias("base_sha256"), joined.alias("spans"))
