"""CSV source and sink in the order system's export dialect.

UTF-8, a header row, values kept with their surrounding spaces, fields quoted when they hold the separator, a quote or
a line break, quotes doubled inside quoted fields, NULL as an unquoted empty
field and an empty string as "". Columns bind by position to a declared
schema; nothing is inferred.

Reading uses a sentinel NULL marker so that a quoted empty string stays an
empty string while an unquoted empty field still reads as NULL. `multi_line`
allows quoted line breaks; it stops Spark from splitting a single file, so
large exports should be written as many files (Spark's writer does).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
#: Files may leave the fraction of a second out.
_READ_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
_NULL_SENTINEL = "\u0000"


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as CSV with a header; NULL as an unquoted empty field."""
    (
        df.write.mode(mode)
        .options(
            header=True,
            escape='"',
            quote='"',
            encoding="UTF-8",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            timestampNTZFormat=TIMESTAMP_FORMAT,
            timestampFormat=TIMESTAMP_FORMAT,
            dateFormat="yyyy-MM-dd",
        )
        .csv(path)
    )


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header into `schema`, binding columns by position.

    FAILFAST makes a value that does not parse as its declared type fail the
    read; every column is in the schema, so every column is parsed.
    """
    return (
        spark.read.schema(schema)
        .options(
            header=True,
            enforceSchema=True,
            escape='"',
            quote='"',
            encoding="UTF-8",
            multiLine=multi_line,
            mode="FAILFAST",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            nullValue=_NULL_SENTINEL,
            timestampNTZFormat=_READ_FORMAT,
            timestampFormat=_READ_FORMAT,
            dateFormat="yyyy-MM-dd",
        )
        .csv(path)
    )


#: Column that marks a text row with too few or too many fields.
BAD_FIELDS = "_bad_fields"


def csv_text_scan(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV with a header as text, binding columns by position, so that one bad value doesn't fail the file."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, BAD_FIELDS]])
    options = dict(header=True, enforceSchema=True, escape='"', quote='"', encoding="UTF-8", multiLine=True, nullValue=_NULL_SENTINEL)
    return spark.read.schema(schema).options(**options, mode="PERMISSIVE", columnNameOfCorruptRecord=BAD_FIELDS).csv(path)


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as CSV under `path` and read it back with the same schema."""
    csv_sink(df, path)
    return csv_scan(df.sparkSession, path, df.schema)
