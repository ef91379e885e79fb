"""CSV round trip, warehouse export and partitioned JDBC reads."""

import datetime as dt
import uuid
from collections import Counter

from cargoscope import jobs
from cargoscope.schema import TABLES
from cargoscope.sources.csv import csv_round_trip
from cargoscope.sources.export import export_warehouse
from cargoscope.sources.tables import read_table


def test_csv_round_trip_keeps_odd_values(spark, scratch):
    # made-up account rows with separators, quotes, line breaks, padding, empty strings and NULLs
    rows = [
        (1, 'Acme, "Best" LLP', "", "a@x", None, "line1\nline2", " Almaty ", "Kazakhstan", dt.datetime(2020, 1, 1, 1, 2, 3, 456789), None, 1),
        (2, "ТОО «Қарабұлақ»", None, "b@x", "", "  ", "", "Kazakhstan", dt.datetime(2021, 2, 3), dt.datetime(2022, 3, 4, 5, 6, 7), 2),
        (2, "ТОО «Қарабұлақ»", None, "b@x", "", "  ", "", "Kazakhstan", dt.datetime(2021, 2, 3), dt.datetime(2022, 3, 4, 5, 6, 7), 2),
        (3, "x" * 300, "\\", "c@x", "\r\n", None, None, None, dt.datetime(2019, 12, 31, 23, 59, 59), None, None),
    ]
    df = spark.createDataFrame(rows, TABLES["client_accounts"].schema)
    back = csv_round_trip(df, scratch)
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


def test_csv_round_trip_of_real_accounts(spark, data_dir, scratch):
    df = read_table(spark, f"{data_dir}/odd", "client_accounts")
    back = csv_round_trip(df, scratch)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())


def test_export_writes_every_table_and_counts_it(spark, data_dir, scratch):
    tables = jobs.dwh(spark, f"{data_dir}/sf0.001")
    counts = {r["table_name"]: r["row_count"] for r in export_warehouse(spark, tables, scratch).collect()}
    assert set(counts) == set(tables) and "migration_errors" not in counts
    for name, df in tables.items():
        assert counts[name] == df.count()
        assert spark.read.parquet(f"{scratch}/{name}").count() == counts[name]
    csv_counts = {r["table_name"]: r["row_count"] for r in export_warehouse(spark, tables, scratch + "-csv", fmt="csv").collect()}
    assert csv_counts == counts


def test_csv_export_counts_rows_with_quotes_and_line_breaks(spark, scratch):
    rows = spark.createDataFrame([(1, 'a "b"\nc'), (2, 'x,"\n"'), (3, ""), (4, None)], "id long, text string")
    assert [tuple(r) for r in export_warehouse(spark, {"notes": rows}, scratch, "csv").collect()] == [("notes", 4)]
