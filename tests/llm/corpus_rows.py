SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string, count string, spans string"


def table(spark, rows):
    """Documents from (doc_id, text, source), with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, 7, "x", "y", "z", None) for i, t, s in rows], SCHEMA)


def rows_by_id(df):
    """Rows by doc_id, which must be unique."""
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found
