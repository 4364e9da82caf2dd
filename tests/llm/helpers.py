"""Small tables for the corpus tests."""

import duckdb

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **more):
    """Rows with ids 0, 1, ... and the given texts; ``more`` gives the other columns as lists."""
    rows = [
        (i, t, more.get("lang", [None] * len(texts))[i], more.get("source", [None] * len(texts))[i], None if t is None else len(t))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


def by_id(df, key="doc_id"):
    rows = [r.asDict(recursive=True) for r in df.collect()]
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def statement_rows(data_dir, sql, tables=("documents",)):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return sorted(con.execute(sql).fetchall(), key=str)
