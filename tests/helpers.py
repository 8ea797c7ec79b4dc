"""Shared test helpers: DuckDB reference results and row comparison."""

import math
import os

TABLES = (
    "school_census",
    "class_census",
    "student_assessment",
    "exam_candidates",
    "exam_booklets",
    "exam_answer_keys",
    "municipalities",
    "source_files",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = round(x, 3)
        out.append((x is None, str(type(x)), x if x is not None else 0))
    return tuple(out)


def _same(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, data_dir, sql, rel=1e-9):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    cols, expected = duck_rows(data_dir, sql)
    assert [c for c in df.columns] == cols, (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    got.sort(key=_key)
    exp.sort(key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_same(a, b, rel) for a, b in zip(g, e)), (g, e)
