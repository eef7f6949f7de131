"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import math
import os

import duckdb

TABLES = [
    "spot_orders", "customers", "first_orders", "geo_regions", "leads", "lead_details", "lead_phones",
    "lead_attributions", "partner_months", "ledger_entries", "subscriptions", "app_sessions", "customer_phones",
]


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), 6)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def assert_matches(df, data_dir, sql):
    cols, expected = duck(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of(df)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    if got != exp:
        gs, es = set(got), set(exp)
        missing = sorted(es - gs, key=repr)[:5]
        extra = sorted(gs - es, key=repr)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; missing {missing}; extra {extra}")
