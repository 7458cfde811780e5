"""Compare a Spark result with a DuckDB result as multisets of rows."""

import math

import duckdb
import pandas as pd

TABLES = ["crm_leads", "call_transcripts", "email_threads", "model_replies", "score_writes",
          "webhook_events", "rep_pools", "signal_queries"]


class DuckResult:
    def __init__(self, columns, records):
        self.columns = columns
        self.records = records


def duck_frame(sql: str, data_dir: str) -> DuckResult:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return DuckResult([d[0] for d in cur.description], cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(result: DuckResult) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in rec) for rec in result.records), key=repr)


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is None \
                    and hasattr(v, "hour"):
                vals.append(pd.Timestamp(v).isoformat())
            else:
                vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)
