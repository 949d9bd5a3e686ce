"""Helpers that compare a Spark result with a DuckDB statement."""

from __future__ import annotations

import json
import math
import os
from datetime import timezone

import duckdb
import pandas as pd

TABLES = ["listings", "daily_prices", "quote_lines", "share_line_bars", "quote_uploads"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        text = v.isoformat()
        return text[:-9] if text.endswith("T00:00:00") else text
    if isinstance(v, (int, str, bool)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records: list[dict], columns: list[str]) -> list[str]:
    out = [json.dumps([_norm(r[c]) for c in columns], default=str, sort_keys=True)
           for r in records]
    return sorted(out)


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def pandas_rows(pdf: pd.DataFrame) -> list[dict]:
    return pdf.to_dict("records")


def assert_same(spark_df, pdf: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or spark_df.columns
    got = rows_of(spark_rows(spark_df), columns)
    want = rows_of(pandas_rows(pdf), columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
