import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``root`` as a view under its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(root, f)}'")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return float(f"{v:.10g}")
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    key = lambda t: tuple((x is None, str(x)) for x in t)
    return sorted((tuple(_norm(v) for v in r) for r in pdf[list(cols)].itertuples(index=False)), key=key)


def same_rows(spark_df, duck_df) -> tuple[bool, str]:
    s = spark_df.toPandas()
    cols = list(s.columns)
    if sorted(cols) != sorted(duck_df.columns):
        return False, f"columns {cols} vs {list(duck_df.columns)}"
    a, b = rows_of(s, cols), rows_of(duck_df, cols)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, f"{len(a)} vs {len(b)} rows; spark only {list(sa - sb)[:2]}; sql only {list(sb - sa)[:2]}"
