"""Each cleaning query against its DuckDB reference SQL over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from zonecast.plans import clean

SQL_DIR = Path(__file__).resolve().parents[1] / "zonecast" / "plans" / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(6)
        if df[c].dtype.kind == "M":
            df[c] = df[c].astype("datetime64[us]")
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def _same(a: pd.DataFrame, b: pd.DataFrame) -> bool:
    if a.shape != b.shape:
        return False
    for c in a.columns:
        x, y = a[c].to_numpy(), b[c].to_numpy()
        eq = (x == y) | (pd.isna(x) & pd.isna(y))
        if not np.asarray(eq, dtype=bool).all():
            return False
    return True


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data = data_root / folder
    if not (data / "booking_requests.parquet").exists():
        pytest.skip(f"no booking_requests in {folder}")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW booking_requests AS SELECT * FROM '{data}/booking_requests.parquet'")
    want = con.sql((SQL_DIR / f"{name}.sql").read_text()).df()
    got = getattr(clean, name)(spark, str(data)).toPandas()
    assert _same(_norm(got), _norm(want[got.columns]))
