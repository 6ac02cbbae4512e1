"""Every job that states its result as DuckDB SQL must agree with it on the sf0.01 tables."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from crashlens.plans import classification, evaluation, exploration, quality, receipts

MODULES = [quality, exploration, evaluation, classification, receipts]
TABLES = ("accident_reports", "report_receipts", "report_extract_lines", "model_scores", "model_parameters", "tuning_grid")


def _pairs():
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(module, attr), id=f"{module.__name__.split('.')[-1]}.{fn.__name__}")


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 6) + 0.0
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:  # pandas reads DuckDB's dates as timestamps
        return dt.datetime(v.year, v.month, v.day)
    return v


def _rows(df):
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("job, sql", list(_pairs()))
def test_job_matches_reference_sql(spark, sf_dir, duck, job, sql, tmp_path):
    kwargs = {"output_root": str(tmp_path)} if "output_root" in job.__code__.co_varnames else {}
    got_df = job(spark, sf_dir, **kwargs)
    got = got_df.toPandas()
    want = duck.execute(sql).df()
    assert list(want.columns) == got_df.columns
    assert len(got) > 0
    assert _rows(got) == _rows(want)
