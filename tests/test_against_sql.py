"""Jobs over the sample feeds against plain SQL statements of the same result, run in DuckDB.

Rows are compared as multisets, so duplicates must agree too. The odd-rows sample (nulls, repeats,
repeated keys) runs where it is present next to the scales, except for the statements over the whole
pipeline, which are checked on the smallest scale only to keep the suite short.
"""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from farelink.plans import jobs
from farelink.plans.oracle import ORACLE_SQL, PIPELINE_SQL


def _folders(root: str, name: str) -> list[str]:
    """sf0.001 always; the odd-rows sample too, except for the statements over the whole pipeline."""
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd) and name not in PIPELINE_SQL:
        out.append(odd)
    return out


@pytest.fixture(scope="module", autouse=True)
def one_run_per_folder():
    """Jobs over the same folder share one pipeline run, so the suite builds each stage once."""
    built = {}
    original = jobs._run

    def shared(spark, root, **kw):
        key = (root, tuple(sorted(kw.items())))
        if key not in built:
            built[key] = original(spark, root, **kw)
        return built[key]

    jobs._run = shared
    yield
    jobs._run = original


@pytest.fixture(scope="module")
def views():
    cache = {}

    def get(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for f in os.listdir(folder):
                if f.endswith(".parquet"):
                    con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
            cache[folder] = con
        return cache[folder]

    return get


def _compare(spark, views, name, folder) -> int:
    df = getattr(jobs, name)(spark, folder)
    got = collections.Counter(tuple(r) for r in df.collect())
    sql = f"SELECT {', '.join(df.columns)} FROM ({ORACLE_SQL[name]}) q"
    want = collections.Counter(tuple(r) for r in views(folder).execute(sql).fetchall())
    assert got == want, f"{name} differs on {os.path.basename(folder)}"
    return sum(got.values())


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_equals_sql(spark, data_root, views, name):
    folders = _folders(data_root, name)
    rows = sum(_compare(spark, views, name, f) for f in folders)
    odd = os.path.join(data_root, "odd")
    if rows == 0 and odd not in folders and os.path.isdir(odd):
        # Two empty results prove nothing: a rule that finds no ride on the smallest scale is
        # checked on the odd-rows sample, which is larger.
        rows = _compare(spark, views, name, odd)
    assert rows > 0
