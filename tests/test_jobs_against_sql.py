"""Each job with reference SQL returns exactly the rows DuckDB computes from
the same tables (doubles compared to 9 decimals)."""

import math
from collections import Counter

import duckdb
import pytest

from cadastra.plans import jobs
from cadastra.plans.oracles import ORACLE_SQL
from cadastra.sources.registry import REGISTRY_TABLES

DATASETS = ["sf0.01", "odd"]
# Jobs whose row order is part of the result.
ORDERED = {"sorted_min_gaps", "purchase_risk_preview"}
# Reference SQL named for what it computes, where the job's function differs.
JOB_OF = {"min_max_scale_vectors": "min_max_scale_embeddings"}


def _value(v):
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    return v


def _norm(row):
    return tuple(_value(v) for v in row)


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    root = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in (*REGISTRY_TABLES, "embeddings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    expected = [_norm(r) for r in con.execute(ORACLE_SQL[name]).fetchall()]
    got = [_norm(tuple(r)) for r in getattr(jobs, JOB_OF.get(name, name))(spark, root).collect()]
    if name in ORDERED:
        assert got == expected
    else:
        assert Counter(got) == Counter(expected)
