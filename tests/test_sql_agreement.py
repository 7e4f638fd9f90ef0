"""Every job with DuckDB SQL returns the same rows as that SQL.

Runs over the dirty sample tables (nulls, repeated rows and keys) and the
0.01 scale tables.  Clock columns (audit and ingestion times) are ignored;
JSON text columns are compared by parsed value.
"""

import os

import pytest

from cartlake import jobs, steps
from cartlake.plans.duckdb_sql import QUERY_SQL
from tests import compare

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    con = compare.duck(base)
    job = getattr(jobs, name, None) or getattr(steps, name)
    df = job(spark, base)
    columns, spark_only, sql_only = compare.diff(df, con, QUERY_SQL[name], json_columns=("products", "element"))
    assert not spark_only and not sql_only, (
        f"{name}: {sum(spark_only.values())} rows only in Spark, {sum(sql_only.values())} only in SQL; "
        f"e.g. {list(spark_only)[:2]} / {list(sql_only)[:2]}"
    )
