"""Every job with a DuckDB restatement returns the same rows as the SQL.

Checked at sf0.01 and on the odd-rows copy of the tables (nulls, repeated rows
and repeated keys), which sits beside the scale folders.
"""

import os

import pytest

from pitwall.plans.sql import sql_restatements
from sqlcheck import compare, duck, job

CASES = sorted(sql_restatements().items())
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    got = job(name)(spark, data_dir).toPandas()
    want = duck(data_dir, sql)
    assert compare(got, want) == []
