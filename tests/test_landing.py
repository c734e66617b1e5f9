"""Stores keep what they hold: sessions are replaced one by one, and earlier results stay readable."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall.plans import cleaning
from pitwall.sources import landing
from pitwall.sources.schemas import SESSION_RESULTS
from pitwall.sources.tables import read_table


@pytest.fixture()
def results(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.001"), "session_results")


def stored(spark, path):
    return landing.read_store(spark, path, SESSION_RESULTS)


def test_landing_again_replaces_a_session(spark, results):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "results")
    landing.replace_sessions(spark, results, path, SESSION_RESULTS)
    landing.replace_sessions(spark, results, path, SESSION_RESULTS)
    assert stored(spark, path).exceptAll(results).count() == 0 == results.exceptAll(stored(spark, path)).count()
    one = results.select(*landing.SK).orderBy(*landing.SK).limit(1)
    again = results.join(one, landing.SK, "left_semi").withColumn("Points", F.lit(-1.0)).limit(1)
    landing.replace_sessions(spark, again, path, SESSION_RESULTS)
    others = results.join(one, landing.SK, "left_anti")
    assert stored(spark, path).where("Points = -1").count() == 1
    assert stored(spark, path).count() == 1 + others.count()


def test_landing_never_changes_older_files_and_a_damaged_one_is_an_error(spark, results):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "results")
    landing.replace_sessions(spark, results, path, SESSION_RESULTS)
    # A file damaged on purpose.
    folder = next(d for d, _, names in os.walk(path) if "year=" in d and any(x.endswith(".parquet") for x in names))
    with open(os.path.join(folder, "part-damaged.parquet"), "wb") as f:
        f.write(b"PAR1 no footer")
    files = lambda: {os.path.join(d, x): os.path.getmtime(os.path.join(d, x)) for d, _, names in os.walk(path) for x in names}
    before = files()
    landing.replace_sessions(spark, results.limit(5), path, SESSION_RESULTS)
    assert before.items() < files().items()
    with pytest.raises(Exception, match="part-damaged"):
        stored(spark, path).collect()


@pytest.mark.parametrize("job", [cleaning.stitch_manifests, cleaning.select_result_columns, cleaning.select_lap_columns, cleaning.ingest_sessions])
def test_a_second_run_leaves_the_first_result_readable(spark, data_root, job):
    data = os.path.join(data_root, "sf0.001")
    first = job(spark, data)
    second = job(spark, data)
    rows = [sorted(map(repr, x.collect())) for x in (first, second)]
    assert rows[0] and rows[0] == rows[1]
