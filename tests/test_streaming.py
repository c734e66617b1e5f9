"""The streaming rebuild over landed results produces the full feature table, and a rerun adds nothing."""

import os
import tempfile

from pitwall.plans.features import build_feature_table
from pitwall.sources.landing import ingest_sessions
from pitwall.sources.tables import read_table
from pitwall.streaming.incremental import read_features, stream_feature_updates
from sqlcheck import compare


def test_stream_rebuilds_landed_events(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    raw = {t: read_table(spark, data, r) for t, r in (("laps", "lap_times"), ("results", "session_results"), ("weather", "weather_samples"))}
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed, out, ckpt = (os.path.join(scratch, p) for p in ("landed", "features", "stream"))
    ingest_sessions(spark, raw, read_table(spark, data, "session_manifest"), landed)
    stream_feature_updates(spark, landed, out, ckpt)
    full = build_feature_table(raw["laps"], raw["results"], raw["weather"]).toPandas()
    assert compare(read_features(spark, out).toPandas(), full) == []
    files_before = sorted(os.listdir(out))
    stream_feature_updates(spark, landed, out, ckpt)
    assert sorted(os.listdir(out)) == files_before
