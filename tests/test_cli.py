"""The command line runs a batch job and a streaming job end to end."""

from __future__ import annotations

import os

from curbwatch.__main__ import main
from curbwatch.sources import versioned


def test_cli_runs_batch_and_stream_jobs(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    assert main(["publish-feed", "--tables", tables, "--out", scratch]) == 0
    feed = spark.read.parquet(versioned.latest_path(spark, os.path.join(scratch, "feed")))
    assert feed.count() == spark.read.parquet(os.path.join(tables, "reports.parquet")).count()
    stream_out = os.path.join(scratch, "live")
    assert main(["live-count", "--tables", tables, "--out", stream_out]) == 0
    assert versioned.latest_path(spark, os.path.join(stream_out, "tables", "count")) is not None
