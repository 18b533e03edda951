"""Jobs that write folders: what they write reads back whole."""

from __future__ import annotations

import base64
import json

from pyspark.sql import functions as F

from cohortflow.plans import ingest
from cohortflow.plans.common import records


def test_write_resources_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "resources")
    counts = {r["resource_type"]: r["n_rows"] for r in ingest.write_resources(spark, sf001, out=out).collect()}
    back = spark.read.text(out)
    want = records(spark, sf001).select("resource_type", F.col("body").alias("value"))
    assert back.count() == want.count() == sum(counts.values())
    assert back.select("resource_type", "value").exceptAll(want).count() == 0
    assert want.exceptAll(back.select("resource_type", "value")).count() == 0
