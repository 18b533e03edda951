"""Landed lines whose records embed very large documents."""

from __future__ import annotations

from pyspark.sql import functions as F
from cohortflow.sources import lines as L
from tests.conftest import lines_df


def test_long_records_are_read_and_broken_ones_reported(spark):
    # Made-up Binary records of 135 million characters, the second one cut off.
    start = '{"resourceType":"Binary","id":"b","data":"'
    heads = lines_df(spark, [(1, "001.a/Binary.001.ndjson", 1, '"}'), (1, "001.a/Binary.001.ndjson", 2, "")])
    rows = heads.withColumn(
        "line", F.concat(F.lit(start), F.expr("repeat('A', 135000000)"), F.col("line")))
    kinds = {r["line_no"]: (r["kind"], r["code"]) for r in L.split_errors(rows).select("line_no", "kind", "code").collect()}
    assert kinds == {1: ("resource", None), 2: ("error", "exception")}
    assert [r["line_no"] for r in L.resource_lines(rows).select("line_no").collect()] == [1]
