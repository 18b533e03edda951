"""Published snapshots: which records and files they hold, and what readers see meanwhile."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from cohortflow.operators import history as H
from cohortflow.sources import lines as L
from tests.conftest import lines_df


def _record(rid, updated=None, **fields):
    return json.dumps({"resourceType": "Patient", "id": rid, "meta": {"lastUpdated": updated}} | fields, ensure_ascii=False)


def _land(lines, folder):
    lines.write.mode("overwrite").parquet(f"{folder}/export_lines.parquet")


def test_ties_go_to_the_greatest_text_and_repeats_count_once(spark):
    day = "2024-01-02T00:00:00Z"
    rows = [(1, "001.a/x.ndjson", 1, _record("a", day, note="z")), (2, "002.b/x.ndjson", 1, _record("a", day, note="b")),
            (2, "002.b/x.ndjson", 2, _record("a", day, note="é")), (2, "002.b/x.ndjson", 3, _record("a", day, note="c")),
            (3, "003.c/x.ndjson", 1, _record("a")), (1, "001.a/x.ndjson", 2, _record("b"))]
    lines = L.resource_lines(lines_df(spark, rows + rows[-1:]))
    found = H.with_lines(H.newest_versions(lines), lines).select("id", "line").distinct().collect()
    assert sorted(map(tuple, found)) == [("a", rows[2][3]), ("b", rows[5][3])]


def test_versions_are_grouped_without_their_texts(spark, monkeypatch):
    seen, write = [], H.checkpointed
    monkeypatch.setattr(H, "checkpointed", lambda df: seen.append(df._jdf.queryExecution().optimizedPlan()) or write(df))
    H.newest_versions(L.resource_lines(lines_df(spark, [(1, "001.a/x.ndjson", 1, _record("a"))])))
    node = seen[0]
    while node.nodeName() != "Aggregate":
        node = node.children().head()
    assert "line#" not in node.children().head().output().mkString(",")
