"""The pooled folder: which files it holds, their names and their lines."""

from __future__ import annotations

import gzip
import json
import os

from cohortflow.plans import pooled


def _archive(spark, folder, lines, contexts):
    """Made-up exports as the landed tables."""
    spark.createDataFrame([(*r, None) for r in lines], "export_seq int, file_path string, line_no long, line string, "
                          "source_url string").write.parquet(f"{folder}/export_lines.parquet")
    spark.createDataFrame(contexts, "export_seq int, folder string, context string").write.parquet(
        f"{folder}/export_contexts.parquet")


def test_pool_holds_the_files_of_active_exports(spark, tmp_path):
    patient, condition = ('{"resourceType":"%s","id":"%s"}' % (t, i) for t, i in (("Patient", "p"), ("Condition", "c")))
    context = lambda types, **more: json.dumps({"complete": True, "done": {t: "2024-01-01T00:00:00Z" for t in types}} | more)
    _archive(spark, tmp_path, [
        (1, "001.a/Patient.000.ndjson", 1, patient),
        (1, "001.a/Condition.000.ndjson.gz", 1, "{broken"), (1, "001.a/Condition.000.ndjson.gz", 2, condition),
        (1, "001.a/Condition.000.ndjson.gz", 3, condition), (1, "001.a/log.ndjson", 1, '{"event":"x"}'),
        (1, "001.a/error/OperationOutcome.000.ndjson", 1, patient), (1, "001.a/Patient.001.ndjson.tmp", 1, patient),
        (2, "002.b/Odd name.ndjson", 1, patient), (3, "003.c/Condition.000.ndjson", 1, condition),
    ], [(1, "001.a", context(["Patient", "Condition"])), (2, "002.b", context(["Patient"])),
        (3, "003.c", context(["Condition"], since="2023-01-01", sinceResources=["Condition"]))])
    want = [("Condition.001.ndjson.gz", "001.a/Condition.000.ndjson.gz", 2),
            ("Condition.002.ndjson", "003.c/Condition.000.ndjson", 1), ("Patient.001.ndjson", "002.b/Odd name.ndjson", 1)]
    out = str(tmp_path / "out")
    for _ in range(2):
        assert sorted(map(tuple, pooled.publish_pooled_folder(spark, str(tmp_path), out).collect())) == want
    folders = [r["folder"] for r in spark.read.parquet(f"{out}/published").orderBy("published_at").collect()]
    assert len(set(folders)) == 2
    assert all(sorted(os.listdir(f)) == sorted(name for name, *_ in want) for f in folders)
