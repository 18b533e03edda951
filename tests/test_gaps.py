"""Hydration gaps against a plain walk over the records, and the choice of task families."""

from __future__ import annotations

import json
import os
from collections import Counter

import pandas as pd
import pytest

from cohortflow.operators.rules import FAMILIES, RULES, chosen_families
from cohortflow.plans import exports, hydration


def _walk(node, steps):
    if not steps:
        return [node.get("reference")] if isinstance(node, dict) else []
    if not isinstance(node, dict):
        return []
    child = node.get(steps[0].removesuffix("[]"))
    children = child if isinstance(child, list) else [child]
    return [r for c in children for r in _walk(c, steps[1:])]


def _expected(root):
    table = lambda name: pd.read_parquet(f"{root}/{name}.parquet")
    held, named = set(), set()
    lines = table("export_lines")
    for seq, path, line in zip(lines.export_seq, lines.file_path, lines.line):
        if not path or path.endswith(".tmp") or "error/" in path or "deleted/" in path:
            continue
        try:
            record = json.loads(line)
        except (TypeError, ValueError):
            continue
        if not isinstance(record, dict) or not isinstance(record.get("resourceType"), str) or not isinstance(record.get("id"), str):
            continue
        held.add((seq, f"{record['resourceType']}/{record['id']}"))
        for rule in RULES:
            if rule.source == record["resourceType"]:
                for r in (r for p in rule.paths for r in _walk(record, p.split("."))):
                    if r and r.startswith(f"{rule.target}/"):
                        named.add((seq, rule.task, r.split("/_history/")[0]))
    stored, failed = set(table("server_records").ref), table("fetch_failures")
    retry = {r for r, again in zip(failed.reference, failed.retryable) if again is True or again == 1}
    found = {}
    for seq, task, key in named:
        place = 0 if (seq, key) in held else 1 if key in stored else 2 if key in retry else 3
        found.setdefault((seq, task), Counter())[place] += 1
    family = {r.task: r.family for r in RULES}
    return {(*k, family[k[1]], *(c[i] for i in range(4))) for k, c in found.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gaps_match_a_plain_walk(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    got = hydration.hydration_gaps(spark, root).collect()
    want = _expected(root)
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_families_are_chosen_by_name(spark, data_dir):
    assert chosen_families(None) == chosen_families(["ALL"]) == FAMILIES
    with pytest.raises(ValueError, match="meds"):
        chosen_families(["medication", "meds"])
    root = os.path.join(data_dir, "sf0.001")
    tasks = lambda *names: {r["task"] for r in exports.hydrate_export_folder(spark, root, families=names).collect()}
    assert tasks("medication") == {"medreq-med", "meddisp-med"}
    assert tasks("inline") == {"doc-inline", "dxr-inline"}
    assert tasks() == set()
