"""Completing many exports with the providers they lead to."""

from __future__ import annotations

import json
import random

from cohortflow.operators.directory import complete_exports
from cohortflow.operators.rules import rules_for
from cohortflow.plans import directory
from tests.conftest import records_df, ref, resource

RULES = rules_for(families=directory.FAMILIES)


def plain(exports, store):
    """The same by following one record at a time. Only the paths that the made-up records use."""
    def leads(r):
        named = [r.get(k, {}).get("reference") for k in ("practitioner", "organization", "partOf", "managingOrganization")]
        named += [x["reference"] for k in ("location", "generalPractitioner") for x in r.get(k, [])]
        return {n.split("/_history/")[0] for n in named if n}

    out = set()
    for seq in {e[0] for e in exports}:
        own = [(r, origin) for s, r, origin in exports if s == seq]
        held = {f"{r['resourceType']}/{r['id']}" for r, _ in own}
        done = {r["practitioner"]["reference"] for r, o in own if o == "searched" and "practitioner" in r}
        todo, seen = [r for r, _ in own], set()
        while todo:
            r = todo.pop()
            new = {(k, "referenced") for k in leads(r) if k in store and k not in held}
            key = f"{r['resourceType']}/{r['id']}"
            if r["resourceType"] == "Practitioner" and key not in done:
                new |= {(k, "searched") for k, x in store.items() if x.get("practitioner", {}).get("reference") == key}
            for item in new - seen:
                seen.add(item)
                todo.append(store[item[0]])
        out |= {(seq, *item) for item in seen}
    return out


def made_up(seed):
    """A small source and three exports of it, with chains, cycles, missing targets and repeats."""
    rng = random.Random(seed)
    some = lambda kind: ref(f"{kind}/{rng.randrange(9)}" + rng.choice(["", "", "/_history/2"]))
    records = []
    for i in range(8):
        records += [resource("Practitioner", str(i)), resource("Location", str(i), partOf=some("Location")),
                    resource("Organization", str(i), partOf=some("Organization")),
                    resource("PractitionerRole", str(i), practitioner=ref(f"Practitioner/{rng.randrange(9)}"),
                             organization=some("Organization"), location=[some("Location")])]
    patients = [resource("Patient", str(i), generalPractitioner=[ref(f"Practitioner/{rng.randrange(9)}"), some("PractitionerRole")],
                         managingOrganization=some("Organization")) for i in range(4)]
    exports = [(seq, r, "export") for seq in (1, 2) for r in rng.sample(patients, 2) * 2]
    exports += [(2, r, rng.choice(["referenced", "searched"])) for r in rng.sample(records, 4)] + [(3, records[0], "export")]
    return records, exports


def exports_df(spark, exports):
    return spark.createDataFrame([(s, r["resourceType"], r["id"], o, json.dumps(r)) for s, r, o in exports],
                                 "export_seq int, resource_type string, id string, origin string, body string")


def test_every_export_gets_what_it_leads_to(spark):
    for seed in (1, 2):
        records, exports = made_up(seed)
        want = plain(exports, {f"{r['resourceType']}/{r['id']}": r for r in records})
        found = complete_exports(exports_df(spark, exports), records_df(spark, records), RULES)
        assert sorted(map(tuple, found.select("export_seq", "ref", "origin").collect())) == sorted(want)


def test_completed_exports_gain_nothing(spark, tmp_path):
    records, exports = made_up(3)
    records_df(spark, records).write.parquet(f"{tmp_path}/server_records.parquet")
    lines = [(s, f"{s:03d}.x/{r['resourceType']}.{'' if o == 'export' else o + '.'}001.ndjson", i, json.dumps(r))
             for i, (s, r, o) in enumerate(exports)]
    spark.createDataFrame(lines, "export_seq int, file_path string, line_no long, line string").write.parquet(
        f"{tmp_path}/export_lines.parquet")
    out = f"{tmp_path}/out"
    first = directory.complete_provider_directory(spark, str(tmp_path), out).collect()
    assert len(first) == spark.read.text(out).count() > 0
    assert directory.complete_provider_directory(spark, str(tmp_path), out).count() == 0
