"""Completing many exports at once with the records they lead to.

Following references for one export after the other would read the store once for each. Here all
exports move together: the store's references become a table of links between records, built once,
and each round takes every export's newest records one link further. A record that many exports lead
to is looked up once for all of them in a round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.refs import typed_key
from cohortflow.operators.hydrate import reference_edges
from cohortflow.operators.rules import Rule
from cohortflow.session import checkpointed

REFERENCED, SEARCHED = "referenced", "searched"
ROLE, PRACTITIONER = "PractitionerRole", "Practitioner"


def store_links(store: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``ref, target, origin``: where each record of ``store`` that the rules can add leads to.

    A reference leads to its target if the store holds it. A practitioner also leads to the roles that
    name it, as a search for them would.
    """
    own = store.filter(F.col("resource_type").isin(*sorted({r.target for r in rules} | {ROLE})))
    held = own.select(F.col("ref").alias("target"))
    named = reference_edges(own.select("resource_type", "body"), rules).select(
        F.col("source_ref").alias("ref"), F.col("target_key").alias("target")).distinct().join(held, "target", "left_semi")
    role_of = typed_key(F.get_json_object("body", "$.practitioner.reference"), PRACTITIONER)
    roles = own.filter(F.col("resource_type") == ROLE).select(role_of.alias("ref"), F.col("ref").alias("target"))
    return named.select("ref", "target", F.lit(REFERENCED).alias("origin")).unionByName(
        roles.filter("ref is not null").distinct().withColumn("origin", F.lit(SEARCHED)))


def complete_exports(exports: DataFrame, store: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``export_seq, ref, origin`` for each record of ``store`` that an export leads to and lacks.

    ``exports`` has ``export_seq, resource_type, id, origin, body``, all records of all exports. A
    record that references lead to is added, as ``referenced``, if its export doesn't hold it. Roles
    of each practitioner held or added are added as ``searched``, held or not, unless a searched role
    of that export already names the practitioner. Added records are followed in turn until nothing
    is new; cycles end, and repeated records change nothing.
    """
    targets = sorted({r.target for r in rules} | {ROLE})
    links = checkpointed(store_links(store, rules))
    held = checkpointed(exports.filter(F.col("resource_type").isin(*targets)).select(
        "export_seq", F.concat_ws("/", "resource_type", "id").alias("ref")).distinct())
    role_of = typed_key(F.get_json_object("body", "$.practitioner.reference"), PRACTITIONER)
    searched = checkpointed(exports.filter((F.col("resource_type") == ROLE) & (F.col("origin") == SEARCHED)).select(
        "export_seq", role_of.alias("ref")).filter("ref is not null").distinct())
    named = reference_edges(exports.select("export_seq", "resource_type", "body"), rules, carry=["export_seq"])
    known = store.filter(F.col("resource_type").isin(*targets)).select("ref")
    first = named.select("export_seq", F.col("target_key").alias("ref")).filter("ref is not null").distinct().join(
        known, "ref", "left_semi").withColumn("origin", F.lit(REFERENCED))
    practitioners = held.filter(F.col("ref").startswith(f"{PRACTITIONER}/"))
    reached = first.unionByName(_follow(practitioners, links.filter(F.col("origin") == SEARCHED), searched))
    added = []
    while True:
        new = reached.join(held.withColumn("origin", F.lit(REFERENCED)), ["export_seq", "ref", "origin"], "left_anti")
        for part in added:
            new = new.join(part, ["export_seq", "ref", "origin"], "left_anti")
        new = checkpointed(new)
        if new.isEmpty():
            break
        # A record added for the second time, with the other origin, leads nowhere new.
        frontier = new.select("export_seq", "ref").distinct()
        for part in added:
            frontier = frontier.join(part, ["export_seq", "ref"], "left_anti")
        reached = _follow(frontier, links, searched)
        added.append(new)
    out = new
    for part in added:
        out = out.unionByName(part)
    return out


def _follow(records: DataFrame, links: DataFrame, searched: DataFrame) -> DataFrame:
    """Where the records lead, without the roles of practitioners that were ``searched`` before."""
    done = searched.withColumn("origin", F.lit(SEARCHED))
    return records.join(links, "ref").join(done, ["export_seq", "ref", "origin"], "left_anti").select(
        "export_seq", F.col("target").alias("ref"), "origin").distinct()
