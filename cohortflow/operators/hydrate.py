"""Hydration: follow references from held records to the records they name.

The remote server is a table: where a per-reference client would send one request per
reference, we join the distinct missing keys against a ``store`` of records once per round.

* :func:`reference_edges` reads every reference at the rule paths in one pass over the rows
  (one ``from_json`` per source type, evaluated only for rows of that type) and one explode.
* :func:`resolve_targets` gives each missing key a status: found, temporarily failing, or
  absent.
* :func:`hydrate` runs rounds until nothing new is found. Only keys cross each round (a
  narrow, distinct frame); the loop checkpoints the round's new rows to the shared checkpoint
  folder, so lineage stays short and a lost executor recomputes at most one round. The driver
  only learns whether a round added anything.
"""

from __future__ import annotations

import functools
import logging
import time
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.fhir import ALREADY_DONE, FATAL_ERROR, NEWLY_DONE, RETRY_ERROR
from cohortflow.functions.refs import strip_history, typed_key
from cohortflow.operators.rules import REVERSE_ROLE_TASK, RULES, Rule
from cohortflow.session import checkpointed

log = logging.getLogger(__name__)

EDGE_TYPE = "array<struct<task:string, path:string, target_type:string, pos:int, reference:string>>"
_POS_REF = "array<struct<pos:int, reference:string>>"

# Origin of records a task adds, named as their landed files are.
TASK_ORIGIN = {"obs-members": "members", "dxr-results": "results", "pract-practrole": "searched"}


def origin_of_task(task: Column) -> Column:
    out = F.lit("referenced")
    for task_name, origin in TASK_ORIGIN.items():
        out = F.when(task == task_name, F.lit(origin)).otherwise(out)
    return out


def _steps(path: str) -> list[tuple[str, bool]]:
    return [(s[:-2], True) if s.endswith("[]") else (s, False) for s in path.split(".")]


def _tree(paths: Sequence[str]) -> dict:
    root: dict = {}
    for path in paths:
        node = root
        steps = _steps(path)
        for i, (name, is_list) in enumerate(steps):
            entry = node.setdefault(name, {"list": is_list, "leaf": False, "children": {}})
            entry["list"] = entry["list"] or is_list
            if i == len(steps) - 1:
                entry["leaf"] = True
            node = entry["children"]
    return root


def _ddl(tree: dict) -> str:
    fields = []
    for name, entry in tree.items():
        inner = [_ddl(entry["children"])] if entry["children"] else []
        if entry["leaf"]:
            inner.append("reference:string")
        struct = "struct<" + ", ".join(f for f in inner if f) + ">"
        fields.append(f"`{name}`:{'array<' + struct + '>' if entry['list'] else struct}")
    return ", ".join(fields)


def path_schema(paths: Sequence[str]) -> str:
    """Spark DDL that parses only the elements the paths walk (plus ``id``)."""
    return "struct<id:string, " + _ddl(_tree(paths)) + ">"


def _walk(node: Column, steps: list[tuple[str, bool]], pos: Column | None, leaf, empty: Column) -> Column:
    """Array of ``leaf(reference_struct, pos)`` values at the end of ``steps`` from ``node``.

    A list step walks every element (the first list sets ``pos``); a missing step at any level
    gives an empty array, never null.
    """
    if not steps:
        return leaf(node, pos if pos is not None else F.lit(0))
    name, is_list = steps[0]
    child = node[name]
    if is_list:
        walked = F.transform(
            child, lambda x, i: F.coalesce(_walk(x, steps[1:], i if pos is None else pos, leaf, empty), empty)
        )
        return F.coalesce(F.flatten(walked), empty)
    return F.coalesce(_walk(child, steps[1:], pos, leaf, empty), empty)


def path_references(parsed: Column, path: str) -> Column:
    """``array<struct<pos, reference>>`` of non-empty references at one path of a parsed row."""
    empty = F.array().cast(_POS_REF)

    def leaf(node: Column, pos: Column) -> Column:
        return F.array(F.struct(pos.cast("int").alias("pos"), node["reference"].alias("reference")))

    refs = F.coalesce(_walk(parsed, _steps(path), None, leaf, empty), empty)
    return F.filter(refs, lambda r: r["reference"].isNotNull() & (r["reference"] != ""))


@functools.lru_cache(maxsize=64)
def _edge_expressions(rules: tuple[Rule, ...], json_col: str, path_prefix: bool, context: int):
    """A rule set's parsed columns, and the edge array and source id read from them, built once
    per session.

    Building them takes thousands of calls into the JVM, so a loop that reads edges every
    round reuses them; ``context`` keys the cache to the running Spark context.
    """
    by_source: dict[str, dict[str, list[Rule]]] = {}
    for r in rules:
        for p in r.paths:
            by_source.setdefault(r.source, {}).setdefault(p, []).append(r)
    if not by_source:
        raise ValueError("No rules given")
    rt = F.col("resource_type")
    empty = F.array().cast(EDGE_TYPE)
    parses, edges, ids = [], [], []
    for source, by_path in by_source.items():
        parses.append(F.when(rt == source, F.from_json(F.col(json_col), path_schema(sorted(by_path)))).alias(source))
        parsed = F.col(f"parsed.{source}")
        parts = []
        for p, path_rules in by_path.items():
            label = f"{source}.{p}" if path_prefix else p

            # One walk per path, giving an edge for every rule that reads it.
            def leaf(node: Column, pos: Column, path_rules=path_rules, label=label) -> Column:
                return F.array(*[
                    F.struct(F.lit(r.task).alias("task"), F.lit(label).alias("path"),
                             F.lit(r.target).alias("target_type"), pos.cast("int").alias("pos"),
                             node["reference"].alias("reference"))
                    for r in path_rules
                ])

            parts.append(F.coalesce(_walk(parsed, _steps(p), None, leaf, empty), empty))
        arr = F.concat(*parts) if len(parts) > 1 else parts[0]
        arr = F.filter(arr, lambda e: e["reference"].isNotNull() & (e["reference"] != ""))
        edges.append(F.when(rt == source, arr))
        ids.append(parsed["id"])
    return parses, F.coalesce(*edges).cast(EDGE_TYPE), F.coalesce(*ids), tuple(by_source)


def reference_edges(rows: DataFrame, rules: Sequence[Rule] = RULES, json_col: str = "body",
                    path_prefix: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """One row per non-empty reference at the rules' paths.

    Columns: ``task, source_type, source_id, source_ref, path, pos, reference, target_type,
    target_key``. ``target_key`` is ``Type/id`` when the reference names the rule's target
    type (history suffix removed), else null. With ``path_prefix`` the path reads
    ``Type.element[]``; the ``carry`` columns of ``rows`` follow. Every source row is parsed once, for only the elements its type's
    rules walk, and exploded once.
    """
    context = id(rows.sparkSession.sparkContext)
    parses, edges, parsed_id, sources = _edge_expressions(tuple(rules), json_col, path_prefix, context)
    rt = F.col("resource_type")
    # A struct with one field per source type holds the parsed row, and the paths are walked from
    # there. Exploding it as a single element keeps Spark from repeating the parse for each path.
    parsed = rows.filter(rt.isin(*sources)).select(
        rt, *carry, F.explode(F.array(F.struct(*parses))).alias("parsed"))
    exploded = parsed.select(
        rt.alias("source_type"), parsed_id.alias("source_id"), edges.alias("edges"), *carry,
    ).select("source_type", "source_id", *carry, F.explode("edges").alias("e"))
    return exploded.select(
        "e.task", "source_type", "source_id",
        F.concat_ws("/", "source_type", "source_id").alias("source_ref"),
        "e.path", "e.pos", "e.reference", "e.target_type",
        typed_key(F.col("e.reference"), F.col("e.target_type")).alias("target_key"), *carry,
    )


def missing_references(edges: DataFrame, held: DataFrame | None) -> DataFrame:
    """Distinct ``target_key`` of followable edges that ``held.ref`` does not contain."""
    keys = edges.filter(F.col("target_key").isNotNull()).select("target_key").distinct()
    if held is None:
        return keys
    return keys.join(held.select(F.col("ref").alias("target_key")), "target_key", "left_anti")


def resolve_targets(keys: DataFrame, store: DataFrame, failures: DataFrame | None = None) -> DataFrame:
    """Add ``status`` to ``target_key`` rows: ``newly_done`` when the store holds the key,
    ``retry_error`` when a fetch of it failed temporarily, else ``fatal_error``; also ``found``."""
    held = store.select(F.col("ref").alias("target_key")).withColumn("found", F.lit(True))
    return _key_statuses(keys.join(held, "target_key", "left"), failures)


def _key_statuses(looked: DataFrame, failures: DataFrame | None) -> DataFrame:
    """``status`` of keys whose ``found`` flag (true or null) comes from a store lookup."""
    out = looked
    if failures is not None:
        out = out.join(
            failures.select(F.col("reference").alias("target_key"), F.col("retryable")),
            "target_key", "left",
        )
    else:
        out = out.withColumn("retryable", F.lit(None).cast("boolean"))
    found = F.coalesce(F.col("found"), F.lit(False))
    return out.withColumn("found", found).withColumn(
        "status",
        F.when(found, F.lit(NEWLY_DONE))
        .when(F.coalesce(F.col("retryable"), F.lit(False)), F.lit(RETRY_ERROR))
        .otherwise(F.lit(FATAL_ERROR)),
    )


def item_statuses(edges: DataFrame, store: DataFrame, failures: DataFrame | None = None,
                  held: DataFrame | None = None) -> DataFrame:
    """Per-reference outcomes: the first mention of a key (lowest source ref, then task and
    position) carries its resolution; later mentions and held keys are ``already_done``.

    The first mention is a ``min`` per key, so a key named by millions of rows is reduced by
    partial aggregation instead of being sorted in one task.
    """
    items = edges.filter(F.col("target_key").isNotNull())
    resolved = resolve_targets(first_mentions(items), store, failures)
    return _item_statuses(items, resolved, held)


def first_mentions(items: DataFrame) -> DataFrame:
    """``(target_key, first)``: the lowest ``(source_ref, task, pos)`` naming each key."""
    return items.groupBy("target_key").agg(F.min(F.struct("source_ref", "task", "pos")).alias("first"))


def reference_gaps(edges: DataFrame, held: DataFrame, store: DataFrame, failures: DataFrame) -> DataFrame:
    """Per export and task, the distinct targets that references name, by where they can be had.

    ``edges (export_seq, task, target_key)``, ``held (export_seq, ref)``, ``store (ref)`` and ``failures
    (reference, retryable)``. A target counts once: in ``n_held`` if the export holds it, in
    ``n_obtainable`` if the store does, in ``n_retry`` if fetching it failed for now, else in ``n_lost``.
    """
    targets = edges.filter("target_key is not null").select("export_seq", "task", F.col("target_key").alias("ref")).distinct()
    found = (
        targets.join(held.select("export_seq", "ref", F.lit(True).alias("held")).distinct(), ["export_seq", "ref"], "left")
        .join(store.select("ref", F.lit(True).alias("stored")).distinct(), "ref", "left")
        .join(failures.filter("retryable").select(F.col("reference").alias("ref"), F.lit(True).alias("retry")).distinct(), "ref", "left"))
    place = F.when(F.col("held"), "held").when(F.col("stored"), "obtainable").when(F.col("retry"), "retry").otherwise("lost")
    return found.groupBy("export_seq", "task").agg(
        *(F.count_if(place == p).alias(f"n_{p}") for p in ("held", "obtainable", "retry", "lost")))


def _item_statuses(items: DataFrame, resolved: DataFrame, held: DataFrame | None) -> DataFrame:
    if held is not None:
        resolved = resolved.join(
            held.select(F.col("ref").alias("target_key")).withColumn("held", F.lit(True)),
            "target_key", "left",
        )
    else:
        resolved = resolved.withColumn("held", F.lit(None).cast("boolean"))
    joined = items.join(resolved.select("target_key", "first", "status", "held"), "target_key")
    is_first = F.struct("source_ref", "task", "pos") == F.col("first")
    return joined.withColumn(
        "status",
        F.when(F.coalesce(F.col("held"), F.lit(False)) | ~is_first, F.lit(ALREADY_DONE)).otherwise(F.col("status")),
    ).drop("first", "held")


def _checkpoint(df: DataFrame) -> DataFrame:
    return checkpointed(df)


def reverse_roles(practitioner_keys: DataFrame, store: DataFrame) -> DataFrame:
    """Store PractitionerRole rows whose ``practitioner`` names one of the keys (``ref`` column)."""
    roles = store.filter(F.col("resource_type") == "PractitionerRole").withColumn(
        "pract_key", typed_key(F.get_json_object("body", "$.practitioner.reference"), "Practitioner")
    )
    return roles.join(
        practitioner_keys.select(F.col("ref").alias("pract_key")).distinct(), "pract_key", "left_semi"
    ).drop("pract_key")


def hydrate(sources: DataFrame, store: DataFrame, rules: Sequence[Rule] = RULES,
            held: DataFrame | None = None, failures: DataFrame | None = None,
            reverse: bool = True, searched: DataFrame | None = None,
            json_col: str = "body", report: bool = True):
    """Follow the rules from ``sources`` to a fixpoint.

    ``sources`` and ``store`` are ``(ref, resource_type, body)`` frames (``json_col`` names the
    JSON column of ``sources``); ``held`` adds keys already present elsewhere. With
    ``reverse``, every held or added Practitioner is searched once for the roles that point at
    it; ``searched`` (``ref`` of Practitioners) names those searched before. A role found that
    way is added with origin ``searched`` even when it is also held as ``referenced``.

    Returns ``(added, outcomes)``: ``added`` holds each newly found store row once per origin
    with the ``task`` that first reached it; ``outcomes`` holds one row per reference with its
    status, or is None without ``report``. The rounds end when one adds nothing: keys held are
    never added again.
    """
    src = sources.select("ref", "resource_type", F.col(json_col).alias("body"))
    # Only the rules' target types can be added: on a store partitioned by type the scan of
    # every round reads just those partitions.
    targets = {r.target for r in rules} | ({"PractitionerRole"} if reverse else set())
    store = store.filter(F.col("resource_type").isin(*sorted(targets)))
    # So only keys of those types need to be known as held.
    held_refs = src.filter(F.col("resource_type").isin(*sorted(targets))).select("ref")
    if held is not None:
        held_refs = held_refs.unionByName(held.select("ref"))
    # Keys held so far, as a list of written tables: each round adds the rows it found.
    have_parts = [_checkpoint(held_refs.distinct())]
    rule_sources = {r.source for r in rules}
    want_roles = reverse and any(r.target == "Practitioner" for r in rules)
    searched_parts = [searched.select("ref")] if searched is not None else []
    # Practitioners held at the start are searched in the first round.
    to_search = have_parts[0].filter(F.col("ref").startswith("Practitioner/"))
    frontier = src
    added_parts, outcome_parts = [], []
    for round_no in count():
        round_start = time.perf_counter()
        have = _union(have_parts, None).distinct()
        edges = reference_edges(frontier.filter(F.col("resource_type").isin(*rule_sources)), rules)
        items = edges.filter(F.col("target_key").isNotNull())
        # The round's distinct keys meet the store once, bodies included: one scan of the
        # target types per round serves both the statuses and the rows to add.
        stored = store.select(F.col("ref").alias("target_key"), F.col("resource_type").alias("found_type"),
                              "body", F.lit(True).alias("found"))
        named = first_mentions(items).join(
            have.select(F.col("ref").alias("target_key"), F.lit(True).alias("is_held")), "target_key", "left")
        if round_no:
            # Later rounds name few keys. Written first, they are known to be few and go to the store's
            # rows, so that the bodies of all others stay where they are.
            named = _checkpoint(named)
            stored = stored.join(named.select("target_key"), "target_key", "left_semi")
        looked = _checkpoint(named.join(stored, "target_key", "left"))
        if report:
            resolved = _key_statuses(looked.select("target_key", "first", "found"), failures)
            outcome_parts.append(_checkpoint(_item_statuses(items, resolved, have)))
        found = looked.filter(F.col("found") & F.col("is_held").isNull()).select(
            F.col("target_key").alias("ref"), F.col("found_type").alias("resource_type"), "body",
            F.col("first.task").alias("task"),
        )
        if want_roles:
            practs = found.filter(F.col("resource_type") == "Practitioner").select("ref")
            if to_search is not None:
                practs = practs.unionByName(to_search)
            if searched_parts:
                practs = practs.join(_union(searched_parts, None), "ref", "left_anti")
            roles = reverse_roles(practs.distinct(), store).select(
                "ref", "resource_type", "body", F.lit(REVERSE_ROLE_TASK).alias("task")
            )
            found = found.unionByName(roles)
        found = _checkpoint(found.withColumn("origin", origin_of_task(F.col("task"))))
        n_found = found.count()
        log.info("hydration round %d: %d rows added in %.1fs", round_no + 1, n_found,
                 time.perf_counter() - round_start)
        if want_roles:
            # Every Practitioner found this round has now been searched.
            searched_parts.append(found.filter(F.col("resource_type") == "Practitioner").select("ref"))
            if to_search is not None:
                searched_parts.append(to_search)
                to_search = None
        if n_found == 0:
            break
        added_parts.append(found)
        # Roles found again by the reverse search are not followed twice.
        frontier = found.join(have, "ref", "left_anti").select("ref", "resource_type", "body")
        have_parts.append(found.select("ref"))
    added = _union(added_parts, found)
    return added, _union(outcome_parts, None)


def _union(parts, empty):
    if not parts:
        return empty.limit(0) if empty is not None else None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def closure_depths(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first reach over ``edges (src, dst)`` from ``starts (node)``.

    Returns ``(node, depth)`` with the fewest hops from any start; cycles end because reached
    nodes are removed from each new frontier. The edge table is written once; each round
    writes only its new nodes.
    """
    edges = _checkpoint(edges.select(F.col("src").alias("node"), "dst").distinct())
    parts = [_checkpoint(starts.select("node").distinct().withColumn("depth", F.lit(0)))]
    frontier = parts[0]
    for depth in count(1):
        visited = _union(parts, None).select("node")
        nxt = _checkpoint(
            frontier.join(edges, "node")
            .select(F.col("dst").alias("node")).distinct()
            .join(visited, "node", "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        if nxt.count() == 0:
            return _union(parts, None)
        parts.append(nxt)
        frontier = nxt


def ancestor_pairs(edges: DataFrame) -> DataFrame:
    """All ``(node, ancestor, depth)`` over ``edges (src, dst)`` (dst is the parent), with the
    fewest hops; a node on a cycle lists itself."""
    edges = _checkpoint(edges.select(F.col("src").alias("ancestor"), "dst").distinct())
    parts = [_checkpoint(edges.select(F.col("ancestor").alias("node"), F.col("dst").alias("ancestor"))
                         .withColumn("depth", F.lit(1)))]
    frontier = parts[0]
    for depth in count(2):
        visited = _union(parts, None).select("node", "ancestor")
        nxt = _checkpoint(
            frontier.join(edges, "ancestor")
            .select("node", F.col("dst").alias("ancestor")).distinct()
            .join(visited, ["node", "ancestor"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        if nxt.count() == 0:
            return _union(parts, None)
        parts.append(nxt)
        frontier = nxt


def same_type_edges(rows: DataFrame, element: str, target_type: str) -> DataFrame:
    """``(src, dst)`` keys for a single-reference element of rows of ``target_type``."""
    ref = F.get_json_object("body", f"$.{element}.reference")
    return (
        rows.filter(F.col("resource_type") == target_type)
        .select(F.col("ref").alias("src"), typed_key(ref, target_type).alias("dst"))
        .filter(F.col("dst").isNotNull())
        .distinct()
    )


__all__ = [
    "reference_edges", "missing_references", "resolve_targets", "item_statuses", "hydrate",
    "closure_depths", "ancestor_pairs", "same_type_edges", "reverse_roles", "strip_history",
]
