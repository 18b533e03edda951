"""Landed search-result pages and bulk-export manifests.

A search page is a ``searchset`` Bundle (or an OperationOutcome) with ``entry[].resource`` and
``link[]`` of ``relation`` and ``url``. A search is reassembled by walking each first page's
``next`` links, all at once, by jumps that double in length each round.

A bulk manifest lists the files of one export under ``output``, ``error`` and ``deleted``;
landed lines carry the url they were downloaded from (``source_url``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import fhir_lo, utc_instant
from cohortflow.session import checkpointed

PAGE_SCHEMA = (
    "resourceType string, "
    "link array<struct<relation:string, url:string>>, "
    "entry array<struct<resource:struct<resourceType:string, id:string>>>"
)
MANIFEST_SCHEMA = (
    "transactionTime string, "
    "output array<struct<type:string, url:string>>, "
    "error array<struct<type:string, url:string>>, "
    "deleted array<struct<type:string, url:string>>"
)
OK, NOT_BUNDLE, MISSING = "ok", "not_bundle", "missing"


def page_links(pages: DataFrame) -> DataFrame:
    """``(page_url, is_bundle, next_url)``: the url of a Bundle page's first ``next`` link with a url."""
    j = F.from_json("body", PAGE_SCHEMA)
    nexts = F.filter(F.coalesce(j["link"], F.array()), lambda l: (l["relation"] == "next") & l["url"].isNotNull())
    return pages.select(
        "page_url",
        F.coalesce(j["resourceType"] == "Bundle", F.lit(False)).alias("is_bundle"),
        F.get(nexts, 0)["url"].alias("next_url"),
    )


def unbundle(pages: DataFrame) -> DataFrame:
    """One row per entry with a resource of every Bundle page: ``page_url, pos, resource_type, id``."""
    j = F.from_json("body", PAGE_SCHEMA)
    bundles = pages.select("page_url", j.alias("j")).filter(F.col("j.resourceType") == "Bundle")
    entries = bundles.select("page_url", F.posexplode("j.entry").alias("pos", "e"))
    return entries.filter(F.col("e.resource").isNotNull()).select(
        "page_url", F.col("pos").cast("int").alias("pos"),
        F.col("e.resource.resourceType").alias("resource_type"), F.col("e.resource.id").alias("id"),
    )


def follow_pages(pages: DataFrame, starts: DataFrame) -> DataFrame:
    """Walk each search from its first page along ``next`` links.

    ``starts`` has ``page_url``. Returns ``(start_url, step, page_url, status)``: ``ok`` for a
    Bundle, ``not_bundle`` or ``missing`` (the url is not landed); the walk stops at either, at a
    page without a next link, or at a url already visited in the chain. Of pages landed twice
    under one url, one counts.

    Each page points to at most one next page, so a walk either ends at a page where it must
    stop or runs into a loop and stops after the loop's last new page. Jump tables give, for
    every page, the page ``2^k`` links ahead (an end page points to itself). From them follow
    the loop pages, each loop's length and the distance to the first loop page or end page, and
    so every walk's length; step ``i`` of a walk is reached by composing the jumps of ``i``'s
    bits. The number of rounds grows with the logarithm of the longest walk.
    """
    links = page_links(pages).groupBy("page_url").agg(F.max(F.struct("is_bundle", "next_url")).alias("p")).select(
        F.col("page_url").alias("node"), "p.*")
    firsts = starts.select(F.col("page_url").alias("node")).distinct()
    nodes = (
        links.select("node")
        .unionByName(links.select(F.col("next_url").alias("node")))
        .unionByName(firsts)
        .filter(F.col("node").isNotNull()).distinct()
    )
    base = checkpointed(
        nodes.join(links, "node", "left").select(
            "node",
            F.when(F.col("is_bundle").isNull(), F.lit(MISSING))
            .when(F.col("is_bundle"), F.lit(OK)).otherwise(F.lit(NOT_BUNDLE)).alias("status"),
            F.when(F.col("is_bundle"), F.col("next_url")).alias("succ"),
        )
    )
    jumps = _jump_tables(base)
    far = jumps[-1]
    # The last jump is longer than any way into a loop, so all it reaches are ends and loop pages.
    stops = far.select(F.col("to").alias("node")).distinct()
    on_loop = stops.join(base.filter(F.col("succ").isNotNull()), "node", "left_semi").join(
        far.select("node", F.col("low").alias("loop")), "node")
    stops = checkpointed(stops.join(on_loop, "node", "left").join(
        on_loop.groupBy("loop").agg(F.count(F.lit(1)).alias("loop_len")), "loop", "left").select("node", "loop_len"))

    # Each search's last page before an end or a loop, by jumps that get shorter.
    near = firsts.select("node", F.col("node").alias("cur"), F.lit(0).cast("long").alias("d"))
    stop = stops.select(F.col("node").alias("to"), F.lit(True).alias("stop"))
    for k in reversed(range(len(jumps))):
        ahead = jumps[k].join(stop, "to", "left").filter(F.col("stop").isNull()).select(
            F.col("node").alias("cur"), "to")
        near = near.join(ahead, "cur", "left").select(
            "node", F.coalesce("to", "cur").alias("cur"),
            (F.col("d") + F.when(F.col("to").isNotNull(), 1 << k).otherwise(0)).alias("d"))
    # From there one more link reaches the end, or the loop and all its pages.
    own = stops.select(F.col("node").alias("cur"), F.coalesce("loop_len", F.lit(1)).alias("own"))
    then = jumps[0].join(stops.withColumnRenamed("node", "to"), "to").select(
        F.col("node").alias("cur"), (F.coalesce("loop_len", F.lit(1)) + 1).alias("more"))
    lengths = near.join(own, "cur", "left").join(then, "cur").select(
        "node", (F.col("d") + F.coalesce("own", "more")).alias("length"))

    # Every step of every walk, then each step's page by composing jumps bit by bit.
    steps = checkpointed(lengths.select(
        F.col("node").alias("start_url"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1)).alias("step"),
        F.col("node").alias("cur"),
    ))
    for k, jump in enumerate(jumps[:-1]):
        ahead = jump.select(F.col("node").alias("cur"), F.col("to").alias("next_cur"))
        bit = F.shiftright(F.col("step"), k).bitwiseAND(1) == 1
        steps = steps.join(ahead, "cur").select(
            "start_url", "step", F.when(bit, F.col("next_cur")).otherwise(F.col("cur")).alias("cur"))
    return steps.join(base.select(F.col("node").alias("cur"), "status"), "cur").select(
        "start_url", F.col("step").cast("int").alias("step"), F.col("cur").alias("page_url"), "status"
    )


def _jump_tables(base: DataFrame) -> list[DataFrame]:
    """``(node, to, low)`` for jumps of 1, 2, 4, ... links; ``low`` is the smallest page passed.

    Doubling ends once it changes neither how many pages are still reached (every way into a
    loop or to an end is then shorter than a jump) nor any ``low`` (a jump then passes a whole
    loop, and its smallest page names the loop).
    """
    jumps = [checkpointed(base.select("node", F.coalesce("succ", "node").alias("to"), F.col("node").alias("low")))]
    reached = jumps[0].select("to").distinct().count()
    while True:
        a, b = jumps[-1].alias("a"), jumps[-1].alias("b")
        longer = checkpointed(a.join(b, F.col("a.to") == F.col("b.node")).select(
            F.col("a.node").alias("node"), F.col("b.to").alias("to"), F.least("a.low", "b.low").alias("low"),
            (F.col("b.low") < F.col("a.low")).alias("fell"),
        ))
        jumps.append(longer.drop("fell"))
        now, fell = longer.agg(F.countDistinct("to"), F.bool_or("fell")).first()
        if now == reached and not fell:
            return jumps
        reached = now


def first_pages(pages: DataFrame) -> DataFrame:
    """Pages that start a search: urls without a ``&page=`` part."""
    return pages.filter(~F.col("page_url").contains("&page=")).select("page_url")


def manifest_files(manifests: DataFrame, now: str) -> DataFrame:
    """``(manifest_url, export_seq, list_name, type, url, transaction_time)`` per listed file.

    ``transaction_time`` is the manifest's ``transactionTime`` in UTC, or ``now`` when it does
    not parse.
    """
    j = F.from_json("body", MANIFEST_SCHEMA)
    lists = F.array(*[
        F.struct(F.lit(name).alias("list_name"), F.coalesce(j[name], F.array()).alias("files"))
        for name in ("output", "error", "deleted")
    ])
    per_list = manifests.select(
        "manifest_url", "export_seq",
        F.coalesce(fhir_lo(j["transactionTime"]), utc_instant(now)).alias("transaction_time"),
        F.explode(lists).alias("l"),
    )
    return per_list.select(
        "manifest_url", "export_seq", "transaction_time", F.col("l.list_name").alias("list_name"),
        F.explode("l.files").alias("f"),
    ).select("manifest_url", "export_seq", "list_name", F.col("f.type").alias("type"),
             F.col("f.url").alias("url"), "transaction_time")
