"""Collection Bundles: each patient's records packed into numbered ``collection`` Bundles.

Entries are joined as text, so every record keeps its exact JSON. A patient may own a large
share of all rows, so no task ever numbers or packs all of one patient's records: the rows are
sorted across tasks, each task numbers its own, and the counts of the tasks before it give a
record its place. A Bundle then holds a fixed number of records at most.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.session import checkpointed

ENTRIES = 1000


def bundle_collections(rows: DataFrame, timestamp: str, key: str = "patient_id",
                       entries: int = ENTRIES) -> DataFrame:
    """``(key, part, n_entries, bundle)`` for ``rows`` with ``ref`` and ``body``.

    A patient's records fill parts of ``entries`` in code point order of ``ref``; parts count
    from 1 and the last one holds the rest. Repeated rows are entries of their own.
    """
    # The id of a row holds its task and its place within the task.
    placed = checkpointed(
        rows.select(key, "ref", "body").repartitionByRange(key, "ref").sortWithinPartitions(key, "ref", "body")
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("task", F.shiftright("at", 33)))
    earlier = Window.partitionBy(key).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(key, "task").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        key, "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    place = F.col("at") + F.col("shift")
    head = f'{{"resourceType":"Bundle","type":"collection","timestamp":{json.dumps(timestamp)},"entry":['
    packed = (
        placed.join(runs, [key, "task"])
        .groupBy(key, (F.floor(place / entries) + 1).cast("int").alias("part"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "body"))).alias("rows")))
    return packed.select(
        key, "part", F.size("rows").cast("long").alias("n_entries"),
        F.concat(
            F.lit(head),
            F.array_join(F.transform("rows", lambda e: F.concat(F.lit('{"resource":'), e["body"], F.lit("}"))), ","),
            F.lit("]}"),
        ).alias("bundle"))
