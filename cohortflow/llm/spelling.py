"""Grouping of spelling variants: rare words and the frequent words one edit away from them.

Pivotal grams find the pairs. A word's bigrams are ordered from rare to common over all words. Its
prefix is its three rarest bigrams, and its pivots are two that don't overlap, the rarest such pair
by dynamic programming. One edit can spoil only one of two pivots, so of two words one edit apart,
the one whose prefix ends earlier has a pivot in the prefix of the other: its first pivot if the
edit comes after that, else its second. Words meet there only if they also share the letters that
such an edit leaves around the pivot, and only words that meet are compared, letter by letter.

A table of at most 8,100 bigrams, those of 90 letters, is all that goes to every task.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import map_arrow, text_slices
from cohortflow.session import checkpointed

MIN_CHARS = 6
MIN_COUNT = 5
# How many times as frequent as a word its form must be.
RATIO = 5
PREFIX = 3
PIVOTS = 2
# How many letters from its start words must share if an edit comes after them.
SHARED = 6
LETTER = "[a-zÀ-ÿ]"
# How many letters of words an index holds before it passes them on.
BATCH_CHARS = 1 << 20


def word_counts(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the runs of letters in all texts, A-Z as lower case, of at least ``min_chars``
    characters and ``min_count`` occurrences. A null text has none; repeated rows count each time."""

    # Runs that are too short are skipped here, so they are neither copied nor counted.
    runs = re.compile(f"{LETTER}{{{max(min_chars, 1)},}}")

    def count(batches):
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                found = Counter()
                for own in texts:
                    # As bytes, only A-Z change.
                    found.update(runs.findall(own.lower().decode(errors="replace")))
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    found = map_arrow(docs.select(F.col(text).alias("text")), count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def pivots(grams: list[tuple[int, int]], picks: int = PIVOTS) -> list[int]:
    """The places of ``picks`` bigrams that don't overlap, with the lowest sum of ranks.

    ``grams`` lists ``(place, rank)`` by place. ``best[i]`` is the best choice among the first ``i``.
    """
    places = [p for p, _ in grams]
    best = [(0, [])] * (len(grams) + 1)
    for _ in range(picks):
        longer = [(float("inf"), [])]
        for place, rank in grams:
            cost, chosen = best[bisect_right(places, place - 2)]
            longer.append(min(longer[-1], (cost + rank, [*chosen, place]), key=lambda x: x[0]))
        best = longer
    return best[-1][1]


def signature(word: str, ranks: dict[str, int]) -> tuple[int, list[int], list[tuple[int, int]]]:
    """The highest rank in the word's prefix, the places of its pivots and its prefix as
    ``(place, rank)``. Equal bigrams are in the prefix together."""
    grams = [(i, ranks[word[i:i + 2]]) for i in range(len(word) - 1)]
    last = sorted(r for _, r in grams)[PREFIX - 1]
    prefix = [g for g in grams if g[1] <= last]
    return last, pivots(prefix), prefix


def meeting_keys(word: str, place: int, shifts: tuple[int, ...] = (0,)) -> list[int]:
    """Checksums of the letters that one edit after the bigram at ``place`` leaves in ``word``.

    These are the letters up to the bigram. If they are few, either the first ``SHARED`` letters stay,
    or all after those do. ``shifts`` lists how much further on the latter start in this word than in
    the one it is to meet: 1 if that one is a letter shorter, -1 if it is longer.
    """
    start = word[:place + 2]
    left = [start] if len(start) >= SHARED else [
        word[:SHARED], *(f"{start} {word[SHARED + shift:]}" for shift in shifts)]
    return [crc32(text.encode(), place) for text in left]


def near_words(words: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n``: each pair of ``words (word, n)`` that differ by one inserted, deleted or
    replaced character, once, with ``a < b``. Words have four characters or more."""
    grams = words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    ranks = {r["gram"]: i for i, r in enumerate(
        grams.groupBy("gram").count().orderBy("count", "gram").collect())}

    def entries(word, n):
        last, chosen, prefix = signature(word, ranks)
        # An edit before a bigram is one after it in the reversed word.
        back, end = word[::-1], len(word) - 2
        for place, _ in prefix:
            for key in meeting_keys(word, place) + meeting_keys(back, end - place):
                yield False, key, last, word, n
        for key in meeting_keys(word, chosen[0], (-1, 0, 1)) + meeting_keys(back, end - chosen[1], (-1, 0, 1)):
            yield True, key, last, word, n

    def index(batches):
        for batch in batches:
            rows, held = [], 0
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                for row in entries(word, n):
                    rows.append(row)
                    held += len(word)
                    if held >= BATCH_CHARS:
                        yield record_batch(rows)
                        rows, held = [], 0
            yield record_batch(rows)

    def record_batch(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
            (pa.bool_(), pa.int64(), pa.int32(), pa.string(), pa.int64()))], names=names)

    schema = "pivot boolean, key long, last int, word string, n long"
    names = [c.split()[0] for c in schema.split(", ")]
    indexed = checkpointed(map_arrow(words, index, schema))
    probe = indexed.filter("pivot").withColumnsRenamed({"word": "a", "n": "a_n", "last": "a_last"})
    held = indexed.filter("not pivot").withColumnsRenamed({"word": "b", "n": "b_n", "last": "b_last"})
    met = probe.join(held, "key").filter(
        (F.col("a_last") <= F.col("b_last")) & (F.levenshtein("a", "b", 1) == 1))
    first, second = F.struct(F.col("a").alias("word"), F.col("a_n").alias("n")), F.struct(
        F.col("b").alias("word"), F.col("b_n").alias("n"))
    return met.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b")).distinct().select(
        F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms (word, form)``: the word that a chain of forms ends at.

    Each round doubles the length of the chains that are followed.
    """
    links = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = checkpointed(links.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = links.filter("moved").limit(1).count()
        links = links.drop("moved")
        if not moved:
            return links


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of ``words (word, n)``.

    ``form`` is the most frequent word that is one edit away, the first in code-point order of equal
    ones, if it is at least ``ratio`` times as frequent; else null. ``root`` is where the forms of
    forms end, the word itself if it has none. ``n_near`` counts all words one edit away. Words are
    distinct; a table without rows gives none.
    """
    words = checkpointed(words)
    pairs = checkpointed(near_words(words))
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("near")).alias("other")
                        ).unionAll(pairs.select("b", F.struct(-F.col("a_n"), "a")))
    nearest = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    formed = F.col("n") * ratio <= -F.col("best.less")
    found = checkpointed(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("best.near")).alias("form"), F.when(formed, -F.col("best.less")).alias("form_n")))
    roots = follow_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
