"""Language-model scores by prediction by partial matching (PPM).

The model is a trie of byte contexts, pretrained on the corpus. Each byte of a text, and the text's
end, is predicted from the six bytes before it, across words and lines. If that context never saw the
byte, the model escapes to the context one byte shorter, and so on down to none. The chance to escape
follows from how many different bytes a context saw, and a shorter context leaves out
those that the longer one saw: they would have been predicted there. Beside this model stands an
adaptive one, the words that the text itself held so far, with a fixed small weight.

Nothing that grows with the corpus is sent to every task. Each task sums the distinct windows, a
byte and the six before it, of a few megabytes of text. These lists are dealt out by context, so that
a branch of the trie meets in one place; there the windows are scored and the scores go back to the
lists that asked for them. Contexts that hold more than one in ``SHARE`` of all bytes would make hot
branches. They are cut off as the top of the trie, which every task gets, and the branches below them
are dealt out on their own. A sample says which contexts these are; their counts come from all texts.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import group_arrow, map_arrow, table, text_slices
from cohortflow.session import checkpointed

ORDER = 6
# What each different byte of a context gives up to the escape.
GIVEN = 0.3
ADAPTIVE = 1 / 32
SHARE = 2048
# Texts, and characters of each, that show which contexts are frequent.
SAMPLE, SAMPLE_CHARS = 2048, 4096
SLICE = 6 << 20
SHARD = 8 << 20
# Windows whose scores are looked up at a time.
PART = 1 << 18
# Scores travel as whole steps of this size.
STEP = 1 / 2048
# Bytes that UTF-8 never uses: the end of a text, and the gap between listed words.
END, GAP = b"\xff", b"\xfe"
# White space and ends, between words.
_BREAKS = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r " + END))
_MIX = np.uint64(0x9E3779B97F4A7C15)
TOP, WINDOWS, WORDS, TEXTS = range(4)


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One number for each byte of the texts and their ends, and how many each text has.

    From the highest byte down, a number holds the six bytes before, nearest first, the length of
    the context and the byte itself.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    flat = np.frombuffer(b"".join(END * ORDER + t + END for t in texts), np.uint8)
    inside = np.ones(len(flat), bool)
    inside[((np.cumsum(sizes + ORDER) - sizes - ORDER)[:, None] + np.arange(ORDER)).ravel()] = False
    out = np.empty((sizes.sum(), 8), np.uint8)
    out[:, 0], out[:, 1] = flat[inside], ORDER
    for i in range(1, ORDER + 1):
        out[:, 8 - i] = flat[:-i][inside[i:]]
    return out.view("<u8").ravel(), sizes


def _changes(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before; the first does."""
    out = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=out[1:])
    return out


def shorten(found: np.ndarray, length: int) -> np.ndarray:
    """The windows with a context of only ``length`` bytes."""
    return found & np.uint64((1 << 64) - (1 << 64 - 8 * length) | 0xFF) | np.uint64(length << 8)


def _among(values: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in the sorted list, and where."""
    at = np.minimum(np.searchsorted(listed, values), max(len(listed) - 1, 0))
    return (listed[at] == values if len(listed) else np.zeros(len(values), bool)), at


class Level(NamedTuple):
    """What the contexts of one length say: an element for each different window, sorted.

    ``n`` counts the byte in its context, ``total`` all bytes there and ``kinds`` the different ones.
    ``low`` is the byte's probability in shorter contexts, without the bytes seen in this one.
    """

    window: np.ndarray
    n: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    low: np.ndarray


def chance(n: np.ndarray, total: np.ndarray, kinds: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The probability of a byte in a context: from its own count, or by escaping to ``low``."""
    total = np.maximum(total, GIVEN)
    return np.where(n > 0, (n - GIVEN) / total, np.where(kinds > 0, GIVEN * kinds / total, 1) * low)


def next_level(window: np.ndarray, n: np.ndarray, shorter: Level | None, up: np.ndarray | None) -> Level:
    """The level of these sorted windows with counts ``n``, given that of one byte less and where
    each window stands there."""
    new = np.diff(window >> np.uint64(8), prepend=np.uint64(0)) > 0
    new[:1] = True
    context = np.cumsum(new) - 1
    seen = n > 0
    total, kinds = np.bincount(context, n)[context], np.bincount(context, seen)[context]
    if shorter is None:
        return Level(window, n, total, kinds, 1 / np.maximum(256 - kinds, 1))
    n_up = shorter.n[up]
    # Bytes seen here are excluded there.
    left = shorter.total[up] - np.bincount(context, np.where(seen, n_up, 0))[context]
    low = chance(n_up, left, shorter.kinds[up] - kinds, shorter.low[up])
    return Level(window, n, total, kinds, low)


def top_levels(window: np.ndarray, n: np.ndarray) -> Level:
    """The levels of the trie's top as one, sorted. It holds the frequent contexts whole."""
    length, levels = window >> np.uint64(8) & np.uint64(0xFF), []
    for i in range(ORDER + 1):
        own = np.flatnonzero(length == i)
        if len(own):
            own = own[np.argsort(window[own])]
            up = np.searchsorted(levels[-1].window, shorten(window[own], i - 1)) if i else None
            levels.append(next_level(window[own], n[own], levels[-1] if i else None, up))
    if not levels:
        return Level(np.zeros(0, np.uint64), *[np.zeros(0)] * 4)
    joined = [np.concatenate(x) for x in zip(*levels)]
    order = np.argsort(joined[0])
    return Level(*(x[order] for x in joined))


def score_windows(found: np.ndarray, counts: np.ndarray, top: Level) -> np.ndarray:
    """Log10 probability of each window's byte after those before it.

    The windows are all those of some branches below the trie's ``top``, repeated or not, with their
    counts in the training texts, which may be zero.
    """
    window, at = np.unique(found, return_inverse=True)
    n, levels = np.bincount(at, counts), []
    for length in range(ORDER, -1, -1):
        shorter, up = np.unique(shorten(window, length - 1), return_inverse=True) if length else (None, None)
        levels.append((window, n, up))
        window, n = shorter, np.bincount(up, n) if length else None
    level = None
    while levels:
        window, n, up = levels.pop()
        level = next_level(window, n, level, up)
        known, place = _among(window, top.window)
        if known.any():
            place = place[known]
            for own, whole in zip(level[1:], top[1:]):
                own[known] = whole[place]
    return np.log10(chance(*level[1:]))[at]


def frequent_contexts(texts: list[bytes]) -> np.ndarray:
    """The contexts of each length that hold at least one in ``SHARE`` of all bytes, sorted. The
    empty context is always one."""
    found = windows(texts)[0]
    out = [np.zeros(1, np.uint64)]
    for length in range(1, ORDER + 1):
        context, n = np.unique(shorten(found, length) >> np.uint64(8), return_counts=True)
        out.append(context[n * SHARE >= len(found)])
    return np.sort(np.concatenate(out))


def _stretches(own: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The length of each frequent context, and where its windows start and stop among the sorted ones."""
    length = frequent & np.uint64(0xFF)
    first = frequent >> np.uint64(8) << np.uint64(16)
    last = first | ~np.uint64(0) >> np.uint64(8) * length
    return length, np.searchsorted(own, first), np.searchsorted(own, last, "right")


def top_windows(own: np.ndarray, counts: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows of the frequent contexts of every length, and their counts, from sorted distinct windows."""
    tops = []
    for context, start, stop in zip(frequent, *_stretches(own, frequent)[1:]):
        byte = (own[start:stop] & np.uint64(0xFF)).astype(np.int64)
        seen = np.flatnonzero(np.bincount(byte))
        tops.append((context << np.uint64(8) | seen.astype(np.uint64), np.bincount(byte, counts[start:stop])[seen]))
    windows_, sums = zip(*tops)
    return np.concatenate(windows_), np.concatenate(sums)


def count_windows(found: np.ndarray, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct windows, sorted, and how often each is ``learnt``."""
    key = found.astype("<u8")
    low = key.view(np.uint8).reshape(-1, 8)
    # The byte takes the place of the length, which is the same for all, and the flag that of the byte.
    low[:, 1], low[:, 0] = low[:, 0], learnt
    key.sort()
    flags = low[:, 0].copy()
    low[:, 0] = 0
    starts = np.flatnonzero(_changes(key))
    own = key[starts]
    low = own.view(np.uint8).reshape(-1, 8)
    low[:, 0], low[:, 1] = low[:, 1], ORDER
    return own, np.add.reduceat(flags, starts, dtype=np.uint32)


def deal_windows(own: np.ndarray, frequent: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each of the sorted distinct windows, and the order that sorts them by shard.

    A branch starts with a window's first context that isn't frequent. Windows without one are all
    in the top, so any shard can score them.
    """
    _, start, stop = _stretches(own, frequent)
    # Frequent contexts lie within shorter ones, so their number is the length of the next context.
    inside = np.cumsum(np.bincount(start, minlength=len(own) + 1) - np.bincount(stop, minlength=len(own) + 1))[:-1]
    kept = np.array([(1 << 64) - (1 << 64 - 8 * min(i, ORDER)) for i in range(ORDER + 2)], np.uint64)
    branch = own & kept[inside] | inside.astype(np.uint64)
    shard = ((branch * _MIX >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)
    return shard, np.argsort(shard, kind="stable")


def spread_scores(found: np.ndarray, scores: np.ndarray, frequent: np.ndarray, shards: int) -> np.ndarray:
    """The score of each window, repeated or not, from those of the distinct ones by shard."""
    listed = np.sort(found)
    listed = listed[_changes(listed)]
    own = np.empty(len(listed), scores.dtype)
    own[deal_windows(listed, frequent, shards)[1]] = scores
    out = np.empty(len(found), scores.dtype)
    # Parts that fit a processor's cache are sorted faster, and take less memory.
    for start in range(0, len(found), PART):
        part = found[start:start + PART]
        order = np.argsort(part)
        part = part[order]
        new = _changes(part)
        out[start:start + PART][order] = own[np.searchsorted(listed, part[new])][np.cumsum(new) - 1]
    return out


def _tell_apart(flat: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, which are the runs of bytes ``inside``, each word's place among them, and
    where it starts."""
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    ends = np.concatenate([[0], np.cumsum(edge[1::2] - edge[::2])])
    words = pa.Array.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(flat[inside])])
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), edge[::2]


def deal_words(texts: list[bytes], shards: int):
    """The distinct words of the texts by shard, their shards, and each text's places among them."""
    flat = np.frombuffer(END.join(texts) + END, np.uint8)
    words, at, starts = _tell_apart(flat, ~_BREAKS[flat])
    _, bounds, joined = words.buffers()
    bounds, joined = np.frombuffer(bounds, np.int64)[:len(words) + 1].tolist(), joined.to_pybytes() if joined else b""
    listed = [joined[a:b] for a, b in zip(bounds, bounds[1:])]
    shard = np.fromiter(map(zlib.crc32, listed), np.int64, len(listed)) % shards
    order = np.argsort(shard, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    places = np.split(place[at], np.searchsorted(starts, ends[:-1]))
    return [listed[i] for i in order.tolist()], shard[order], places


def with_repeats(texts: list[bytes], scores: np.ndarray, places: list[np.ndarray]) -> np.ndarray:
    """The log10 probability of each text from those of its bytes and end, each word predicted by the
    model and, with weight ``ADAPTIVE``, by its share of the words before it.

    ``scores`` are those of all texts in turn, ``places`` tell each text's words apart.
    """
    flat = np.frombuffer(END.join(texts) + END, np.uint8)
    inside = ~_BREAKS[flat]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    sums = np.zeros(len(scores) + 1)
    np.cumsum(scores, out=sums[1:])
    word = sums[edge[1::2]] - sums[edge[::2]]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    whole = np.diff(sums[ends], prepend=0)
    del flat, inside, edge, sums
    size = np.fromiter(map(len, places), np.int64, len(places))
    text = np.repeat(np.arange(len(texts)), size)
    before = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
    # How often each word stood earlier in its text: its place among equal ones.
    key = text << 32 | np.concatenate([*places, np.zeros(0, np.int64)])
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    earlier = np.empty(len(key), np.int64)
    earlier[order] = np.arange(len(key)) - np.repeat(starts, np.diff(starts, append=len(key)))
    mixed = word + np.log10(1 - ADAPTIVE) * (before > 0)
    again = earlier > 0
    share = ADAPTIVE * earlier[again] / before[again]
    mixed[again] = np.logaddexp2(mixed[again] / np.log10(2), np.log2(share)) * np.log10(2)
    return whole + np.bincount(text, mixed - word, len(texts))


def _squeeze(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(data)


def _expand(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones."""
    return _squeeze(values.view(np.uint8).reshape(len(values), -1).T.tobytes())


def _unpack(packed: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(_expand(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack_windows(values: np.ndarray) -> bytes:
    """Sorted windows as their steps, which are small."""
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_windows(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64), dtype=np.uint64)


def _pack_words(words: list[bytes]) -> bytes:
    return _squeeze(GAP.join(words))


def _pack_texts(texts: list[bytes]) -> tuple[bytes, bytes]:
    """The texts as one, and their sizes."""
    return _squeeze(b"".join(texts)), _pack(np.fromiter(map(len, texts), np.int64, len(texts)))


def _unpack_texts(packed: bytes, sizes: bytes) -> list[bytes]:
    joined, ends = _expand(packed), np.cumsum(_unpack(sizes, np.int64)).tolist()
    return [joined[a:b] for a, b in zip([0, *ends], ends)]


_LISTS = ("slice long, kind int, shard long, first long, listed binary, counts binary, row_ids array<{key}>, "
          "held_out array<boolean>")


def list_windows(docs: DataFrame, frequent: np.ndarray, shards: int) -> DataFrame:
    """The distinct windows and words of each slice of text by shard, its windows of the trie's top,
    and the texts themselves. ``docs`` has ``row_id, held_out, text``."""

    def by_shard(kind, shard, listed, counts, pack):
        bounds = np.flatnonzero(np.diff(shard, prepend=-1, append=shards))
        return [(kind, int(shard[a]), int(a), pack(listed[a:b]), _pack(counts[a:b])) for a, b in zip(bounds, bounds[1:])]

    def lists_of(rows, texts, number):
        texts = [t.lower() for t in texts]
        learnt = ~np.array(rows.column("held_out").to_pylist(), bool)
        found, sizes = windows(texts)
        own, counts = count_windows(found, np.repeat(learnt, sizes))
        del found
        shard, dealt = deal_windows(own, frequent, shards)
        lists = by_shard(WINDOWS, shard[dealt], own[dealt], counts[dealt], _pack_windows)
        own, counts = top_windows(own, counts, frequent)
        order = np.argsort(own)
        lists.append((TOP, 0, 0, _pack_windows(own[order]), _pack(counts[order].astype(np.int64))))
        words, shard, places = deal_words(texts, shards)
        used = [np.zeros(0, np.int64), *(own for own, use in zip(places, learnt) if use)]
        counts = np.bincount(np.concatenate(used), minlength=len(words))
        lists += by_shard(WORDS, shard, words, counts, _pack_words)
        lists.append((TEXTS, 0, 0, *_pack_texts(texts)))
        ids = rows.column("row_id")
        ends = pa.array([0] * len(lists) + [len(texts)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([number] * len(lists), pa.int64()),
             *(pa.array([x[i] for x in lists], t) for i, t in enumerate(
                 (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))),
             *(pa.ListArray.from_arrays(ends, x) for x in (
                 ids, pa.array((~learnt).tolist(), pa.bool_())))],
            names=names)

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, texts in text_slices(batch, "text", SLICE):
                lists = lists_of(rows, texts, number)
                del texts
                # Workers stay for later stages, which need the memory.
                for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                    pool.release_unused()
                yield lists
                number += 1

    key = docs.schema["row_id"].dataType.simpleString()
    names = [c.split()[0] for c in _LISTS.split(", ")]
    return map_arrow(docs, run, _LISTS.format(key=key))


def trie_top(lists: DataFrame) -> Level:
    """The top of the trie, from the counts of all texts; each task sums its own before they move."""

    def add(batches):
        own, n = np.zeros(0, np.uint64), np.zeros(0)
        for batch in batches:
            for listed, counts in zip(batch.column("listed"), batch.column("counts")):
                own, at = np.unique(np.concatenate([own, _unpack_windows(listed.as_py())]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n, _unpack(counts.as_py(), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(n.astype(np.int64))], names=["window", "n"])

    sums = map_arrow(lists.filter(F.col("kind") == TOP).select("listed", "counts"), add, "window long, n long")
    rows = sums.groupBy("window").agg(F.sum("n").alias("n")).toArrow()
    return top_levels(rows["window"].to_numpy().astype(np.int64).view(np.uint64), rows["n"].to_numpy().astype(float))


_ANSWERS = "slice long, kind int, first long, answers binary"


def window_scores(lists: DataFrame, top: Level) -> DataFrame:
    """The scores of every list's windows, in the same order: ``slice, kind, first, answers``."""

    def answer(asked: pa.Table) -> pa.Table:
        listed = [_unpack_windows(x.as_py()) for x in asked["listed"]]
        counts = np.concatenate([_unpack(x.as_py(), np.uint32) for x in asked["counts"]])
        steps = np.rint(score_windows(np.concatenate(listed), counts, top) / -STEP)
        parts = np.split(np.minimum(steps, 0xFFFF).astype(np.uint16), np.cumsum([len(x) for x in listed])[:-1])
        return pa.table({"slice": asked["slice"], "kind": asked["kind"], "first": asked["first"],
                         "answers": pa.array([_pack(p) for p in parts], pa.binary())})

    asked = lists.filter(F.col("kind") == WINDOWS).select("slice", "kind", "shard", "first", "listed", "counts")
    return group_arrow(asked.groupBy("shard"), answer, _ANSWERS)


def word_counts(lists: DataFrame) -> DataFrame:
    """The training counts of every list's words, in the same order, as :func:`window_scores` gives
    scores. One row of each shard says how many different words were learnt there, and how many in all."""

    def answer(asked: pa.Table) -> pa.Table:
        flat = np.frombuffer(GAP.join(_expand(x.as_py()) for x in asked["listed"]), np.uint8)
        _, place, _ = _tell_apart(flat, flat != GAP[0])
        counts = [_unpack(x.as_py(), np.int64) for x in asked["counts"]]
        total = np.bincount(place, np.concatenate(counts))
        parts = np.split(total[place].astype(np.int64), np.cumsum([len(x) for x in counts])[:-1])
        more = [0] * (len(parts) - 1)
        return pa.table({"slice": asked["slice"], "kind": asked["kind"], "first": asked["first"],
                         "answers": pa.array([_pack(p) for p in parts], pa.binary()),
                         "vocabulary": pa.array([int((total > 0).sum()), *more], pa.int64()),
                         "tokens": pa.array([int(total.sum()), *more], pa.int64())})

    asked = lists.filter(F.col("kind") == WORDS).select("slice", "kind", "shard", "first", "listed", "counts")
    return group_arrow(asked.groupBy("shard"), answer, _ANSWERS + ", vocabulary long, tokens long")


def score(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every text under a model of the texts that aren't ``held_out``.

    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. A-Z count as lower
    case. Tokens are the words between white space and one end for each text; ``base_score`` is
    what their counts alone would give, with one added to each. A null text is an empty one, a
    null ``held_out`` is false, and repeated rows are learnt from and scored each time.
    """
    rows = docs.select(F.col(doc_id).alias("row_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).alias("text"))
    size, rows_, ends = rows.agg(
        F.sum(F.octet_length("text")), F.count("*"), F.count_if(~F.col("held_out"))).first()
    shards = max(8, (size or 0) // SHARD)
    sample = rows.sample(min(1.0, SAMPLE / max(rows_, 1)), 1).select(F.substring("text", 1, SAMPLE_CHARS))
    frequent = frequent_contexts([(r[0] or "").lower().encode() for r in sample.limit(2 * SAMPLE).collect()])
    lists = checkpointed(list_windows(rows, frequent, shards))
    words = checkpointed(word_counts(lists))
    vocabulary, tokens = (x or 0 for x in words.agg(F.sum("vocabulary"), F.sum("tokens")).first())
    tokens += ends
    scale = np.log10(tokens + vocabulary + (ends > 0) + 1)
    answers = words.select("slice", "kind", "first", "answers").unionAll(window_scores(lists, trie_top(lists)))

    def add(own: pa.Table, answered: pa.Table) -> pa.Table:
        parts = sorted(zip(*(answered[c].to_pylist() for c in ("kind", "first", "answers"))))
        value = np.concatenate([_unpack(x, np.uint16) for kind, _, x in parts if kind == WINDOWS]) * np.float32(-STEP)
        count = np.concatenate([np.zeros(0, np.int64), *(_unpack(x, np.int64) for kind, _, x in parts if kind == WORDS)])
        texts = _unpack_texts(own["listed"][0].as_py(), own["counts"][0].as_py())
        value = spread_scores(windows(texts)[0], value, frequent, shards)
        places = deal_words(texts, shards)[-1]
        n = np.array([len(at) + 1 for at in places], np.int64)
        base = [np.log10(count[at] + 1).sum() + np.log10(ends + 1) for at in places] - n * scale
        scores = with_repeats(texts, value, places)
        return pa.table({
            "doc_id": pa.chunked_array([own["row_ids"].combine_chunks().flatten()]),
            "held_out": pa.chunked_array([own["held_out"].combine_chunks().flatten()]), "n_tokens": pa.array(n),
            "n_known": pa.array([int((count[at] > 0).sum()) + (ends > 0) for at in places], pa.int64()),
            "train_tokens": pa.array([tokens] * len(n), pa.int64()),
            "base_score": pa.array(base), "score": pa.array(scores)})

    key = rows.schema["row_id"].dataType.simpleString()
    texts = lists.filter(F.col("kind") == TEXTS).select("slice", "row_ids", "held_out", "listed", "counts")
    paired = texts.groupBy("slice").cogroup(answers.groupBy("slice"))
    return paired.applyInArrow(add, (
        f"doc_id {key}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
        "score double"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """The scores of all documents, learning from six in seven of them."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return score(table(spark, root, "documents"), bucket == 2)
