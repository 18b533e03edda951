"""Vector codes, spelling variants and repeated lines against plain Python and SQL."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.llm import line_dedup, spelling, vector_codes


def squares(points, entries):
    return ((points[:, None] - entries[None]) ** 2).sum(-1)


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 300), st.sampled_from([1, 3, 40, 5000]), st.integers(1, 9))
def test_tree_assigns_like_a_full_comparison(seed, size, spread, entries):
    rng = np.random.default_rng(seed)
    points = rng.integers(-spread, spread + 1, (size, 3))
    books = points[rng.integers(0, size, entries)]
    tree = vector_codes.cover_tree(points)
    nearest = squares(points, books).argmin(1)
    assert (vector_codes.assign(tree, books) == nearest).all()
    count, total = vector_codes.entry_sums(tree, books)
    for e in range(entries):
        assert count[e] == (nearest == e).sum() and (total[e] == points[nearest == e].sum(0)).all()


def test_tree_keeps_its_distances():
    """Children lie within half the reach of the level above and further than that from each other."""
    points = np.random.default_rng(5).integers(-900, 900, (400, 2))
    tree = vector_codes.cover_tree(points)
    level, reach = [0], 2.0 ** np.ceil(np.log2(np.sqrt(squares(points, points[:1]).max()) + 1))
    while level:
        reach /= 2
        for node in level:
            below = tree.point[tree.first[node]:tree.last[node]]
            if len(below):
                assert (below == tree.point[node]).all(1).any()
                assert np.sqrt(squares(below, below)[~np.eye(len(below), dtype=bool)]).min(initial=np.inf) > reach
        level = [c for n in level for c in range(tree.first[n], tree.last[n])]


def plain_codes(rows, parts, entries, rounds):
    """Lloyd's algorithm by comparing everything: ``{id: (code, error)}`` and the codebooks."""
    rows = sorted(rows)
    values = np.floor(4096 * np.array([v for _, v in rows])).astype(np.int64).reshape(len(rows), parts, -1)
    books = values[:entries].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        near = np.stack([squares(values[:, p], books[p]).argmin(1) for p in range(parts)], 1)
        for p in range(parts if step < rounds else 0):
            for e in range(len(books[p])):
                own = values[near[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(0) // len(own)
    error = ((values - books[np.arange(parts), near]) ** 2).sum((1, 2))
    return {i: (bytes(c.astype(np.uint8)).hex(), int(e)) for (i, _), c, e in zip(rows, near, error)}, books


def test_vector_codes(spark):
    rng = np.random.default_rng(3)
    good = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(300)]
    good += [(i, good[7][1]) for i in range(300, 700)]
    bad = [(-1, None), (-2, []), (-3, [1.0] * 7 + [None]), (-4, [float("nan")] + [1.0] * 7),
           (-5, [float("inf")] * 8), (900, [1.0] * 4), (901, [float("-inf")] + [0.0] * 7), (902, [1e30] * 8)]
    vectors = spark.createDataFrame(
        [(i, v, i % 3 or None, "x") for i, v in good + bad], "vec_id long, embedding array<float>, label int, code string")
    found = vector_codes.encode(vectors.repartition(5), parts=4, entries=5, rounds=3)
    want, books = plain_codes(good, 4, 5, 3)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found.rows.collect()} == want
    assert (found.books == books).all()


def test_vector_codes_without_rows(spark):
    vectors = spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int")
    found = vector_codes.encode(vectors)
    assert found.rows.count() == 0 and found.rows.columns == ["vec_id", "label", "code", "error"]
    few = spark.createDataFrame([(None, [0.5] * 8, None), (None, [0.5] * 8, None)], vectors.schema)
    assert [(r["code"], r["error"]) for r in vector_codes.encode(few).rows.collect()] == [("00" * 8, 0)] * 2


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts, ratio=5):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= ratio * counts[w]:
            form[w] = best
    out = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(near[w]), counts.get(form.get(w)))
    return out


def test_variants_match_a_full_comparison(spark):
    """Made-up words over few letters, so that bigrams repeat and many words are near."""
    rng = np.random.default_rng(11)
    letters = np.array(list("aabé"))
    counts = {"".join(letters[rng.integers(0, 4, rng.integers(6, 9))]): int(5 ** rng.integers(1, 6)) for _ in range(700)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    found = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(words).collect()}
    assert found == plain_variants(counts)
    assert spelling.group_variants(words.limit(0)).count() == 0


@given(st.lists(st.integers(0, 9), min_size=3, max_size=9))
@settings(deadline=None)
def test_pivots_are_the_rarest_pair_apart(ranks):
    chosen = spelling.pivots(list(enumerate(ranks)))
    assert abs(chosen[0] - chosen[1]) > 1
    assert sum(ranks[i] for i in chosen) == min(
        ranks[i] + ranks[j] for i in range(len(ranks)) for j in range(i + 2, len(ranks)))


@given(st.text("abé", min_size=4, max_size=14), st.data())
@settings(max_examples=500, deadline=None)
def test_words_one_edit_apart_share_a_key(word, data):
    """Whatever letter is added, removed or replaced, before or after the bigram."""
    place, at = data.draw(st.integers(0, len(word) - 2)), data.draw(st.integers(0, len(word)))
    for other in (word[:at] + "x" + word[at:], word[:at] + word[at + 1:], word[:at] + "x" + word[at + 1:]):
        longer = len(other) - len(word)
        ways = [(word, other, place)] if at >= place + 2 else []
        ways += [(word[::-1], other[::-1], len(word) - 2 - place)] if at < place or at == place and longer == 1 else []
        for own, near, p in ways:
            assert set(spelling.meeting_keys(own, p, (-1, 0, 1))) & set(spelling.meeting_keys(near, p))


def test_corrupted_text_keeps_its_words(spark):
    """Made-up bytes that are not valid UTF-8."""
    docs = spark.createDataFrame([(bytearray(b"abcdefg\xff\xc3 \xe2\xc3\xa9clairs\x80Station\xc3"),)], "raw binary").selectExpr(
        "cast(raw as string) text")
    assert {r["word"] for r in spelling.word_counts(docs, min_count=1).collect()} == {"abcdefg", "éclairs", "station"}


def test_words_that_share_only_a_bigram_do_not_meet():
    for word, other in (("question", "quantity"), ("question", "quietest"), ("station", "caption"), ("abcdefgh", "abcdxyzw")):
        assert not set(spelling.meeting_keys(word, 0, (-1, 0, 1))) & set(spelling.meeting_keys(other, 0))


def test_variants_of_words_of_all_lengths(spark):
    """Made-up words of 4 to 15 letters and some of their one-letter edits."""
    rng = np.random.default_rng(4)
    letters = list("abcdeé")
    counts = {}
    for _ in range(150):
        word = "".join(rng.choice(letters, rng.integers(5, 15)))
        at = int(rng.integers(0, len(word)))
        for x in (word, word[:at] + word[at + 1:], f"{word[:at]}a{word[at:]}", f"{word[:at]}b{word[at + 1:]}"):
            counts[x] = int(5 ** rng.integers(1, 6))
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {r["word"]: tuple(r)[1:] for r in spelling.group_variants(words).collect()} == plain_variants(counts)


def test_word_length_is_counted_in_characters(spark):
    texts = ["ééé ÉÉÉÉÉÉ éééééé", "naïves😀naïves’naïves", "Ωabcdefg\u0100abcdefg", "abcde", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs, min_count=1).collect()}
    assert found == {"ÉÉÉÉÉÉ": 1, "éééééé": 1, "naïves": 3, "abcdefg": 2}
    short = {r["word"] for r in spelling.word_counts(docs, min_chars=0, min_count=1).collect()}
    assert short == {*found, "ééé", "abcde"}


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Straße STRASSE-strasse ", None, "", "éclair's École ÉCOLE", "abcdefg1abcdefg", "x" * 5_000_000]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts * 2)], "text string, n int")
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs, min_count=2).collect()}
    assert found == {"straße": 2, "strasse": 4, "éclair": 2, "abcdefg": 4, "x" * 5_000_000: 2}


LINE = "A line that stands in many documents, again and again"


@pytest.fixture(scope="module")
def repeated(spark):
    rows = [(i, f"only in document {i}\n\t{LINE.upper()} \n{LINE}\nend") for i in range(7)]
    rows += [(20, None), (21, ""), (22, "\n\n"), (23, "short\n" * 9), (24, f"{'y' * 60}\n" * 8), (25, f"é{LINE}\n" * 3)]
    rows += [(i, f"É{LINE}\r\nx") for i in range(30, 34)]
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, keep string, line int")


def sorted_rows(frame):
    return sorted(map(tuple, frame[["doc_id", "n_lines", "n_dropped", "kept_sha256"]].values.tolist()))


def test_repeated_lines_stay_in_one_document(repeated):
    found = {r["doc"]: r for r in line_dedup.drop_repeated_lines(repeated.repartition(4)).collect()}
    for i in range(6):
        assert found[i]["keep"] == [1, 2, 1] and found[i]["text"] == f"only in document {i}\nend"
    texts = {r["doc_id"]: r["text"] or "" for r in repeated.collect()}
    assert all(found[i]["text"] == t for i, t in texts.items() if i > 5)
    assert found[21]["keep"] == [1] and found[22]["keep"] == [3]
    assert line_dedup.drop_repeated_lines(repeated.limit(0)).count() == 0


def test_rows_that_share_an_id_are_one_document(spark):
    rows = [(None, LINE)] * 4 + [(1, LINE), (1, f"x\n{LINE}"), (1, LINE), (2, LINE), (3, LINE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(len(r["keep"]) == 1 for r in line_dedup.drop_repeated_lines(docs).collect())
    found = [(r["doc"], r["text"]) for r in line_dedup.drop_repeated_lines(docs, min_docs=4).collect()]
    expected = [(None, "")] * 4 + [(1, "")] * 2 + [(1, "x"), (2, ""), (3, LINE)]
    assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_repeated_lines_against_sql(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    with duckdb.connect() as db:
        db.execute(f"create view documents as select * from '{root}/documents.parquet'")
        want = db.sql(line_dedup.DEDUPLICATED_LINES_SQL).df()
    found = line_dedup.deduplicated_lines(spark, root).toPandas()
    assert sorted_rows(found) == sorted_rows(want)


def test_word_forms_chain(spark):
    words = [("abcdefg", 5), ("abcdefgh", 25), ("abcdefghi", 125), ("abcdefghij", 625), ("zzzzzz", 9)]
    found = {r["word"]: r["root"] for r in spelling.group_variants(
        spark.createDataFrame(words, "word string, n long")).collect()}
    groups = defaultdict(set)
    for word, root in found.items():
        groups[root].add(word)
    assert {k: len(v) for k, v in groups.items()} == {"abcdefghij": 4, "zzzzzz": 1}
