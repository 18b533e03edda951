"""Walking landed search pages: next links, loops, missing and non-Bundle pages."""

from __future__ import annotations

import json

from cohortflow.sources import pages as P


def _page(url, nxt=None, ids=(), kind="Bundle", next_without_url=False):
    links = [{"relation": "self", "url": url}]
    if next_without_url:
        links.append({"relation": "next"})
    if nxt:
        links.append({"relation": "next", "url": nxt})
    body = {"resourceType": kind, "type": "searchset", "link": links,
            "entry": [{"resource": {"resourceType": "Observation", "id": i}} for i in ids] + [{"search": {}}]}
    return (url, json.dumps(body))


def test_walks(spark):
    # Made-up search pages: a chain, a loop, a missing page, a non-Bundle and a bare next link.
    pages = spark.createDataFrame([
        _page("s1", "s1&page=2", ids=("a",)), _page("s1&page=2", "s1&page=3", ids=("b",), next_without_url=True),
        _page("s1&page=3", ids=("c",)),
        _page("s2", "s2&page=2", ids=("a",)), _page("s2&page=2", "s2", ids=("d",)),
        _page("s3", "s3&page=9"),
        _page("s4", "s4&page=2"), _page("s4&page=2", "s4&page=3", kind="OperationOutcome"),
    ], "page_url string, body string")
    walked = sorted(tuple(r) for r in P.follow_pages(pages, P.first_pages(pages)).collect())
    assert walked == [
        ("s1", 0, "s1", "ok"), ("s1", 1, "s1&page=2", "ok"), ("s1", 2, "s1&page=3", "ok"),
        ("s2", 0, "s2", "ok"), ("s2", 1, "s2&page=2", "ok"),
        ("s3", 0, "s3", "ok"), ("s3", 1, "s3&page=9", "missing"),
        ("s4", 0, "s4", "ok"), ("s4", 1, "s4&page=2", "not_bundle"),
    ]
    entries = sorted((r["page_url"], r["pos"], r["id"]) for r in P.unbundle(pages).collect())
    assert ("s1", 0, "a") in entries and len([e for e in entries if e[0] == "s1"]) == 1


def _brute_force(pages, starts):
    """Walks computed one page at a time in Python."""
    out = []
    for s in starts:
        seen, url, step = set(), s, 0
        while True:
            page = pages.get(url)
            status = "missing" if page is None else ("ok" if page[0] else "not_bundle")
            out.append((s, step, url, status))
            seen.add(url)
            if status != "ok" or page[1] is None or page[1] in seen:
                break
            url, step = page[1], step + 1
    return sorted(out)


def test_long_walks_match_page_by_page(spark):
    import random

    rng = random.Random(11)
    # Made-up search pages: long chains, loops back to earlier pages, merges, dead ends.
    urls = [f"q{i}" for i in range(120)]
    pages = {}
    for i, u in enumerate(urls):
        kind = rng.random()
        nxt = None if kind < 0.08 else (f"gone{i}" if kind < 0.12 else rng.choice(urls[max(0, i - 3): i + 6]))
        pages[u] = (rng.random() > 0.05, nxt)
    for i in range(60):  # one long chain with a loop at its end
        pages[f"long{i}"] = (True, f"long{i + 1}" if i < 59 else "long40")
    rows = [(u, json.dumps({"resourceType": "Bundle" if ok else "OperationOutcome",
                            "link": [{"relation": "next", "url": n}] if n else []}))
            for u, (ok, n) in pages.items()]
    df = spark.createDataFrame(rows, "page_url string, body string")
    starts = sorted(["long0", "q0", "q7", "q50", "q99", "nowhere"])
    start_df = spark.createDataFrame([(s,) for s in starts], "page_url string")
    want = _brute_force(pages, starts)
    # Pages landed twice count once.
    assert sorted(tuple(r) for r in P.follow_pages(df.unionAll(df), start_df).collect()) == want


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_url string, body string")
    assert P.follow_pages(empty, P.first_pages(empty)).count() == 0
