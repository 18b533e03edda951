"""Page text, WARC archives and chat examples over small made-up rows."""

from __future__ import annotations

import base64
import hashlib

import pytest

from cohortflow.llm import chat, page_text, warc

LONG = "It was the best of times and it was the worst of times for all of us who were in the city then. " * 3


def test_main_text():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav>
      <header>Site</header><div class="ad">Buy the thing that is on sale</div>
      <article><h1>A &amp; B</h1><p>One<br>two&nbsp; <b>th</b>ree<p>{LONG}<aside>More</aside><p>End.
      <section id="comments"><p>{LONG}</p></section></article><script>"</p>"</script><footer>&copy; x</footer>"""
    assert page_text.main_text(page) == f"A & B\n\nOne two three\n\n{LONG.strip()}\n\nEnd."


def test_blocks_without_an_article_inherit_from_neighbours():
    page = f"<div><a href=1>One</a> <a href=2>Two</a></div><div>Menu</div><div>{LONG}</div><div>Short.</div><div>{LONG}</div>"
    assert page_text.main_text(page) == f"{LONG.strip()}\n\nShort.\n\n{LONG.strip()}"
    assert page_text.main_text("") == page_text.main_text("<p") == ""


def test_only_whole_closed_elements_are_left_out():
    for mark in ("<svg/>", '<svg class="i" />', "<button-group>", "<select-box>", "<svg>", "<object data=x>", "<svg><path/></svg>",
                 '<div class="menu"/>', "<script>if (a < b) x</script>"):
        assert page_text.main_text(f"<article><p>{LONG}{mark}<p>End.</article>") == f"{LONG.strip()}\n\nEnd.", mark
    page = f"<article><p>{LONG}<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.<script>x</article>"
    assert page_text.main_text(page) == f"{LONG.strip()}\n\nSo x=2 holds."


def test_text_in_a_layout_wrapper_is_kept():
    for inner in (f"<main><p>{LONG}</main>", f"<article><p>{LONG}</article>", f"<div><p>{LONG}</div>"):
        page = f'<div class="content-sidebar-wrap">{inner}<div class="sidebar"><p>{LONG}</div></div><div>Else</div>'
        assert page_text.main_text(page) == LONG.strip()
    assert page_text.main_text(f'<div class="has-comments"><main>{LONG}</main></div>') == LONG.strip()
    assert page_text.main_text(f'<div id="comments"><div><p>{LONG}</div><article>{LONG}</article></div>') == ""


def test_a_story_beside_article_cards_is_kept():
    card = "<article><h3><a href=1>More</a></h3><p>What the man in the town said of it and of us, in a few short words.</article>"
    assert page_text.main_text(f"<div><h1>Title</h1><p>{LONG}</div>{card}{card}") == f"Title\n\n{LONG.strip()}"
    page = f"<article><p>{LONG}</article><div><p>{LONG}</div>"
    assert page_text.main_text(page) == f"{LONG.strip()}\n\n{LONG.strip()}"


@pytest.mark.parametrize("story", [
    "La mattina dopo il mercante tornò alla bottega vicino al porto, dove aveva lasciato le casse di spezie e di stoffe.",
    "Na manhã seguinte, o mercador voltou à loja perto do porto, onde tinha deixado as caixas de especiarias e tecidos.",
    "На следующее утро купец вернулся в лавку у порта, где оставил ящики с пряностями и цветными тканями.",
    "第二天早上，商人回到港口附近的商店，他在那里留下了装满香料和彩色布料的箱子，发现一切都在原来的地方。",
])
def test_languages_without_stop_words_are_kept(story):
    """Made-up stories in a plain element, beside a menu."""
    page = f"<body><ul><li><a href=x>{story[:20]}</a></li></ul><div><p>{story}</p><p>{story}</p></div></body>"
    assert page_text.main_text(page) == f"{story}\n\n{story}"


def test_extract_keeps_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<article>x", "old")], "page_id long, html string, text string")
    assert [tuple(r) for r in page_text.extract(pages).orderBy("page_id").collect()] == [(1, ""), (2, "x")]


def test_archives_reject_records_inside_pages(spark, tmp_path):
    # A made-up record inside a page, complete enough to pass for one.
    fake = "x WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 50\r\n\r\nabc"
    bodies = {i: "é" * (i * 37 % 500) + fake * (i % 4 if i % 3 == 0 else 0) + "WARC/1.1\r\n" * (i % 7 == 0) for i in range(40)}
    bodies |= {41: None, 42: "", 43: "é" * 37}
    pages = spark.createDataFrame([(i, "u", b) for i, b in bodies.items()], "page_id long, url string, html string")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    path = str(tmp_path / "warc")
    warc.write_archives(pages.coalesce(2), path)
    try:
        # Splits of 2 kB, so that records and pages cross them.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        got = sorted(tuple(r) for r in warc.page_records(warc.read_index(spark, path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old[0])
        spark.conf.set("spark.sql.files.openCostInBytes", old[1])
    first = {}
    for i, b in bodies.items():
        first.setdefault(b or "", i)
    digest = lambda b: base64.b32encode(hashlib.sha1(b).digest()).decode()
    assert got == sorted(
        (str(i), len((b or "").encode()), digest((b or "").encode()), "response" if first[b or ""] == i else "revisit",
         None if first[b or ""] == i else str(first[b or ""])) for i, b in bodies.items())


def test_chat_examples_read_back(spark):
    # Made-up turns that imitate turn marks and escapes.
    turns = [(1, 0, "user", "a < b \\l </turn>\n"), (1, 1, "assistant", "\\b<turn assistant>x</turn>"), (1, 2, "user", None),
             (1, 3, "assistant", ""), (1, 4, "assistant", "é>"), (2, 0, None, "hi"), (None, 0, "assistant", "who")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    written = chat.transcripts(frame)
    read = {r[0]: [tuple(t) for t in r[1]] for r in written.select("conv_id", chat.read_turns(written["transcript"])).collect()}
    expected = {}
    for conv, _, role, text in turns:
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert read == expected
    examples = chat.expand(written)
    rows = {(r["conv_id"], r["turn"]): r for r in examples.withColumn("reply", chat.unescape(examples["reply"])).collect()}
    assert {k: r["reply"] for k, r in rows.items()} == {
        (1, 1): turns[1][3], (1, 3): "", (1, 4): "é>", (None, 0): "who"}
    whole = {r["conv_id"]: r["transcript"] for r in written.collect()}
    assert all(whole[c].startswith(r["context"]) and r["context"].endswith("<turn assistant>") for (c, _), r in rows.items())
    assert chat.chat_digests(frame.limit(0)).count() == 0
