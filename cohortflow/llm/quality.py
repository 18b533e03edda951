"""Quality rules as a short-circuit cascade.

A rule looks at one document and rejects it or not. A document is rejected by the first rule
that fires, so the order of the rules decides the cost, never the verdict. The order comes
from the data: on a small sample every rule is timed and its rejections counted, and the rules
run by rejections per second, the best first.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.common import map_arrow, table, text_slices

SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(sorted(set(range(256)) - set(SYMBOLS)))
_CONTINUATION = bytes(range(0x80, 0xC0))
WINDOW = 5


class Measured:
    """One text and its measures, each computed when first asked for."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words: every byte but UTF-8 continuations and white space."""
        return len(self.text.translate(None, _CONTINUATION + b" \t\n\r\x0b\x0c"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text.translate(None, _NOT_SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [x for x in self.text.split(b"\n") if x and not x.isspace()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a five-word window that the text holds twice or more."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:], w[3:], w[4:]))
        if len(set(windows)) == len(windows):
            return 0
        counts = Counter(windows)
        covered, end = 0, 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                covered += i + WINDOW - max(i, end)
                end = i + WINDOW
        return covered


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Measured], bool]


# Thresholds as published for web text filters: symbols a word, word length, repeated lines.
RULES = (
    Rule("few_words", lambda d: d.n_words < 10),
    Rule("repeated_windows", lambda d: 100 * d.n_repeat_words > 20 * d.n_words),
    Rule("many_symbols", lambda d: 10 * d.n_symbols > d.n_words),
    Rule("repeated_lines", lambda d: 10 * d.n_dup_lines > 3 * (d.text.count(b"\n") + 1)),
    Rule("word_length", lambda d: not 2 * d.n_words <= d.word_chars <= 20 * d.n_words),
)
BASE = ("few_words", "repeated_windows")


def rule_costs(docs: DataFrame, rules=RULES, text: str = "text", sample_rows: int = 1000) -> list[dict]:
    """Seconds and rejections of each rule on at most ``sample_rows`` documents.

    The sample only sets the order of the rules; every document is judged by all of them.
    """

    def measure(batches):
        spent, rejected, seen = Counter(), Counter(), 0
        for batch in batches:
            for _, texts in text_slices(batch, text):
                seen += len(texts)
                for rule in rules:
                    began = time.perf_counter()
                    rejected[rule.name] += sum(bool(rule.rejects(Measured(t))) for t in texts)
                    spent[rule.name] += time.perf_counter() - began
        names = [r.name for r in rules]
        yield pa.RecordBatch.from_pydict({
            "rule": names, "seconds": [float(spent[n]) for n in names],
            "rejected": [rejected[n] for n in names], "seen": [seen] * len(names),
        })

    sample = docs.select(text).limit(sample_rows).coalesce(1)
    costs = map_arrow(sample, measure, "rule string, seconds double, rejected long, seen long")
    return [r.asDict() for r in costs.collect()]


def order_rules(rules, costs: list[dict]) -> list[Rule]:
    """The rules by rejections per second on the sample, the best first."""
    rate = {c["rule"]: c["rejected"] / max(c["seconds"], 1e-9) for c in costs}
    return sorted(rules, key=lambda r: -rate.get(r.name, 0.0))


def judge(docs: DataFrame, rules=RULES, text: str = "text", measures: bool = False) -> DataFrame:
    """``docs`` with ``kept``: whether no rule rejects the document.

    All columns of ``docs`` stay (a ``kept`` among them is replaced), in the same rows. A null
    text is judged as an empty one; a table without rows gives none. With ``measures``, the
    result also has ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and
    ``base_failed`` (fewer than ten words, or over a fifth of them in repeated windows).
    """
    ordered = order_rules(rules, rule_costs(docs, rules, text))
    extra = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") if measures else ()
    base = [r for r in RULES if r.name in BASE]
    new = [*extra, *(["base_failed"] if measures else []), "kept"]
    old = docs.drop(*new)

    def run(batches):
        for batch in batches:
            for rows, texts in text_slices(batch, text):
                columns = {n: [] for n in new}
                for t in texts:
                    seen = Measured(t)
                    columns["kept"].append(not any(r.rejects(seen) for r in ordered))
                    for n in extra:
                        columns[n].append(getattr(seen, n))
                    if measures:
                        columns["base_failed"].append(any(r.rejects(seen) for r in base))
                types = [pa.int64()] * len(extra) + [pa.bool_()] * (len(new) - len(extra))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *(pa.array(columns[n], t) for n, t in zip(new, types))],
                    names=[*rows.schema.names, *new],
                )

    added = [T.StructField(n, T.LongType() if n in extra else T.BooleanType()) for n in new]
    return map_arrow(old, run, T.StructType([*old.schema.fields, *added]))


def keep_good(docs: DataFrame, rules=RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(text).alias("_text"))
    return judge(whole, rules, "_text").filter("kept").select("_doc.*")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The measures and the verdict of every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    judged = judge(docs, measures=True)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (F.col("kept") & ~F.col("base_failed")).alias("kept"),
    )
