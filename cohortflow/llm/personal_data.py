"""Personal data: fixed patterns, and identifiers discovered from the contexts they stand in.

E-mail addresses, IP addresses, card and phone numbers are found by their form. They are also
the seeds of a search for identifiers without a fixed form. The word before a seed is a lexical
pattern; patterns and the values that follow them make a graph. A pattern scores by how often
a known value follows it, out of all its occurrences in the corpus, and values that follow
a high-scoring pattern become known in turn, until nothing new is found. "Account:" before many
phone numbers and an unknown ``AC-778123`` makes that an identifier; "the" never does, since
anything may follow it.

Everything here is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import let, running_sums, table
from cohortflow.session import checkpointed

# Matching starts where a run of the first character class starts, or where the last match
# ended, and never gives characters back, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A word of at least six characters with a digit.
IDENTIFIER = r"(?<![A-Za-z0-9-])(?=[A-Za-z-]*+[0-9])[A-Za-z0-9-]{6,}+"
# What every text with a valid match of a kind holds. Most texts hold none of it, and looking for it costs
# far less than the whole pattern.
HINTS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[ -]?[0-9]){12}",
    "phone": r"\+[0-9]",
    "id": "[0-9]",
}
# A word as a pattern: a label ends with its colon or equals sign, even if its value follows at once.
LABEL = r"[^\s:=]+[:=]?|[:=]"
KINDS = (*PATTERNS, "id")
CONTEXT = 40
MIN_VALUES = 5
MIN_SCORE = 0.25
SPANS = "array<struct<kind:int,start:int,end:int,value:string,before:string>>"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    def add(total, i):
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def matches(text: Column, kind: str) -> Column:
    """The valid matches of one kind in order: ``array<struct<kind, start, end, value, before>>``.

    Positions are code points, the end exclusive. ``before`` is the word before the match, in
    lower case, if it lies within 40 characters.
    """
    pattern = PATTERNS.get(kind, IDENTIFIER)

    def place(found, between, ends):
        return F.transform(found, lambda value, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            (F.get(ends, i) - F.length(value)).alias("start"),
            F.get(ends, i).alias("end"),
            value.alias("value"),
            F.lower(F.regexp_extract(
                F.substring(F.get(between, i), -CONTEXT, CONTEXT), rf"({LABEL})\s*$", 1)).alias("before")))

    def locate(found):
        return let(F.split(text, pattern, -1), lambda between: let(
            running_sums(F.transform(found, lambda value, i: F.length(value) + F.length(F.get(between, i)))),
            lambda ends: place(found, between, ends)))

    spans = let(F.when(text.rlike(HINTS[kind]), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))),
                lambda found: F.when(F.size(found) > 0, locate(found)).otherwise(F.array().cast(SPANS)))
    return F.filter(spans, lambda s: _valid(kind, s["value"])) if kind in PATTERNS else spans


def fixed_spans(text: Column) -> Column:
    """All matches of the fixed patterns, by kind and position."""
    return F.concat(*(matches(text, k) for k in PATTERNS))


def discover(marked: DataFrame, docs: DataFrame, text: str = "text", min_values: int = MIN_VALUES,
             min_score: float = MIN_SCORE) -> DataFrame:
    """``(value)``: identifiers without a fixed form, found from the contexts of known values.

    ``marked`` holds ``fixed`` and ``other`` spans of the same documents. A pattern counts once
    ``min_values`` different values follow it; it is trusted when known values follow it in at
    least ``min_score`` of its occurrences, whatever follows the others. Each round trusts the
    patterns that the known values support and then knows the values behind them; it ends when
    a round finds nothing.
    """
    spans = marked.select(F.explode(F.concat("fixed", "other")).alias("s")).select("s.*")
    edges = checkpointed(
        spans.filter("before <> ''").groupBy("before", "value")
        .agg(F.count("*").alias("n"), F.min("kind").alias("kind")))
    support = checkpointed(edges.groupBy("before").agg(F.count("*").alias("values")).filter(
        F.col("values") >= min_values).select("before"))
    # How often each pattern occurs at all. Spark sends the patterns to the words where they are
    # few, and counts words before moving them where they are not.
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(LABEL), F.lit(0))).alias("before"))
    totals = checkpointed(words.join(support, "before", "left_semi").groupBy("before").agg(F.count("*").alias("total")))
    edges = checkpointed(edges.join(totals, "before"))
    fixed = F.col("kind") < KINDS.index("id")
    known = edges.filter(fixed).select("value").distinct()
    found = None
    while True:
        seen = known if found is None else known.unionAll(found)
        trusted = (
            edges.join(seen.distinct(), "value").groupBy("before", "total")
            .agg(F.sum("n").alias("hits"), F.count("*").alias("values"))
            .filter((F.col("hits") >= min_score * F.col("total")) & (F.col("values") >= min_values)))
        new = edges.filter(~fixed).join(trusted.select("before"), "before", "left_semi").select("value").distinct()
        new = checkpointed(new if found is None else new.unionAll(found).distinct())
        if new.count() == (0 if found is None else found.count()):
            return new
        found = new


def mark(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_key`` (a hash of the text), ``fixed`` and ``other`` spans."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({"_key": F.xxhash64(body), "fixed": fixed_spans(body), "other": matches(body, "id")})


def discovered_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(_key, found)``: for the texts that hold discovered identifiers, where they are.

    Keyed by the hash of the text, since equal texts hold the same ones. Matches of the fixed
    patterns win over a discovered identifier that overlaps them.
    """
    marked = checkpointed(mark(docs.select(text), text).drop(text))
    values = discover(marked, docs, text)
    spots = marked.select("_key", "fixed", F.explode("other").alias("s"))
    clear = ~F.exists("fixed", lambda b: (b["start"] < F.col("s.end")) & (F.col("s.start") < b["end"]))
    return (
        spots.join(values, F.col("s.value") == values["value"], "left_semi").filter(clear)
        .groupBy("_key").agg(F.array_sort(F.collect_set("s")).alias("found")))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: the personal data of each text, by kind and position.

    Each span has ``kind`` (an index into ``KINDS``), ``start``, ``end``, ``value`` and the word
    ``before`` it. All rows and columns stay (a ``spans`` among them is replaced). A null text
    has no spans, and repeated rows get the same ones.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = discovered_spans(docs, text)
    keyed = docs.drop("spans").withColumns({"_key": F.xxhash64(body), "_fixed": fixed_spans(body)})
    return keyed.join(found, "_key", "left").withColumn(
        "spans", F.concat("_fixed", F.coalesce("found", F.array().cast(SPANS)))).drop("_key", "_fixed", "found")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in
    ``<email>``; overlapping spans become one. Texts without any, and nulls, stay as they are."""
    columns = docs.columns
    marked = find_personal_data(docs.select(F.struct(*columns).alias("_doc"), F.col(text).alias("_body")), "_body")
    labels = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(state, span):
        gap = F.substring(F.col("_body"), state["at"] + 1, span["start"] - state["at"])
        return F.when(span["end"] <= state["at"], state).otherwise(F.struct(
            span["end"].alias("at"),
            F.when(span["start"] < state["at"], state["out"])
            .otherwise(F.concat(state["out"], gap, F.get(labels, span["kind"]))).alias("out")))

    masked = F.aggregate(
        by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
        lambda state: F.concat(state["out"], F.substring(F.col("_body"), state["at"] + 1, F.length("_body"))))
    clean = F.when(F.size("spans") > 0, masked).otherwise(F.col("_body"))
    return marked.select(*((clean if c == text else F.col("_doc")[c]).alias(c) for c in columns))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data of every document: counts by kind, a digest of the spans found by
    form, and all spans."""
    found = find_personal_data(table(spark, root, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    count = {k: F.size(F.filter(kinds, lambda kind: kind == KINDS.index(k))).cast("long") for k in PATTERNS}
    fixed = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *(c.alias(f"n_{k}") for k, c in count.items()),
                        F.sha2(span_list(fixed), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
