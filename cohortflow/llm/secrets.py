"""Secrets in text and code: fixed forms, and strings that nothing around them explains.

Keys and tokens of known forms are found by pattern. Other candidates are long strings near a
sensitive word, on either side of it. Each is compressed with Zstandard, primed with the text around it and with
common identifiers: names and words repeat what the compressor has already seen and cost a few
bytes, while a random key costs as much as any random string of its length and alphabet.
Candidates that come near that cost are reported.
"""

from __future__ import annotations

import random
import re
import string
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.common import map_arrow, table, text_slices

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

# Words that make a long string beside them suspicious.
_SENSITIVE = re.compile(r"(?i)passw|secret|token|api.?key|credential|private.?key|authoriz|bearer|signature")
_SENSITIVE_WORDS = ("passw", "secret", "token", "key", "credential", "authoriz", "bearer", "signature")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
# Identifiers that fill ordinary code and settings.
IDENTIFIERS = (
    "authorization authentication application configuration environment credentials connection "
    "certificate description development production repository permission organization username "
    "password secret token bearer signature private public access client server session request "
    "response callback function constructor prototype interface implementation exception error "
    "message timestamp transaction identifier parameter argument attribute property default value "
    "string integer boolean object array return import export class module package version "
    "localhost example template placeholder https http www com org net index main test"
).encode()
# From few characters to many; a key is compared with random strings of the first that holds it.
ALPHABETS = [frozenset(a) for a in (
    string.digits, string.digits + "abcdef", string.digits + "ABCDEF", string.ascii_lowercase, string.ascii_uppercase,
    string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase, string.ascii_letters,
    string.digits + string.ascii_letters, string.digits + string.ascii_letters + "+/_=-")]
REACH = 64
AROUND = 1024
MIN_NOVELTY = 0.8


def _cost(own: bytes, around: bytes) -> int:
    """Compressed bytes that ``own`` adds to the text around it."""
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + b" " + around, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(
        level=19, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False)
    return len(compressor.compress(own)) - len(compressor.compress(b""))


@lru_cache(4096)
def _random_cost(alphabet: int, length: int) -> int:
    letters = sorted(ALPHABETS[alphabet])
    return _cost("".join(random.Random(length).choices(letters, k=length)).encode(), b"")


def novelty(candidate: str, around: str) -> float:
    """What ``candidate`` costs beside the text around it, as a share of what a random string of
    its alphabet and length would."""
    used = set(candidate)
    alphabet = next(i for i, a in enumerate(ALPHABETS) if used <= a)
    return _cost(candidate.encode(), around.encode("utf-8", "replace")) / _random_cost(alphabet, len(candidate))


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of each secret, by position, then kind; ends are exclusive."""
    lowered = text.lower()
    found = []
    if any(w in lowered for w in _ASSIGN_WORDS):
        found += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    if any(w in lowered for w in _SENSITIVE_WORDS):
        found += _novel(text, sorted(found))
    return sorted(found)


def _joined(spans: list[tuple[int, int, int]]) -> list[list[int]]:
    """Sorted spans with those that overlap made one."""
    out: list[list[int]] = []
    for start, end, _ in spans:
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _novel(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    found = []
    taken = iter(_joined(known))
    held = next(taken, None)
    words = _SENSITIVE.finditer(text)
    word = next(words, None)
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        while word and word.end() + REACH < start:
            word = next(words, None)
        if not word:
            break
        while held and held[1] <= start:
            held = next(taken, None)
        if word.start() - REACH > end or held and held[0] < end:
            continue
        around = text[max(0, start - AROUND):start] + text[end:end + AROUND]
        if novelty(text[start:end], around) >= MIN_NOVELTY:
            found.append((start, end, 3))
    return found


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: ``array<struct<start, end, kind>>`` in code points.

    ``kind`` is an index into ``KINDS``. All rows and columns stay (a ``secrets`` among them is
    replaced); a null text has none.
    """
    old = docs.drop("secrets")
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())])

    def run(batches):
        for batch in batches:
            for rows, texts in text_slices(batch, text):
                found = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t.decode("utf-8", "replace"))]
                         for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(found, pa.list_(span))], names=[*rows.schema.names, "secrets"])

    kind = T.StructType([T.StructField(n, T.IntegerType()) for n in ("start", "end", "kind")])
    return map_arrow(old, run, T.StructType([*old.schema.fields, T.StructField("secrets", T.ArrayType(kind))]))


def _list(spans):
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts of the fixed forms, a digest of their spans, and
    all spans."""
    found = scan(table(spark, root, "documents").select("doc_id", "text"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    return found.select(
        "doc_id", F.size(F.filter(kinds, lambda k: k == 0)).cast("long").alias("n_assign"),
        F.size(F.filter(kinds, lambda k: k == 1)).cast("long").alias("n_access"),
        F.size(F.filter(kinds, lambda k: k == 2)).cast("long").alias("n_hex"),
        F.sha2(_list(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _list(F.col("secrets")).alias("spans"))
