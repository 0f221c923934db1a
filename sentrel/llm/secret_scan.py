"""Credentials in text: known forms, and random strings found by how badly they tokenize.

Known forms are an assignment to a name such as ``password``, an access key id
and a long hexadecimal string. Random strings are found by a token-efficiency
test: a byte-pair vocabulary covers ordinary words and names with few tokens,
but needs a token for every one or two characters of a random string. Digests,
UUIDs, numbers and identifiers of lower-case words are known to be harmless and
are left out of that test.

A null text counts as empty and has no findings. Texts are read whole, one at a time,
and nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrel.llm.storage import documents

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How this family of vocabularies cuts text into chunks.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
NAMES = (b"password", b"passwd", b"secret", b"token", b"api")
KINDS = ("assign", "access", "hex", "random")

# The shortest string the token-efficiency test looks at, and the characters per token below which
# it calls one random. English names reach 3 to 5; random letters and digits 1.2 to 1.9.
LEAST_LENGTH = 20
LEAST_PER_TOKEN = 2.0
STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % LEAST_LENGTH)
HARMLESS = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"  # digests
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    r"|[0-9+/_=-]+"  # numbers and rules
    r"|(?:[A-Za-z][a-z]*)?(?:[_/-](?:[A-Za-z][a-z]*)?)+[0-9]{0,4}")  # snake case and paths

_IN_STRING = bytes(120 if chr(b).isascii() and (chr(b).isalnum() or chr(b) in "+/_=-") else 32 for b in range(256))
_IN_HEX = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


@lru_cache(maxsize=2)
def _encoding(ranks_path: str):
    import tiktoken

    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("secret-scan", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_random(string: str, ranks_path: str) -> bool:
    """Whether a string has fewer than ``LEAST_PER_TOKEN`` characters per token and no harmless form."""
    if HARMLESS.fullmatch(string):
        return False
    return len(string) < LEAST_PER_TOKEN * len(_encoding(ranks_path).encode_ordinary(string))


def find(text: str, ranks_path: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each finding, by start, then kind; code points, end exclusive.

    A random string is reported only where no known form overlaps it.
    """
    raw = text.encode()
    low = raw.lower()
    found = []
    if any(name in low for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in raw:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"x" * 24 in raw.translate(_IN_HEX):
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if b"x" * LEAST_LENGTH in raw.translate(_IN_STRING):
        known = sorted((a, b) for _, a, b in found)
        starts, ends = [a for a, _ in known], [0, *accumulate((b for _, b in known), max)]
        found += [("random", *m.span()) for m in STRING.finditer(text)
                  if ends[bisect_left(starts, m.end())] <= m.start() and is_random(m[0], ranks_path)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secret_spans(text: Column, ranks_path: str) -> Column:
    """The findings of a text column as an array of ``kind, start, end``."""

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), x)) for x in find(t.as_py() or "", ranks_path)]
                            for t in texts], kind)

    return spans(text)


def redact(text: Column, ranks_path: str, mark: str = "[secret]") -> Column:
    """The text with each finding replaced by ``mark``; overlapping findings share one. Null stays null."""

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        out, done = [], 0
        for _, start, end in find(text, ranks_path):
            if start >= done:
                out += [text[done:start], mark]
            done = max(done, end)
        return "".join(out) + text[done:]

    @F.arrow_udf("string")
    def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([clean(t.as_py()) for t in texts], pa.string())

    return redacted(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x.kind == kind)).cast("bigint")


def document_secrets(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document: how many findings of each known form, a digest of those, and all findings."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    found = documents(spark, data_dir).select("doc_id", secret_spans(F.col("text"), path).alias("found"))
    return found.select(
        "doc_id", *[_count("found", kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.filter("found", lambda x: x.kind != "random")), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"))
