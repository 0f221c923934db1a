"""Byte-pair encoding and decoding with a given vocabulary.

A text is cut into chunks by the vocabulary's split pattern. In each chunk the
symbols form a doubly linked list, and a priority queue holds the possible
merges by rank, leftmost first. An entry whose symbols have changed since it
was queued is stale and skipped. Most chunks are too short for a queue to pay; there the
best merge is looked up among all pairs. Decoding concatenates vocabulary strings.

Chunks repeat, so their ids are cached. So are those of whatever stands between two spaces, because
a space after anything but white space always starts a chunk. If that is a single chunk, it is kept
once, because every Python worker of an executor has caches of its own. A null text gives no ids, and
no ids give an empty text. The work is per document; nothing is shuffled.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrel.llm.storage import documents
from sentrel.llm.words import WordCache, text_rows

VOCABULARY_FILE = "byte_bpe_50k.json"
# How this family of vocabularies cuts text into chunks.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

GONE = 1 << 40
# Symbols up to which a chunk is merged without a queue.
SHORT = 24
# Words after which a cache starts afresh, see WordCache.
CACHED = 250_000


def byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary string stands for.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Encoder and decoder for one vocabulary file (byte-level BPE in JSON form)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {vocab[a] << 17 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        self.strings = {i: bytes(letters[c] for c in s) for s, i in vocab.items()
                        if all(c in letters for c in s)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {i: s.encode() for s, i in self.added.items()}
        strings = [self.strings.get(i, b"") for i in range(max(self.strings) + 1)]
        self._bytes = np.frombuffer(b"".join(strings), np.uint8)
        self._lengths = np.array(list(map(len, strings)))
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._split = regex.compile(SPLIT)
        names = "|".join(regex.escape(s) for s in sorted(self.added, key=len, reverse=True))
        self._added = regex.compile(f"({names})") if names else None
        self.chunks = WordCache(self._chunk_ids, CACHED)
        self.pieces = WordCache(self._piece_ids, CACHED)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply all merges to the ids of a chunk's bytes.

        Queue entries are ``rank << 32 | position``. A merged-away symbol becomes ``GONE``, as is
        the one past either end; no merge has it, so entries that name it are stale too.
        """
        ranks, merged = self.ranks, self.merged
        n = len(symbols)
        if n <= SHORT:
            return self._merge_short(symbols)
        queue = [ranks[pair] << 32 | i for i, pair in enumerate(
            [a << 17 | b for a, b in zip(symbols, symbols[1:])]) if pair in ranks]
        if not queue:
            return symbols
        heapify(queue)
        after, before = [*range(1, n + 1), n], [*range(-1, n)]
        symbols.append(GONE)
        while queue:
            entry = heappop(queue)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            j = after[i]
            if ranks.get(symbols[i] << 17 | symbols[j]) != rank:
                continue
            symbols[i], symbols[j] = new, _ = merged[rank], GONE
            after[i] = k = after[j]
            before[k] = i
            if (found := ranks.get(new << 17 | symbols[k])) is not None:
                heappush(queue, found << 32 | i)
            h = before[i]
            if (found := ranks.get(symbols[h] << 17 | new)) is not None:
                heappush(queue, found << 32 | h)
        return [s for s in symbols if s != GONE]

    def _merge_short(self, symbols: list[int]) -> list[int]:
        """The same merges for a chunk so short that looking through all its pairs beats a queue."""
        rank_of, merged = self.ranks.get, self.merged
        ranks = [rank_of(a << 17 | b, GONE) for a, b in zip(symbols, symbols[1:])]
        while ranks and (rank := min(ranks)) != GONE:
            i = ranks.index(rank)
            symbols[i] = new = merged[rank]
            del symbols[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(symbols[i - 1] << 17 | new, GONE)
            if i < len(ranks):
                ranks[i] = rank_of(new << 17 | symbols[i + 1], GONE)
        return symbols

    def _chunk_ids(self, chunk: str) -> bytes:
        return array("i", self.merge([self.byte_ids[b] for b in chunk.encode()])).tobytes()

    def _split_ids(self, text: str) -> bytes:
        return b"".join(map(self.chunks.__getitem__, self._split.findall(text)))

    def _piece_ids(self, piece: str) -> bytes | None:
        """Ids of a space and ``piece``, or none if white space may go on behind it."""
        if not piece or piece[-1].isspace():
            return None
        first, *rest = self._split.findall(" " + piece)
        if not rest:
            return self._chunk_ids(first)
        ids = self.chunks[first] if first[-1].isspace() else self.pieces[first[1:]]
        return ids + b"".join(map(self.chunks.__getitem__, rest))

    def _text_ids(self, text: str) -> bytes:
        first, *pieces = text.split(" ")
        ids = list(map(self.pieces.__getitem__, pieces))
        if None in ids or first[-1:].isspace() or not first:
            return self._split_ids(text)
        return self._split_ids(first) + b"".join(ids)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; strings of added tokens become those tokens."""
        parts = self._added.split(text) if self._added else [text]
        out = []
        for part in parts:
            if part in self.added:
                out.append(np.array([self.added[part]], np.int32).tobytes())
            else:
                out.append(self._text_ids(part))
        self.chunks.trim()
        self.pieces.trim()
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray, block: int = 1 << 16) -> str:
        """Text of the ids; bytes that are not UTF-8 become replacement characters."""
        out = []
        for at in range(0, len(ids), block):
            part = ids[at:at + block]
            lengths = self._lengths[part]
            ends = np.cumsum(lengths)
            out.append(self._bytes[np.arange(ends[-1]) + np.repeat(self._starts[part] - ends + lengths, lengths)].tobytes())
        return b"".join(out).decode(errors="replace")


@lru_cache(maxsize=2)
def _pairs(path: str) -> BytePairs:
    return BytePairs(path)


def encode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` for each row; ``ids`` is an array of int."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(vocabulary_path)
        for doc_ids, texts in text_rows(batches):
            rows = [pairs.encode(t.decode()) if t else np.empty(0, np.int32) for t in texts]
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), ids], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``text``, the decoded ``ids``, to ``doc_id, ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(vocabulary_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [pairs.decode(ids.values.to_numpy() if ids.is_valid else []) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")


def encode_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return decode(encode(documents(spark, data_dir), path), path).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
