"""Token sequences of power-of-two length.

A document of ``n`` tokens is cut along the binary form of ``n``: as many full
sequences as fit, then one piece for each bit of the rest, longest first. Every
piece is a sequence of its own. A training batch takes sequences from one
bucket of equal length, so there is no padding and no sequence holds text of
two documents.

A null or empty text has one token, the end mark, and so gives one piece of
length 1. Repeated rows are cut alike. Work and memory are per document.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrel.llm.byte_pairs import byte_letters
from sentrel.llm.storage import documents
from sentrel.llm.words import WordCache, find_words, hash_words, text_chunks

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
LONGEST = 2048
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def binary_pieces(n: int, longest: int = LONGEST) -> Iterator[tuple[int, int]]:
    """``(start, length)`` of the pieces of ``n`` tokens; ``longest`` is a power of two."""
    start = 0
    for start in range(0, n - longest + 1, longest):
        yield start, longest
    start = n - n % longest
    length = longest
    while length := length >> 1:
        if n & length:
            yield start, length
            start += length


class WordIds:
    """Token ids of texts, for a tokenizer that drops white space and ignores case.

    Ids come from a cache of words. Such a tokenizer also cuts a letter from the comma or full stop
    after it, so the ids of ``word,`` are those of ``word`` and of the mark.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._model = tokenizer.model
        self._letters = {byte: letter for letter, byte in byte_letters().items()}
        self._marks = {mark: self._encode([mark])[0] for mark in ",."}
        self._cache = WordCache(lambda word: self._encode([word.decode()])[0], 60_000)

    def _encode(self, words: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each word, from one call for all."""
        found = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        at = 4 * np.searchsorted(np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0], starts)
        packed = np.array(found.ids, "<u4").tobytes()
        return [packed[a:b] for a, b in zip(at[:-1], at[1:])]

    def _letters_only(self, word: str) -> bytes:
        """Ids of a word of lower-case letters, which the tokenizer passes to its merges unchanged."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self._letters)
        return struct.pack(f"<{len(tokens := self._model.tokenize(word))}I", *[t.id for t in tokens])

    def _learn(self, words: list[bytes]) -> None:
        """Put words that the cache lacks into it."""
        stems, others = {}, []
        for word in words:
            text = word.decode()
            mark = text[-1] if text[-1] in ",." and text[-2:-1].isalpha() else ""
            stem = text[:-1] if mark else text
            if stem.isalpha() and stem.lower() == stem and is_normalized("NFC", stem):
                ids = stems.get(stem)
                if ids is None:
                    ids = stems[stem] = self._letters_only(stem)
                self._cache.put(word, ids + self._marks[mark] if mark else ids)
            else:
                others.append(word)
        for start in range(0, len(others), 1000):
            some = others[start:start + 1000]
            for word, ids in zip(some, self._encode([w.decode() for w in some])):
                self._cache.put(word, ids)

    def packed(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Ids of each text (see ``text_chunks``); each distinct word is looked up once for all texts."""
        lower = b"<|" not in data.tobytes()  # special tokens keep their case
        starts, ends, first = find_words(data, offsets)
        _, one, inverse = np.unique(hash_words(data, starts, ends, lower), return_index=True, return_inverse=True)
        raw = data.tobytes().lower() if lower else data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())]
        self._learn(self._cache.missing(words))
        found = [self._cache[word] for word in words]
        self._cache.trim()
        sizes = np.array([len(x) // 4 for x in found], np.int64)
        begin, size = (np.cumsum(sizes) - sizes)[inverse], sizes[inverse]
        done = np.concatenate([[0], np.cumsum(size)])
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(begin - done[:-1], size) + np.arange(done[-1])]
        return np.split(ids, done[first[1:-1]])


@lru_cache(maxsize=2)
def _word_ids(tokenizer_path: str) -> WordIds:
    """One encoder for all tasks of a worker."""
    return WordIds(tokenizer_path)


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         end_id: int = END_ID, longest: int = LONGEST) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, doc_tokens, ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids. See ``WordIds`` for what the tokenizer
    must ignore.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_ids(tokenizer_path)
        for doc_ids, data, offsets in text_chunks(batches, 4 << 20):
            owner, start, length, total, ids = [], [], [], [], []
            for doc_id, ids_of in zip(doc_ids.to_pylist(), encoder.packed(data, offsets)):
                packed = ids_of.tobytes() + end
                n = len(packed) // 4
                for at, size in binary_pieces(n, longest):
                    owner.append(doc_id)
                    start.append(at)
                    length.append(size)
                    total.append(n)
                    ids.append(packed[4 * at:4 * (at + size)])
            longs = [pa.array(x, pa.int64()) for x in (owner, start, length, total)]
            yield pa.RecordBatch.from_arrays([*longs, pa.array(ids, pa.binary())],
                                             ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(cut, PIECES)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The sequences of all documents, each with a checksum of its ids.

    Each piece fills its own sequence from offset 0.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(documents(spark, data_dir), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
