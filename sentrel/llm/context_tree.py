"""Code length of a text under context-tree weighting.

A text is a sequence of words, each followed by a space, and an end mark. The
model predicts byte by byte from the ``DEPTH`` bytes before it, across words, so the
order of words counts; positions before the text count as spaces. A byte is eight
binary decisions. For each context of each depth, a decision has a Krichevsky-Trofimov
estimate, and context-tree weighting mixes the depths by how well each
one codes the training text.

Counts are summed level by level from the longest contexts to the empty one; the mixture is
then carried back down. Both grow with the corpus, so they stay distributed: contexts that share
their last ``STEM`` bytes meet in one task, which handles the levels below, and only the nodes of
the levels above are tables. Scoring uses the common part of the tables from a broadcast whose
size ``COMMON_WORD`` and ``COMMON_CONTEXT`` bound, and a shuffle join for the rest.

A null text counts as empty: it has only the end mark. Repeated rows are learned from and
scored one by one. Words are compared by 64-bit hashes, with A-Z as a-z. Contexts that occur in
no training text have no say; without any training text each decision is even.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sentrel.llm.language_id import fold
from sentrel.llm.storage import documents, written
from sentrel.llm.words import SPACE, find_words, hash_words, mix, text_chunks

DEPTH = 5
# The shares of all words and of all bytes from which on a word or a context is broadcast: there are
# at most 4,000,000 of each.
COMMON_WORD = 2.5e-7
COMMON_CONTEXT = 2.5e-7
STEM = 3  # so at most 2**24 contexts with their next byte must meet in one task, however large the corpus
END = 0x0A
BLOCK = 1 << 21  # positions handled at a time, so a very long text needs no more memory
WORD, CONTEXT, TEXT = 1, 2, 0


def _distinct(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and the sum of the weights of each."""
    order = np.argsort(values, kind="stable")
    values, weights = values[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, int)
    return values[first], np.add.reduceat(weights, first) if len(first) else weights


def plain_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that the model reads, and where each text's part begins; the last entry is the end.

    Each part is ``DEPTH`` spaces, the words in lower case with a space after each, and the end mark.
    The arguments are a chunk of texts and its words, as from ``find_words``.
    """
    lengths = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    shift = (DEPTH + 1) * np.arange(len(first))
    bounds = lengths[first] + shift
    gaps = lengths[1:] - 1 + np.repeat(shift[:-1] + DEPTH, np.diff(first))
    letters = np.ones(bounds[-1], bool)
    letters[gaps] = False
    letters[(bounds[:-1, None] + np.arange(DEPTH)).ravel()] = False
    letters[bounds[1:] - 1] = False
    text = np.full(bounds[-1], 0x20, np.uint8)
    solid = data[~SPACE[data]]
    text[letters] = np.where((solid >= 65) & (solid <= 90), solid + np.uint8(32), solid)
    text[bounds[1:] - 1] = END
    return text, bounds


def context_keys(text: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Keys of the bytes to predict, a block at a time: where the block begins, places in it, and their keys.

    A key holds the ``DEPTH`` bytes before, oldest first, then the byte itself.
    """
    predicted = np.ones(len(text), bool)
    predicted[(bounds[:-1, None] + np.arange(DEPTH)).ravel()] = False
    for start in range(0, len(text), BLOCK):
        before = min(start, DEPTH)
        part = text[start - before:start + BLOCK].astype(np.int64)
        keys = part.copy()
        for back in range(1, DEPTH + 1):
            keys[back:] |= part[:-back] << (8 * back)
        places = np.flatnonzero(predicted[start:start + BLOCK])
        yield start, places, keys[before:][places]


def _counts(docs: DataFrame) -> DataFrame:
    """``kind, key, n``: training counts of words and of contexts with their next byte.

    ``docs`` has ``doc_id, text, trains``. Contexts of other texts are listed with count 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {WORD: [], CONTEXT: []}, 0

        def flush() -> Iterator[pa.RecordBatch]:
            for kind, parts in held.items():
                if parts:
                    keys, n = _distinct(*map(np.concatenate, zip(*parts)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(n)],
                                                     ["kind", "key", "n"])
                parts.clear()

        for batch in batches:
            trains = batch.column(2).to_numpy(zero_copy_only=False)
            done = 0
            for ids, data, offsets in text_chunks(iter([batch]), 4 << 20):
                learned = trains[done:done + len(ids)]
                done += len(ids)
                starts, ends, first = find_words(data, offsets)
                words = hash_words(data, starts, ends).view(np.int64)
                held[WORD].append(np.unique(words[np.repeat(learned, np.diff(first))], return_counts=True))
                size += len(held[WORD][-1][0])
                text, bounds = plain_texts(data, starts, ends, first)
                of_learned = np.repeat(learned, np.diff(bounds))
                for start, places, keys in context_keys(text, bounds):
                    counted = of_learned[start + places]
                    others = np.unique(keys[~counted])
                    held[CONTEXT] += [np.unique(keys[counted], return_counts=True), (others, np.zeros(len(others), np.int64))]
                    size += len(held[CONTEXT][-2][0]) + len(others)
                    if size > 3_000_000:
                        yield from flush()
                        size = 0
        yield from flush()

    return docs.mapInArrow(run, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _log_gamma(x: Column | np.ndarray, log: Callable) -> Column | np.ndarray:
    """Natural logarithm of the gamma function for ``x`` of 0.5 and more, by Stirling's series."""
    y = x + 6
    series = (y - 0.5) * log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _block_code(zeros: Column | np.ndarray, ones: Column | np.ndarray, log: Callable) -> Column | np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to all decisions of a node."""
    return _log_gamma(zeros + 0.5, log) + _log_gamma(ones + 0.5, log) - _log_gamma(zeros + ones + 1.0, log) - math.log(math.pi)


class Subtrees:
    """The levels from whole contexts up to stems, for all contexts of some stems.

    ``keys`` are contexts with their next byte and ``n`` their counts. Each key has eight decisions. The node of
    a decision is the context with the bits before it. ``stems`` has the nodes of the uppermost level.
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        k, byte = np.arange(8), keys[:, None] & 255
        self._bits = byte >> (7 - k) & 1
        nodes, place = np.unique(keys[:, None] - byte + (1 << k | byte >> (8 - k)), return_inverse=True)
        self._place = place.ravel()
        zeros, ones = (np.bincount(self._place, (n[:, None] * (self._bits == bit)).ravel()) for bit in (0, 1))
        code, share = _block_code(zeros, ones, np.log), np.ones(len(nodes))
        self._levels = []
        for depth in reversed(range(STEM, DEPTH)):
            nodes, above = np.unique(nodes & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
            self._levels.append((zeros, ones, share, above))
            zeros, ones, split = (np.bincount(above, x) for x in (zeros, ones, code))
            own = _block_code(zeros, ones, np.log)
            code = np.logaddexp(own, split) - math.log(2)
            share = 1 / (1 + np.exp(np.minimum(split - own, 700)))
        self.stems = {"node": nodes, "zeros": zeros.astype(np.int64), "ones": ones.astype(np.int64), "code": code, "share": share}

    def log10p(self, p: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Log probability of each key's next byte, from the mixture down to each node of ``stems``."""
        for zeros, ones, share, above in reversed(self._levels):
            share = np.where(zeros + ones > 0, share, 0)
            p, rest = p[above] + rest[above] * share * (ones + 0.5) / (zeros + ones + 1), rest[above] * (1 - share)
        one = np.where(rest < 1, p / np.where(rest < 1, 1 - rest, 1), 0.5)[self._place].reshape(-1, 8)
        chance = np.where(self._bits == 1, one, 1 - one)
        return np.log10(np.where(chance > 0, chance, 1)).sum(axis=1)  # rounding can leave none; then the decision is left out


def whole_stems(batches: Iterator[pa.RecordBatch], size: int = 1 << 17) -> Iterator[list[np.ndarray]]:
    """The columns of about ``size`` rows at a time; rows that share a stem, the first column, come together.

    The rows are sorted by stem.
    """
    held, rows, enough = [], 0, size
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= enough:
            table = pa.Table.from_batches(held)
            stems = table.column(0).to_numpy()
            cut = int(np.searchsorted(stems, stems[-1]))
            if cut:
                yield [column.to_numpy() for column in table.slice(0, cut).columns[1:]]
            held, rows = table.slice(cut).to_batches(), rows - cut
            enough = max(size, 2 * rows)
    if rows:
        yield [column.to_numpy() for column in pa.Table.from_batches(held).columns[1:]]


def _by_stem(rows: DataFrame) -> DataFrame:
    """``rows`` with the stem of ``key`` before them, each stem's together."""
    stem = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * STEM) - 1)).alias("stem")
    return rows.select(stem, "*").repartition("stem").sortWithinPartitions("stem")


def code_lengths(contexts: DataFrame) -> DataFrame:
    """``key, n, log10p``: the log probability of each context's next byte, from ``key, n``."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in whole_stems(batches):
            yield pa.RecordBatch.from_pydict(Subtrees(keys, n).stems)

    def carry_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n, p, rest in whole_stems(batches):
            stems, below = np.flatnonzero(n < 0), n >= 0
            stems = stems[np.argsort(keys[stems])]
            keys, n = keys[below], n[below]
            yield pa.RecordBatch.from_pydict({"key": keys, "n": n, "log10p": Subtrees(keys, n).log10p(p[stems], rest[stems])})

    levels = [written(_by_stem(contexts.select("key", "n")).mapInArrow(
        sum_up, "node bigint, zeros bigint, ones bigint, code double, share double"), "context-nodes")]
    for depth in reversed(range(STEM)):
        parent = F.col("node").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1)).alias("node")
        levels.append(written(
            levels[-1].groupBy(parent).agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("code").alias("split"))
            .withColumn("own", _block_code(F.col("zeros"), F.col("ones"), F.log))
            .withColumn("code", F.greatest("own", "split") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("split")))) - math.log(2))
            .withColumn("share", 1 / (1 + F.exp(F.least(F.col("split") - F.col("own"), F.lit(700.0)))))
            .drop("own", "split"), "context-nodes"))
    estimate = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    seen = F.col("zeros") + F.col("ones") > 0
    mixed = None
    for depth, level in enumerate(reversed(levels)):
        level = level.withColumn("share", F.when(seen, F.col("share")).otherwise(0.0)).withColumn("estimate", estimate)
        if mixed is None:
            mixed = level.select("node", (F.col("share") * F.col("estimate")).alias("p"), (1 - F.col("share")).alias("rest"))
            continue
        above = mixed.select(F.col("node").alias("above"), "p", "rest")
        mixed = level.join(above, F.col("node").bitwiseAND(F.lit((1 << 8 * depth) - 1)) == F.col("above")).select(
            "node", (F.col("p") + F.col("rest") * F.col("share") * F.col("estimate")).alias("p"),
            (F.col("rest") * (1 - F.col("share"))).alias("rest"))
    # A count of -1 marks the nodes, which travel with the contexts below them.
    nodes = mixed.select(F.col("node").alias("key"), F.lit(-1).cast("bigint").alias("n"), "p", "rest")
    rows = contexts.select("key", "n", F.lit(0.0).alias("p"), F.lit(0.0).alias("rest")).unionByName(nodes)
    return _by_stem(rows).mapInArrow(carry_down, "key bigint, n bigint, log10p double")


def _arrays(df: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    """``key`` in order and ``value`` beside it."""
    table = df.select("key", value).toArrow()
    keys, values = table.column("key").to_numpy(), table.column(value).to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


def _look_up(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Values of the keys, and which keys the table has."""
    if not len(table[0]):
        return np.zeros(len(keys)), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    found = table[0][at] == keys
    return np.where(found, table[1][at], 0), found


class HashTable:
    """Values by key for many look-ups at once.

    Keys that meet in a slot leave one of them there; the others go to a further, smaller table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._tables = []
        while len(keys):
            size = (2 * len(keys)).bit_length()
            held, worth = np.full(1 << size, -1, np.int64), np.zeros(1 << size)
            slots = self._slots(keys, size, len(self._tables))
            held[slots] = keys
            stays = held[slots] == keys
            worth[slots[stays]] = values[stays]
            self._tables.append((size, held, worth))
            keys, values = keys[~stays], values[~stays]

    @staticmethod
    def _slots(keys: np.ndarray, size: int, turn: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) + np.uint64(turn)) >> np.uint64(64 - size)).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the keys, 0 where there is none, and the places of keys without a value."""
        values, places = np.zeros(len(keys)), np.arange(len(keys))
        for turn, (size, held, worth) in enumerate(self._tables):
            slots = self._slots(keys, size, turn)
            hit = held[slots] == keys
            values[places[hit]] = worth[slots[hit]]
            keys, places = keys[~hit], places[~hit]
        return values, places


def score(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text, learning from the rows where ``trains`` holds.

    Per row: ``doc_id``; ``n_tokens``, words and the end mark; ``n_known``, those that training texts
    have; ``train_tokens``; ``base_score``, the log10 probability under smoothed token counts;
    ``score``, that under context-tree weighting; and ``bits_per_byte``, its code length.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"),
                       F.col(text_col).alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    counts = written(_counts(docs.select("doc_id", "text", "trains")), "corpus-counts")
    words, contexts = (counts.where(F.col("kind") == kind).select("key", "n") for kind in (WORD, CONTEXT))
    ends = contexts.where(F.col("key").bitwiseAND(F.lit(255)) == END).agg(F.sum("n")).first()[0] or 0
    distinct, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    room = total + 0.5 * (distinct + 1)
    codes = written(code_lengths(contexts), "code-lengths")

    size = max(codes.agg(F.sum("n")).first()[0] or 0, 1)
    shared = docs.sparkSession.sparkContext.broadcast((
        _arrays(words.where(F.col("n") >= total * COMMON_WORD), "n"),
        _arrays(codes.where(F.col("n") >= size * COMMON_CONTEXT), "log10p")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words, common_codes = shared.value[0], HashTable(*shared.value[1])
        names = ["doc_id", "row", "kind", "key", "n", "known", "base", "code", "bytes"]

        def rows(row, kind, key, n, known, base, code, size, named=None) -> pa.RecordBatch:
            m = len(row)
            return pa.RecordBatch.from_arrays(
                [pa.nulls(m, doc_ids.type) if named is None else named, pa.array(row), pa.array(np.full(m, kind, np.int32)), pa.array(key), *[pa.array(np.asarray(x, np.int64)) for x in (n, known)],
                 pa.array(np.asarray(base, float)), pa.array(np.asarray(code, float)), pa.array(np.asarray(size, np.int64))], names)

        for ids, data, offsets in text_chunks(batches, 4 << 20):
            ids, doc_ids = ids.flatten()
            ids = ids.to_numpy()
            starts, stops, first = find_words(data, offsets)
            hashes = hash_words(data, starts, stops).view(np.int64)
            some, inverse = np.unique(hashes, return_inverse=True)
            n, common = _look_up(some, common_words)
            base = np.where(common, np.log10((n + 0.5) / room), 0)
            totals = np.concatenate([np.zeros((1, 2)), np.cumsum(np.stack([common, base], 1)[inverse], axis=0)])
            totals = totals[first[1:]] - totals[first[:-1]]
            owner = np.repeat(ids, np.diff(first))
            rare = ~common[inverse]
            yield rows(owner[rare], WORD, hashes[rare], *np.zeros((5, int(rare.sum()))))
            text, bounds = plain_texts(data, starts, stops, first)
            code = np.zeros(len(ids))
            for start, places, keys in context_keys(text, bounds):
                value, open_places = common_codes.find(keys)
                sums = np.concatenate([[0], np.cumsum(value)])
                code += np.diff(sums[np.searchsorted(places, bounds - start)])
                yield rows(ids[np.searchsorted(bounds, start + places[open_places], "right") - 1], CONTEXT, keys[open_places],
                           *np.zeros((5, len(open_places))))
            yield rows(ids, TEXT, np.zeros(len(ids), np.int64), np.diff(first) + 1, totals[:, 0] + (ends > 0),
                       totals[:, 1] + math.log10((ends + 0.5) / room), code, np.diff(bounds) - DEPTH, doc_ids)

    # Row numbers hold for one pass only, so ids travel with them instead of being joined afterwards.
    numbered = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), "doc_id").alias("id"), "text")
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType)])
    for name, kind in {"row": "long", "kind": "integer", "key": "long", "n": "long", "known": "long", "base": "double",
                       "code": "double", "bytes": "long"}.items():
        schema = schema.add(name, kind)
    parts = written(numbered.mapInArrow(run, schema), "text-scores")
    word_value = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / room)
    rare = (parts.where(F.col("kind") == WORD).select("row", "key").join(words, "key", "left")
            .select("row", F.when(F.col("n") > 0, 1).otherwise(0).alias("known"), word_value.alias("base"), F.lit(0.0).alias("code")))
    unusual = (parts.where(F.col("kind") == CONTEXT).select("row", "key").join(codes.select("key", "log10p"), "key")
               .select("row", F.lit(0).alias("known"), F.lit(0.0).alias("base"), F.col("log10p").alias("code")))
    rest = rare.unionByName(unusual).groupBy("row").agg(*[F.sum(c).alias(f"more_{c}") for c in ("known", "base", "code")])
    whole = parts.where(F.col("kind") == TEXT).join(rest, "row", "left").select(
        "doc_id", F.col("n").alias("n_tokens"), "bytes",
        *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("known", "base", "code")])
    return whole.select(
        "doc_id", "n_tokens", F.col("known").alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        F.col("base").alias("base_score"), F.col("code").alias("score"),
        (-F.col("code") / math.log10(2) / F.col("bytes")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every document, learned from four fifths of them; fold 1 is held out."""
    held_out = F.coalesce(fold(folds=5) == 1, F.lit(False))
    scored = score(documents(spark, data_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
