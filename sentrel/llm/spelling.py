"""Spelling variants: rare words that are one edit away from a much more frequent one.

Words become points, one axis for each letter, with the letter's count as coordinate. A replaced letter moves a point
by one step up and one step down, an inserted one by one step up. So the near words of a word lie at a distance of
at most two, and a k-d tree finds them: its boxes are pruned by the steps up and down that their pair of word lengths
allows. The letters' order then decides which candidates are one edit apart.

The tree is in two parts. Its top, cut from a sample, deals the vocabulary out into cells of some ``CELL`` words, and
each word also visits the neighbouring cells that a near word could lie in. Within a cell, a task builds the
rest of the tree. A poor sample makes cells uneven, but loses nothing.

Null texts have no words. Repeated documents count each time. An empty table has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrel.llm.storage import documents, written

LETTERS = r"[A-Za-zÀ-ÿ]"
LEAST_LENGTH, LEAST_COUNT = 6, 5
# A word's form occurs at least this many times as often as the word.
TIMES = 5
# Words in a cell, about; and the least and most words that the driver samples to cut cells.
CELL, SAMPLE = 20_000, (20_000, 500_000)
# Points in a leaf of the tree.
LEAF = 32
# Steps up and down from a word to a near word that is longer by the key.
STEPS = {-1: (0, 1), 0: (1, 1), 1: (1, 0)}

_AXES = np.full(256, -1, np.int64)  # a letter's axis by its code point
_AXES[[*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]] = np.arange(26 + 64)
DIMENSIONS = 26 + 64


def lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id, word`` for each run of at least ``least`` letters, in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower(F.col("word")))


def _points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters (one code a column) and letter counts of words of one length."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8).reshape(len(words), -1)
    places = np.arange(len(codes))[:, None] * DIMENSIONS + _AXES[codes]
    counts = np.bincount(places.ravel(), minlength=len(codes) * DIMENSIONS).reshape(len(codes), DIMENSIONS)
    return codes, np.minimum(counts, 1 << 14).astype(np.int16)  # a limit moves no two points apart


def _reach(points: np.ndarray, low: np.ndarray, high: np.ndarray, steps: tuple[int, int]) -> np.ndarray:
    """Which points get into the box with at most so many steps up and down."""
    up = np.maximum(low - points, 0).sum(axis=1)
    down = np.maximum(points - high, 0).sum(axis=1)
    return (up <= steps[0]) & (down <= steps[1])


def _cut(points: np.ndarray) -> tuple[int, int] | None:
    """Axis and coordinate that halve the points best; None if all are equal."""
    axis = int(points.astype(np.float32).var(axis=0).argmax())
    at = np.sort(points[:, axis])
    if at[0] == at[-1]:
        return None
    middle = int(at[(len(at) - 1) // 2])
    return axis, middle if middle < at[-1] else middle - 1


def _neighbours(points: np.ndarray, asking: np.ndarray, steps: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``asking`` and ``points`` that are exactly ``steps`` apart, all asked at once down a k-d tree."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    nodes = [(np.arange(len(points)), np.arange(len(asking)))]
    while nodes:
        inside, who = nodes.pop()
        box = points[inside]
        who = who[_reach(asking[who], box.min(axis=0), box.max(axis=0), steps)]
        if not len(who):
            continue
        cut = _cut(box) if len(inside) > LEAF else None
        if cut:
            left = box[:, cut[0]] <= cut[1]
            nodes += [(inside[left], who), (inside[~left], who)]
            continue
        for start in range(0, len(who), 1024):
            some = who[start:start + 1024]
            apart = box[None] - asking[some][:, None]
            size = np.abs(apart).sum(axis=2)
            a, b = np.nonzero((size == sum(steps)) & (apart.sum(axis=2) == steps[0] - steps[1]))
            found.append((some[a], inside[b]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the rows of ``a`` and ``b``, words as codes, differ by one edit; ``a`` is no longer than ``b``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= a.shape[1]


def _pairs(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], steps: tuple[int, int],
           block: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the words in ``a`` and ``b``, each as from ``_points``, that are one edit apart."""
    (codes_a, points_a), (codes_b, points_b) = a, b
    unique_a, of_a = np.unique(points_a, axis=0, return_inverse=True)
    unique_b, of_b = np.unique(points_b, axis=0, return_inverse=True)
    near_a, near_b = _neighbours(unique_b, unique_a, steps)
    order_a, order_b = np.argsort(of_a, kind="stable"), np.argsort(of_b, kind="stable")
    size_a, size_b = np.bincount(of_a), np.bincount(of_b)
    first_a, first_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    sizes = size_a[near_a] * size_b[near_b]  # words with the same letters share a point
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - sizes[start] + block, "right")))
        n = sizes[start:stop]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        wide = np.repeat(size_b[near_b[start:stop]], n)
        i = order_a[np.repeat(first_a[near_a[start:stop]], n) + nth // wide]
        j = order_b[np.repeat(first_b[near_b[start:stop]], n) + nth % wide]
        one = _one_edit(codes_a[i], codes_b[j]) if steps != STEPS[-1] else _one_edit(codes_b[j], codes_a[i])
        yield i[one], j[one]
        start = stop


def _near_in_cell(rows: pa.Table) -> pa.Table:
    """For each word that visits a cell: how many of the cell's words are near, and the most frequent of them."""
    own = rows.filter(rows["own"])
    out = [pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()),
                     "form_n": pa.array([], pa.int64()), "form": pa.array([], pa.string())})]
    if own.num_rows:
        words, counts = own["word"].combine_chunks(), own["n"].to_numpy()
        cell = _points(words)
        length = cell[0].shape[1]
        sizes = rows["length"].to_numpy()
        for more, steps in STEPS.items():
            visitors = rows.filter(pa.array(sizes == length - more))
            if not visitors.num_rows:
                continue
            pairs = list(_pairs(_points(visitors["word"].combine_chunks()), cell, steps))
            i, j = (np.concatenate(side) for side in zip(*pairs)) if pairs else (np.empty(0, np.int64),) * 2
            if not len(i):
                continue
            place = np.empty(len(words), np.int64)  # of each word in code-point order
            place[np.argsort(np.array(words.to_pylist(), object))] = np.arange(len(words))
            order = np.lexsort((place[j], -counts[j], i))
            i, j = i[order], j[order]
            who, first, near = np.unique(i, return_index=True, return_counts=True)
            out.append(pa.table({"word": visitors["word"].take(pa.array(who)).cast(pa.string()), "n_near": near.astype(np.int64),
                                 "form_n": counts[j[first]].astype(np.int64),
                                 "form": words.take(pa.array(j[first])).cast(pa.string())}))
    return pa.concat_tables(out)


class Cells:
    """The top of the tree for each word length: cells of the letter-count space, cut by a sample."""

    def __init__(self, sample: list[str], parts: int):
        by_length: dict[int, list[str]] = {}
        for word in sample:
            by_length.setdefault(len(word), []).append(word)
        self.boxes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.first: dict[int, int] = {}
        most, cells = max(1, len(sample) // parts), 0
        for length, words in sorted(by_length.items()):
            limit = np.iinfo(np.int16).max
            todo, done = [(_points(pa.array(words))[1], np.zeros(DIMENSIONS, np.int16), np.full(DIMENSIONS, limit, np.int16))], []
            while todo:
                points, low, high = todo.pop()
                cut = _cut(points) if len(points) > most else None
                if not cut:
                    done.append((low, high))
                    continue
                left = points[:, cut[0]] <= cut[1]
                below, above = high.copy(), low.copy()
                below[cut[0]], above[cut[0]] = cut[1], cut[1] + 1
                todo += [(points[left], low, below), (points[~left], above, high)]
            self.boxes[length] = np.array([low for low, _ in done]), np.array([high for _, high in done])
            self.first[length], cells = cells, cells + len(done)

    def visits(self, words: pa.Array) -> Iterator[tuple[np.ndarray, int, bool]]:
        """For words of one length: the positions of those that visit a cell, the cell, and whether it is their own."""
        _, points = _points(words)
        length = len(words[0].as_py())
        for more, steps in STEPS.items():
            if length + more not in self.boxes:  # the sample has no such word
                yield np.arange(len(words)), -(length + more), not more
                continue
            for i, (low, high) in enumerate(zip(*self.boxes[length + more])):
                cell = self.first[length + more] + i
                near = _reach(points, low, high, steps)
                own = _reach(points, low, high, (0, 0)) if not more else np.zeros(len(words), bool)
                if own.any():
                    yield np.flatnonzero(own), cell, True
                if (near & ~own).any():
                    yield np.flatnonzero(near & ~own), cell, False


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form`` for each word with near words: their number and the most frequent of them.

    ``vocabulary`` has ``word, n``, each word once, in the letters of ``LETTERS`` without A-Z.
    """
    size = vocabulary.count()
    wanted = min(max(SAMPLE[0], 32 * size // CELL), SAMPLE[1])
    share = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(min(1.0, wanted / max(size, 1)) * (1 << 30))
    sample = vocabulary.where(share).select("word").toArrow().column(0).to_pylist()
    cells = vocabulary.sparkSession.sparkContext.broadcast(Cells(sorted(sample), max(1, size // CELL)))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                for some, cell, own in cells.value.visits(rows["word"]):
                    part = rows.take(pa.array(some))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(np.full(len(some), cell)), pa.array(np.full(len(some), own))],
                        ["word", "n", "length", "cell", "own"])

    visits = vocabulary.select("word", "n", F.length("word").cast("bigint").alias("length")).mapInArrow(
        visit, "word string, n bigint, length bigint, cell bigint, own boolean")
    found = visits.groupBy("cell").applyInArrow(_near_in_cell, "word string, n_near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))  # of equal counts the first word
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.rank")).alias("form_n"), "best.form")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the last form that a word's forms lead to. Each round doubles the steps."""
    now = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not now.where("moved").isEmpty():
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = written(now.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return now.select("word", "root")


def variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
             times: int = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct word of some length and frequency.

    ``words`` has a row with ``word`` for each occurrence. A word's form is its most frequent near word (of equally
    frequent ones the first in code-point order), if that one occurs ``times`` times as often; else it is null. Its
    root is where its forms end, or the word itself.
    """
    vocabulary = written(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                         .where(F.col("n") >= least_count), "vocabulary")
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    frequent = F.col("form_n") >= times * F.col("n")
    near = written(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(frequent, F.col("form_n")).alias("form_n"), F.when(frequent, F.col("form")).alias("form")),
                   "near-words")
    roots = _roots(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling variants in all documents."""
    return variants(words_of(documents(spark, data_dir)))
