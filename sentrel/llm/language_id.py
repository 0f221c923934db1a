"""Language of a text, by a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word, with a space before and after, in both
directions and gives language probabilities at every position. A document's
probabilities are the mean over all its positions. Since the state starts
afresh at each word, a word that repeats is computed once per batch and counted
as often as it occurs.

Training is back-propagation through time in numpy, on a bounded sample of
words from labelled documents: at most ``WORDS_PER_LANGUAGE`` distinct words from at
most ``DOCS_PER_LANGUAGE`` documents of each language. Labels, sources and ids play
no part in a prediction. A text that is null or has no letter gets ``und`` with
score 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentrel.llm.storage import documents
from sentrel.llm.words import find_words, hash_words, text_chunks

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 400
WORDS_PER_LANGUAGE = 20_000
HIDDEN = 12
STEPS = 400
BATCH = 512
# Longer words are cut into pieces of this many bytes.
PIECE = 24


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class ByteGru:
    """Weights: for each direction, gates by input byte and by state; then the output layer."""

    languages: list[str]
    inputs: list[np.ndarray]
    states: list[np.ndarray]
    output: np.ndarray

    @classmethod
    def new(cls, languages: list[str], hidden: int = HIDDEN, seed: int = 7) -> ByteGru:
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        return cls(languages, [draw(256, 3 * hidden) for _ in range(2)], [draw(hidden, 3 * hidden) for _ in range(2)],
                   draw(2 * hidden + 1, len(languages)))

    def _run(self, words: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """States at each position (position, word, unit) in one direction, and what the gradient needs."""
        inputs, state = self.inputs[way], self.states[way]
        h = state.shape[0]
        now = np.zeros((words.shape[0], h), np.float32)
        out, kept = np.empty((words.shape[1], words.shape[0], h), np.float32), []
        for t in range(words.shape[1]) if way == 0 else reversed(range(words.shape[1])):
            x = inputs[words[:, t]]
            gates = _sigmoid(x[:, :2 * h] + now @ state[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(x[:, 2 * h:] + (reset * now) @ state[:, 2 * h:])
            kept.append((t, now, update, reset, new))
            now = now + update * (new - now)
            out[t] = now
        return out, kept

    def positions(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Language probabilities (position, word, language) for words of one length, one per row."""
        (ahead, kept_a), (back, kept_b) = self._run(words, 0), self._run(words, 1)
        both = np.concatenate([ahead, back, np.ones((*ahead.shape[:2], 1), np.float32)], 2)
        logits = both @ self.output
        p = np.exp(logits - logits.max(2, keepdims=True))
        return p / p.sum(2, keepdims=True), both, [kept_a, kept_b]

    def gradient(self, words: np.ndarray, language: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all positions, and its gradient by weight, in the order of ``weights``."""
        p, both, kept = self.positions(words)
        rows = np.arange(len(words))
        loss = -float(np.log(p[:, rows, language] + 1e-9).mean())
        p[:, rows, language] -= 1
        p /= p.shape[0] * p.shape[1]
        h = self.states[0].shape[0]
        d_output = np.einsum("twh,twl->hl", both, p)
        d_both = p @ self.output.T
        d_inputs, d_states = [], []
        for way in (0, 1):
            state, d_out = self.states[way], d_both[:, :, way * h:(way + 1) * h]
            d_state, d_input = np.zeros_like(state), np.zeros_like(self.inputs[way])
            d_now = np.zeros((len(words), h), np.float32)
            for t, before, update, reset, new in reversed(kept[way]):
                d_now = d_now + d_out[t]
                d_new = d_now * update * (1 - new * new)
                d_gated = d_new @ state[:, 2 * h:].T
                d_gates = np.concatenate([d_now * (new - before) * update * (1 - update),
                                          d_gated * before * reset * (1 - reset)], 1)
                d_state[:, 2 * h:] += (reset * before).T @ d_new
                d_state[:, :2 * h] += before.T @ d_gates
                np.add.at(d_input, words[:, t], np.concatenate([d_gates, d_new], 1))
                d_now = d_now * (1 - update) + d_gated * reset + d_gates @ state[:, :2 * h].T
            d_inputs.append(d_input)
            d_states.append(d_state)
        return loss, [*d_inputs, *d_states, d_output]

    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.states, self.output]


def fit(words: list[bytes], language: np.ndarray, languages: list[str], steps: int = STEPS, seed: int = 7) -> ByteGru:
    """Train on words and the index of each one's language, with Adam; languages weigh the same."""
    model, rng = ByteGru.new(languages), np.random.default_rng(seed)
    lengths = np.array([min(len(w), PIECE) for w in words])
    groups = {}
    for index in np.unique(language):
        for n in np.unique(lengths[language == index]):
            groups[index, n] = np.flatnonzero((language == index) & (lengths == n))
    sizes, shares = np.unique(lengths, return_counts=True)
    first, second = ([np.zeros_like(w) for w in model.weights()] for _ in range(2))
    for step in range(1, steps + 1):
        n = rng.choice(sizes, p=shares / shares.sum())
        there = [k for k in groups if k[1] == n]
        rows = np.concatenate([rng.choice(groups[k], BATCH // len(there)) for k in there])
        batch = np.full((len(rows), n + 2), 0x20, np.uint8)
        batch[:, 1:-1] = np.frombuffer(b"".join(words[i][:n] for i in rows), np.uint8).reshape(len(rows), n)
        _, gradient = model.gradient(batch, language[rows])
        rate = 0.01 * min(1, 3 * (1 - step / (steps + 1)))
        for w, g, a, b in zip(model.weights(), gradient, first, second):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            w -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)
    return model


def train(labelled: DataFrame) -> ByteGru | None:
    """Fit a model to ``doc_id, text, lang``; rows without a text or language are left out.

    Documents and words are drawn by hash, so the same table gives the same model. None if
    there is nothing to learn from.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")

    def first(df: DataFrame, by: str, n: int) -> DataFrame:
        return df.withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64(by), by))).where(F.col("nth") <= n)

    some = first(known.select("doc_id", "lang"), "doc_id", DOCS_PER_LANGUAGE).select("doc_id")
    words = (known.join(F.broadcast(some), "doc_id", "left_semi")
             .select("lang", F.explode(F.array_distinct(F.split("text", r"[\x20\x09-\x0D]+"))).alias("word"))
             .where("word RLIKE '\\\\p{L}'").distinct())
    rows = first(words, "word", WORDS_PER_LANGUAGE).select("lang", "word").orderBy("lang", "nth").collect()
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    index = np.array([languages.index(r["lang"]) for r in rows])
    return fit([r["word"].encode() for r in rows], index, languages)


def _word_sums(model: ByteGru, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, its probabilities summed over its positions; the last column counts positions."""
    out = np.zeros((len(starts), len(model.languages) + 1), np.float32)
    pieces = -(-(ends - starts) // PIECE)
    owner = np.repeat(np.arange(len(starts)), pieces)
    at = starts[owner] + PIECE * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    length = np.minimum(ends[owner] - at, PIECE)
    for n in np.unique(length):
        rows = np.flatnonzero(length == n)
        for some in np.array_split(rows, -(-len(rows) // 4096)):
            words = np.full((len(some), n + 2), 0x20, np.uint8)
            words[:, 1:-1] = data[at[some][:, None] + np.arange(n)]
            p = model.positions(words)[0]
            np.add.at(out, owner[some], np.concatenate([p.sum(0), np.full((len(some), 1), n + 2, np.float32)], 1))
    return out


def _has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or (not text.isascii() and any(map(str.isalpha, text.decode())))


def identify(model: ByteGru | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, lang_pred, score`` for batches of ids and texts, in order."""
    for ids, data, offsets in text_chunks(batches, 4 << 20):
        raw, ends = data.tobytes(), offsets.tolist()
        known = np.array([model is not None and _has_letter(raw[a:b]) for a, b in zip(ends, ends[1:])])
        names, score = np.full(len(ids), UNKNOWN, object), np.zeros(len(ids))
        if known.any():
            starts, stops, first = find_words(data, offsets)
            _, one, inverse = np.unique(hash_words(data, starts, stops, lower=False), return_index=True, return_inverse=True)
            sums = _word_sums(model, data, starts[one], stops[one])
            total = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums[inverse], axis=0, dtype=np.float64)])
            total = (total[first[1:]] - total[first[:-1]])[known]
            mean = total[:, :-1] / total[:, -1:]
            names[known] = np.array(model.languages, object)[mean.argmax(1)]
            score[known] = mean.max(1).clip(0, 1)
        yield pa.RecordBatch.from_arrays([ids, pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])


def predict(docs: DataFrame, model: ByteGru | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for each row; ``score`` is the pooled probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(
        lambda batches: identify(shared.value, batches), "doc_id bigint, lang_pred string, score double")


def keep_known(docs: DataFrame, model: ByteGru | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows whose text is in a language, with all their columns; without a model, those with a letter."""
    if model is None:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    shared, at = docs.sparkSession.sparkContext.broadcast(model), [docs.columns.index(c) for c in (id_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = pa.RecordBatch.from_arrays([batch.column(i) for i in at], ["doc_id", "text"])
                found = pa.Table.from_batches(identify(shared.value, iter([texts])))
                yield batch.filter(pc.not_equal(found.column("lang_pred").combine_chunks(), UNKNOWN))

    return docs.mapInArrow(run, docs.schema)


def fold(doc_id: str = "doc_id", folds: int = 4) -> F.Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; fold 2 is held out."""
    docs = documents(spark, data_dir)
    model = train(docs.where(fold() != 2).select("doc_id", "text", "lang"))
    return predict(docs, model).select("doc_id", F.coalesce(fold() == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
