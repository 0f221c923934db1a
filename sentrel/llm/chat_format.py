"""Chat conversations as training text, with a mask of the tokens to learn from.

A conversation is rendered whole, encoded once, and each token's character
offsets tell which turn it belongs to: turn spans and token spans are both sorted, so
binary search intersects them. Only assistant texts are under the loss mask.

The boundary string is a special token of the vocabulary, so no token crosses
the edge of a turn. Inside roles and texts, a backslash and ``<|`` are escaped
with a backslash, which keeps the boundary unique and can be undone. A null
role or text counts as empty. Turns with the same number are ordered by role, then text;
repeated rows are repeated turns.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_50k.json"
BOUNDARY = "<|endoftext|>"
LEARNED_ROLE = "assistant"
FORMATTED = "formatted string, ids array<int>, loss array<boolean>, loss_spans array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of ``(role, text)`` turns, and the spans of assistant texts in it (code points)."""
    parts, spans, length = [BOUNDARY], [], len(BOUNDARY)
    for role, text in turns:
        head, body = escape(role or "") + BOUNDARY, escape(text or "")
        if role == LEARNED_ROLE and body:
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, BOUNDARY]
        length += len(head) + len(body) + len(BOUNDARY)
    return "".join(parts), spans


def token_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Which tokens overlap the spans, and the characters those tokens cover within each span.

    ``offsets`` has a start and an end per token; both never fall from one token to the next.
    """
    mask, covered = np.zeros(len(offsets), bool), []
    for start, end in spans:
        first = np.searchsorted(offsets[:, 1], start, "right")
        last = np.searchsorted(offsets[:, 0], end, "left")
        if first < last:
            mask[first:last] = True
            covered.append((max(start, int(offsets[first, 0])), min(end, int(offsets[last - 1, 1]))))
    return mask, covered


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def format_chats(turns: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, ids, loss, loss_spans``.

    ``turns`` has ``conv_id, turn, role, text``. ``loss`` says for each id whether to learn from
    it, ``loss_spans`` which characters of ``formatted`` those ids stand for.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)

    @F.arrow_udf(f"struct<{', '.join(x.replace(' ', ':', 1) for x in FORMATTED.split(', '))}>")
    def formatted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(path)
        for chats in batches:
            out = []
            for chat in chats:
                text, spans = render([(t["role"], t["text"]) for t in chat.as_py()])
                found = tokenizer.encode(text, add_special_tokens=False)
                mask, covered = token_mask(np.array(found.offsets, np.int64).reshape(-1, 2), spans)
                out.append({"formatted": text, "ids": found.ids, "loss": mask.tolist(),
                            "loss_spans": [{"start": a, "end": b} for a, b in covered]})
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.array(out, pa.struct([("formatted", pa.string()), ("ids", pa.list_(pa.int32())),
                                           ("loss", pa.list_(pa.bool_())), ("loss_spans", pa.list_(span))]))

    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return chats.select("conv_id", formatted("turns").alias("chat")).select("conv_id", "chat.*")


def read_back(chats: DataFrame) -> DataFrame:
    """What formatted conversations say: turns and learned text, recovered from the output alone."""
    parts = F.transform(F.split("formatted", BOUNDARY.replace("|", r"\|")), unescape)
    learned = F.array_join(F.transform("loss_spans", lambda x: unescape(
        F.substring(F.col("formatted"), x.start + 1, x.end - x.start))), "")
    return chats.select("conv_id", "formatted", parts.alias("parts"), learned.alias("learned")).select(
        "conv_id", F.floor((F.size("parts") - 2) / 2).alias("n_turns"),
        F.sha2(F.array_join(F.slice("parts", 2, F.size("parts") - 1), "\n"), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
