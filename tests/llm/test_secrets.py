"""The secret scan against a plain reading of its rules, on made-up texts that hold no real credentials."""

from __future__ import annotations

import os
import random
import re
import time

import pytest

from sentrel.llm import secret_scan
from sentrel.llm.words import WordCache

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], secret_scan.RANKS_FILE)


@pytest.mark.parametrize("text", ["/".join(["some"] * 200), "-".join(["a"] * 5000) + "!", "_/" * 5000 + "%", "/x" * 300 + "9" * 30 + "Q"])
def test_long_paths_take_no_time(text):
    start = time.perf_counter()
    secret_scan.find(text, RANKS)
    assert time.perf_counter() - start < 1


def test_many_findings_take_no_time():
    rng = random.Random(1)
    letters = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789"
    strings = ["".join(rng.choices(letters, k=24)) for _ in range(5000)]
    text = " ".join(f"token={s[:8]} {s}" for s in strings)
    secret_scan.find("warm " + strings[0], RANKS)
    start = time.perf_counter()
    found = secret_scan.find(text, RANKS)
    assert time.perf_counter() - start < 1
    kinds = [kind for kind, _, _ in found]
    assert kinds.count("assign") == 5000 and kinds.count("random") > 4900


def plain_base(text: str) -> list[tuple[str, int, int]]:
    """Known forms, by trying each position in turn."""
    out, word = [], "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
    at = 0
    while at < len(text):
        name = next((n for n in ("password", "passwd", "secret", "token", "apikey", "api_key") if text[at:at + len(n)].lower() == n), None)
        i = at + len(name or "")
        if name:
            i += text[i:i + 1] in ('"', "'") and text[i:i + 1] != ""
            while text[i:i + 1] == " ":
                i += 1
        if name and text[i:i + 1] in (":", "=") and text[i:i + 1]:
            i += 1
            while text[i:i + 1] == " ":
                i += 1
            i += text[i:i + 1] in ('"', "'") and text[i:i + 1] != ""
            end = i
            while end < len(text) and text[end] in word:
                end += 1
            if end > i:
                out += [("assign", at, end)] * (end - i >= 6)
                at = end
                continue
        at += 1
    for kind, start, inside, least in (("access", "AKIA", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 20), ("hex", "", "0123456789abcdef", 24)):
        at = 0
        while at < len(text):
            end = at + len(start)
            while end < len(text) and text[end] in inside:
                end += 1
            if text.startswith(start, at) and end > at + len(start):
                out += [(kind, at, end)] * (end - at >= least)
                at = end
            else:
                at += 1
    return sorted(out, key=lambda x: (x[1], ("assign", "access", "hex").index(x[0])))


def test_known_forms_match_a_plain_scan():
    rng = random.Random(2)
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIkey", '"', "'", " ", "  ", ":", "=", "AKIA", "ABCDEF0123456789ABCD",
             "deadbeef", "0123456789abcdef", "x", "é", "-", ".", "\n", "hunter2", "ſecret"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert [f for f in secret_scan.find(text, RANKS) if f[0] != "random"] == plain_base(text), text


def test_harmless_forms_are_those_of_the_rule():
    rng = random.Random(3)
    slow = re.compile(r"[A-Za-z]?[a-z]*(?:[_/-][A-Za-z]?[a-z]*)+[0-9]{0,4}")
    for _ in range(20_000):
        text = "".join(rng.choices("aB_/-1", k=rng.randint(1, 9)))
        if not re.fullmatch(r"[0-9+/_=-]+", text):
            assert bool(secret_scan.HARMLESS.fullmatch(text)) == bool(slow.fullmatch(text)), text


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert none.select(secret_scan.secret_spans(none["text"], RANKS)).count() == 0


def test_word_cache_forgets_long_words():
    cache = WordCache(len, 3, longest=4)
    assert [cache[w] for w in (b"a", b"bb", b"longer", b"a")] == [1, 2, 6, 1]
    cache.trim()
    assert set(cache) == {b"a", b"bb"}
