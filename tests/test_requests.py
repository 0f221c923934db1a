"""Request body decoding against a brute-force decoder built on Python's json module."""

from __future__ import annotations

import json
import random

import pytest

from sentrel.functions.requests import decode_requests, response_json


def brute_force(body):
    """Accept exactly one JSON object with string members sentence1 and sentence2."""
    if body is None:
        return None, None, "malformed"

    def reject_constant(name):
        raise ValueError(name)

    try:
        value = json.loads(body, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None, None, "malformed"
    if not isinstance(value, dict):
        return None, None, "malformed"
    if "sentence1" not in value or "sentence2" not in value:
        return None, None, "missing_field"
    if not isinstance(value["sentence1"], str) or not isinstance(value["sentence2"], str):
        return None, None, "not_a_string"
    return value["sentence1"], value["sentence2"], None


# Bodies made up for the test, including broken ones on purpose.
CASES = [
    '{"sentence1":"a","sentence2":"b"}',
    '{"sentence1":"","sentence2":"","extra":1}',
    '{"sentence1":"a"}',
    '{"sentence1":null,"sentence2":"b"}',
    '{"sentence1":1,"sentence2":"b"}',
    '{"sentence1":',
    '{"sentence1":true,"sentence2":"b"}',
    '{"sentence1":["a"],"sentence2":"b"}',
    '{"sentence1":{"x":"a"},"sentence2":"b"}',
    '{"Sentence1":"a","sentence2":"b"}',
    '{"sentence1":"a","sentence1":"c","sentence2":"b"}',
    '[{"sentence1":"a","sentence2":"b"}]',
    "{'sentence1':'a','sentence2':'b'}",
    '', '   ', None, '"text"', '42', 'null',
    ' \t\n{"sentence2":"b","sentence1":"a"}\r\n ',
    '\f{"sentence1":"a","sentence2":"b"}',
    '\xa0{"sentence1":"a","sentence2":"b"}',
    '{"sentence1":"a","sentence2":"b"} x',
    '{"sentence1":"a","sentence2":"b"}{}',
    '{"sentence1":"a","sentence2":"b"},{}',
    '{"sentence1":"a","sentence2":"b"}]',
    '{"sentence1":"a","sentence2":"b",}',
    '{"sentence1":"a\\"}{","sentence2":"b]"}',
    '{"sentence1":"\\u00e9\\ud83d\\ude00 \\n","sentence2":"caf\u00e9 \u4e91"}',
    '{"sentence1":"a","sentence2":NaN}',
    '{"sentence1":"a","sentence2":"b","nested":{"k":[1,{"z":"}"}]}}',
    '{"sentence1":"' + "x" * 20000 + '","sentence2":"' + "y \\\" " * 3000 + '"}',
]


def _random_bodies(n: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    pieces = ['{', '}', '[', ']', '"sentence1"', '"sentence2"', ':', ',', '"a"', '1', 'null',
              ' ', '"b\\""', 'true', '\\', '"', '{"sentence1":"s","sentence2":"t"}']
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(n)]


@pytest.mark.parametrize("bodies", [CASES, _random_bodies(400)], ids=["cases", "random"])
def test_decoding_matches_brute_force(spark, bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "request_seq long, body string")
    got = {r.request_seq: (r.sentence1, r.sentence2, r.error)
           for r in decode_requests(df).collect()}
    for i, body in enumerate(bodies):
        assert got[i] == brute_force(body), body


def test_response_echoes_inputs(spark):
    df = spark.createDataFrame([("a \"q\"", "", "Related")], "s1 string, s2 string, p string")
    value = df.select(response_json("s1", "s2", "p").alias("v")).first().v
    assert json.loads(value) == {"sentence1": "a \"q\"", "sentence2": "", "prediction": "Related"}
