"""Decoding raw request bodies.

A body is accepted when, ignoring surrounding JSON white space, it is exactly
one JSON object whose members ``sentence1`` and ``sentence2`` (names
case-sensitive) are JSON strings.  A repeated member name takes its last
value; other members are ignored; empty strings are accepted.  Rejected
bodies get a reason:

- ``malformed``: null, empty, not valid JSON, JSON but not an object, or
  followed by further content;
- ``missing_field``: an object without one of the two members;
- ``not_a_string``: a member that is null, a number, boolean, list or object.

The check runs on Spark's variant type: ``try_parse_json`` parses, and
``schema_of_variant`` tells a JSON string from a number.  Spark's parser
stops after the first complete value, so a separate pass makes sure the
object runs to the end of the body: string literals are collapsed and the
bracket depth is walked over what remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
NOT_A_STRING = "not_a_string"

# JSON white space: space, tab, line feed, carriage return.
_JSON_SPACE = " \t\n\r"
# A JSON string literal; possessive quantifiers keep long strings from
# exhausting the regex engine's stack.
_JSON_STRING = '"(?:[^"\\\\]++|\\\\.)*+"'

# A skeleton (strings collapsed to "") of an object whose values are all
# scalars: it is one complete object, so the depth walk can be skipped.
_FLAT_OBJECT = ('^\\{[ \\t\\n\\r]*(?:""[ \\t\\n\\r]*:[ \\t\\n\\r]*(?:""|[-+.0-9eE]+|true|false|null)'
                '[ \\t\\n\\r]*(?:,[ \\t\\n\\r]*""[ \\t\\n\\r]*:[ \\t\\n\\r]*'
                '(?:""|[-+.0-9eE]+|true|false|null)[ \\t\\n\\r]*)*+)?\\}$')

_ENDS_AT_LAST_CHAR = """
aggregate(split({sk}, ''), named_struct('d', 0, 'e', -1, 'i', 0),
  (acc, ch) -> named_struct(
    'd', acc.d + CASE WHEN ch IN ('{{', '[') THEN 1 WHEN ch IN ('}}', ']') THEN -1 ELSE 0 END,
    'e', CASE WHEN acc.e < 0
               AND acc.d + CASE WHEN ch IN ('{{', '[') THEN 1 WHEN ch IN ('}}', ']') THEN -1 ELSE 0 END = 0
              THEN acc.i ELSE acc.e END,
    'i', acc.i + 1)).e = length({sk}) - 1
"""


def decode_requests(df: DataFrame, body: str = "body", prefix: str = "") -> DataFrame:
    """Adds ``sentence1``, ``sentence2`` and ``error`` (names after ``prefix``).

    The decoded sentences have escapes resolved and nothing trimmed; both are
    null when ``error`` is set.
    """
    # A repeated member must take its last value instead of failing the parse.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    t = "__req_trimmed"
    sk = "__req_skeleton"
    v = "__req_variant"
    staged = (df.withColumn(t, F.btrim(F.col(body), F.lit(_JSON_SPACE)))
              .withColumn(v, F.expr(f"try_parse_json({t})"))
              .withColumn(sk, F.when(F.col(v).isNotNull(),
                                     F.regexp_replace(F.col(t), _JSON_STRING, '""'))))
    whole = F.col(sk).rlike(_FLAT_OBJECT) | F.expr(_ENDS_AT_LAST_CHAR.format(sk=sk))
    m1 = F.expr(f"variant_get({v}, '$.sentence1')")
    m2 = F.expr(f"variant_get({v}, '$.sentence2')")
    is_str1 = F.expr(f"schema_of_variant(variant_get({v}, '$.sentence1'))") == "STRING"
    is_str2 = F.expr(f"schema_of_variant(variant_get({v}, '$.sentence2'))") == "STRING"
    error = (F.when(F.col(v).isNull() | ~F.col(t).startswith("{") | ~whole, F.lit(MALFORMED))
             .when(m1.isNull() | m2.isNull(), F.lit(MISSING_FIELD))
             .when(~is_str1 | ~is_str2, F.lit(NOT_A_STRING)))
    e = "__req_error"
    staged = staged.withColumn(e, error)
    ok = F.col(e).isNull()
    decoded = F.struct(
        F.when(ok, F.expr(f"try_variant_get({v}, '$.sentence1', 'string')")).alias(prefix + "sentence1"),
        F.when(ok, F.expr(f"try_variant_get({v}, '$.sentence2', 'string')")).alias(prefix + "sentence2"),
        F.col(e).alias(prefix + "error"))
    # The decoded columns come out of a one-row generator: Spark does not push
    # filters on generator output below it, so a later ``error IS NULL`` does
    # not copy the whole decoding into the scan's filter and run it twice.
    keep = [c for c in df.columns if c not in (prefix + "sentence1", prefix + "sentence2", prefix + "error")]
    return staged.select(*keep, F.inline(F.array(decoded)))


def response_json(s1: str | Column = "sentence1", s2: str | Column = "sentence2",
                  prediction: str | Column = "prediction") -> Column:
    """The endpoint's answer: ``{sentence1, sentence2, prediction}`` echoing the inputs."""
    c = [F.col(x) if isinstance(x, str) else x for x in (s1, s2, prediction)]
    return F.to_json(F.struct(c[0].alias("sentence1"), c[1].alias("sentence2"),
                              c[2].alias("prediction")))
