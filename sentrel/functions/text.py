"""Text expressions: joining a pair, tokens, normalised sentences and pair keys.

Everything here is a built-in Spark expression or a built-in ML tokenizer, so
it runs inside the JVM and inside whole-stage code generation where Spark
supports it.
"""

from __future__ import annotations

from pyspark.ml.feature import RegexTokenizer, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White-space characters: space, tab, newline, carriage return, form feed and
# vertical tab (Java regex class).  A no-break space is not among them.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\u000B]"
# A word token: a run of two or more Unicode letters, Unicode digits or
# underscores (Java regex).  Combining marks are not letters, so they end a run.
WORD_PATTERN = "[\\p{L}\\p{N}_]{2,}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pair_text(s1: str | Column = "sentence1", s2: str | Column = "sentence2") -> Column:
    """Both sentences joined by one space; a null sentence is left out with its space.

    Never null: two nulls give the empty string.
    """
    return F.concat_ws(" ", _col(s1), _col(s2))


def pair_text_strict(s1: str | Column = "sentence1", s2: str | Column = "sentence2") -> Column:
    """Both sentences joined by one space; null when either sentence is null."""
    return F.concat(_col(s1), F.lit(" "), _col(s2))


def whitespace_tokenizer(input_col: str = "text", output_col: str = "words") -> Tokenizer:
    """Lower-cases, then splits at every single white-space character.

    Leading and inner empty tokens are kept and trailing ones dropped, so
    ``"A  b"`` gives ``["a", "", "b"]`` and ``" "`` gives ``[]``.
    """
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def word_tokenizer(input_col: str = "text", output_col: str = "words") -> RegexTokenizer:
    """Lower-cases, then keeps every run of two or more letters, digits or underscores."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=WORD_PATTERN,
                          gaps=False, toLowercase=True, minTokenLength=1)


def whitespace_tokens(df: DataFrame, input_col: str = "text", output_col: str = "tokens") -> DataFrame:
    return whitespace_tokenizer(input_col, output_col).transform(df)


def word_tokens(df: DataFrame, input_col: str = "text", output_col: str = "tokens") -> DataFrame:
    return word_tokenizer(input_col, output_col).transform(df)


def word_token_array(text: str | Column) -> Column:
    """Word tokens as an expression, for use outside an ML pipeline."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def whitespace_pieces(text: str | Column) -> Column:
    """Non-empty pieces of ``text`` between white-space characters, case kept."""
    return F.filter(F.split(_col(text), WHITESPACE_CLASS), lambda x: x != "")


def token_set(text: str | Column) -> Column:
    """Distinct lower-cased white-space tokens; a null text gives the empty set."""
    pieces = F.filter(F.split(F.lower(_col(text)), WHITESPACE_CLASS), lambda x: x != "")
    return F.coalesce(F.array_distinct(pieces), F.array().cast("array<string>"))


def normalised_sentence(s: str | Column) -> Column:
    """Lower-cased, each white-space run replaced by one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(_col(s)), WHITESPACE_CLASS + "+", " "))


def normalised_word(w: str | Column = "word") -> Column:
    """Target word lower-cased and trimmed of white space at both ends."""
    return F.regexp_replace(F.lower(_col(w)), "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", "")


def unordered_pair(a: Column, b: Column) -> tuple[Column, Column]:
    """The two values ordered so that the first is not greater (code-point order)."""
    return F.least(a, b), F.greatest(a, b)


def with_pair_key(df: DataFrame, s1: str = "sentence1", s2: str = "sentence2") -> DataFrame:
    """Adds ``sentence_a <= sentence_b``: the normalised sentences as an unordered pair."""
    n1, n2 = normalised_sentence(s1), normalised_sentence(s2)
    a, b = unordered_pair(n1, n2)
    return df.withColumn("sentence_a", a).withColumn("sentence_b", b)
