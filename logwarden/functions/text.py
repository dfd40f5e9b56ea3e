"""Tokenization, punctuation shapes and grouping keys for payload text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    when,
)

WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"
WORD_TOKEN_PATTERN = WORD_CHAR_PATTERN + "{2,}"
WORD_AND_PUNCTUATION_TOKEN_PATTERN = WORD_TOKEN_PATTERN + r"|[\p{Punct}&&[^_]]"

_DIGEST_LENGTH = 64


def tokenize_payload(text: Column | str, pattern: str = WORD_TOKEN_PATTERN) -> Column:
    """Lowercase the text and extract tokens matching ``pattern`` (by default, words of two or more characters)."""
    return regexp_extract_all(lower(text), lit(pattern), 0)


def punctuation_shape(text: Column | str) -> Column:
    """Replace every word with ``w``, so ``ab' OR 2=2`` becomes ``w' w w=w``."""
    return regexp_replace(text, WORD_CHAR_PATTERN + "+", "w")


def text_key(text: Column) -> Column:
    """Return a grouping key of at most 64 bytes: the text itself if shorter, otherwise its SHA-256 digest.

    Grouping tokens by this key keeps the cost linear in the text length; copying the full text
    onto every token row would make it quadratic.
    """
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))
