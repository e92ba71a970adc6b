"""Substring matching, case folding and tokenization."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only characters outside A-Z that produce a-z when lowercased.
_CHARS_LOWERCASING_TO_ASCII = (
    "\N{KELVIN SIGN}",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true; never null."""
    return F.coalesce(reduce(operator.or_, conditions, F.lit(False)), F.lit(False))


def drop_redundant_keywords(keywords: Iterable[str]) -> list[str]:
    """Drop duplicates and keywords that contain another keyword, since they add no matches."""
    distinct = list(dict.fromkeys(keywords))
    return [
        word
        for word in distinct
        if not any(other != word and other in word for other in distinct)
    ]


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Return whether the text contains a keyword, case-sensitively and ignoring word boundaries.

    Returns false for null text. Plain substring checks are several times faster than a single
    regex alternation.
    """
    return any_of(
        F.contains(text, F.lit(word)) for word in drop_redundant_keywords(keywords)
    )


def count_word_prefix_matches(text: Column | str, keyword: str) -> Column:
    """Count occurrences of the keyword that are not immediately preceded by an ASCII letter."""
    escaped_keyword = "".join(f"\\x{{{ord(character):x}}}" for character in keyword)
    count = F.regexp_count(text, F.lit(f"(?<![A-Za-z]){escaped_keyword}"))
    return F.when(F.contains(text, F.lit(keyword)), count).otherwise(0)


def fold_case(text: Column | str) -> Column:
    """Lowercase the text for ASCII word matching, ensuring that only A-Z are mapped to a-z."""
    for letter in _CHARS_LOWERCASING_TO_ASCII:
        text = F.replace(text, F.lit(letter), F.lit("\N{REPLACEMENT CHARACTER}"))
    return F.lower(text)


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase runs of ASCII letters, preserving order."""
    return F.regexp_extract_all(fold_case(text), F.lit("[a-z]+"), 0)


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(name)), " {2,}", " ")


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return F.nullif(text, F.lit(""))
