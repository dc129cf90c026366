"""Expressions for matching names and extracting hashtags."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    contains,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    trim,
)

from shelfpulse.schemas import STRING

# A '#' at the start or after a space, tab or line break, then letters, marks, digits or '_'.
_HASHTAG_PATTERN = r"#(?<![^ \t\v]#)([\p{L}\p{M}\p{Nd}_]++)"
_URL_PATTERN = r"https?://\S+"
# A sequence of letters and digits, or a single symbol such as an emoji.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++|\p{So}"
# The code points from Latin-1 Supplement to Latin Extended-B.
_ACCENTED_LATIN = range(0xC0, 0x250)


def contains_ignore_case(text: Column, term: Column) -> Column:
    """Check whether ``text`` contains the literal ``term`` (case-insensitive, accent-sensitive)."""
    return contains(lower(text), lower(term))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim ``text``, returning null if the result is empty."""
    return nullif(trim(lower(text)), lit(""))


def extract_hashtags(text: Column | str) -> Column:
    """Extract hashtags in order, without the leading '#'. A '#' inside a word or URL is ignored."""
    return regexp_extract_all(text, lit(_HASHTAG_PATTERN), 1)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words and emoji, skipping URLs; null yields an empty array."""
    without_urls = regexp_replace(lower(coalesce(text, lit(""))), _URL_PATTERN, " ")
    return regexp_extract_all(without_urls, lit(_WORD_PATTERN), 0)


def distinct_lowercase(texts: Column | str) -> Column:
    """Lowercase and deduplicate an array of strings, dropping nulls."""
    return array_distinct(transform(array_compact(texts), lower))


def compact_text(text: Column | str) -> Column:
    """Lowercase ``text``, remove spaces and strip accents from Latin letters.

    Unlike the ``folded`` UDF, this runs in the JVM, so it is cheap enough to apply to every post.
    """
    char_map = {
        char: _fold_case_and_accents(char)
        for char in map(chr, _ACCENTED_LATIN)
        if char.islower()
    }
    unaccented = translate(lower(text), "".join(char_map), "".join(char_map.values()))
    return regexp_replace(unaccented, r"[ \p{M}]", "")


def _fold_case_and_accents(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    unaccented = "".join(
        ch for ch in decomposed if not unicodedata.category(ch).startswith("M")
    )
    return unaccented.lower().rstrip(" ")


@pandas_udf(STRING)
def folded(names: pd.Series) -> pd.Series:
    """Lowercase names and strip their accents and trailing spaces.

    Spark has no Unicode decomposition, and its accent-insensitive collations also equate letters
    that are not accented forms of each other, such as 'ø' and 'o'.
    """
    return names.map(
        {name: _fold_case_and_accents(name) for name in names.dropna().unique()}
    ).astype("string")
