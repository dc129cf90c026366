"""Match names against texts using an equi-join instead of a cross join."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    contains,
    explode,
    left,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    right,
    substring_index,
    when,
)

from shelfpulse.functions.evaluation import evaluate_once
from shelfpulse.operators.joins import lookup_join

# Number of trailing characters of a name used as the join key.
_ANCHOR_LENGTH = 4


def join_on_phrase(
    texts: DataFrame, text_col: str, names: DataFrame, name_col: str, suffix: str = ""
) -> DataFrame:
    """Join each row of ``texts`` to every name it contains immediately followed by ``suffix``.

    Matching is literal and case-insensitive, and each pair is returned once even if the phrase
    repeats. The characters preceding each occurrence of the suffix are joined to the names'
    trailing characters; the few resulting candidates are then checked against the full phrase.
    """
    lower_suffix = suffix.lower()
    phrase = lower(concat(name_col, lit(suffix)))
    lower_name = left(phrase, F.length(phrase) - len(lower_suffix))
    phrases = names.withColumns(
        {"_phrase": phrase, "_anchor": left(reverse(lower_name), lit(_ANCHOR_LENGTH))}
    )
    # Generate shorter join keys only if some name is shorter than the anchor length.
    lengths = phrases.agg(collect_set(F.length("_anchor"))).first()[0] or [
        _ANCHOR_LENGTH
    ]
    anchors = concat(
        *[
            _reversed_substrings_before(col("_text"), lower_suffix, length)
            for length in lengths
        ]
    )
    candidates = (
        texts.withColumn("_text", evaluate_once(lower(text_col)))
        .filter(col("_text").contains(lower_suffix))
        .withColumn("_anchor", explode(array_distinct(anchors)))
    )
    return (
        lookup_join(candidates, phrases, ["_anchor"])
        .filter(contains("_text", "_phrase"))
        .drop("_anchor", "_text", "_phrase")
    )


def _reversed_substrings_before(text: Column, suffix: str, length: int) -> Column:
    """Extract the ``length`` characters before each occurrence of ``suffix``, including overlaps.

    Substrings are matched and returned reversed, so the regex starts with a literal to scan for.
    """
    reversed_suffix = suffix[::-1]
    pattern = f"(?s){re.escape(reversed_suffix[:1])}(?={re.escape(reversed_suffix[1:])}(.{{{length}}}))"
    all_matches = regexp_extract_all(reverse(text), lit(pattern), 1)
    # Fast path: most texts contain the suffix once, which is cheaper to handle without a regex.
    first_match = reverse(right(substring_index(text, suffix, 1), lit(length)))
    return when(substring_index(text, suffix, 2) == text, array(first_match)).otherwise(
        all_matches
    )
