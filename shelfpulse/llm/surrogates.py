"""Replace PII with keyed surrogates using only DataFrame functions.

Each entity maps to one surrogate across the corpus, however its mentions are spelled, and no two
entities share a surrogate. Only documents that contain mentions are shuffled.
"""

import logging
import os
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    map_contains_key,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
    zip_with,
)

from shelfpulse.functions.evaluation import evaluate_once
from shelfpulse.llm.entities import (
    MENTION_PATTERN,
    canonicalize,
    mention_pattern,
    parsed_mention,
)
from shelfpulse.llm.lookalikes import (
    build_given_name_map,
    keyed_seed,
    generate_surrogate,
    with_check_digits,
    apply_mention_format,
)
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.stacking import union_by_name
from shelfpulse.sinks.scratch import materialize_to_parquet

log = logging.getLogger(__name__)

KEY_ENV_VAR = "SHELFPULSE_SURROGATE_KEY"

_INSECURE_DEFAULT_KEY = "not secret, for trial runs only"
_ENTITY_KEYS = ["kind", "entity"]
# Attempts per retry pass for the few entities whose first surrogate collided.
_RETRIES_PER_PASS = 4


def get_surrogate_key() -> str:
    """Read the key from the environment, or warn and return a public default for testing only."""
    if key := os.environ.get(KEY_ENV_VAR):
        return key
    log.warning(
        "%s is not set: anyone can test guesses against these surrogates", KEY_ENV_VAR
    )
    return _INSECURE_DEFAULT_KEY


def pseudonymise(docs: DataFrame, key: str, count_col: str = "n_replaced") -> DataFrame:
    """Replace mentions in ``text`` with surrogates and add the replacement count as ``count_col``.

    All rows and columns are preserved, including duplicate rows, and no id is required. Text
    outside mentions is unchanged, as is null or empty text. An existing ``count_col`` column is
    replaced. The result is deterministic for a given key and corpus. Keep the key secret, along
    with Spark's query plans and the shared scratch directory, which contain key-derived values and
    the original mentions.
    """
    input_df = docs.drop(count_col)
    has_mention = coalesce(col("text").rlike(MENTION_PATTERN), lit(False))
    unmatched_df = input_df.filter(~has_mention).withColumn(count_col, lit(0))
    # Materialize so the generated row ids are stable and can be used as a join key.
    matched_df = materialize_to_parquet(
        input_df.filter(has_mention).select(
            monotonically_increasing_id().alias("number"), struct("*").alias("row")
        )
    )
    text = col("row.text")
    mentions = materialize_to_parquet(_extract_mentions(matched_df, text))
    surrogates = build_surrogate_table(mentions.select(*_ENTITY_KEYS), key)
    replacements = _aggregate_replacements(
        lookup_join(mentions, surrogates, _ENTITY_KEYS)
    )
    fragments = split(text, mention_pattern(text))
    interleaved = zip_with(
        fragments, "replacements", lambda fragment, repl: concat_ws("", fragment, repl)
    )
    rewritten_df = matched_df.join(replacements, "number").select(
        col("row").withField("text", array_join(interleaved, "")).alias("row"),
        size("replacements").alias(count_col),
    )
    return unmatched_df.union(rewritten_df.select("row.*", count_col))


def build_surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and canonical ``entity``.

    Known given names are permuted among themselves. Any other surrogate is regenerated until it
    collides with neither a real entity in the corpus nor another entity's surrogate.
    """
    name_map = build_given_name_map(key)
    mapped_name = when(col("kind") == "name", try_element_at(name_map, col("entity")))
    real_entities = materialize_to_parquet(
        entities.distinct().withColumn("surrogate", mapped_name)
    )
    assigned_dfs = [real_entities.dropna()]
    pending_df = real_entities.filter("surrogate IS NULL").select(*_ENTITY_KEYS)
    for last_attempt in count(0, _RETRIES_PER_PASS):
        if pending_df.isEmpty():
            return union_by_name(*assigned_dfs)
        attempts = range(max(0, last_attempt - _RETRIES_PER_PASS + 1), last_attempt + 1)
        reserved_df = union_by_name(
            real_entities.withColumn("surrogate", col("entity")), *assigned_dfs
        )
        candidates = (
            _generate_candidates(pending_df, key, attempts)
            .filter(~map_contains_key(name_map, col("surrogate")))
            .join(reserved_df, ["kind", "surrogate"], "left_anti")
        )
        new_assignments = (
            candidates.groupBy("kind", "surrogate")
            .agg(F.min(struct("attempt", "entity")).alias("first"))
            .groupBy("kind", col("first.entity").alias("entity"))
            .agg(min_by("surrogate", "first.attempt").alias("surrogate"))
        )
        assigned_dfs.append(materialize_to_parquet(new_assignments))
        pending_df = materialize_to_parquet(
            pending_df.join(assigned_dfs[-1], _ENTITY_KEYS, "left_anti")
        )


def _extract_mentions(df: DataFrame, text: Column) -> DataFrame:
    """Return one row per value, keyed by row ``number``, mention ``place`` and value ``part``."""
    matches = regexp_extract_all(text, mention_pattern(text), 0)
    return (
        df.select("number", posexplode(matches).alias("place", "found"))
        .select("number", "place", inline(array(parsed_mention(col("found")))))
        .select(
            "number",
            "place",
            "kind",
            "lead",
            posexplode("values").alias("part", "value"),
        )
        .withColumn("entity", canonicalize(col("kind"), col("value")))
    )


def _generate_candidates(entities: DataFrame, key: str, attempts: range) -> DataFrame:
    kind = col("kind")
    entity = col("entity")
    attempt = col("attempt")
    return (
        entities.withColumn("attempt", explode(lit(list(attempts))))
        .withColumn("seed", evaluate_once(keyed_seed(key, kind, entity, attempt)))
        .withColumn(
            "drawn",
            evaluate_once(generate_surrogate(kind, entity, col("seed"), attempt)),
        )
        .withColumn("surrogate", evaluate_once(with_check_digits(kind, col("drawn"))))
    )


def _aggregate_replacements(mentions: DataFrame) -> DataFrame:
    """Collect the replacement strings for each row ``number``, in mention order."""

    def collect_ordered(order_col: str, value: Column) -> Column:
        return sort_array(collect_list(struct(order_col, value.alias("value"))))[
            "value"
        ]

    replacement = apply_mention_format(col("kind"), col("value"), col("surrogate"))
    return (
        mentions.select("number", "place", "lead", "part", replacement.alias("new"))
        .repartition("number")
        .groupBy("number", "place", "lead")
        .agg(array_join(collect_ordered("part", col("new")), " ").alias("new"))
        .groupBy("number")
        .agg(collect_ordered("place", concat("lead", "new")).alias("replacements"))
    )
