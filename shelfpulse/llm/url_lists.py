"""Classify web page captures against blocklists and allowlists as of their fetch time.

Each list is a changelog. A change has a ``list_name``, a ``verdict`` ('block' or 'allow'), an
``entry`` (a domain with an optional path), a ``changed_on`` date and an ``action`` ('add' or
'remove'). An entry also matches its subdomains and subpaths. Uses only DataFrame functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    btrim,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    lag,
    lead,
    least,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfpulse.functions.evaluation import evaluate_once
from shelfpulse.operators.joins import lookup_join
from shelfpulse.sinks.scratch import materialize_to_parquet

VERDICT_COLUMNS = [
    "blocked",
    "n_active",
    "list_name",
    "entry",
    "valid_from",
    "valid_to",
]

_LISTING_KEYS = ["entry", "list_name", "verdict"]
# An optional scheme and user, then the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#\\]*@)?"
    r"(\[[^\]]*\]|[^/?#:\\\s]*)[^/?#\\]*([^?#\s]*)"
)


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Return each entry's ``[valid_from, valid_to)`` intervals; a null ``valid_to`` is open-ended.

    A change takes effect at the start of its day. Adds and removes are idempotent, so duplicate
    rows are harmless. If both occur on the same day, the add takes precedence. Changes with no host
    or date, or with an unknown verdict or action, are ignored. A null list name is its own list.
    """
    daily_states = (
        changes.filter("action IN ('add', 'remove') AND verdict IN ('block', 'allow')")
        .groupBy(
            normalize_url(col("entry")).alias("entry"),
            "list_name",
            "verdict",
            col("changed_on").try_cast("date").alias("valid_from"),
        )
        .agg(bool_or(col("action") == "add").alias("listed"))
        .dropna(subset=["entry", "valid_from"])
    )
    # Each key now has at most one row per day, which bounds the window partition size.
    history_window = Window.partitionBy(*_LISTING_KEYS).orderBy("valid_from")
    return (
        daily_states.withColumn(
            "was_listed", lag("listed", default=False).over(history_window)
        )
        .filter("listed != was_listed")
        .withColumn("valid_to", lead("valid_from").over(history_window))
        .filter("listed")
        .select(*_LISTING_KEYS, "valid_from", "valid_to")
    )


def classify_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the ``VERDICT_COLUMNS`` to each capture based on its ``url`` and ``fetched_at``.

    ``n_active`` counts the matching entries active at fetch time. The most specific one sets the
    verdict and is reported: longest domain, then longest path, then block over allow, then the
    first list by name. Captures with no host or timestamp are not blocked. Duplicate rows are
    preserved, as are other columns unless their names collide with the verdict columns.
    """
    intervals = sort_array(collect_list(struct("valid_from", "valid_to")))
    histories = materialize_to_parquet(
        build_validity_intervals(changes)
        .groupBy(*_LISTING_KEYS)
        .agg(intervals.alias("spans"))
    )
    keyed_captures = captures.drop(*VERDICT_COLUMNS).select(
        struct("*").alias("capture"),
        normalize_url(col("url")).alias("address"),
        col("fetched_at").try_cast("date").alias("day"),
    )
    lookup_keys = keyed_captures.select("address", "day").distinct()
    verdicts = materialize_to_parquet(
        _resolve_verdicts(
            lookup_join(
                _expand_candidate_entries(lookup_keys, histories), histories, ["entry"]
            )
        )
    )
    classified = lookup_join(keyed_captures, verdicts, ["address", "day"], "left")
    return classified.fillna({"blocked": False, "n_active": 0}).select(
        "capture.*", *VERDICT_COLUMNS
    )


def normalize_url(url: Column) -> Column:
    """Return the lowercased host plus the path, trimming outer dots and slashes; null if no host."""
    host = btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("*."))
    path = regexp_replace(regexp_extract(url, _URL_PATTERN, 2), r"[/\\]+", "/")
    return when(host != "", concat(host, rtrim(path, lit("/"))))


def _expand_candidate_entries(
    lookup_keys: DataFrame, histories: DataFrame
) -> DataFrame:
    """Explode each lookup key into every ``entry`` that could match, up to the max listed depth."""
    segments = split("entry", "/")
    max_labels, max_segments = histories.agg(
        F.max(size(split(segments[0], r"\."))), F.max(size(segments))
    ).first()
    labels, segments = col("labels"), col("steps")
    suffixes = transform(
        sequence(lit(1), least(size(labels), lit(max_labels or 1))),
        lambda count: array_join(F.slice(labels, -count, count), "."),
    )
    # IP addresses have no parent domains.
    domains = when(segments[0].rlike(r"^[\d.]+$|^\["), array(segments[0])).otherwise(
        suffixes
    )
    depths = sequence(lit(0), least(size(segments), lit(max_segments or 1)) - 1)
    return (
        lookup_keys.dropna()
        .withColumn("steps", evaluate_once(split("address", "/")))
        .withColumn("labels", evaluate_once(split(segments[0], r"\.")))
        .withColumn("domain", explode(domains))
        .withColumn("depth", explode(depths))
        .select(
            "address",
            "day",
            length("domain").alias("domain_length"),
            concat_ws("/", "domain", F.slice(segments, 2, col("depth"))).alias("entry"),
        )
    )


def _resolve_verdicts(candidates: DataFrame) -> DataFrame:
    """Resolve verdicts as of each day from each entry's latest started interval, unless expired."""
    started_intervals = F.filter(
        "spans", lambda interval: interval["valid_from"] <= col("day")
    )
    active_entries = candidates.withColumn(
        "span", evaluate_once(try_element_at(started_intervals, lit(-1)))
    ).filter("span IS NOT NULL AND (span.valid_to IS NULL OR day < span.valid_to)")
    is_blocked = col("verdict") == "block"
    precedence = struct(
        -col("domain_length"), -length("entry"), ~is_blocked, "list_name"
    )
    verdict = struct(is_blocked.alias("blocked"), "list_name", "entry", "span.*")
    return (
        active_entries.groupBy("address", "day")
        .agg(
            F.count("*").alias("n_active"),
            min_by(verdict, precedence).alias("decisive"),
        )
        .select("address", "day", "n_active", "decisive.*")
    )
