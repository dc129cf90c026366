"""Many-to-one joins that handle data skew by broadcasting or salting."""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from shelfpulse.operators.frequent import find_frequent_values

# Minimum fraction of all rows for a key to be hot. This also bounds the number of hot keys.
HOT_KEY_SHARE = 0.002
# Keys with fewer rows than this are not worth salting, regardless of their share.
HOT_KEY_MIN_ROWS = 1000

SALT_COLUMN = "_salt"

_WORD_BYTES = 8


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with few rows per key (inner, left, semi or anti).

    A small lookup is broadcast to avoid shuffling the facts. Otherwise the facts' hot keys are
    salted. The size check scans the lookup, so checkpoint it first if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, find_skewed_key_hashes(facts, on))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the session's broadcast threshold."""
    threshold = _parse_byte_size(
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    if threshold < 0:
        return False
    row_bytes = sum((_field_bytes(field) for field in df.schema), lit(_WORD_BYTES))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def hot_key_threshold(total_rows: int) -> int:
    """Return the row count above which a key is considered hot."""
    return max(int(total_rows * HOT_KEY_SHARE), HOT_KEY_MIN_ROWS)


def find_skewed_key_hashes(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of join keys with too many rows for one task, including null keys."""
    frequent = find_frequent_values(df, xxhash64(*on), HOT_KEY_SHARE, HOT_KEY_SHARE / 2)
    return [
        row.value for row in frequent.filter(col("count") > HOT_KEY_MIN_ROWS).collect()
    ]


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    hot_hashes: Sequence[int],
) -> DataFrame:
    """Join after salting hot keys in ``facts`` and replicating their ``lookup`` rows per salt."""
    if not hot_hashes:
        return facts.join(lookup, list(on), how)
    # Align the key types, since equal numbers of different widths hash differently.
    key_casts = {key: col(key).try_cast(facts.schema[key].dataType) for key in on}
    replicated = replicate_for_salts(lookup.withColumns(key_casts), on, hot_hashes)
    return (
        add_salt(facts, on, hot_hashes)
        .join(replicated, [*on, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def add_salt(
    facts: DataFrame, on: Sequence[str], hot_hashes: Sequence[int]
) -> DataFrame:
    """Add a salt column that spreads hot-key rows across buckets and is 0 for all other rows.

    The salt is derived deterministically from the row's values and input partition, so a task
    retried after executor loss sends its rows to the same shuffle partitions.
    """
    leaf_cols = _hashable_leaf_columns(struct("*"), facts.schema)
    salt = pmod(
        F.hash(*leaf_cols, spark_partition_id()), _salt_count(facts, on, hot_hashes)
    )
    return facts.withColumn(SALT_COLUMN, salt)


def replicate_for_salts(
    lookup: DataFrame, on: Sequence[str], hot_hashes: Sequence[int]
) -> DataFrame:
    """Replicate each row once for every salt that ``add_salt`` can assign to its key."""
    salts = sequence(lit(0), _salt_count(lookup, on, hot_hashes) - 1)
    return lookup.withColumn(SALT_COLUMN, explode(salts))


def _hashable_leaf_columns(value: Column, kind: DataType) -> Iterator[Column]:
    """Recursively yield a struct's hashable atomic fields. Spark cannot hash maps or variants."""
    if isinstance(kind, StructType):
        for field in kind:
            yield from _hashable_leaf_columns(value[field.name], field.dataType)
    elif isinstance(kind, AtomicType) and not isinstance(kind, VariantType):
        yield value


def _salt_count(df: DataFrame, on: Sequence[str], hot_hashes: Sequence[int]) -> Column:
    # Use more salts than partitions, or hash collisions would leave some partitions idle.
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return when(xxhash64(*on).isin(list(hot_hashes)), num_salts).otherwise(1)


def _parse_byte_size(size: str) -> int:
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(amount) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        content = col(field.name)
    elif isinstance(field.dataType, AtomicType):
        return lit(_WORD_BYTES)
    else:
        content = to_json(field.name)
    return coalesce(octet_length(content), lit(0)).cast("bigint") + _WORD_BYTES
