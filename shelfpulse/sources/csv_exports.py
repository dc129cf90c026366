"""Read CSV sales exports and validate each line against the sales schema.

Spark's CSV reader is too permissive for this job: it accepts unclosed quotes and malformed numbers
and dates, and does not report which field or line is invalid. Lines are instead read as text and
parsed with built-in expressions. No field spans lines, so large files can be split across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
)
from pyspark.sql.types import DataType

from shelfpulse.functions.evaluation import evaluate_once
from shelfpulse.operators.joins import lookup_join
from shelfpulse.schemas import BIGINT, SALE, SALE_HEADINGS, STRING, TIME
from shelfpulse.sinks import files
from shelfpulse.sinks.scratch import materialize
from shelfpulse.sources import odd_files
from shelfpulse.sources.drop_folder import file_name, is_scanned

_HEADER = ",".join(SALE_HEADINGS)
# A quoted field with inner quotes doubled, or an unquoted field up to the next comma.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(SALE) - 1}}}\z"
_TYPE_PATTERNS = {
    BIGINT: r"\A-?\d++\z",
    TIME: r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:[0-5]\d:[0-5]\d)?\z",
}
_SPLIT_KEYS = ["file_name", "split_start"]


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of all files directly under ``input_dir`` as ``file_name`` and ``raw_row``.

    ``split_start`` and ``serial`` record the line order, which ``get_failures_with_row_numbers``
    converts to row numbers.
    """
    uri = files.to_uri(spark, input_dir)
    raw_df = spark.read.text(
        files.literal(input_dir), lineSep="\n", recursiveFileLookup=True
    )
    lines = raw_df.filter(is_scanned(uri)).select(
        file_name().alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("serial"),
        "value",
    )
    if special_names := list(
        filter(odd_files.has_odd_name, files.names(spark, input_dir))
    ):
        lines = lines.unionByName(
            odd_files.lines(uri, odd_files.name_table(spark, special_names))
        )
    line = col("value")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return lines.withColumn("raw_row", stripped_line).drop("value")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_row`` into typed sales columns and add ``is_sale`` and a failure ``reason``.

    The reason is 'shape' for a wrong field count or an unclosed quote, and otherwise the name of
    the first invalid column. Empty lines and headers count as neither sales nor failures.
    """
    line = col("raw_row")
    raw_values = {
        f"_{name}": _unquote(get("_fields", i)) for i, name in enumerate(SALE.names)
    }
    values = {
        field.name: _parse_field(col(f"_{field.name}"), field.dataType)
        for field in SALE
    }
    field_errors = [
        when(col(f"_{field.name}").isNotNull() & col(field.name).isNull(), field.name)
        for field in SALE
        if field.dataType != STRING
    ]
    is_skipped = line.isin("", _HEADER)
    is_well_formed = array_size("_fields").eqNullSafe(len(SALE))
    reason = coalesce(when(~is_well_formed, "shape"), *field_errors)
    return (
        lines.withColumn("_fields", _fields(line))
        .withColumns(raw_values)
        .withColumns(values)
        .withColumn("reason", evaluate_once(when(~is_skipped, reason)))
        .withColumn("is_sale", ~is_skipped & col("reason").isNull())
        .drop("_fields", *raw_values)
    )


def get_failures_with_row_numbers(validated_lines: DataFrame) -> DataFrame:
    """Return the invalid lines from validated ``read_lines`` output, with their ``row_no``.

    ``serial`` is consecutive within a file split. A single pass aggregates each split's other
    lines to a count, so only invalid lines are shuffled and no file has to be sorted.
    """
    is_invalid = col("reason").isNotNull()
    failure = when(is_invalid, struct("serial", "raw_row", "reason")).alias("failure")
    line_counts = materialize(
        validated_lines.groupBy(*_SPLIT_KEYS, failure).agg(
            F.min("serial").alias("first_serial"), count("*").alias("lines")
        )
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = (
        line_counts.groupBy(_SPLIT_KEYS)
        .agg(F.min("first_serial").alias("first_serial"), F.sum("lines").alias("lines"))
        .select(
            *_SPLIT_KEYS,
            (running_count - col("lines") - col("first_serial")).alias("shift"),
        )
    )
    failures = line_counts.filter(col("failure").isNotNull()).select(
        *_SPLIT_KEYS, "failure.*"
    )
    row_no = (col("serial") + col("shift") + 1).alias("row_no")
    return lookup_join(failures, offsets, _SPLIT_KEYS).select(
        "file_name", row_no, "raw_row", "reason"
    )


def _fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes, or return null if the quoting is malformed.

    Most lines have no quotes and only need a plain split.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), fields
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"|"\z|"(")', "$1")
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def _parse_field(text: Column, dtype: DataType) -> Column:
    return (
        text
        if dtype == STRING
        else when(text.rlike(_TYPE_PATTERNS[dtype]), text.try_cast(dtype))
    )
