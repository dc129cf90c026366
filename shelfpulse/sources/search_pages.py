"""Parse raw JSON responses from the post search API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    json_array_length,
    lit,
    make_dt_interval,
    posexplode_outer,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shelfpulse.functions.evaluation import evaluate_once
from shelfpulse.schemas import AUTHOR, BIGINT, ENTITIES, STRING, struct

STATUS_SCHEMA = struct(
    id=BIGINT,
    created_at=STRING,
    text=STRING,
    lang=STRING,
    source=STRING,
    favorite_count=BIGINT,
    user=AUTHOR,
    entities=ENTITIES,
)
# Read array elements as JSON strings first so one malformed status cannot invalidate its page.
_RESPONSE_SCHEMA = struct(
    statuses=ArrayType(STRING), errors=ArrayType(STRING), end_mark=BIGINT
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# API timestamps have the format 'Wed Dec 04 10:11:12 +0000 2019'.
_WEEKDAYS = "Mon Tue Wed Thu Fri Sat Sun".split()
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_API_TIMESTAMP_PATTERN = (
    rf"\A({'|'.join(_WEEKDAYS)}) ({'|'.join(_MONTHS)}) "
    r"\d\d \d\d:[0-5]\d:[0-5]\d [+-]\d\d[0-5]\d (?!0000)\d{4}\z"
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page, adding its ``statuses`` as JSON strings and its ``outcome``.

    The outcome is 'ok' or 'empty' if the body is one complete JSON object with a list of statuses,
    'error' if it has a list of errors instead, and 'unreadable' otherwise.
    """
    # from_json ignores trailing content after the first value. To detect it, wrap the body in a
    # two-element array and accept it only if the second element is the appended sentinel.
    sentinel = xxhash64("body")
    wrapped = concat(
        lit("["), "body", lit(',{"end_mark":'), sentinel.cast("string"), lit("}]")
    )
    elements = when(
        json_array_length(wrapped) == 2,
        from_json(wrapped, ArrayType(_RESPONSE_SCHEMA), _STRICT_JSON_OPTIONS),
    )
    response = when(get("_elements", 1)["end_mark"] == sentinel, get("_elements", 0))
    outcome = (
        when(array_size(response["statuses"]) > 0, "ok")
        .when(response["statuses"].isNotNull(), "empty")
        .when(response["errors"].isNotNull(), "error")
        .otherwise("unreadable")
    )
    return (
        pages.withColumn("_elements", evaluate_once(elements))
        .withColumns({"statuses": response["statuses"], "outcome": outcome})
        .drop("_elements")
    )


def explode_statuses(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages into a typed ``status`` and its ``position``, both null if a page has none."""
    return parsed_pages.select(
        "page_id",
        "fetched_at",
        "outcome",
        posexplode_outer("statuses").alias("position", "json"),
    ).withColumn("status", evaluate_once(from_json("json", STATUS_SCHEMA)))


def flatten_statuses(parsed_pages: DataFrame) -> DataFrame:
    """Return one flattened row per status on each valid page. Missing fields are null."""
    status = col("status")
    return (
        explode_statuses(parsed_pages)
        .filter(col("position").isNotNull())
        .select(
            "page_id",
            "position",
            status["id"].alias("post_id"),
            *[status["user"][field].alias(f"user_{field}") for field in AUTHOR.names],
            parse_api_timestamp(status["created_at"]).alias("date"),
            *[status[field].alias(field) for field in ("text", "source", "lang")],
            status["entities"]["hashtags"]["text"].alias("hashtags"),
            status["favorite_count"].alias("favorite_count"),
            "fetched_at",
        )
    )


def parse_api_timestamp(text: Column) -> Column:
    """Parse an API timestamp as ``timestamp_ntz`` in UTC, returning null if it is invalid."""
    month = array_position(lit(_MONTHS), text.substr(5, 3))
    date_str = concat_ws("-", text.substr(27, 4), month, text.substr(9, 2))
    local_time = concat_ws(" ", date_str, text.substr(12, 8)).try_cast("timestamp_ntz")
    hours = text.substr(21, 3)
    minutes = concat(text.substr(21, 1), text.substr(24, 2))
    offset = make_dt_interval(lit(0), hours.try_cast("int"), minutes.try_cast("int"))
    return when(text.rlike(_API_TIMESTAMP_PATTERN), local_time - offset)
