"""Tests for date, numeric and text column expressions."""

import unicodedata
from datetime import UTC, date

import pytest
from pyspark.sql.functions import col, lit

from shelfpulse.functions import dates, numbers, text
from tests.building import at
from tests.comparison import column


def evaluate(tables, data_type, values, expression):
    return column(tables.of(f"value {data_type}", *zip(values)).select(expression))


def evaluate_timestamps(tables, values, expression):
    return evaluate(tables, "timestamp_ntz", map(at, values), expression)


@pytest.mark.parametrize(
    "periods",
    [
        set(),
        {(None, None)},
        {(2019, 12), (2020, 1), (2018, 11), (None, None)},
        {(year, month) for year in range(1990, 2021) for month in (1, 6, 11)},
    ],
    ids=["none", "undated", "runs", "scattered"],
)
def test_period_filters_match_calendar_months(tables, periods):
    values = [
        None,
        "2018-11-04",
        "2019-11-30 23:59:59.999999",
        "2019-12-01",
        "2020-02-01",
    ]
    expected = [
        ((t.year, t.month) if t else (None, None)) in periods for t in map(at, values)
    ]
    df = dates.with_period(tables.of("sold_at timestamp_ntz", *zip(map(at, values))))

    timestamp_matches = column(df.select(dates.in_periods("sold_at", periods)))
    assert [bool(is_match) for is_match in timestamp_matches] == expected
    assert column(df.select(dates.period_isin(periods))) == expected


def test_add_months_crosses_years_in_both_directions():
    assert dates.add_months(date(2019, 12, 31), 1) == date(2020, 1, 1)
    assert dates.add_months(date(2019, 1, 15), -13) == date(2017, 12, 1)


def test_timestamp_functions_ignore_session_timezone_dst(tables):
    values = ["2018-11-04 00:30:15", "2019-02-16 23:59:59", "1969-12-31 23:10"]

    hours = evaluate_timestamps(tables, values, dates.truncate_to_hour("value"))
    seconds = evaluate_timestamps(tables, values, dates.epoch_seconds(col("value")))

    assert hours == [at(value).replace(minute=0, second=0) for value in values]
    assert seconds == [at(value).replace(tzinfo=UTC).timestamp() for value in values]


def test_growth_rate_is_null_unless_base_is_positive(tables):
    growth = numbers.growth_rate(lit(6), col("value"))
    assert evaluate(tables, "bigint", [4, 0, -4, None], growth) == [
        0.5,
        None,
        None,
        None,
    ]


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(tables):
    groups = [
        [(1, None), (2, 3)],
        [(2, 3), (1, None)],
        [(None, 1), (2, 3)],
        [(1, None), (2, 3), (2, 3), (2, 3)],
    ]
    records = [
        (group_id, *row) for group_id, group in enumerate(groups) for row in group
    ]
    df = tables.of("number int, a int, b int", *records)
    fingerprints = (
        df.groupBy("number").agg(numbers.fingerprint("a", "b")).orderBy("number")
    )

    original, reordered, *others = column(fingerprints, "fingerprint")
    assert original == reordered
    assert len({original, *others}) == 3


def test_folding_normalizes_only_case_accents_and_trailing_spaces(tables):
    names = [
        "Açaí",
        unicodedata.normalize("NFD", "AÇAÍ  "),
        " acai",
        "acai\t",
        "Ø",
        "",
        None,
    ]
    expected = ["acai", "acai", " acai", "acai\t", "ø", "", None]
    assert evaluate(tables, "string", names, text.folded("value")) == expected


def test_hashtags_match_only_at_start_or_after_whitespace(tables):
    post_text = "#Verão a#b https://x.example/#topo\t#a_1😀\n#um#dois ##x # #é"
    actual = evaluate(tables, "string", [post_text], text.extract_hashtags("value"))
    assert actual == [["Verão", "a_1", "um", "é"]]


def test_word_tokenization_drops_urls_and_keeps_emoji(tables):
    texts = ["NÃO gostei😀 https://x.example/a", None]
    actual = evaluate(tables, "string", texts, text.words("value"))
    assert actual == [["não", "gostei", "😀"], []]
