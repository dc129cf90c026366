"""Tests for point-in-time URL lists against a change log replay. All URLs are synthetic."""

from datetime import date, datetime, timedelta
from random import Random

from shelfpulse.llm.url_lists import (
    VERDICT_COLUMNS,
    normalize_url,
    classify_captures,
    build_validity_intervals,
)
from tests.comparison import column, get_physical_plan, rows
from tests.llm.samples import CONFLICTING_COLUMNS, with_conflicting_columns

CHANGE_SCHEMA = (
    "list_name string, verdict string, entry string, changed_on date, action string"
)
CAPTURE_SCHEMA = "id int, url string, fetched_at timestamp_ntz"


def day(offset):
    return date(2018, 11, 1) + timedelta(days=offset)


def test_builds_validity_intervals_from_change_log(tables):
    log = [
        (0, "remove"),
        (1, "add"),
        (1, "add"),
        (2, "add"),
        (3, "remove"),
        (5, "remove"),
    ]
    changes = [
        (None, "block", "A.example.", day(n), action)
        for n, action in [*log, (5, "add")]
    ]
    invalid_changes = [
        (None, "block", None, day(1), "add"),
        (None, "block", "a.example", None, "remove"),
        (None, "block", "a.example", day(7), None),
        (None, None, "a.example", day(1), "add"),
    ]
    assert rows(
        build_validity_intervals(tables.of(CHANGE_SCHEMA, *changes, *invalid_changes))
    ) == [
        ("a.example", None, "block", day(1), day(3)),
        ("a.example", None, "block", day(5), None),
    ]


def test_normalize_url_strips_scheme_user_port_query_and_fragment(tables):
    urls = {
        "HTTPS://who@WWW.A.Example.:8080/Path//x/?q=/1#top": "www.a.example/Path/x",
        " *.a.example": "a.example",
        "http://a.example?who@b.example": "a.example",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        "/only/a/path": None,
        "": None,
        None: None,
    }
    df = tables.of("url string", *zip(urls))
    assert column(df.select(normalize_url(df.url).alias("address"))) == list(
        urls.values()
    )


def replay_changes(changes, host, path, fetched_at):
    state = {}
    for *key, changed_on, action in sorted(
        changes, key=lambda change: (change[3], change[4] == "add")
    ):
        if changed_on <= fetched_at.date():
            state[tuple(key)] = action == "add"
    matches = [
        (-len(domain), -len(entry), verdict == "allow", name, entry)
        for (name, verdict, entry), is_listed in state.items()
        for domain, slash, prefix in [entry.partition("/")]
        if is_listed
        and f".{host}".endswith(f".{domain}")
        and f"{path}/".startswith(f"{slash}{prefix}/")
    ]
    *_, allowed, name, entry = min(matches, default=(True, None, None))
    return not allowed, len(matches), name, entry


def test_capture_classification_matches_change_log_replay(tables, large_table_plans):
    rng = Random(0)
    hosts = ["a.example", "www.a.example", "nota.example", "x.y.b.example", "b.example"]
    paths = ["", "/news", "/news/1", "/newsletter"]
    changes = [
        (
            *rng.choice([("spam", "block"), ("adult", "block"), ("reviewed", "allow")]),
            rng.choice(hosts) + rng.choice(paths),
            day(rng.randrange(10)),
            rng.choice(["add", "remove"]),
        )
        for _ in range(120)
    ]
    cases = [
        (host, path, datetime.combine(day(offset), time))
        for host in hosts
        for path in [*paths, "/news/1/" + "deep/" * 2000]
        for offset in range(-1, 11, 2)
        for time in (datetime.min.time(), datetime.max.time())
    ]
    captures = [
        (n, f"http://{host}{path}?q", time)
        for n, (host, path, time) in enumerate(cases)
    ]

    classified = classify_captures(
        tables.of(CAPTURE_SCHEMA, *captures), tables.of(CHANGE_SCHEMA, *changes)
    )

    actual = rows(classified.select("id", *VERDICT_COLUMNS[:4]))
    assert actual == [
        (n, *replay_changes(changes, *case)) for n, case in enumerate(cases)
    ]
    assert not any(
        node in get_physical_plan(classified)
        for node in ("Python", "NestedLoop", "Cartesian")
    )


def test_edge_case_captures_are_preserved_and_empty_lists_block_nothing(tables):
    noon = datetime(2018, 11, 4, 12)
    edge_cases = [
        (1, None, noon),
        (2, "http://a.example", None),
        (3, "http://10.0.2.1", noon),
    ]
    captures = with_conflicting_columns(
        tables.of(CAPTURE_SCHEMA, *[(None, "a.example", noon)] * 2, *edge_cases)
    )
    changes = [
        ("spam", "block", entry, day(0), "add") for entry in ("a.example", "2.1")
    ]

    classified = classify_captures(
        captures.withColumn("entry", captures.id), tables.of(CHANGE_SCHEMA, *changes)
    )

    assert classified.columns == [
        "id",
        "url",
        "fetched_at",
        *CONFLICTING_COLUMNS,
        *VERDICT_COLUMNS,
    ]
    assert column(classified.sort("id"), "blocked") == [True, True, False, False, False]
    assert (
        column(classify_captures(captures, tables.of(CHANGE_SCHEMA)), "blocked")
        == [False] * 5
    )
    assert (
        rows(
            classify_captures(
                tables.of(CAPTURE_SCHEMA), tables.of(CHANGE_SCHEMA, *changes)
            )
        )
        == []
    )
