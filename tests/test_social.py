"""Tests for non-default search settings and social metrics with no exact SQL equivalent."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import length

from shelfpulse.social import audience, queries
from shelfpulse.social.search import SearchConfig
from tests.building import make_detail, make_post, make_sale, write_tables
from tests.comparison import column, rows, run_sql, to_tuples

MENTIONS_SQL = """
    SELECT line_id, year(created_at), author_id
    FROM posts JOIN line_catalog ON contains(lower(short_text), lower(line || 'orvalume'))
    WHERE author_id IS NOT NULL
"""


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_search_matches_keyword_literally_and_deduplicates_before_limit(
    spark, tmp_path
):
    hit = {"lang": "en", "short_text": "so 100% ÓLEO_"}
    posts = [
        *[make_post(5, "2019-12-11", **hit)] * 3,
        make_post(3, **hit),
        make_post(2, **hit),
    ]
    misses = [
        make_post(0, lang="en", short_text="100x óleos"),
        make_post(1, short_text="100% óleo_"),
    ]
    input_dir = write_tables(tmp_path, posts=posts + misses)

    actual = queries.post_search(
        spark, input_dir, "0% Óleo_", SearchConfig(language="en", cap=2)
    )
    assert rows(actual.select("rank", "post_id")) == [(1, 5), (2, 2)]


def test_top_line_posts_are_appended_once_per_run_date(spark, tmp_path, output):
    input_dir = write_tables(
        tmp_path,
        sale_records=[make_sale("2018-03-01", line="Velas"), make_sale(qty=9)],
        posts=[
            make_post(1),
            make_post(2, short_text="VELASLoja"),
            make_post(3, short_text="#velasloja"),
        ],
        post_details=[make_detail(3, "2019-12-10")] * 2,
    )
    for day in (6, 6, 7):
        loaded = queries.top_line_posts_load(
            spark,
            input_dir,
            output,
            date(2020, 1, day),
            (2018, 3),
            SearchConfig(retailer="Loja"),
        )
    assert (
        rows(loaded.select("post_id", "text"))
        == [(2, None)] * 2 + [(3, "texto longo")] * 2
    )


def test_approx_reach_is_close_to_distinct_author_count(spark, data_dir):
    authors = defaultdict(set)
    for line_id, year, author_id in to_tuples(run_sql(MENTIONS_SQL, data_dir)):
        authors[line_id, year].add(author_id)
        authors[line_id, None].add(author_id)

    actual = {
        (line, year): n
        for line, year, n in rows(queries.approx_line_reach(spark, data_dir))
    }
    assert actual == pytest.approx(
        {key: len(ids) for key, ids in authors.items()}, rel=0.05, abs=2
    )


def test_approx_overlap_is_close_to_exact_counts_for_all_pairs(spark, data_dir):
    authors = defaultdict(set)
    for line_id, _, author_id in to_tuples(run_sql(MENTIONS_SQL, data_dir)):
        authors[line_id].add(author_id)

    actual = rows(queries.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(sorted(authors), 2))
    for a, b, union_size, overlap_size in actual:
        expected = len(authors[a] | authors[b]), len(authors[a] & authors[b])
        assert (union_size, overlap_size) == pytest.approx(
            expected, abs=max(2, 0.05 * expected[0])
        )
        assert 0 <= overlap_size <= union_size


def test_sketches_stay_bounded_and_accurate_at_high_cardinality(spark, tables, output):
    posts = spark.range(300_000).selectExpr(
        "id AS author_id",
        "timestamp_ntz '2019-01-01' + make_interval(0, int(id % 12)) AS created_at",
        "if(id < 200000, 'VelasOrvalume ', '') || "
        "if(id >= 150000, 'SaisOrvalume', '') AS short_text",
    )
    lines = tables.lines("Velas", "Sais")
    reach = audience.LineReach(spark, output)
    reach.add(posts, lines)
    reach.add(posts.filter("author_id % 2 = 0"), lines)

    counts = [count for *_, count in rows(reach.by_year())]
    assert counts == pytest.approx([200_000, 200_000, 150_000, 150_000], rel=0.05)
    # One byte per HyperLogLog register, plus the header.
    assert max(column(reach.table.read().select(length("authors")))) == 2**14 + 40
    ((*_, union_size, overlap_size),) = rows(audience.audience_overlap(posts, lines))
    assert (union_size, overlap_size) == pytest.approx((300_000, 50_000), abs=15_000)


def test_frequent_hashtags_stay_within_error_bounds(spark, data_dir):
    query = """
        SELECT DISTINCT post_id, lower(hashtag.text)
        FROM (SELECT post_id, unnest(entities.hashtags) AS hashtag FROM posts)
        WHERE hashtag.text IS NOT NULL
    """
    counts = Counter(tag for _, tag in to_tuples(run_sql(query, data_dir)))
    total = counts.total()

    actual = rows(queries.approx_frequent_hashtags(spark, data_dir))
    assert {tag for tag, *_ in actual} >= {
        tag for tag in counts if counts[tag] >= 0.005 * total
    }
    for tag, post_count, reported_total in actual:
        assert counts[tag] >= 0.004 * total
        assert abs(post_count - counts[tag]) <= 0.001 * total
        assert reported_total == total


def test_author_influence_matches_linear_system_solution(spark, data_dir):
    query = """
        SELECT DISTINCT post_id, author_id, reply_to_id FROM posts WHERE author_id IS NOT NULL
    """
    posts = to_tuples(run_sql(query, data_dir))
    authors = sorted({author for _, author, _ in posts})
    author_index_by_post = {
        post_id: authors.index(author) for post_id, author, _ in posts
    }
    size = len(authors)
    replies = np.zeros((size, size))
    for post_id, _, parent_id in posts:
        if parent_id in author_index_by_post:
            replies[author_index_by_post[post_id], author_index_by_post[parent_id]] += 1
    np.fill_diagonal(replies, 0)
    replies_received = replies.sum(axis=0)
    replies[replies.sum(axis=1) == 0] = 1
    transition_matrix = (replies / replies.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix, np.full(size, 0.15) / size
    )

    actual = rows(queries.author_influence(spark, data_dir))
    assert [row[:2] for row in actual] == list(zip(authors, replies_received))
    assert [score for *_, score in actual] == pytest.approx(expected, rel=1e-8)
