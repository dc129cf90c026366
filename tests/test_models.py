"""Tests for model accuracy on held-out data and for reproducibility."""

from collections import Counter
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfpulse.models import demand, queries, seasons, sentiment, topics
from shelfpulse.sources.dataset import read_sales, read_tables
from tests.building import make_post, make_sale
from tests.comparison import column, rows, run_sql, to_tuples

OCTOBER = date(2019, 10, 1)
JULY = date(2019, 7, 1)


@pytest.mark.parametrize(
    ("folder", "share"), [("medium_dir", 0.85), ("large_dir", 0.6)]
)
def test_forecast_beats_naive_baseline(spark, request, output, folder, share):
    data_dir = request.getfixturevalue(folder)
    query = """
        SELECT line_id, month(sold_at), coalesce(sum(qty), 0)::bigint
        FROM sale_records WHERE year(sold_at) = 2019 GROUP BY ALL
    """
    monthly_qty = Counter(
        {row[:2]: row[2] for row in to_tuples(run_sql(query, data_dir))}
    )

    forecasts = rows(queries.line_demand_forecast(spark, data_dir, output))
    error = sum(abs(forecast - actual) for *_, actual, forecast in forecasts)
    baseline_error = sum(
        abs(monthly_qty[line, 9] - actual) for line, _, actual, _ in forecasts
    )

    assert all(
        actual == monthly_qty[line, month] for line, month, actual, _ in forecasts
    )
    assert error <= share * baseline_error
    (metrics,) = rows(
        spark.read.parquet(f"{output}/line_forecast_errors").drop("batch")
    )
    assert metrics == pytest.approx((error, baseline_error))


def test_forecast_captures_seasonality_and_ignores_outliers_and_future_sales(tables):
    history = [
        make_sale(f"{year}-{month:02d}-{day:02d}", 30 if month == 12 else 10)
        for year in (2017, 2018, 2019)
        for month in range(1, 10 if year == 2019 else 13)
        for day in (5, 15, 25)
    ]
    noise = [
        make_sale("2018-10-25", 3 * 10**9),
        make_sale("2019-10-01", 999),
        make_sale("2019-09-01", -4, line_id=2),
    ]
    lines = tables.lines("Brumas", "Only returned", "Never sold")

    forecast = demand.seasonal_forecast(
        lines, tables.sales(*history, *noise), OCTOBER, 3
    )
    forecast_qty = column(forecast.orderBy("line_id", "month"), "forecast_qty")
    assert forecast_qty == pytest.approx([30, 30, 90, *[0] * 6])


def test_forecast_uses_old_history_but_ignores_mistyped_year(tables):
    def make_steady_sales(line_id, start_year, december_2012_qty=10):
        return [
            make_sale(f"{year}-{month:02d}-{day:02d}", qty, line_id=line_id)
            for year in range(start_year, 2020)
            for month in range(1, 13)
            for day in (5, 15, 25)
            for qty in [december_2012_qty if (year, month) == (2012, 12) else 10]
        ]

    records = [
        *make_steady_sales(1, 2012, 80),
        *make_steady_sales(2, 2017),
        make_sale("1970-12-01", 10, line_id=2),
    ]
    forecast = demand.seasonal_forecast(
        tables.lines("a", "b"), tables.sales(*records), OCTOBER, 3
    )
    forecast_qty = column(forecast.orderBy("line_id", "month"), "forecast_qty")
    assert forecast_qty == pytest.approx([30, 30, 60, 30, 30, 30], rel=0.02)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_brand_line_pairs_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = """
        SELECT brand_id, line_id, list(month(sold_at) - 1)
        FROM sale_records
        WHERE brand_id NOT NULL AND line_id NOT NULL AND sold_at NOT NULL
        GROUP BY ALL HAVING count(*) >= 24 ORDER BY ALL
    """
    pairs = to_tuples(run_sql(query, data_dir))
    counts = np.array([np.bincount(months, minlength=12) for *_, months in pairs])
    profiles = counts / counts.sum(axis=1, keepdims=True)

    actual = rows(queries.season_clusters(spark, data_dir))
    clusters = np.array([cluster for *_, cluster in actual])
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    nearest = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)

    expected = [
        (*pair[:2], histogram.sum(), histogram.argmax() + 1)
        for pair, histogram in zip(pairs, counts)
    ]
    assert [row[:4] for row in actual] == expected
    assert set(clusters) == {0, 1, 2, 3}
    assert np.mean(nearest == clusters) >= 0.98
    assert (
        rows(seasons.cluster_by_seasonality(read_sales(spark, data_dir).repartition(7)))
        == actual
    )


@pytest.mark.parametrize("months", [[], [3, 3], [3, 3, 7]])
def test_identical_profiles_share_a_cluster_on_small_input(tables, months):
    records = [
        make_sale(f"2019-0{month}-01", brand_id=n) for n, month in enumerate(months)
    ] * 24
    clusters = [
        row[-1] for row in rows(seasons.cluster_by_seasonality(tables.sales(*records)))
    ]
    assert (
        len(set(zip(months, clusters, strict=True)))
        == len(set(clusters))
        == len(set(months))
    )


def test_sentiment_beats_majority_class_baseline_on_held_out_posts(
    spark, medium_dir, output
):
    ratings = dict(
        to_tuples(run_sql("SELECT post_id, sentiment FROM post_ratings", medium_dir))
    )
    predictions = rows(queries.post_sentiment(spark, medium_dir, output))
    test_set = [
        (ratings[id_], predicted)
        for id_, split, predicted in predictions
        if split == "test"
    ]
    accuracy = np.mean([label == predicted for label, predicted in test_set])
    baseline_accuracy = max(Counter(label for label, _ in test_set).values()) / len(
        test_set
    )

    assert accuracy >= baseline_accuracy + 0.2
    (metrics,) = rows(
        spark.read.parquet(f"{output}/post_sentiment_accuracy").drop("batch")
    )
    assert metrics == pytest.approx((len(test_set), accuracy, baseline_accuracy))


def test_sentiment_trains_only_on_posts_before_cutoff_and_labels_every_post(tables):
    # These posts are synthetic.
    train_examples = [
        ("gostei muito", "positive"),
        ("não gostei", "negative"),
        ("qual preço", "neutral"),
    ]
    held_out_texts = ["GOSTEI MUITO", "Não Gostei", None]
    posts = tables.posts(
        *[
            make_post(id_, "2019-06-30", short_text=text)
            for id_, (text, _) in enumerate(train_examples)
        ],
        *[
            make_post(id_, "2019-07-01", short_text=text)
            for id_, text in enumerate(held_out_texts, 3)
        ]
        * 2,
    )
    ratings = [
        *enumerate(rating for _, rating in train_examples),
        (3, "negative"),
        (99, "negative"),
    ]
    ratings_df = tables.of("post_id bigint, sentiment string", *ratings)

    predictions = sentiment.label_posts(posts, ratings_df, JULY)
    actual = rows(predictions.select("post_id", "usage", "predicted"))
    assert [split for _, split, _ in actual] == ["train"] * 3 + [
        "test",
        "unrated",
        "unrated",
    ]
    assert [predicted for *_, predicted in actual[3:5]] == ["positive", "negative"]
    assert actual[5][2] in sentiment.SENTIMENTS


def test_sentiment_defaults_to_neutral_without_training_data(tables):
    predictions = sentiment.label_posts(
        tables.posts(make_post(1)), tables.named("post_ratings"), JULY
    )
    assert column(predictions, "predicted") == ["neutral"]


def test_topic_model_recovers_known_topics_regardless_of_partitioning(tables):
    # Each synthetic text samples its words from one of two topic vocabularies.
    vocabularies = [
        "entrega frete caixa atraso correio".split(),
        "cheiro doce suave floral leve".split(),
    ]
    rng = Random(1)
    texts = [
        (id_, " ".join(rng.choices(vocabularies[id_ % 2], k=12))) for id_ in range(600)
    ]
    df = tables.of("post_id bigint, full_text string", *texts, (600, "de o"))

    actual = rows(topics.assign_dominant_topics(df, 2))
    assert actual[-1] == (600, None, None)
    assert len({(id_ % 2, topic) for id_, topic, _ in actual[:-1]}) == 2
    assert [set(words.split()[:5]) for *_, words in actual[:2]] == list(
        map(set, vocabularies)
    )
    assert rows(topics.assign_dominant_topics(df.repartition(5), 2)) == actual


def test_assigns_topic_to_rare_word_texts_in_large_vocabulary(tables):
    # Synthetic texts: 5,400 common words occur six times each, the rare topic's words four times.
    common_texts = [" ".join(f"word{index}" for index in range(5400))] * 6
    texts = [*["cheiro doce suave floral leve"] * 4, "singular", *common_texts]
    df = tables.of("post_id bigint, full_text string", *enumerate(texts))
    actual = rows(topics.assign_dominant_topics(df, 2))
    assert None not in [topic for _, topic, _ in actual]
    assert len({topic for _, topic, _ in actual[:4]}) == 1


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_topic_shares_cover_every_post_with_full_text(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = """
        SELECT line_id, count(DISTINCT post_id), 1.0::double
        FROM posts JOIN post_details USING (post_id)
        LEFT JOIN line_catalog ON contains(lower(short_text), lower(line || 'orvalume'))
        WHERE full_text NOT NULL GROUP BY line_id ORDER BY line_id NULLS FIRST
    """
    aggregations = [F.sum("post_count"), F.round(F.sum("share"), 9)]
    actual = queries.post_topics(spark, data_dir).groupBy("line_id").agg(*aggregations)
    assert rows(actual) == to_tuples(run_sql(query, data_dir))


def test_models_return_complete_results_on_edge_case_data(spark, awkward_dir):
    lines, posts = read_tables(spark, awkward_dir, "line_catalog", "posts")
    forecasts = column(queries.line_demand_forecast(spark, awkward_dir), "forecast_qty")
    labels = column(queries.post_sentiment(spark, awkward_dir), "predicted")

    assert len(forecasts) == 3 * lines.count()
    assert all(0 <= forecast < np.inf for forecast in forecasts)
    assert len(labels) == posts.distinct().count()
    assert set(labels) <= set(sentiment.SENTIMENTS)
