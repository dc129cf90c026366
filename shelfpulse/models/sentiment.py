"""Classify posts as negative, neutral or positive with a model trained on manually rated posts.

The model is naive Bayes over unigrams and bigrams. Bigrams capture negations that unigrams miss.
Training is a single counting pass, so it needs no seed and no iterations.
"""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    when,
)

from shelfpulse.functions.dates import start_of_day
from shelfpulse.functions.text import words
from shelfpulse.sinks.scratch import materialize

SENTIMENTS = ("negative", "neutral", "positive")


def label_posts(posts: DataFrame, ratings: DataFrame, held_out_from: date) -> DataFrame:
    """Return each post with its rated ``sentiment``, if any, and its ``predicted`` sentiment.

    ``usage`` is 'train' for rated posts before ``held_out_from``, 'test' for later rated posts,
    which are excluded from training, and 'unrated' for the rest.
    """
    dataset_split = (
        when(col("sentiment").isNull(), "unrated")
        .when(col("created_at") < start_of_day(held_out_from), "train")
        .otherwise("test")
    )
    dataset = materialize(
        posts.select("post_id", "created_at", "short_text")
        .dropDuplicates(["post_id"])
        .join(ratings, "post_id", "left")
        .withColumn("usage", dataset_split)
    )
    is_training_example = (col("usage") == "train") & col("sentiment").isin(*SENTIMENTS)
    distinct_labels = (
        dataset.filter(is_training_example).select("sentiment").distinct().collect()
    )
    classes = sorted(row.sentiment for row in distinct_labels) or ["neutral"]
    if len(classes) == 1:
        return dataset.withColumn("predicted", lit(classes[0]))

    featurized = _with_features(dataset)
    label = array_position(lit(classes), col("sentiment")) - 1
    estimator = NaiveBayes(smoothing=0.5, probabilityCol="", rawPredictionCol="")
    model = estimator.fit(
        featurized.filter(is_training_example).withColumn("label", label)
    )
    predicted = get(lit(classes), col("prediction").cast("int"))
    return model.transform(featurized).select(
        *dataset.columns, predicted.alias("predicted")
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the test set accuracy of the model and of a majority-class baseline."""
    class_counts = (
        predictions.filter(col("usage") == "test")
        .groupBy("sentiment")
        .agg(count("*").alias("posts"), expr("count_if(predicted = sentiment) AS hits"))
    )
    return class_counts.agg(
        F.sum("posts").alias("test_posts"),
        (F.sum("hits") / F.sum("posts")).alias("accuracy"),
        (F.max("posts") / F.sum("posts")).alias("baseline_accuracy"),
    )


def _with_features(posts: DataFrame) -> DataFrame:
    tokenized = posts.withColumn("words", words("short_text"))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    hashing_tf = HashingTF(inputCol="terms", outputCol="features", binary=True)
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", concat("words", "pairs"))
    )
