"""Topic modeling on the full text of posts using latent Dirichlet allocation."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    length,
    lit,
    sort_array,
    struct,
)

from shelfpulse.functions.nulls import all_not_null
from shelfpulse.functions.text import words
from shelfpulse.models.allocation import fit_topics, hash_terms
from shelfpulse.operators.ranking import top_n_per_group
from shelfpulse.sinks.scratch import materialize
from shelfpulse.social.posts import RETAILER, mentions

_STOP_WORD_LANGUAGES = ("portuguese", "english", "spanish")
_MIN_WORD_LENGTH = 3
_NUM_TOP_WORDS = 8


def topics_by_line(
    lines: DataFrame,
    posts: DataFrame,
    details: DataFrame,
    num_topics: int = 8,
    retailer: str = RETAILER,
) -> DataFrame:
    """Compute the distribution of each product line's posts over ``num_topics`` topics.

    ``share`` is the topic's fraction of the line's posts. Posts that mention no line have a null
    ``line_id``.
    """
    deduplicated_details = details.filter(all_not_null("full_text")).dropDuplicates(
        ["post_id"]
    )
    texts = deduplicated_details.join(
        posts.select("post_id").distinct(), "post_id", "left_semi"
    )
    line_total = F.sum("post_count").over(Window.partitionBy("line_id"))
    return (
        assign_dominant_topics(texts, num_topics, retailer)
        .join(mentions(posts, lines, retailer=retailer), "post_id", "left")
        .groupBy("line_id", "topic", "top_words")
        .agg(count("*").alias("post_count"))
        .withColumn("share", col("post_count") / line_total)
    )


def assign_dominant_topics(
    texts: DataFrame, num_topics: int, retailer: str = RETAILER
) -> DataFrame:
    """Return the dominant ``topic`` of each post's ``full_text`` and that topic's ``top_words``.

    Both are null if the text has no terms left after filtering.
    """
    documents = (
        _with_terms(texts, retailer)
        .withColumn("features", hash_terms("terms"))
        .persist()
    )
    try:
        topic = fit_topics(documents, num_topics).main_topic(
            texts.sparkSession, "features"
        )
        assignments = materialize(
            documents.select("post_id", "terms", topic.alias("topic"))
        )
    finally:
        documents.unpersist()
    with_top_words = assignments.join(
        broadcast(_top_words(assignments)), "topic", "left"
    )
    return with_top_words.select("post_id", "topic", "top_words")


def _with_terms(texts: DataFrame, retailer: str) -> DataFrame:
    """Tokenize each text into ``terms``, dropping stop words and short words.

    Words containing the retailer's name are also dropped, or each line would become its own topic.
    """

    def is_informative(word: Column) -> Column:
        contains_retailer = word.contains(retailer.lower()) if retailer else lit(False)
        return (length(word) >= _MIN_WORD_LENGTH) & ~contains_retailer

    stop_words = [
        word
        for language in _STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    remover = StopWordsRemover(
        inputCol="words", outputCol="terms", stopWords=stop_words, caseSensitive=True
    )
    tokenized = texts.select(
        "post_id", F.filter(words("full_text"), is_informative).alias("words")
    )
    return remover.transform(tokenized).drop("words")


def _top_words(assignments: DataFrame) -> DataFrame:
    """Return one row per topic with the most frequent terms in its documents."""
    grouped_terms = assignments.select("topic", explode("terms").alias("term")).groupBy(
        "topic", "term"
    )
    top_terms = top_n_per_group(
        grouped_terms.count(), ["topic"], [desc("count"), "term"], _NUM_TOP_WORDS
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    return top_terms.groupBy("topic").agg(
        array_join(sorted_terms, " ").alias("top_words")
    )
