"""Corpus jobs, each applying one operator to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from shelfpulse.llm.contamination import detect_contamination
from shelfpulse.llm.corpus import assign_fold, read_corpus
from shelfpulse.llm.extraction import (
    LabellerSettings,
    extract_main_text,
    train_block_labeller,
)
from shelfpulse.llm.incidence import SimilaritySettings
from shelfpulse.llm.jaccard import find_near_duplicate_groups
from shelfpulse.llm.language_model import train_language_model
from shelfpulse.llm.maxent import MaxentSettings
from shelfpulse.llm.neighbours import (
    IndexSettings,
    build_vector_index,
    find_nearest_neighbours,
)
from shelfpulse.llm.packing import SEQUENCE_CAPACITY, split_documents, pack_pieces
from shelfpulse.llm.phrase_index import WINDOW_WORDS
from shelfpulse.llm.quality import ACCEPT_THRESHOLD, KernelSettings, fit_quality_model
from shelfpulse.llm.surrogates import get_surrogate_key, pseudonymise
from shelfpulse.llm.token_files import (
    read_token_files,
    build_token_manifest,
    write_token_files,
)
from shelfpulse.llm.tokenizing import load_vocabulary
from shelfpulse.llm.url_lists import classify_captures
from shelfpulse.sinks.scratch import resolve_output_folder


def main_text(
    spark: SparkSession, data_dir: str, labeller: LabellerSettings = LabellerSettings()
) -> DataFrame:
    """Extract each web page's main text, without menus, adverts, comments or other boilerplate."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_block_labeller(pages, labeller))


def listed_captures(spark: SparkSession, captures: str, list_changes: str) -> DataFrame:
    """Classify each capture in a Parquet table against the URL lists as of its fetch time."""
    return classify_captures(
        spark.read.parquet(captures), spark.read.parquet(list_changes)
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, settings: MaxentSettings = MaxentSettings()
) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the corpus."""
    docs = read_corpus(spark, data_dir)
    is_held_out = assign_fold(10) == 0
    model = train_language_model(docs.filter(~is_held_out), settings)
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    query_every: int = 50,
    count: int = 5,
    miss_chance: float = 0.05,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Index all embeddings and find nearest neighbours for ids divisible by ``query_every``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    index = build_vector_index(
        vectors, f"{resolve_output_folder(spark, output)}/vector_index", settings
    )
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return find_nearest_neighbours(index, queries, count, miss_chance)


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in every document with consistent surrogates."""
    return pseudonymise(
        read_corpus(spark, data_dir).select("doc_id", "text"), get_surrogate_key()
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: str = "byte_bpe_50k.json",
    end_id: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to ORC and return a manifest of locations and checksums."""
    output_dir = f"{resolve_output_folder(spark, output)}/tokens"
    tokenizer = load_vocabulary(spark, vocabulary, end_id, tokenizer_dir)
    write_token_files(read_corpus(spark, data_dir), tokenizer, output_dir)
    return build_token_manifest(read_token_files(spark, output_dir))


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_CAPACITY,
    vocabulary: str = "word_bpe_49k.json",
    end_id: int = 1,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences using best fit, with a checksum per piece."""
    tokenizer = load_vocabulary(spark, vocabulary, end_id, tokenizer_dir)
    pieces = split_documents(read_corpus(spark, data_dir), tokenizer, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Measure each document's overlap with the benchmark and report the matching items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return detect_contamination(read_corpus(spark, data_dir), benchmark, window, slop)


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilaritySettings = SimilaritySettings(),
) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir), similarity)


def quality_scores(
    spark: SparkSession, data_dir: str, kernel: KernelSettings = KernelSettings()
) -> DataFrame:
    """Score every document for quality, holding out the labels of a third of them."""
    docs = read_corpus(spark, data_dir)
    is_held_out = assign_fold(3) == 1
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    score = fit_quality_model(docs, labels, kernel).score(col("text"))
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= ACCEPT_THRESHOLD).cast("int")
    )
