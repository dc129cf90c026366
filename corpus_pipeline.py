"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
Rows with a null id are dropped, and the rest are deduplicated by id.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from shelfpulse.llm.contamination import detect_contamination
from shelfpulse.llm.corpus import deduplicate_by_key, read_corpus, exclude_documents
from shelfpulse.llm.jaccard import find_near_duplicate_groups
from shelfpulse.llm.packing import split_documents, pack_pieces
from shelfpulse.llm.quality import ACCEPT_THRESHOLD, fit_quality_model
from shelfpulse.llm.surrogates import get_surrogate_key, pseudonymise
from shelfpulse.llm.tokenizing import load_vocabulary
from shelfpulse.sinks.scratch import materialize_to_parquet

VOCABULARY = "word_bpe_49k.json"
END_ID = 1


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on all available labels and drop the documents it rejects."""
    model = fit_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    return deduplicate_by_key(docs).filter(model.score(col("text")) >= ACCEPT_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Texts without words are never duplicates."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    report = detect_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, report.filter("contaminated"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars``."""
    count_col = f"replaced_{uuid4().hex}"
    pseudonymised = pseudonymise(
        deduplicate_by_key(docs), get_surrogate_key(), count_col
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col(count_col) > 0, length).otherwise(col("n_chars"))
        pseudonymised = pseudonymised.withColumn("n_chars", n_chars)
    return pseudonymised.drop(count_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks = split_documents(docs, load_vocabulary(spark, VOCABULARY, END_ID))
    return pack_pieces(chunks).withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
