"""Predefined queries that run the corpus operators on a folder containing one ``<table>.parquet`` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, sha2, size

from sensorloom.llm import (
    bpe,
    credentials,
    grading,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    personal_data,
    warc,
)
from sensorloom.llm.personal_data_examples import generate_synthetic_examples
from sensorloom.llm.spans import summary_columns
from sensorloom.operators.skew import repartition_if_needed
from sensorloom.scratch import new_scratch_path, materialize

TRAINING_MIX = mixing.MixConfig(target_entropy=0.98, max_epochs=2, budget_share=0.8)
QUERY_ID_STEP = 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents according to ``TRAINING_MIX`` and return each draw with its position in the schedule."""
    return mixing.schedule(_read_documents(spark, folder), TRAINING_MIX)


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return PII counts and offsets for each document, using a tagger trained on the synthetic examples."""
    tagger = personal_data.train_tagger(generate_synthetic_examples(spark))
    scanned = personal_data.find_personal_data(_read_documents(spark, folder), tagger)
    return scanned.select(
        "doc_id", *summary_columns(scanned.personal_data, personal_data.PATTERN_KINDS)
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best-matching licence and all licences it mentions."""
    scanned = licenses.find_licenses(read_corpus_table(spark, folder, "documents"))
    return scanned.select(
        "doc_id", "license", "dice", array_join("licenses", ",").alias("licenses")
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts and offsets of the secrets detected in each document."""
    scanned = credentials.find_secrets(_read_documents(spark, folder))
    return scanned.select(
        "doc_id", *summary_columns(scanned.secrets, credentials.PATTERN_KINDS)
    )


def train_quality_model(spark: SparkSession, folder: str) -> grading.GradeModel:
    """Train a quality model on the labelled documents."""
    ratings = grading.grades_from_flags(read_corpus_table(spark, folder, "labels"))
    return grading.fit(read_corpus_table(spark, folder, "documents"), ratings)


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, its probabilities of being readable and clean, and a ``keep`` flag."""
    model = train_quality_model(spark, folder)
    graded = grading.grade(_read_documents(spark, folder), model, grading.CLEAN)
    return graded.select(
        "doc_id",
        "expected_grade",
        model.tail_probability(graded.score, grading.OFFENSIVE).alias("p_readable"),
        graded.tail_probability.alias("p_clean"),
        (graded.tail_probability >= 0.5).alias("keep"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the smallest id in its near-duplicate cluster."""
    return near_duplicates.cluster_duplicates(_read_documents(spark, folder)).select(
        "doc_id", "class_id"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with BPE, returning its token count and digests."""
    vocabulary = bpe.Vocabulary.load()
    return bpe.encode(_read_documents(spark, folder), vocabulary).select(
        "doc_id", *token_digests(vocabulary)
    )


def token_digests(vocabulary: bpe.Vocabulary) -> list[Column]:
    """Return columns for the length of ``token_ids`` and SHA-256 digests of the packed ids and decoded bytes."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(bpe.pack_token_ids("token_ids"), 256).alias("ids_sha256"),
        sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    ]


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC to shared scratch storage, read them back and return each payload's size and digest."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        repartition_if_needed(read_corpus_table(spark, folder, "pages"), "page_id"),
        archive_dir,
    )
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    captures = warc.read_archives(spark, archive_dir).withColumns(payload_columns)
    manifest = materialize(captures.drop("payload", "headers", "url", "archive"))
    return warc.resolve_revisits(manifest, list(payload_columns)).select(
        "page_id",
        *payload_columns,
        "record_type",
        col("original_page_id").alias("refers_to"),
        "segments",
        "fault",
    )


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
firsts AS (
    SELECT *, if(strlen(payload) < 100, NULL, nullif(min(page_id) OVER (PARTITION BY payload), page_id)) AS first
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(first IS NULL, 'response', 'revisit') AS record_type, first AS refers_to
FROM firsts
"""


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is a multiple of ``QUERY_ID_STEP``."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings.filter(embeddings.vec_id % QUERY_ID_STEP == 0), embeddings
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_needed(
        read_corpus_table(spark, folder, "documents"), "doc_id"
    )
