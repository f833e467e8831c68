"""Build training tokens from raw documents: quality filtering, deduplication, PII redaction, mixing, tokenization.

    python corpus_pipeline.py --folder /data/corpus --output /data/tokens

The input folder contains ``documents.parquet`` and ``labels.parquet``. Each stage takes ``(spark, docs, sf_dir)``,
and all but the last preserve the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from sensorloom.llm import bpe, grading, mixing, near_duplicates, personal_data
from sensorloom.llm.personal_data_examples import generate_synthetic_examples
from sensorloom.llm.queries import (
    TRAINING_MIX,
    train_quality_model,
    read_corpus_table,
    token_digests,
)
from sensorloom.operators.skew import repartition_if_needed
from sensorloom.scratch import new_scratch_path
from sensorloom.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are likely low-quality or toxic, or that contain no words."""
    return grading.select(
        repartition_if_needed(docs, "doc_id"), train_quality_model(spark, sf_dir)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    redacted_df = personal_data.redact(
        docs, personal_data.train_tagger(generate_synthetic_examples(spark))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to ``TRAINING_MIX``, in training order. A document sampled twice yields two rows."""
    nested_df = docs.select("doc_id", "source", struct("*").alias("document"))
    mixed_df = mixing.mix(
        nested_df, TRAINING_MIX, tokens=mixing.word_count("document.text")
    )
    return mixed_df.orderBy("position", "doc_id").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs of each row, with digests that consumers can use to verify them."""
    vocabulary = bpe.Vocabulary.load()
    return bpe.encode(docs, vocabulary).select(
        "doc_id", *token_digests(vocabulary), "source", "token_ids"
    )


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``PIPELINE_STAGES`` on the documents, materializing each stage's output in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--folder", required=True, help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
