import hashlib
import re
from collections import Counter

from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from sensorloom.llm.queries import read_corpus_table
from tests.support import dicts


def test_each_stage_transforms_previous_stage_output(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    corpus_df = read_corpus_table(spark, data_dir, "documents")
    colliding_columns = {
        name: lit("own")
        for name in (
            "score",
            "position",
            "epoch",
            "row",
            "document",
            "token_ids",
            "digest",
        )
    }
    docs_df = corpus_df.union(corpus_df.filter("doc_id < 20")).withColumns(
        {
            "text": when(col("doc_id") % 97 != 0, col("text")),
            "source": when(col("doc_id") % 3 == 0, "hot").when(
                col("doc_id") % 50 != 1, col("source")
            ),
            **colliding_columns,
        }
    )
    input_columns = docs_df.columns
    results = [dicts(docs_df)]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(dicts(docs_df))
    raw, filtered, deduplicated, redacted, mixed, tokenized = results

    def count_doc_ids(rows):
        return Counter(row["doc_id"] for row in rows)

    def hot_source_share(rows):
        return sum(row["n_chars"] for row in rows if row["source"] == "hot") / sum(
            row["n_chars"] for row in rows
        )

    assert 0.7 * len(raw) < len(filtered) < 0.9 * len(raw) and not any(
        "$$$" in row["text"][:99] for row in filtered
    )
    assert (
        len({row["text"] for row in deduplicated})
        == len(deduplicated)
        <= len({row["text"] for row in filtered})
        < len(filtered)
    )
    assert count_doc_ids(redacted) == count_doc_ids(deduplicated) and all(
        row["n_chars"] == len(row["text"]) for row in redacted
    )
    assert any("@" in row["text"] for row in deduplicated) and not any(
        re.search(r"@|555-", row["text"]) for row in redacted
    )
    assert hot_source_share(mixed) < 0.5 * hot_source_share(redacted) and {
        row["position"] for row in mixed
    } == {"own"}
    assert count_doc_ids(tokenized) == count_doc_ids(mixed)
    digests = {
        row["doc_id"]: hashlib.sha256(row["text"].encode()).hexdigest()
        for row in redacted
    }
    assert all(row["decoded_sha256"] == digests[row["doc_id"]] for row in tokenized)


def test_empty_input_produces_no_tokens(spark, data_root, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, data_root / "sf0.001", name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
