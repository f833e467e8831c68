import hashlib
import os
import random
import string
import struct

import pytest
import tiktoken
from pyspark.sql.functions import lit, regexp_extract_all

from sensorloom.llm import bpe, queries
from tests.llm.support import column, documents, prose
from tests.support import dicts, frame

REFERENCE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=REFERENCE_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def edge_case_texts():
    rng = random.Random(1)
    fragments = [
        *"aaeth  \n\t'sS01.=!é中😀٣½\0\x1c\x85\xa0 　́",
        "'ll",
        "'re",
        "\r\n",
        "ing",
        "    ",
    ]
    return [
        None,
        "",
        " ",
        "I'm sure they'd've said <|endoftext|> twice.  \n\n  IT'S 2024!",
        "a" * 100_001,
        " " * 5000 + "x" + "=" * 777,
        "aab" * 3000,
        prose(1, 300).replace(" ", ""),
        "".join(rng.choices(string.ascii_lowercase, k=200_000)),
        "".join(map(chr, rng.choices(range(0x4E00, 0xA000), k=50_000))),
        "a\U00031350's 1\U0001e4f0'll",
        prose(2, 30_000),
        *("".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(300)),
    ]


@pytest.mark.parametrize(
    ("name", "dictionary_words"),
    [("byte_bpe_50k.tiktoken", 500), ("byte_bpe_multi_50k.tiktoken", 0)],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, dictionary_words):
    vocabulary = bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = edge_case_texts()
    encoded_df = bpe.encode(
        documents(spark, texts), vocabulary, dictionary_words=dictionary_words
    )
    rows = dicts(encoded_df.withColumn("decoded", bpe.decode("token_ids", vocabulary)))
    reference_encode = reference_encoder(vocabulary)
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == reference_encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_split_pattern_character_classes_match_tiktoken(spark):
    characters = "".join(
        chr(code_point)
        for code_point in range(0x21, 0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    words_col = regexp_extract_all("text", lit(bpe.SPLIT_PATTERN), 0)
    for char_class, prefix in (
        (r"\p{L}", "a"),
        (r"\p{N}", "1"),
        (r"[^\s\p{L}\p{N}]", "!"),
    ):
        class_encoding = tiktoken.Encoding(
            "own", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        pairs_df = documents(
            spark, ["\n".join(prefix + character for character in characters)]
        )
        [words] = column(pairs_df.withColumn("words", words_col), "words")
        matched_chars = {
            word[1] for word in words if len(word) == 2 and word[0] == prefix
        }
        assert matched_chars == set(
            class_encoding.decode(class_encoding.encode_ordinary(characters))
        )


def test_encode_handles_duplicates_and_column_collisions_without_copying_dictionary_per_row(
    spark,
):
    vocabulary = bpe.Vocabulary(
        (*(bytes([byte]) for byte in range(256)), b"ab", b"abab")
    )
    docs_df = documents(spark, ["ababab"]).withColumns(
        {name: lit(7) for name in ("word", "count", "token_ids")}
    )
    encoded_df = bpe.encode(
        docs_df.union(docs_df).repartition(2), vocabulary, dictionary_words=4
    )
    assert dicts(encoded_df) == 2 * [
        {"doc_id": 0, "text": "ababab", "word": 7, "count": 7, "token_ids": [257, 256]}
    ]
    plan_root = (
        encoded_df._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
    )
    assert plan_root.count("scalar-subquery") == 2
    assert dicts(bpe.encode(documents(spark, []), vocabulary, dictionary_words=4)) == []


def test_rank_map_is_not_inlined_in_explain_output(spark, vocabulary, capsys):
    bpe.encode(documents(spark, ["some words"]), vocabulary).explain("formatted")
    assert len(capsys.readouterr().out) < 300_000


def test_decode_skips_unknown_and_null_ids(spark, vocabulary):
    id_lists = [[15496, None, 99_999, -1, 995], None, []]
    ids_df = frame(
        spark,
        "doc_id long, ids array<int>",
        ({"doc_id": doc_id, "ids": ids} for doc_id, ids in enumerate(id_lists)),
    )
    assert column(
        ids_df.withColumn("bytes", bpe.decode("ids", vocabulary)), "bytes"
    ) == [b"Hello world", b"", b""]


def test_vocabulary_rejects_missing_bytes_and_unreachable_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary((b"a", b"b"))
    with pytest.raises(ValueError, match="two earlier ones"):
        assert bpe.Vocabulary((*(bytes([byte]) for byte in range(256)), b"abc")).merges


def test_token_round_trip_returns_expected_digests(spark, data_root, vocabulary):
    data_dir = data_root / "sf0.001"
    reference_encode = reference_encoder(vocabulary)
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := reference_encode(row["text"])),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
        for row in dicts(
            queries.read_corpus_table(spark, data_dir, "documents"), "doc_id"
        )
    ]
    assert (
        sorted(
            dicts(queries.token_round_trip(spark, data_dir)),
            key=lambda row: row["doc_id"],
        )
        == expected
    )
