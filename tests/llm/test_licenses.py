import random
import re
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from sensorloom.llm import queries
from sensorloom.llm.license_templates import TEMPLATES
from sensorloom.llm.licenses import find_licenses
from tests.llm.support import column, documents, prose
from tests.support import dicts

MIT_TEXT = max((text for name, text in TEMPLATES if name == "MIT"), key=len)


def bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_pruned_search_matches_brute_force(spark, threshold):
    rng = random.Random(0)

    def add_noise(text):
        words = [
            word if rng.random() < 0.93 else "other"
            for word in re.findall(r"[^\W_]+", text)
        ]
        return " ".join(
            [*words[rng.randrange(3) :], prose(rng.randrange(99), rng.randrange(5))]
        )

    texts = [add_noise(text) for _, text in TEMPLATES for _ in range(4)]
    template_bigrams = [(name, bigrams(text)) for name, text in TEMPLATES]
    rows = dicts(find_licenses(documents(spark, texts), threshold=threshold), "doc_id")
    for doc_bigrams, row in zip(map(bigrams, texts), rows, strict=True):
        neg_dice, name = min(
            (
                -2 * len(doc_bigrams & template) / (len(doc_bigrams) + len(template)),
                name,
            )
            for name, template in template_bigrams
        )
        assert (row["license"], row["dice"]) == (
            (name, -neg_dice) if -neg_dice >= threshold else (None, None)
        )


def test_detects_notices_at_document_paragraph_line_and_sentence_level(spark):
    mit_comment = "\n".join(f" * {line}" for line in MIT_TEXT.splitlines())
    cases = {
        f"Copyright (c) 2001 Nobody\n\n{MIT_TEXT}": ["MIT"],
        f"/*\n{mit_comment}\n */\n{prose(1, 900)}": ["MIT"],
        f"{prose(2, 50_000)}\nLICENCED UNDER THE APACHE LICENCE, VERSION 2.0\n{prose(3, 50)}": [
            "Apache-2.0"
        ],
        f"{prose(4, 40)}. Licensed under CC BY-NC 4.0. All rights reserved. {prose(5, 40)}": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "She was released under the care of a licensed nurse from MIT.": [],
        "one": [],
        "": [],
        None: [],
    }
    assert column(find_licenses(documents(spark, list(cases))), "licenses") == list(
        cases.values()
    )


def test_handles_ties_duplicates_column_collisions_and_empty_input(spark):
    templates = [("B", "use it as you like"), ("A", "Use it, as you like!"), ("C", "")]
    docs_df = documents(spark, ["use it as you like"]).withColumns(
        {"license": lit(1), "passage": lit(2)}
    )
    result_df = find_licenses(docs_df.union(docs_df), templates).drop("doc_id", "text")
    assert dicts(result_df) == 2 * [
        {"license": "A", "passage": 2, "dice": 1.0, "licenses": ["A"]}
    ]
    assert column(find_licenses(docs_df, []), "licenses") == [[]]
    assert dicts(find_licenses(documents(spark, []))) == []


def test_license_scan_avoids_python_udfs_and_flags_only_documents_with_notices(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    scan_df = queries.license_scan(spark, data_dir)
    assert not re.search(
        "Python|Arrow", scan_df._jdf.queryExecution().executedPlan().toString()
    )
    texts = column(queries.read_corpus_table(spark, data_dir, "documents"), "text")
    has_notice = [bool(re.search("[Ll]icense|rights reserved", text)) for text in texts]
    assert [
        name is not None for name in column(scan_df, "license")
    ] == has_notice and any(has_notice)
