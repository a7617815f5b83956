"""The stages from raw documents to tokens, on made-up documents with odd rows among them."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(12)
    parts = {"en": ["the", "ing", "and", "of"], "de": ["der", "ung", "sch", "ü"]}

    def prose(lang, n):
        return " ".join("".join(pick.choices(parts[lang], k=pick.randint(1, 4))) for _ in range(n))

    docs = [(i, prose(lang, 60), lang) for i, lang in enumerate(["en", "de"] * 60)]
    passage, item = prose("en", 70), prose("en", 30)
    docs += [
        (1000, docs[3][1], "de"),
        (1001, docs[3][1] + " und", "de"),
        (1002, f"{prose('en', 20)} {passage} {prose('en', 20)}", "en"),
        (1003, f"{prose('en', 25)} {passage} {prose('en', 25)}", None),
        (1004, f"{prose('en', 40)} {item} {prose('en', 40)}", "en"),
        (1005, None, "en"),
        (1006, "", None),
        (1007, "12 34 !!", "de"),
        (1008, prose("en", 30000), "en"),
    ]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, lang, "src", len(text or ""), 5) for i, text, lang in docs]
    schema = "doc_id long, text string, lang string, source string, n_chars long, spans int"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path, {i: text for i, text, _ in docs}, passage


def test_stages_take_effect(spark, folder):
    path, texts, passage = folder
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, path).collect()}
    # Copies, the benchmark passage and texts without letters go; every other document stays.
    assert set(texts) - set(found) == {1000, 1001, 1004, 1005, 1006, 1007}
    for i in set(range(120)) | {1002, 1008}:
        assert found[i]["text"] == texts[i] and found[i]["n_tokens"] == len(found[i]["token_ids"]) > 0
    assert passage not in found[1003]["text"] and found[1003]["text"].split() == texts[1003].replace(passage, "").split()
    assert found[1003]["lang"] == "en" and found[1003]["spans"] == 5


def test_stages_return_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(os.path.join(folder[0], "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder[0]).columns == docs.columns
