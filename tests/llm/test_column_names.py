"""Operators leave the other columns of a table alone, even those named like their internal ones."""

from __future__ import annotations

import pytest

from propval.llm.byte_repeats import remove_repeated_bytes
from propval.llm.decontaminate import mark_contamination
from propval.llm.languages import fit_languages, predict_languages
from propval.llm.licenses import scan_licenses
from propval.llm.near_copies import near_copies
from propval.llm.vector_copies import near_vectors
from propval.llm.word_repeats import remove_repeated_words

# Names that the operators use inside.
NAMES = "component spans parts doc twin has_letter new_words new_items hit anchor family bands n a b id block start carried_0".split()
LINE = " ".join(f"word{i}" for i in range(40))
TEXTS = [LINE, LINE, f"x {LINE} y", "short", None]


def languages(docs):
    return predict_languages(docs, fit_languages(docs.selectExpr("doc_id", "text", "'aa' AS lang")))


@pytest.mark.parametrize(
    "operator",
    [remove_repeated_bytes, remove_repeated_words, near_copies, scan_licenses, languages, lambda docs: mark_contamination(docs, docs.selectExpr("doc_id AS item_id", "text"))],
)
def test_texts_with_clashing_columns(spark, operator):
    rows = [(i, text, *(f"{name} {i}" for name in NAMES)) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in NAMES))
    found = {r["doc_id"]: r for r in operator(docs).collect()}
    assert len(found) == len(TEXTS)
    assert all(found[i][name] == f"{name} {i}" for i in found for name in NAMES)


def test_vectors_with_clashing_columns(spark):
    rows = [(i, v, 1, *(f"{name} {i}" for name in NAMES)) for i, v in enumerate([[1.0, 0.0], [1.0, 0.01], [0.0, 1.0], None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, " + ", ".join(f"{n} string" for n in NAMES))
    found = {r["vec_id"]: r for r in near_vectors(table).collect()}
    assert [found[i]["component_id"] for i in range(4)] == [0, 0, 2, 3]
    assert all(found[i][name] == f"{name} {i}" for i in found for name in NAMES)
