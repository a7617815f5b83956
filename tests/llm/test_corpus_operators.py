"""Corpus operators against brute-force versions, exact round trips and the tokenizers library.

All texts are made up for the tests; some are odd on purpose: null, empty, very long or
repeated, with clashing column names.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from propval.llm import bpe, token_store, token_trees, url_rules
from propval.llm.byte_repeats import buckets, remove_repeated_bytes
from propval.llm.components import components
from propval.llm.decontaminate import mark_contamination
from propval.llm.fm_index import occurs_earlier
from propval.llm.languages import fit_languages, predict_languages
from propval.llm.near_copies import near_copies
from propval.llm.repeats import keyed, open_segments
from propval.llm.vector_copies import near_vectors
from propval.llm.word_repeats import remove_repeated_words, word_items

SCHEMA = "doc_id long, text string, kept string, doc int"


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 7))) for _ in range(300)]
    plain = [" ".join(pick.choice(words) for _ in range(pick.randint(0, 120))) for _ in range(60)]
    line = " ".join(pick.choice(words) for _ in range(30))
    common = [f"{pick.choice(words)} {a} {line}\n{b}" for a, b in zip(plain[:25], plain[25:50], strict=True)]
    near = [re.sub(r"^\S+", "X", plain[i]) for i in range(10)]
    odd = [None, "", " \n", "one two", "One TWO", "it's <|endoftext|> we'll  go\n\n 12½ 日本語 😀", "a" * 3000, plain[7] * 40]
    return [*plain, *common, *near, *odd, *plain[:5]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "other", 7) for i, t in enumerate(texts)], SCHEMA).repartition(5).cache()


def repeats(items, length, seen):
    gone = bytearray(len(items))
    for k in range(len(items) - length + 1):
        window = tuple(items[k : k + length])
        if window in seen:
            gone[k : k + length] = b"\1" * length
        seen.add(window)
    return gone


@pytest.mark.parametrize("often", [1, 16])
def test_repeated_bytes(docs, texts, often):
    seen, found = set(), {r["doc_id"]: r for r in remove_repeated_bytes(docs, often=often).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = repeats(data, 100, seen)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (found[i]["n_bytes"], found[i]["n_removed"], bytes(found[i]["kept"])) == (len(data), sum(gone), kept)


@pytest.mark.parametrize("often", [1, 16])
def test_repeated_words(docs, texts, often):
    seen, found = set(), {r["doc_id"]: r for r in remove_repeated_words(docs, often=often).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = repeats(words, 20, seen)
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"]) == (len(words), sum(gone), kept)


def test_thinly_spread_line_is_common(spark, monkeypatch):
    line = " ".join(f"w{i}" for i in range(30))
    rows = [(i, " ".join(f"a{i}.{k}" for k in range(20)) + f" {line} " + " ".join(f"b{i}.{k}" for k in range(20))) for i in range(48)]
    table = keyed(spark.createDataFrame(spark.sparkContext.parallelize(rows, 12), "doc_id long, text string"))
    monkeypatch.setattr("propval.llm.repeats.RESOLVE_ROWS", 20)
    found = open_segments(table, word_items, 6, 20).groupBy("anchor", "kind").count().collect()
    most = {kind: max((r["count"] for r in found if r["kind"] == kind), default=0) for kind in ("edge", "common")}
    assert most["edge"] <= 20 < most["common"]
    kept = {r["doc_id"]: r["n_removed"] for r in remove_repeated_words(table.select("doc_id", "text")).collect()}
    assert kept == {i: 30 if i else 0 for i in range(48)}


@pytest.mark.parametrize("parts", [1, 7])
def test_equal_rows_are_one_document(spark, parts):
    words = [f"w{i}" for i in range(90)]
    # Made-up texts: the second shares its middle with the first, the last is a copy.
    first, second = " ".join(["a", *words[20:60], "b"]), " ".join(words)
    rows = [(None, first), (5, second), (5, second), (None, first), (9, second), (5, second), (None, first)]
    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, parts), "doc_id long, text string")
    for remove, kept in (
        (remove_repeated_words, {None: first, 5: " ".join([*words[:20], *words[60:]]), 9: ""}),
        (remove_repeated_bytes, {None: first, 5: " ".join(words[:20]) + " ".join(words[60:]), 9: ""}),
    ):
        found = [(r["doc_id"], r["kept"] if isinstance(r["kept"], str) else bytes(r["kept"]).decode()) for r in remove(table).collect()]
        assert sorted(found, key=str) == sorted(((i, kept[i]) for i, _ in rows), key=str)


def test_near_copies(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_copies(docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_contamination_in_one_and_several_passes(spark, docs, texts):
    long = next(i for i, text in enumerate(texts) if len(text.split()) > 20)
    words = texts[long].split()
    upper = re.sub("[a-z]", lambda m: m[0].upper(), " ".join(words[2:15]))
    items = [(1, upper), (2, "two"), (None, " ".join(words[:12])), (4, None), (5, "")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    once = mark_contamination(docs, bench).select("doc_id", "n_words", "hit_words", "items")
    found = {r["doc_id"]: r for r in once.collect()}
    assert found[long]["hit_words"] == list(range(15)) and set(found[long]["items"]) == {"", "1"}
    assert found[texts.index("One TWO")]["hit_words"] == [1]
    several = mark_contamination(docs, bench, pass_chars=20).select(*once.columns)
    order = {r["doc_id"]: (sorted(r["hit_words"]), sorted(r["items"])) for r in several.collect()}
    assert order == {i: (sorted(r["hit_words"]), sorted(r["items"])) for i, r in found.items()}


def test_tokens_match_the_library_and_decode(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    definition = bpe.read_vocabulary(bpe.vocabulary_path())
    library = Tokenizer.from_str(definition)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    found = bpe.decode_ids(bpe.encode_texts(docs, definition), definition).collect()
    assert {r["doc_id"]: (r["token_ids"], r["decoded"]) for r in found} == {i: (e, texts[i] or "") for i, e in enumerate(expected)}
    path = os.path.join(tmp_path, "tokens")
    token_store.write_tokens(docs, definition, path)
    index = {r["doc_id"]: (r["start"], r["n_tokens"]) for r in token_store.token_index(spark, path).collect()}
    starts = np.cumsum([0] + [len(e) + 1 for e in expected]).tolist()
    assert index == {i: (starts[i], len(e) + 1) for i, e in enumerate(expected)}


def test_packed_ids_come_back():
    draw = np.random.default_rng(3)
    for n in (0, 1, 255, 256, 257, 5000):
        ids = (draw.pareto(0.5, n) * 50).clip(0, 2**32 - 1).astype(np.uint32)
        row = token_store.pack(ids)
        assert (token_store.unpack(row, n) == ids).all()
        assert (token_store.unpack(row, n, 1, 2) == ids[256:512]).all()


def test_edited_counts_match_new_counts(docs):
    vocabulary, pieces = bpe.task_vocabulary(bpe.read_vocabulary(bpe.vocabulary_path()))
    pick = random.Random(9)
    for _ in range(150):
        text = "".join(pick.choice(["word", " ", "'s", "\n", "12", "é", "!!"]) for _ in range(pick.randint(0, 400)))
        tree = token_trees.TokenTree(text.encode(), pieces)
        for _ in range(4):
            a = pick.randint(0, len(text))
            b, new = min(len(text), a + pick.randint(0, 60)), pick.choice(["", "<key>", " ", "s "])
            tree.replace(len(text[:a].encode()), len(text[:b].encode()), new.encode())
            text = text[:a] + new + text[b:]
            assert tree.tokens == len(pieces.encode(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))[0])


def test_edits_that_join_or_break_pieces_across_leaves(monkeypatch):
    monkeypatch.setattr(token_trees, "LEAF_PIECES", 2)
    _, pieces = bpe.task_vocabulary(bpe.read_vocabulary(bpe.vocabulary_path()))
    pick = random.Random(10)
    parts = ["a", "\n", "\n\n", ".", " ", "  ", "<|endoftext|>", "<|endof", "text|>", "'", "ll", "12", "é"]
    for _ in range(400):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 60)))
        tree = token_trees.TokenTree(text.encode(), pieces)
        for _ in range(4):
            a = pick.randint(0, len(text))
            b, new = min(len(text), a + pick.choice([0, 1, 2, 7])), pick.choice(["", "", "\n", "a", "text|>", " "])
            tree.replace(len(text[:a].encode()), len(text[:b].encode()), new.encode())
            text = text[:a] + new + text[b:]
            raw = np.frombuffer(text.encode(), np.uint8)
            assert tree.tokens == len(pieces.encode(raw, np.array([0, len(raw)]))[0]), text


def test_languages_on_held_out_texts(spark):
    pick = random.Random(2)
    parts = {"aa": ["the", "ing", "and", "of"], "bb": ["der", "ung", "sch", "ü"], "cc": ["que", "eau", "é", "les"]}
    rows = [(i, " ".join("".join(pick.choices(parts[lang], k=2)) for _ in range(30)), lang) for i in range(300) for lang in parts]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(data.where("doc_id < 200"))
    held = predict_languages(data.where("doc_id >= 200"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.98 * len(held)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r["lang_pred"], r["score"]) for r in predict_languages(odd, model).collect()} == {("und", 0.0)}


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 16))
    x = centres[draw.integers(0, 40, 400)] + draw.normal(size=(400, 16)) * 0.25
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(x)]
    rows += [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 0), (403, x[0].tolist(), None), (404, [], 1)]
    found = {r["vec_id"]: r["n_links"] for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    side = np.arange(400) % 2
    links = ((unit @ unit.T >= 0.93) & (side[:, None] == side)).sum(axis=1) - 1
    assert sum(found[i] for i in range(400)) >= 0.9 * links.sum() > 0
    assert all(found[i] <= links[i] for i in range(400)) and not any(found[i] for i in range(400, 405))


def test_links_count_for_both_vectors(spark):
    draw = np.random.default_rng(6)
    x = draw.normal(size=(1500, 16))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([x, x + draw.normal(size=x.shape) * 0.3]))]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    sizes = Counter(r["component_id"] for r in found)
    assert all((r["n_links"] > 0) == (sizes[r["component_id"]] > 1) for r in found)


def test_vectors_of_every_length_are_linked(spark):
    rows = [(i, [1.0 + i % 3, 2.0, -3.0 * (i % 3)], 1) for i in range(30)] + [(i, [1.0, float(i % 2), 0.0, 2.0, 0.5], 1) for i in range(30, 42)] + [(42, [1.0], 1)]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), least=0.999).collect()}
    assert found == {**{i: (9, i % 3) for i in range(30)}, **{i: (5, 30 + i % 2) for i in range(30, 42)}, 42: (0, 42)}


def test_verdicts_follow_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://a.example.net/en/x", None), (2, "https://a.example.net/de", None), (3, None, None), (4, "no address", ""),
        (5, "http://free.io/a", link.format("http://b.net/x")), (6, "http://FREE.io/b?q", ""), (7, "http://free.io/c", link.format("http://free.io/a#top")),
    ]
    rules = [("net/", "block"), ("example.net/en/", "allow")]
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert found == {
        1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: (None, "allow"), 4: (None, "allow"),
        5: (None, "block"), 6: (None, "allow"), 7: (None, "block"),
    }


def test_links_are_read_from_their_page(spark):
    page = "http://a.org/b/c/d?q#f"
    expected = {
        "/x?y": "a.org/x?y", "x": "a.org/b/c/x", "//h.org/x": "h.org/x", "HTTPS://H.org/x": "h.org/x", "?y": "a.org/b/c/d?y", "#g": "a.org/b/c/d?q",
        "../x/./y": "a.org/b/x/y", "../../../x": "a.org/x", "..": "a.org/b/", "/in?to=http://h.org/": "a.org/in?to=http://h.org/", "mailto:x": None, "": None,
    }
    table = spark.createDataFrame([(link, page) for link in expected], "link string, page string")
    assert {r[0]: r[1] for r in table.select("link", url_rules.address(url_rules.resolved(table.link, table.page))).collect()} == expected
    assert table.select(url_rules.address(url_rules.resolved(F.lit("x"), F.lit("http://a.org")))).first()[0] == "a.org/x"


def test_relative_links_join_aliases(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://free.io/a/b", canonical.format("/de/x")), (2, "http://free.io/a/c", refresh.format("../de/x")), (3, "https://free.io/d", canonical.format("//b.net/x")),
        (4, "http://free.io/e", '<base href="//free.io/de/">' + canonical.format("x")), (5, "http://free.io/f", canonical.format("x")),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = url_rules.judge_pages(table, [("net/", "block"), ("free.io/de/", "block")])
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow"}
    moved = spark.createDataFrame([("http://free.io/f", "/de/y")], "from_url string, to_url string")
    found = url_rules.judge_pages(table, [("free.io/de/", "block")], moved)
    assert {r["page_id"]: r["verdict"] for r in found.collect()}[5] == "block"


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    assert {r["node"]: r["component"] for r in components(links).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_string_indexes_agree_with_brute_force():
    draw = np.random.default_rng(8)
    data = draw.integers(97, 99, 600).astype(np.uint8)
    found, seen = buckets(data, 12)[:589], {}
    assert all(seen.setdefault(data[i : i + 12].tobytes(), found[i]) == found[i] for i in range(589)) and len(set(found)) == len(seen)
    symbols = np.append(data - 96, 0).astype(np.int64)
    known, expected = set(), []
    for i in range(591):
        expected.append(data[i : i + 10].tobytes() in known)
        known.add(data[i : i + 10].tobytes())
    assert occurs_earlier(symbols, np.arange(591), 10).tolist() == expected


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    assert remove_repeated_bytes(empty).count() == remove_repeated_words(empty).count() == near_copies(empty).count() == 0
    assert predict_languages(empty, fit_languages(empty.selectExpr("*", "text AS lang"))).count() == 0
    assert mark_contamination(empty, empty.selectExpr("doc_id AS item_id", "text")).count() == 0
