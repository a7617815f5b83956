"""Licence notices, spelling variants and collocations against brute-force versions.

All texts are made up for the tests; some are odd on purpose: null, empty, very long,
repeated, or with clashing column names.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from propval.llm.collocations import collocations
from propval.llm.licenses import MENTIONS, NOTICES, Template, scan_licenses
from propval.llm.spelling import letter_runs, spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LICENSE_WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_spelling_variants(spark):
    pick = random.Random(3)
    words = ["".join(pick.choice("abÉ") for _ in range(pick.randint(4, 6))) for _ in range(400)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "x" * 3000, "x" * 2999]
    times = {w: pick.choice([1, 2, 3, 3, 4, 6, 7, 12, 13, 30]) for w in words}
    texts = [f"{w}-{w.upper() if w.isascii() else w} 12{w}" for w, n in times.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, None, "", "1 2"])], "doc_id long, text string, run int")
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    expected = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        expected.add((w, form[w], root, n, len(close[w]), counts.get(form[w])))
    assert any(f and form[f] for f in form.values())
    found = spelling_variants(letter_runs(docs.repartition(5)).withColumnRenamed("run", "word")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def brute_force_phrases(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(k))))
    expected = []
    for lang, seen in counts.items():
        often = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        part = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and seen[p[i:j]] <= a}
        ranked = []
        for p, a in often.items():
            if p not in part:
                score, _, left, right = min((1000 * a * total[lang] // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return expected


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations(spark, top):
    pick = random.Random(4)
    words = ["a", "b", "C", "é", "日本", "it's", "d", "e", "f-g"]
    texts = ["".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(pick.randint(0, 90))) for _ in range(80)]
    texts += [None, "", " ,. ", "a b c d e f a b c d e f " * 200, *["one Two three four five six seven"] * 9]
    rows = [(t, pick.choice(["x", "y", None])) for t in texts]
    docs = spark.createDataFrame([(*r, "z", 3) for r in rows], "text string, lang string, phrase string, n int").repartition(4)
    found = [tuple(r) for r in collocations(docs, min_count=5, top=top).collect()]
    assert sorted(found) == sorted(brute_force_phrases(rows, 5, top))


def test_license_mentions_and_notices(spark):
    pick = random.Random(6)
    words = ["gnu", "General", "public", "license", "apache", "CC", "by", "mit", "x", "é"]
    texts = [" ".join(pick.choice(words) for _ in range(pick.randint(0, 60))) for _ in range(60)]
    texts += [None, "", "--", "cc", "by nc", "word " * 30000 + "MIT-License", "cc", "by"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, notices int").repartition(3)
    found = {r["doc_id"]: r for r in scan_licenses(docs, MENTIONS).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        split = re.findall(LICENSE_WORD, (text or "").translate(LOWER))
        places = [(at, t) for at in range(len(split)) for t, m in enumerate(MENTIONS) if split[at : at + len(m.words())] == m.words()]
        assert found[i]["n_words"] == len(split)
        assert [(m["word"], m["template"], m["share"]) for m in found[i]["notices"]] == [(*p, 1.0) for p in places]


def test_notice_with_changed_words(spark):
    notice = "Permission is hereby granted, free of charge, to any human obtaining copies of this fine software and documentation files"
    without_key = notice.replace("free of charge", "for a fee")
    docs = spark.createDataFrame([(1, f"Intro. {notice}"), (2, without_key), (3, "free of charge")], "doc_id long, text string")
    templates = [t for t in NOTICES if t.label == "mit"]
    found = {r["doc_id"]: r["notices"] for r in scan_licenses(docs, templates).collect()}
    assert [m["word"] for m in found[1]] == [1] and 0.6 <= found[1][0]["share"] < 1
    assert found[2] == found[3] == []


def test_every_key_phrase_is_needed(spark):
    template = Template("own", "one two three four five six", ("one two", "five six"))
    texts = ["one two three four five six", "one two x three four five six", "one two three four five", "two three four five six"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: len(r["notices"]) for r in scan_licenses(docs, [template]).collect()}
    assert found == {0: 1, 1: 1, 2: 0, 3: 0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert scan_licenses(docs).count() == 0
    assert collocations(docs).count() == 0
    assert spelling_variants(letter_runs(docs).withColumnRenamed("run", "word")).count() == 0
