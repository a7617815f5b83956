"""Find licence notices in whole texts, by a positional index of rare licence words.

A template is the wording of a notice with key phrases that no copy may lack.  The
document frequency of every template word over the whole corpus tells which words of a
key phrase are rare.  Where a text has the rarest one, its posting gives the place at
which the template would start; the second rarest must agree on that place, and the key
phrases are then compared word for word.  Last, the rest of the template is compared,
so that a notice with a few changed words is still found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propval.llm.columns import carries_columns
from propval.llm.flat import LOWER, map_texts, span_hashes, text_blocks, word_spans

# Letters, digits and non-ASCII characters.
WORD = np.zeros(256, bool)
WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# How far a word may stand from its place, and the least weighted share of words in place.
SLACK, LEAST_SHARE = 3, 0.6


@dataclass(frozen=True)
class Template:
    """A notice: its label, its words, and the phrases of it that must stand in the text."""

    label: str
    text: str
    keys: tuple[str, ...] = ()

    def words(self) -> list[str]:
        return self.text.split()

    def key_places(self) -> list[tuple[int, int]]:
        """Start and length of each key phrase; without any, the whole text is the key."""
        words, found = self.words(), []
        for key in self.keys or (self.text,):
            part = key.split()
            found.append((next(i for i in range(len(words)) if words[i : i + len(part)] == part), len(part)))
        return found


# The names by which texts mention a licence.
MENTIONS = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
# Usual notices of common licences, as their publishers word them.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("permission is hereby granted free of charge",)),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", ("not use this file except in compliance with the license",)),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ("is free software you can redistribute it", "gnu general public license")),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("source and binary forms with or without modification",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee is hereby granted",)),
    Template("mpl", "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    Template("cc-by", "creative commons attribution"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "cc0 1 0 universal"),
)


class Vocabulary:
    """Numbers of the template words; 0 is any other word."""

    def __init__(self, words: Sequence[str]) -> None:
        raw = [w.encode() for w in words]
        ends = np.cumsum([len(w) for w in raw])
        starts = ends - [len(w) for w in raw]
        hashes = span_hashes(np.frombuffer(b"".join(raw), np.uint8), starts, ends)
        order = np.argsort(hashes)
        self.hashes, self.codes = hashes[order], (order + 1).astype(np.int32)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[hashes >> np.uint64(48)] = True

    def read(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of every word of a block, and the bounds of each text's words."""
        data = LOWER[data]
        starts, ends, words = word_spans(data, bounds, WORD)
        hashes = span_hashes(data, starts, ends)
        codes = np.zeros(len(hashes), np.int32)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
        slot = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        codes[at] = np.where(self.hashes[slot] == hashes[at], self.codes[slot], 0)
        return codes, words


def rarity(docs: DataFrame, words: Sequence[str]) -> np.ndarray:
    """Inverse document frequency of each of ``words`` over all rows of ``docs``."""
    vocabulary = Vocabulary(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, np.int64)
        for _, data, bounds in text_blocks(batches):
            codes, at = vocabulary.read(data, bounds)
            known = np.flatnonzero(codes)
            text = np.searchsorted(at, known, "right") - 1
            total += np.bincount(np.unique(text * len(total) + codes[known]) % len(total), minlength=len(total))
            total[0] += len(at) - 1
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(total), dtype=np.int32), "n": total})

    counted = docs.select("text").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {r["word"]: r["n"] for r in counted.collect()}
    return np.log([(1 + counts.get(0, 0)) / (1 + counts.get(i + 1, 0)) + 1 for i in range(len(words))])


class Index:
    """Templates with the postings of the rare words of their first key phrase."""

    def __init__(self, templates: Sequence[Template], words: list[str], rare: np.ndarray) -> None:
        self.vocabulary = Vocabulary(words)
        number = {w: i + 1 for i, w in enumerate(words)}
        self.postings = []
        for t in templates:
            codes = np.array([number[w] for w in t.words()], np.int32)
            weight = rare[codes - 1]
            (first, length), *others = t.key_places()
            ranked = first + np.argsort(-weight[first : first + length], kind="stable")
            self.postings.append((codes, weight / weight.sum(), (first, length), others, ranked[: min(2, length)]))

    def matches(self, codes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Template, first word of the first key phrase, and share of words in place, of all matches in a block."""
        known = np.flatnonzero(codes)
        known = known[np.argsort(codes[known], kind="stable")]
        which, place, share = [], [], []
        for i, (template, weight, (first, length), others, ranked) in enumerate(self.postings):
            a, b = np.searchsorted(codes[known], template[ranked[0]], "left"), np.searchsorted(codes[known], template[ranked[0]], "right")
            start = known[a:b] - ranked[0]
            text = np.searchsorted(words, known[a:b], "right") - 1
            low, high = words[text], words[text + 1]
            inside = (start + first >= low) & (start + first + length <= high)
            start, low, high = start[inside], low[inside], high[inside]
            # The other rare word first, since it turns most places away.
            for j in [*ranked[1:], *range(first, first + length)]:
                same = codes[start + j] == template[j]
                start, low, high = start[same], low[same], high[same]
            near = np.zeros((len(start), 2 * SLACK + 1, len(template)), bool)
            for d in range(-SLACK, SLACK + 1):
                at = start[:, None] + np.arange(len(template)) + d
                fits = (at >= low[:, None]) & (at < high[:, None])
                near[:, d + SLACK] = fits & (codes[np.where(fits, at, 0)] == template)
            found = near.any(axis=1) @ weight
            good = found >= LEAST_SHARE
            for begin, size in others:
                good &= near[:, :, begin : begin + size].all(axis=2).any(axis=1)
            which.append(np.full(int(good.sum()), i, np.int32))
            place.append(start[good] + first)
            share.append(np.round(found[good], 6))
        return np.concatenate(which), np.concatenate(place), np.concatenate(share)


@carries_columns("text")
def scan_licenses(docs: DataFrame, templates: Sequence[Template] = MENTIONS + NOTICES, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words`` and all ``notices`` in their texts.

    Words are letters, digits and non-ASCII characters, without regard to case in A-Z.
    A notice has the number of its template, the word at which its first key phrase
    starts, counted from 0, and the share of the template's words that stand in place,
    rare words weighing more.  A null or empty text has no words and no notices.
    """
    words = sorted({w for t in templates for w in t.words()})
    index = Index(templates, words, rarity(docs, words))

    def columns(_: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> list:
        codes, at = index.vocabulary.read(data, bounds)
        which, place, share = index.matches(codes, at)
        order = np.lexsort((which, place))
        which, place, share = which[order], place[order], share[order]
        text = np.searchsorted(at, place, "right") - 1
        notices = pa.StructArray.from_arrays(
            [pa.array(which), pa.array((place - at[text]).astype(np.int32)), pa.array(share)], ["template", "word", "share"]
        )
        ends = np.searchsorted(text, np.arange(len(at)))
        return [np.diff(at), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), notices)]

    return map_texts(docs, columns, "n_words long, notices array<struct<template: int, word: int, share: double>>", keep=keep)
