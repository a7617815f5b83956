"""Language of whole texts, by error-correcting output codes.

Every language has a codeword.  One linear classifier per bit, on hashed byte n-grams,
predicts that bit; the language whose codeword loses least against all bits wins, so a
few wrong bits do no harm.  A small lead over the second marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propval.llm.columns import carries_columns
from propval.llm.flat import list_column, map_texts

FEATURES = 2048
# About so many labelled texts of each language are fitted, chosen by a hash of their ids.
SAMPLE_PER_LANGUAGE = 500
RIDGE, SHARPNESS, AMBIGUOUS = 0.1, 3.0, 0.2
UNKNOWN = "und"


def ngram_shares(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Roots of the shares of hashed two- and three-byte strings in each text."""
    texts = len(bounds) - 1
    row = np.repeat(np.arange(texts, dtype=np.int64) * FEATURES, np.diff(bounds))
    wide = data.astype(np.uint32)
    counts = np.zeros(texts * FEATURES)
    code = wide
    for n in (1, 2):
        if len(data) <= n:
            break
        code = code[:-1] * np.uint32(0x01000193) ^ wide[n:]
        slot = (code * np.uint32(0x9E3779B1)) >> np.uint32(21)
        inside = row[:-n] == row[n:]
        counts += np.bincount(row[:-n][inside] + slot[inside], minlength=len(counts))
    counts = counts.reshape(texts, FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages: all distinct splits for up to six, else the best of random ones."""
    if n <= 6:
        splits = np.arange(1, 2 ** max(n - 1, 0))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    bits, random = 10 * int(np.ceil(np.log2(n))), np.random.default_rng(7)
    tries = [random.choice([-1.0, 1.0], (n, bits)) for _ in range(50)]
    return min(tries, key=lambda code: (code @ code.T - 2 * bits * np.eye(n)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best language of each text, its probability, and whether the second is close."""
        bits = features @ self.weights[:-1] + self.weights[-1]
        loss = np.exp(-bits[:, None, :] * self.code[None]).sum(axis=2) if self.code.size else np.zeros((len(bits), len(self.code)))
        chance = np.exp(SHARPNESS * (loss.min(axis=1, keepdims=True) - loss))
        chance /= chance.sum(axis=1, keepdims=True)
        ranked = np.sort(chance, axis=1)
        close = ranked[:, -1] - ranked[:, -2] < AMBIGUOUS if chance.shape[1] > 1 else np.zeros(len(chance), bool)
        return chance.argmax(axis=1), ranked[:, -1], close


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept from fitting: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of a bounded sample of ``docs``; rows without either are no examples.

    Only the sample's n-gram shares come to the driver.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((FEATURES + 1, 0)))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(10**6)) < share[F.col("lang")] * 10**6)

    def columns(_: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> list:
        shares = ngram_shares(data, bounds).astype(np.float32)
        return [list_column(shares.ravel(), np.arange(len(shares) + 1) * FEATURES)]

    rows = map_texts(chosen, columns, "shares array<float>", keep=["lang"]).toArrow()
    if not len(rows):
        return LanguageModel(languages[:1], np.zeros((1, 0)), np.zeros((FEATURES + 1, 0)))
    x = np.concatenate([c.flatten().to_numpy() for c in rows.column("shares").chunks]).reshape(-1, FEATURES)
    label = np.searchsorted(languages, rows.column("lang").to_pylist())
    del rows
    # Every language weighs the same, however many examples it has.
    weight = (1 / np.maximum(np.bincount(label, minlength=len(languages)), 1)[label]).astype(np.float32)
    code = codewords(len(languages))
    return LanguageModel(languages, code, fit_bits(x, code[label].astype(np.float32), weight))


def fit_bits(x: np.ndarray, bits: np.ndarray, weight: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Ridge regression of each bit on the rows of ``x`` and a constant, by conjugate gradients.

    It needs no matrix of features by features.
    """

    def across(errors: np.ndarray) -> np.ndarray:
        errors = errors * weight[:, None]
        return np.vstack([x.T @ errors, errors.sum(axis=0, keepdims=True)])

    weights = np.zeros((x.shape[1] + 1, bits.shape[1]), np.float32)
    rest = across(bits)
    way, size = rest.copy(), (rest**2).sum(axis=0)
    enough = 1e-8 * size
    for _ in range(rounds):
        moved = across(x @ way[:-1] + way[-1]) + np.float32(RIDGE / FEATURES) * way
        step = size / np.maximum((way * moved).sum(axis=0), 1e-30)
        weights += step * way
        rest -= step * moved
        before, size = size, (rest**2).sum(axis=0)
        if (size <= enough).all():
            break
        way = rest + size / np.maximum(before, 1e-30) * way
    return weights.astype(np.float64)


@carries_columns("text")
def predict_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` from 0 to 1 and whether it is ``ambiguous``.

    A null text and one without any letter are "und" with score 0.
    """

    def columns(_: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> list:
        best, score, close = model.decode(ngram_shares(data, bounds))
        return [np.array(model.languages, object)[best], score, close]

    keep = [c for c in (keep or docs.columns) if c not in ("lang_pred", "score", "ambiguous")]
    lettered = docs.withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    if not model.languages:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    found = map_texts(lettered, columns, "lang_pred string, score double, ambiguous boolean", keep=[*keep, "has_letter"])
    known = F.col("has_letter")
    return found.select(
        *keep,
        F.when(known, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"),
        (F.col("ambiguous") | ~known).alias("ambiguous"),
    )
