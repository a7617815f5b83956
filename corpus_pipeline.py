"""From raw documents to tokens: five stages, each written before the next reads it.

Texts without a language go; one document of each group of near copies stays; passages
that repeat earlier ones are cut out; documents with benchmark passages go; what is left
is encoded, and decoded again as a check on the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propval.llm import bpe
from propval.llm.decontaminate import mark_contamination
from propval.llm.languages import UNKNOWN, fit_languages, held_out, predict_languages
from propval.llm.near_copies import near_copies
from propval.llm.saved import save
from propval.llm.word_repeats import remove_repeated_words


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with words; a missing label is filled with the most likely of the labelled languages.

    Null texts and texts without any letter have no language and go.  A text in a language
    that no label covers stays, under the label of the most similar one.
    """
    model = fit_languages(docs.where(~held_out()))
    if not model.languages:
        return docs
    found = predict_languages(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return near_copies(docs).where("kept").select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has; documents with nothing else go."""
    found = remove_repeated_words(docs)
    cut = F.col("n_removed") > 0
    text = F.when(cut, F.col("kept")).otherwise(F.col("text"))
    found = found.where(~cut | (F.col("kept") != "")).withColumn("text", text)
    return found.withColumn("n_chars", F.when(cut, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    marked = mark_contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return marked.where(F.size("hit_words") == 0).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each text, and the text they decode to."""
    definition = bpe.read_vocabulary(bpe.vocabulary_path())
    encoded = bpe.encode_texts(docs, definition).drop("text")
    return bpe.decode_ids(encoded, definition, text="text").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_each_group),
    ("repeated passages", new_passages),
    ("benchmarks", clean_of_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
