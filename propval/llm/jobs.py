"""Named corpus jobs: ``job(spark, base_dir) -> DataFrame`` over ``<base_dir>/<table>.parquet``.

Each job runs one operator of this package over a whole table and returns a
digest per row, by which two runs or two implementations can be compared.
"""

from __future__ import annotations

import hashlib
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propval.llm import bpe, decontaminate, languages, licenses, near_copies, token_store, token_trees, url_rules, vector_copies
from propval.llm import collocations as phrases
from propval.llm.byte_repeats import remove_repeated_bytes
from propval.llm.flat import map_texts
from propval.llm.word_repeats import remove_repeated_words
from propval.sources.sinks import new_run_folder

PAGE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# E-mail addresses and long hexadecimal keys, and what a cleaned corpus has in their place.
MASKS = ((r"(?<![A-Za-z0-9._+-])[A-Za-z0-9._+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+", "<email>"), (r"\b[0-9a-f]{32,64}\b", "<key>"))


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files in id order, and report what the files hold for each document."""
    path = new_run_folder(spark, "tokens")
    definition = bpe.read_vocabulary(bpe.vocabulary_path())
    token_store.write_tokens(table(spark, base_dir, "documents"), definition, path)
    return token_store.token_index(spark, path)


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and of the decoded text."""
    definition = bpe.read_vocabulary(bpe.vocabulary_path())

    def columns(_: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> list:
        vocabulary, pieces = bpe.task_vocabulary(definition)
        ids, at = pieces.encode(data, bounds)
        decoded, token_at = vocabulary.decode(ids)
        listed = list(map(vocabulary.digits.__getitem__, ids.tolist()))
        id_sums, text_sums = [], []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            id_sums.append(hashlib.sha256(b"".join(listed[a:b])[:-1]).hexdigest())
            text = decoded[token_at[a] : token_at[b]].tobytes().decode("utf-8", "replace")
            text_sums.append(hashlib.sha256(text.encode()).hexdigest())
        return [np.diff(at), id_sums, text_sums]

    docs = table(spark, base_dir, "documents")
    return map_texts(docs, columns, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep=["doc_id"])


def contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat ten consecutive words of a benchmark item, how many words are affected and which items."""
    docs, items = table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark")
    found = decontaminate.mark_contamination(docs, items, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def byte_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that started earlier in the corpus."""
    found = remove_repeated_bytes(table(spark, base_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the twenty-word passages that started earlier in the corpus."""
    found = remove_repeated_words(table(spark, base_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, and the one to keep of each."""
    return near_copies.near_copies(table(spark, base_dir, "documents"), keep=["doc_id"])


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings of one label, and the one to keep of each."""
    return vector_copies.near_vectors(table(spark, base_dir, "embeddings"), keep=["vec_id"])


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw one document in five."""
    docs = table(spark, base_dir, "documents").withColumn("held_out", languages.held_out())
    model = languages.fit_languages(docs.where("NOT held_out"))
    return languages.predict_languages(docs, model, keep=["doc_id", "held_out"])


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages may enter the corpus by their address and that of their aliases."""
    pages = table(spark, base_dir, "pages").select("page_id", "url", "html")
    return url_rules.judge_pages(pages, PAGE_RULES).drop("url")


def masked_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents before and after e-mail addresses and keys are masked."""
    docs = table(spark, base_dir, "documents").withColumn("edits", token_trees.masking_edits("text", MASKS))
    definition = bpe.read_vocabulary(bpe.vocabulary_path())
    found = docs.withColumn("n_edits", F.coalesce(F.size("edits"), F.lit(0)).cast("long"))
    return token_trees.count_after_edits(found, definition, keep=["doc_id", "n_edits"])


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which licences each document names: where they are mentioned, and the notices it holds.

    ``base_labels`` come from plain mentions alone; ``score`` is the best match of any notice.
    """
    templates = licenses.MENTIONS + licenses.NOTICES
    found = licenses.scan_licenses(table(spark, base_dir, "documents"), templates, keep=["doc_id"])
    names = F.array(*(F.lit(t.label) for t in templates))
    base = F.filter("notices", lambda m: m["template"] < len(licenses.MENTIONS))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: F.get(names, m["template"])))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["word"]).cast("long").alias("first_word"),
        F.array_max(base["word"]).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["share"]), F.lit(0.0)).alias("score"),
    )


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word sequences of each language that occur together far more often than their parts suggest."""
    return phrases.collocations(table(spark, base_dir, "documents"))
