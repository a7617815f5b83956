"""Collapse reposted adverts.

Reposts repeat title and description under other ids and dates.  Instead of
window functions partitioned by the text (which would send every copy of a
hot text to one task) the rules are written as decomposable aggregates --
``count`` and ``max_by`` -- that Spark combines map-side before the shuffle,
so even a text posted millions of times costs one partial row per task.
The texts travel once, as keys; callers select the other columns they need
before, since Spark cannot prune columns inside an aggregated row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_KEYS = ("title", "description")
# What the rules read.
POSTING_COLUMNS = ("id", "start_date", "end_date", *TEXT_KEYS, "price")


def dedupe_postings(df: DataFrame, dealt_by: tuple = ()) -> DataFrame:
    """Train-side deduplication with a posting count.

    Rows are ordered by ``(start_date, id)``.  (1) Among rows equal in
    start_date, end_date, title and description keep the last.  (2) In text
    groups (equal title and description) of two or more survivors, drop
    survivors with a NULL price, so a group of only NULL prices vanishes.
    (3) ``n_postings`` counts the remaining survivors; NULL when a text is
    NULL.  (4) Keep the last survivor of each group.  NULLs group together.

    ``dealt_by`` names columns that depend on the two texts alone and by which the rows are
    partitioned already; they then stay in their partitions.
    """
    text_keys = (*dealt_by, *TEXT_KEYS)
    day_keys = ("start_date", "end_date", *text_keys)
    first = (
        df.groupBy(*day_keys)
        .agg(F.max_by(F.struct(*(c for c in df.columns if c not in day_keys)), F.struct("id")).alias("_r"))
        .select(*day_keys, "_r.*")
    )
    # Priced rows come last in this order, so one row serves single and repeated texts.
    order = F.struct(F.col("price").isNotNull(), "start_date", "id")
    groups = first.groupBy(*text_keys).agg(
        F.count(F.lit(1)).alias("_n_all"),
        F.count("price").alias("_n_priced"),
        F.max_by(F.struct(*(c for c in df.columns if c not in text_keys)), order).alias("_r"),
    )
    kept = groups.where((F.col("_n_all") == 1) | (F.col("_n_priced") > 0))
    survivors = F.when(F.col("_n_all") == 1, F.lit(1)).otherwise(F.col("_n_priced")).cast("long")
    texts_known = F.col("title").isNotNull() & F.col("description").isNotNull()
    return kept.select(*text_keys, "_r.*", F.when(texts_known, survivors).alias("n_postings")).select(*df.columns, "n_postings")


def count_postings(df: DataFrame) -> DataFrame:
    """Score-side count: ``n_postings`` = rows with the same texts; every row kept.

    The counts are one aggregate on the two texts (combined map-side) joined
    back on the texts; rows with a NULL text get NULL without joining.
    """
    known = F.col("title").isNotNull() & F.col("description").isNotNull()
    counts = df.where(known).groupBy(*TEXT_KEYS).agg(F.count(F.lit(1)).alias("n_postings"))
    return df.join(counts, list(TEXT_KEYS), "left").select(*df.columns, "n_postings")
