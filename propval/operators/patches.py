"""Manual fixes by id: row deletions and cell overwrites from a patch table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from propval.session import bounded_broadcast

# Patch tables are a small share of the listings; broadcast them below this many ids.
PATCH_MAX_IDS = 2_000_000


def without_loss(patches: DataFrame) -> DataFrame:
    """The patches that neither delete a listing nor move it to another segment."""
    return patches.where((F.col("action") == "set") & (F.col("field") != "property_type"))


def apply_patches(df: DataFrame, patches: DataFrame, target: str) -> DataFrame:
    """Apply the patches whose ``target`` matches to ``df``.

    An id with any ``delete`` patch is removed (even if also set).  For each
    ``(id, field)`` the ``set`` with the highest ``patch_id`` wins; its text is
    cast to the column's type and a NULL value sets NULL; nested columns stay.
    Ids absent from ``df`` are ignored.  One per-id map of field -> value is joined by id.
    """
    mine = patches.where(F.col("target") == target)
    deleted = mine.where(F.col("action") == "delete").select(F.col("listing_id").alias("id")).distinct()
    latest = (
        mine.where((F.col("action") == "set") & F.col("field").isNotNull())
        .groupBy("listing_id", "field")
        .agg(F.max_by("new_value", "patch_id").alias("value"))
    )
    per_id = latest.groupBy(F.col("listing_id").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("_patch")
    )
    kept = df.join(bounded_broadcast(deleted, PATCH_MAX_IDS), "id", "left_anti")
    joined = kept.join(bounded_broadcast(per_id, PATCH_MAX_IDS), "id", "left")
    types = {f.name: f.dataType for f in df.schema.fields if isinstance(f.dataType, AtomicType)}
    m = F.col("_patch")
    out = {
        c: F.when(F.coalesce(F.map_contains_key(m, F.lit(c)), F.lit(False)), m[c].cast(t)).otherwise(F.col(c))
        for c, t in types.items()
        if c != "id"
    }
    return joined.withColumns(out).select(*df.columns)
