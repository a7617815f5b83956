"""Zone name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from propval.config import ZONE_ALIASES


def normalize_zone(name: Column) -> Column:
    """Lower-case ``name`` and apply the spelling aliases anywhere in the text."""
    out = F.lower(name)
    for old, new in ZONE_ALIASES:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def normalize_zone_value(name: Column) -> Column:
    """Lower-case ``name`` and apply the aliases only when they are the whole value."""
    low = F.lower(name)
    out = low
    for old, new in ZONE_ALIASES:
        out = F.when(low == old, F.lit(new)).otherwise(out)
    return out
