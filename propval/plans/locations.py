"""Location repair: unswap coordinates, repair out-of-city positions, relabel zones by neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame

from propval.operators.clean import require_complete, swap_coordinates
from propval.operators.geo import repair_coordinates
from propval.operators.neighbors import knn_relabel


def repair_locations(df: DataFrame, drop_incomplete: bool = True, k: int = 7) -> DataFrame:
    """Unswap, NULL and refill out-of-box coordinates from zone centroids, relabel by k-NN.

    Train tables (``drop_incomplete``) then drop rows without a full location.
    The neighbour search reads positions and labels alone, so whole rows with their
    texts are moved only once, to meet their new labels.
    """
    relabelled = knn_relabel(repair_coordinates(swap_coordinates(df)), k)
    return require_complete(relabelled, ["lat", "lon", "l3"]) if drop_incomplete else relabelled
