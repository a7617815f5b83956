"""Point-in-polygon expressions over ring arrays.

A shape is ``array<array<struct<x, y>>>``: closed rings of (lon, lat)
vertices.  A point is inside a shape when it is strictly inside an odd number
of its rings (even-odd rule, which covers holes and multi-part shapes), and it
is on the boundary when it lies on any ring edge.  The tests are Spark SQL
higher-order functions, so they run inside generated code with no Python.
"""

from __future__ import annotations


def _edge(ring: str) -> tuple[str, str, str, str]:
    a, b = f"{ring}[i]", f"{ring}[i + 1]"
    return f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y"


def ring_crossings_sql(ring: str, px: str, py: str) -> str:
    """Number of ring edges crossed by the ray from (px, py) towards +x."""
    ax, ay, bx, by = _edge(ring)
    straddles = f"(({ay} > {py}) != ({by} > {py}))"
    # px < ax + (bx - ax) * (py - ay) / (by - ay), multiplied out by the sign of (by - ay).
    left = f"(({px}) - {ax}) * ({by} - {ay})"
    right = f"({bx} - {ax}) * (({py}) - {ay})"
    crosses = f"IF({by} > {ay}, {left} < {right}, {left} > {right})"
    return f"aggregate(sequence(0, size({ring}) - 2), 0, (acc, i) -> acc + IF({straddles} AND {crosses}, 1, 0))"


def ring_touches_sql(ring: str, px: str, py: str) -> str:
    """True when (px, py) lies on an edge of ``ring``."""
    ax, ay, bx, by = _edge(ring)
    collinear = f"(({bx} - {ax}) * (({py}) - {ay}) - ({by} - {ay}) * (({px}) - {ax}) = 0)"
    within = (
        f"({px}) BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx}) "
        f"AND ({py}) BETWEEN least({ay}, {by}) AND greatest({ay}, {by})"
    )
    return f"exists(sequence(0, size({ring}) - 2), i -> {collinear} AND {within})"


def inside_sql(rings: str, px: str, py: str) -> str:
    """True when (px, py) is strictly inside an odd number of ``rings``."""
    return f"(aggregate({rings}, 0, (n, r) -> n + ({ring_crossings_sql('r', px, py)}) % 2) % 2 = 1)"


def on_boundary_sql(rings: str, px: str, py: str) -> str:
    """True when (px, py) lies on an edge of any of ``rings``."""
    return f"exists({rings}, r -> {ring_touches_sql('r', px, py)})"
