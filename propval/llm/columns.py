"""Carry the other columns of a table through an operator, whatever their names."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _renamed(table: DataFrame, names: dict[str, str]) -> DataFrame:
    return table.select(*(F.col(f"`{name}`").alias(names.get(name, name)) for name in table.columns))


def carries_columns(*read: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Let an operator see only the columns it reads by their names.

    The others get numbered names on the way in and their own ones on the way out, so none
    clashes with a column that the operator uses inside.  A column that has the name of one
    of the operator's results is replaced by it.  The operator must have a ``keep`` argument.
    """

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(table: DataFrame, *args, keep: Sequence[str] | None = None, **options) -> DataFrame:
            # Renamed all at once, since a column may have the number of another.
            inside = {name: f"carried_{i}" for i, name in enumerate(table.columns) if name not in read}
            kept = [inside.get(name, name) for name in (keep or table.columns)]
            found = operator(_renamed(table, inside), *args, keep=kept, **options)
            outside = {carried: name for name, carried in inside.items()}
            results = set(found.columns) - set(outside)
            return _renamed(found.drop(*(carried for carried, name in outside.items() if name in results)), outside)

        return run

    return decorate
