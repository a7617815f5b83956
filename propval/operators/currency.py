"""Currency conversion of asking prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propval import config
from propval.session import bounded_broadcast

# A daily rate table covers a few thousand days at most; it is broadcast only below this bound.
RATE_TABLE_MAX_ROWS = 100_000


def convert_currency(
    df: DataFrame, rates: DataFrame, rate_column: str = "dolar_estadounidense", drop_currency: bool = True
) -> DataFrame:
    """Convert ARS prices to USD at the rate of the listing's ``start_date``.

    ``was_converted`` is true for every ARS row; when the day has no rate (or
    it is NULL or 0) the price becomes NULL.  Other currencies keep their
    price.  The rate table is joined by a broadcast equi-join on the day.
    """
    day_rates = rates.select(F.col("indice_tiempo").alias("_fx_day"), F.col(rate_column).alias("_fx_rate"))
    day_rates = bounded_broadcast(day_rates, RATE_TABLE_MAX_ROWS)
    joined = df.join(day_rates, df["start_date"] == day_rates["_fx_day"], "left")
    ars = F.coalesce(F.col("currency") == "ARS", F.lit(False))
    out = joined.withColumns(
        {
            "price": F.when(ars, F.try_divide(F.col("price"), F.col("_fx_rate"))).otherwise(F.col("price")),
            "was_converted": ars,
        }
    ).drop("_fx_day", "_fx_rate")
    return out.drop("currency") if drop_currency else out


def convert_fixed_rate(df: DataFrame, rate: float = config.FIXED_PESO_RATE) -> DataFrame:
    """Divide ARS prices by a constant ``rate`` and keep only ARS and USD rows."""
    ars = F.col("currency") == "ARS"
    return df.where(F.col("currency").isin("ARS", "USD")).withColumns(
        {"price": F.when(ars, F.col("price") / F.lit(rate)).otherwise(F.col("price")), "was_converted": ars}
    )
