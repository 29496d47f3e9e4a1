"""Exact quantiles per group without gathering a group into one task.

The q-quantile of n values is the value at position ceil(q * n) in ascending
order (the first value whose cumulative share reaches q; for the median of
an even count, the lower middle value).

Equal values of a group are counted first, so a frequent value is one row. The
running total of these counts gives each value's positions: counts are ranked
over the whole table on (group, value) and summed within ranges of that order,
so no group's values are ever collected in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.operators.identity import running_total


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """One row per group with a column per named quantile of ``value`` (NULLs ignored).

    Groups whose values are all NULL are absent. Positions are computed with
    exact integer arithmetic, so 0.9 of 10 values is the 9th value.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    totals = running_total(counts, [*by, value], "_n", "_upto")
    groups = totals.groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(
        F.min(F.col("_upto") - F.col("_n")).alias("_before"), F.sum("_n").alias("_size")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    last = F.col("_upto") - F.col("_before")

    def at(q: float):
        part = Fraction(str(q))
        position = F.greatest(F.lit(1), F.floor((F.col("_size") * part.numerator + (part.denominator - 1)) / part.denominator))
        return F.max(F.when((last - F.col("_n") < position) & (position <= last), F.col(value)))

    return totals.join(groups, same).groupBy(*by).agg(*[at(q).alias(name) for name, q in quantiles.items()])
