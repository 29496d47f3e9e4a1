"""Generated ids: consecutive numbers after the largest existing id.

Rows are range-partitioned on a total order and sorted within each
partition; each row's position in its partition plus the sizes of the
partitions before it gives its rank. Only the per-partition sizes (one row
per partition) are combined in one place, so numbering never funnels the
rows themselves through a single task. The partitioned, numbered rows are
checkpointed to the shared checkpoint folder so recomputation after a lost
executor cannot renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeroom.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def rank_rows(df: DataFrame, order: Sequence[Column | str], name: str = "rank",
              partitions: int | None = None, keep_bucket: bool = False) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column) for the
    numbering to be independent of partitioning. The input is computed once and
    checkpointed: finding the range bounds reads it again. With an empty
    ``order`` any numbering will do, so rows are numbered where they lie, without
    a shuffle. ``keep_bucket`` keeps ``_bucket``, the number of the row's partition.
    """
    checkpoint_root(df.sparkSession)
    if order:
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        df = df.checkpoint(eager=True).repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (
        df.withColumn("_bucket", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_local") - F.shiftleft(F.col("_bucket").cast("bigint"), _LOCAL_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_local", "_offset", *([] if keep_bucket else ["_bucket"]))
    )


def running_total(df: DataFrame, order: Sequence[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows up to and including this one in ``order``, a total order.

    Each range partition sums its own rows; the partitions' totals (one row each) are added before.
    """
    ranked = rank_rows(df, order, "_rank", keep_bucket=True)
    sums = ranked.groupBy("_bucket").agg(F.sum(amount).alias("_sum"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = F.sum(amount).over(Window.partitionBy("_bucket").orderBy("_rank"))
    return (
        ranked.withColumn("_within", within)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(name, F.col("_within") + F.col("_offset"))
        .drop("_bucket", "_rank", "_within", "_offset")
    )


def number_within_groups(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                         name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its ``by`` group in ``order``.

    No group has to fit in one task: rows are ranked over the whole table on
    (by, order), and each group's first rank comes from an aggregation, so a
    group holding a large share of the rows is still spread over many tasks.
    Rows equal in every ordering column are interchangeable.
    """
    keys = [F.col(c) for c in by]
    ranked = rank_rows(df, [*keys, *order], "_rank", partitions)
    firsts = ranked.groupBy(*by).agg(F.min("_rank").alias("_first"))
    return (
        ranked.join(firsts, list(by))
        .withColumn(name, (F.col("_rank") - F.col("_first") + 1).cast("bigint"))
        .drop("_rank", "_first")
    )


def previous_row(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], carry: Sequence[str],
                 partitions: int | None = None, span: str | None = None) -> DataFrame:
    """Pair every row with the row before it in ``order`` within its ``by`` group.

    Adds ``prev_<c>`` for each column in ``carry`` (NULL for a group's first
    row). Rows are ranked over the whole table and joined to the row ranked one
    lower: an equi-join on a unique key, so no group is gathered into a single
    task however large it is. ``order`` should make rows unique within a group
    for the pairing to be unambiguous.

    Much less is shuffled if ``span`` names a column that cuts groups into runs of
    consecutive rows, each small enough for one task, like the week of a time:
    see neighbours_by_span.
    """
    if span:
        return neighbours_by_span(df, by, order, span, carry)
    ranked = rank_rows(df, [*[F.col(c) for c in by], *order], "_rank", partitions)
    before = ranked.select(
        (F.col("_rank") + 1).alias("_rank"),
        *[F.col(c).alias(f"_prev_by_{c}") for c in by],
        *[F.col(c).alias(f"prev_{c}") for c in carry],
    )
    joined = ranked.join(before, "_rank", "left")
    same = None
    for c in by:
        cond = F.col(c).eqNullSafe(F.col(f"_prev_by_{c}"))
        same = cond if same is None else same & cond
    out = joined
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(same, F.col(f"prev_{c}")))
    return out.drop("_rank", *[f"_prev_by_{c}" for c in by])


def neighbours_by_span(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], span: str,
                       carry: Sequence[str]) -> DataFrame:
    """previous_row for groups that the column ``span`` cuts into runs of consecutive rows.

    Rows are paired within their span. Only the first and last rows of the spans are
    then ranked, to pair each span's first row with the last row of the span before.
    """
    checkpoint_root(df.sparkSession)
    rows = Window.partitionBy(span, *by).orderBy(*order)
    paired = df.select(
        "*",
        *[F.lag(c).over(rows).alias(f"prev_{c}") for c in carry],
        F.lag(F.lit(True)).over(rows).isNull().alias("_first"),
        F.lead(F.lit(True)).over(rows).isNull().alias("_last"),
    ).checkpoint()
    ends = paired.where("_first OR _last").withColumnsRenamed({f"prev_{c}": f"_within_{c}" for c in carry})
    ends = previous_row(ends, by, order, carry).withColumns(
        {f"prev_{c}": F.when(F.col("_first"), F.col(f"prev_{c}")).otherwise(F.col(f"_within_{c}")) for c in carry}
    )
    return paired.where("NOT (_first OR _last)").unionByName(ends.select(paired.columns)).drop("_first", "_last")


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest existing id, 0 for an empty table."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_identity(df: DataFrame, order: Sequence[Column | str], start: int, name: str = "id",
                    partitions: int | None = None) -> DataFrame:
    """Number rows ``start + 1``, ``start + 2``, ... without gaps or repeats, in ``order``, or as they lie if it is empty."""
    ranked = rank_rows(df, order, "_rank", partitions)
    return ranked.withColumn(name, (F.lit(start) + F.col("_rank")).cast("bigint")).drop("_rank")


def link_generated_keys(parents: DataFrame, children: DataFrame, natural_key: str, child_ref: str,
                        start: int, new_key: str = "new_id") -> tuple[DataFrame, DataFrame]:
    """Give each parent a generated id and pass it to the children that refer to it.

    Parents are numbered after ``start`` as they lie, without a sort; each child gets its parent's new id through an equi-join on the natural key
    (NULL when it refers to no parent). Returns (numbered parents, children).
    """
    numbered = assign_identity(parents, [], start, new_key)
    ids = numbered.select(F.col(natural_key).alias("_ref"), F.col(new_key))
    linked = children.join(ids, F.col(child_ref) == F.col("_ref"), "left").drop("_ref")
    return numbered, linked
