"""Global order operators that never route the whole input through one task.

A window ``ORDER BY`` without ``PARTITION BY`` moves every row into a single partition.
``with_global_position`` gives the same result (1-based position in a total order and running
sums in that order) while the work stays spread out, in the same way for every input size:

1. Spark's range partitioning deals the rows by sort key, each partition is sorted, and its rows
   are numbered.
2. The numbered rows are checkpointed in the shared folder, so that a recomputation after a lost
   executor cannot draw other range borders.
3. The totals of the partitions, one row each, give the offsets and are broadcast back.

The order keys must be non-null and should form a unique key (add an id as the last key); ties
across equal tuples are broken arbitrarily otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import cached, checkpoint_root

OrderSpec = Sequence[tuple[str, bool]]  # (column name, ascending)
ROW_BITS = 33  # monotonically_increasing_id holds the partition above this many bits of row number


def with_global_position(df: DataFrame, order: OrderSpec, pos_col: str = "_pos",
                         running: dict[str, str] | None = None, partitions: int | None = None) -> DataFrame:
    """Add the 1-based global position in ``order`` and running sums (``{out: source}``).

    ``partitions`` defaults to the session's shuffle partitions, which adaptive execution merges
    when they are small."""
    running = dict(running or {})
    checkpoint_root(df.sparkSession)
    keys = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    numbered = ranged.sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    numbered = numbered.withColumn("_part", F.shiftright("_row", ROW_BITS))

    totals = numbered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(src).alias(f"_sum_{out}") for out, src in running.items()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        *[F.sum(f"_sum_{out}").over(before).alias(f"_before_{out}") for out in running])

    within = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for out, src in running.items():
        numbered = numbered.withColumn(out, F.sum(src).over(within))
    placed = numbered.join(F.broadcast(offsets), "_part")
    row = F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    placed = placed.withColumn(pos_col, (row + 1 + F.col("_rows_before")).cast("long"))
    for out in running:
        placed = placed.withColumn(out, F.coalesce(F.col(out) + F.col(f"_before_{out}"), out, f"_before_{out}"))
    return placed.drop("_part", "_row", "_rows_before", *[f"_before_{out}" for out in running])


def exact_quantiles_many(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                         counts: dict | None = None, **kw) -> dict[str, list[float | None]]:
    """Quantiles of several columns by linear interpolation between closest ranks (``p * (n - 1)``).

    The columns are stacked into (measure, value) rows and handled by ``grouped_quantiles``;
    ``counts``, when given, receives the number of non-null values per column."""
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) as (_m, _v)")
    found = grouped_quantiles(long, "_m", "_v", probs, counts=counts, **kw)
    return {c: found.get(c, [None for _ in probs]) for c in columns}


def grouped_quantiles(long: DataFrame, group: str, value: str, probs: Sequence[float],
                      counts: dict | None = None, **kw) -> dict:
    """Exact quantiles of ``value`` per ``group`` (linear interpolation between closest ranks).

    Rows are reduced to (group, value, count), so a value shared by many rows costs one row.
    These are put in one global order with running counts, and only the rows that hold a wanted
    position reach the driver, at most two for each group and probability. Groups without values
    are absent from the result."""
    pairs = (long.select(F.col(group).alias("_m"), F.col(value).cast("double").alias("_v"))
             .where(F.col("_v").isNotNull() & F.col("_m").isNotNull())
             .groupBy("_m", "_v").agg(F.count(F.lit(1)).alias("_cnt")))
    ordered = cached(with_global_position(pairs, [("_m", True), ("_v", True)], running={"_cum": "_cnt"}, **kw))
    try:
        ends = ordered.groupBy("_m").agg(F.sum("_cnt").alias("n"), F.max("_cum").alias("end")).collect()
        if counts is not None:
            counts.update({r["_m"]: r["n"] for r in ends})
        ranks = {r["_m"]: [(r["end"] - r["n"] + 1 + math.floor(p * (r["n"] - 1)), r["end"], p * (r["n"] - 1) % 1)
                           for p in probs] for r in ends}
        wanted = sorted({k for places in ranks.values() for low, end, _ in places for k in (low, min(low + 1, end))})
        held = F.filter(F.array(*map(F.lit, wanted)),
                        lambda k: (k > F.col("_cum") - F.col("_cnt")) & (k <= F.col("_cum")))
        at = dict(ordered.select(F.explode(held).alias("k"), "_v").collect()) if wanted else {}
    finally:
        ordered.unpersist()
    return {g: [_between(at[low], at[min(low + 1, end)], share) for low, end, share in places]
            for g, places in ranks.items()}


def _between(a: float, b: float, share: float) -> float:
    return a + (b - a) * share if share < 0.5 else b - (b - a) * (1 - share)


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], **kw) -> list[float | None]:
    """Exact quantiles of one column (see ``exact_quantiles_many``)."""
    return exact_quantiles_many(df, [column], probs, **kw)[column]


def equal_tile(pos: Column, n: Column | int, tiles: int = 5) -> Column:
    """Tile number (1..tiles) of a 1-based position among n rows, as SQL ``NTILE`` assigns it:
    the first ``n mod tiles`` tiles hold one row more than the others."""
    n = F.lit(n) if isinstance(n, int) else n
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    return F.when(pos <= big, F.ceil(pos / (q + 1))).otherwise(
        r + F.ceil((pos - big) / F.when(q == 0, F.lit(1)).otherwise(q))).cast("int")


def average_rank(df: DataFrame, value: str, ascending: bool, id_col: str, out: str = "rank") -> DataFrame:
    """Average-method rank truncated to an integer (ties share the mean of their positions).

    Rows with a null value get a null rank."""
    present = df.where(F.col(value).isNotNull())
    ordered = with_global_position(present.select(id_col, value), [(value, ascending), (id_col, True)])
    per_value = ordered.groupBy(value).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_ties"))
    ranks = per_value.select(value, F.floor(F.col("_first") + (F.col("_ties") - 1) / 2).cast("int").alias(out))
    return df.join(ranks, on=value, how="left")
