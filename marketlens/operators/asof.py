"""As-of join: each row with the latest earlier row of another table that has the same key.

Rows of both tables are put in one order by key and time with Spark's range partitioning, so that a frequent key
spreads over as many tasks as its rows need. Within a partition a running window carries the last value on. What lies
before a partition comes from the ends of the earlier ones, a table with two rows for each partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ordering import ROW_BITS
from marketlens.session import checkpoint_root


def asof_join(left: DataFrame, right: DataFrame | None, keys: Sequence[str], left_time: str, right_time: str,
              values: Sequence[str], into: str = "previous", allow_equal: bool = False,
              partitions: int | None = None) -> DataFrame:
    """All rows of ``left`` with the struct ``into`` (time and ``values``) of the latest row of ``right`` that has equal
    ``keys`` and an earlier time, or with ``allow_equal`` no later one; null where there is none.

    Without ``right``, the earlier rows of ``left`` itself are meant, and ``left`` is computed once for both. Of several
    rows for one key and time, the one with the least first value counts. Null keys and times match nothing."""
    checkpoint_root(left.sparkSession)
    names = [f"_key{i}" for i in range(len(keys))]
    renamed = [F.col(k).alias(n) for k, n in zip(keys, names)]
    row, value = F.struct("*").alias("_row"), F.struct(F.col(right_time).alias("time"), *values).alias("_held")
    if right is None:  # each row becomes one that asks and, if it can match, one that is held
        complete = reduce(and_, [F.col(c).isNotNull() for c in [*keys, right_time]])
        sides = F.when(complete, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
        asks = F.col("_asks")
        both = left.select(*renamed, F.col(left_time).alias("_left"), F.col(right_time).alias("_right"), row, value,
                           F.explode(sides).alias("_asks")).select(
            *names, F.when(asks, F.col("_left")).otherwise(F.col("_right")).alias("_time"),
            (asks == F.lit(allow_equal)).alias("_after"), F.when(asks, F.col("_row")).alias("_row"),
            F.when(~asks, F.col("_held")).alias("_held"))
    else:
        held = right.dropna(subset=[*keys, right_time]).select(
            *renamed, F.col(right_time).alias("_time"), F.lit(not allow_equal).alias("_after"), value)
        both = left.select(*renamed, F.col(left_time).alias("_time"), F.lit(allow_equal).alias("_after"), row).unionByName(
            held, allowMissingColumns=True)
    both = both.withColumn("_tie", F.monotonically_increasing_id())

    least_last = F.col("_held").getField(values[0]).desc_nulls_first()
    order = [*names, "_time", "_after", least_last, "_tie"]  # the tie spreads repeated rows
    ranged = both.repartitionByRange(partitions, *order) if partitions else both.repartitionByRange(*order)
    placed = (ranged.sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).drop("_tie", "_after")
              .checkpoint().withColumn("_part", F.shiftright("_at", ROW_BITS)).withColumn("_key", F.struct(*names)))

    latest = F.max_by(F.struct("_key", "_held"), F.when(F.col("_held").isNotNull(), F.col("_at")))
    ends = placed.groupBy("_part").agg(F.min_by("_key", "_at").alias("first"), F.max_by("_key", "_at").alias("last"),
                                       latest.alias("latest"))
    told = F.when(F.col("latest._key").eqNullSafe(F.col("last")), F.col("latest._held"))
    before = Window.partitionBy("key").orderBy("_part", "tells").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (ends.select("_part", F.col("first").alias("key"), F.lit(False).alias("tells"))
               .unionByName(ends.select("_part", F.col("last").alias("key"), F.lit(True).alias("tells"), told.alias("held")),
                            allowMissingColumns=True)
               .withColumn("_carried", F.last("held", ignorenulls=True).over(before)).where("not tells")
               .select("_part", F.col("key").alias("_first"), "_carried"))

    within = Window.partitionBy("_part", "_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.coalesce("_own", F.when(F.col("_key").eqNullSafe(F.col("_first")), F.col("_carried")))
    return (placed.withColumn("_own", F.last("_held", ignorenulls=True).over(within)).where("_row is not null")
            .join(F.broadcast(carried), "_part").select("_row.*", found.alias(into)))
