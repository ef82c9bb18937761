"""Global ordinal ranks without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by the ranking order, each
row takes a position within its partition from ``monotonically_increasing_id``
(partition index in the upper bits, position in the lower 33), and a table of
per-partition row counts, one row per partition, supplies the offsets. The rows
are written with their positions first: range bounds are sampled, so computing
them again for the counts could give other partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsframe.session import materialize

_POS_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", kind: str = "int") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``, which must be a total order.

    ``kind`` is its type; tables of over two billion rows need ``bigint``.
    """
    ranked = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
    ranked = ranked.withColumn("_part", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _POS_BITS)
    )
    ranked = materialize(ranked)
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition of the ranked data, so the offsets table is bounded by the partition count.
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1).cast(kind))
        .drop("_mid", "_part", "_pos", "_offset")
    )
