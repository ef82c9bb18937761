"""The raw feed as a table partitioned by arrival day."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsframe.operators.arrivals import utc_date
from newsframe.sources.tables import FEED_LINES

DAILY_FEED = T.StructType([*FEED_LINES.fields, T.StructField("arrival_day", T.DateType())])


def land_by_day(feed: DataFrame, path: str) -> None:
    """Write every line of ``feed`` under the UTC day of its arrival.

    Only the days that occur in ``feed`` are replaced, so single days can be
    loaded again. Lines are dealt by ranges of day and id: a day gets few files,
    and a day with very many lines is written by several tasks.
    """
    dated = feed.select(*FEED_LINES.fieldNames(), utc_date(F.col("received_at")).alias("arrival_day"))
    writer = dated.repartitionByRange("arrival_day", "line_id").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("arrival_day").parquet(path)


def read_days(spark: SparkSession, path: str, first: datetime.date | None = None, last: datetime.date | None = None) -> DataFrame:
    """The landed lines, from ``first`` to ``last`` if given; files of other days aren't opened."""
    landed = spark.read.schema(DAILY_FEED).parquet(path)
    if first is not None:
        landed = landed.where(F.col("arrival_day") >= F.lit(first))
    if last is not None:
        landed = landed.where(F.col("arrival_day") <= F.lit(last))
    return landed


def day_summary(landed: DataFrame) -> DataFrame:
    """Per arrival day: lines, feed files, first and last arrival."""
    return landed.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_distinct("feed_file").alias("file_count"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
