"""Headline terms whose use rose from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsframe.functions.text import iso_date_prefix
from newsframe.session import materialize


def trending_terms_by_month(tokens: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` terms with the greatest z-score of a two-proportion test against the month before.

    ``tokens`` has one row per article with ``tokens`` and ``date``. Articles
    without a valid date are left out, and so are months without articles in the
    month before. A term counts once per article.
    """
    month = F.trunc(iso_date_prefix("date"), "month")
    # the NULL term stands for the article itself, so one pass counts articles and terms
    terms = F.concat(F.array_distinct(F.filter("tokens", lambda t: t != "")), F.array(F.lit(None).cast("string")))
    counts = tokens.select(month.alias("month"), F.explode(terms).alias("term")).where("month is not null")
    counts = materialize(counts.groupBy("month", "term").agg(F.count(F.lit(1)).alias("n")))

    def before(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.add_months("month", 1).alias("month"), *[c for c in df.columns if c not in ("month", "n")], F.col("n").alias(name))

    months = counts.where("term is null").select("month", "n")
    months = months.withColumnRenamed("n", "articles").join(before(months, "previous_articles"), "month")
    used = counts.where("term is not null")
    both = (
        used.withColumnRenamed("n", "article_count").join(before(used, "previous_count"), ["month", "term"], "left")
        .withColumn("previous_count", F.coalesce("previous_count", F.lit(0).cast("bigint")))
        .join(F.broadcast(months), "month")  # one row per month
    )
    n, m = F.col("articles").cast("double"), F.col("previous_articles").cast("double")
    p = (F.col("article_count") + F.col("previous_count")) / (n + m)
    rise = F.col("article_count") / n - F.col("previous_count") / m
    z = F.when(p < 1, F.round(rise / F.sqrt(p * (1 - p) * (1 / n + 1 / m)), 9)).otherwise(0.0)
    order = Window.partitionBy("month").orderBy(F.desc("z_score"), "term")
    return (
        both.withColumn("z_score", z).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("month", "rank", "term", "article_count", "previous_count", "z_score")
    )
