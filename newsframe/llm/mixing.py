"""Mix sources to target weights by entropy balancing.

Each source gets a target number of words. Among all ways to reach the targets,
document rates are chosen that change the corpus least (in relative entropy)
while the languages keep their shares of the words. Such rates have the form
exp(source term + language term); Newton's method on the convex dual finds the
terms. The rates are then rounded into whole copies of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsframe.session import materialize

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)
#: Most copies of a document, and so the most that a source can grow.
MOST_COPIES = 3
#: Languages with a smaller share of the words are balanced as one group, which bounds the Newton system.
LEAST_LANGUAGE_SHARE = 0.002
#: How firmly languages keep their shares where the source targets pull them apart.
RIDGE = 0.02

LEVELS = 4096


def word_count(text_col: str = "text") -> Column:
    return F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Per source of ``sizes`` (``source``, ``source_size``; other columns are kept), its ``target`` words.

    All words of the corpus are shared out by weight. No source gets more than
    ``most_copies`` times its size; what exceeds that is shared among the others
    by weight. A NULL source comes last in the order that weights follow. The
    window holds one row per source, not documents.
    """
    whole = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), (rank % len(weights)).cast("int")).cast("double")
    limit = F.col("source_size") * float(most_copies)
    weighed = sizes.withColumns({"weight": weight, "limit": limit}).withColumn("full_at", F.col("limit") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(after))
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(whole)["level"]
    return levels.withColumn("target", F.least("limit", F.col("weight") * level)).drop("weight", "limit", "full_at", "level")


def mix_sources(
    docs: DataFrame, text_col: str = "text", source_col: str = "source", language_col: str = "lang", id_col: str = "doc_id",
    weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES,
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``.

    ``copies`` (0 to ``most_copies``) says how often the mix takes a document.
    Sizes times copies add up to about the source's target: the difference is at
    most about the size of one document. The choice among documents follows a
    hash of the id, so that runs agree and repeated rows get equal copies. NULL
    text has size 0; NULL sources and languages are groups of their own. Columns
    of the added names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies").withColumns({"__s": _key(source_col), "__l": _key(language_col)})
    sized = materialize(docs.select("__s", "__l", F.col(source_col).alias("source"), word_count(text_col).alias("size"), _chance(id_col).alias("chance")))
    cells = materialize(sized.groupBy("__s", "__l").agg(F.first("source").alias("source"), F.sum("size").alias("words")))
    sources = cells.groupBy("__s").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = materialize(source_targets(sources, weights, most_copies).drop("source"))
    rates = materialize(_balanced_rates(cells.drop("source"), targets).withColumnRenamed("rate", "__rate"))

    # copy k of a document joins the mix at the moment (k + chance) / rate; a source stops at its own moment
    moments = F.array([_moment(F.lit(k) + F.col("chance"), F.col("__rate")) for k in range(most_copies)])
    joins = sized.where("size > 0").join(rates, ["__s", "__l"]).where("__rate > 0").select("__s", "size", F.explode(moments).alias("moment"))
    coarse = _cumulated(joins.withColumn("bin", F.col("moment").bitwiseAND(F.lit(-LEVELS))), targets.withColumn("taken", F.lit(0)))
    coarse = materialize(coarse.groupBy("__s").agg(
        F.first("target").alias("target"),
        F.coalesce(F.min(F.when(F.col("sum") >= F.col("target"), F.struct("bin", (F.col("sum") - F.col("words")).alias("taken")))),
                   F.max(F.struct("bin", (F.col("sum") - F.col("words")).alias("taken")))).alias("last"),
    ).select("__s", "target", "last.*"))
    inside = joins.join(coarse.select("__s", F.col("bin").alias("from")), "__s").where(F.col("moment").bitwiseAND(F.lit(-LEVELS)) == F.col("from"))
    fine = _cumulated(inside.withColumn("bin", F.col("moment")), coarse.drop("bin"))
    none = coarse.select("__s", (F.col("bin") - 1).alias("bin"), F.abs(F.col("taken") - F.col("target")).alias("off"))
    stops = fine.select("__s", "bin", F.abs(F.col("sum") - F.col("target")).alias("off")).unionByName(none)
    stops = stops.groupBy("__s").agg(F.min(F.struct("off", "bin"))["bin"].alias("__stop"))
    plan = materialize(rates.join(stops, "__s", "left"))

    taken = sum((F.when(_moment(F.lit(k) + _chance(id_col), F.col("__rate")) <= F.col("__stop"), 1).otherwise(0) for k in range(most_copies)), F.lit(0))
    return (
        docs.join(plan, ["__s", "__l"], "left")
        .withColumns({"size": word_count(text_col), "copies": F.when(F.col("__rate") > 0, taken).otherwise(0)})
        .drop("__s", "__l", "__rate", "__stop")
    )


def take_copies(docs: DataFrame, text_col: str = "text", source_col: str = "source", language_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, with all its columns unchanged."""
    rows = docs.select(text_col, source_col, language_col, id_col, F.struct("*").alias("__row"))
    mixed = mix_sources(rows, text_col, source_col, language_col, id_col).where("copies > 0")
    return mixed.select("__row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("__row.*")


def _balanced_rates(cells: DataFrame, targets: DataFrame, most_steps: int = 12) -> DataFrame:
    """The rate of each source and language: Newton's method on the dual over the language terms.

    For given language terms, the source terms follow from the targets. Every
    step sums gradient and curvature over all sources on the cluster; only the
    system of the languages, of bounded size, is solved on the driver.
    """
    spoken = cells.groupBy("__l").agg(F.sum("words").alias("words"))
    total = spoken.agg(F.sum("words")).first()[0] or 0
    rows = spoken.where(F.col("words") > total * LEAST_LANGUAGE_SHARE).orderBy("__l").collect()
    number = {r["__l"]: i + 1 for i, r in enumerate(rows)}
    goal = np.array([0.0, *(r["words"] for r in rows)]) / max(total, 1)
    goal[0] = 1 - goal.sum()
    groups = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in number.items() for x in kv]), F.col("__l")), F.lit(0)) if number else F.lit(0)
    cells = cells.join(targets, "__s").withColumn("group", groups)
    grouped = materialize(cells.groupBy("__s", "group").agg(F.sum("words").alias("words"), F.first("target").alias("target")))
    term = np.zeros(len(goal))

    def tilted(df: DataFrame) -> DataFrame:
        weighed = df.withColumn("tilted", F.col("words") * F.get(F.array(*[F.lit(float(x)) for x in np.exp(term)]), F.col("group")))
        return weighed.withColumn("all_tilted", F.sum("tilted").over(Window.partitionBy("__s")))

    for _ in range(most_steps if total else 0):
        shares = tilted(grouped).where("all_tilted > 0").select("__s", "group", "target", (F.col("tilted") / F.col("all_tilted")).alias("p"))
        pairs = shares.join(shares.select("__s", F.col("group").alias("other"), F.col("p").alias("q")), "__s")
        sums = pairs.groupBy("group", "other").agg(F.sum(F.col("target") * F.col("p") * F.col("q")).alias("pq")).collect()
        joint = np.zeros((len(goal), len(goal)))
        for r in sums:
            joint[r.group, r.other] = r.pq / total
        reached = joint.sum(axis=1)
        missing = goal - reached - RIDGE * term
        if np.abs(missing).max() < 1e-6:
            break
        term = term + np.linalg.solve(np.diag(reached) - joint + RIDGE * np.eye(len(goal)), missing)
    rate = F.when(F.col("all_tilted") > 0, F.col("target") * F.col("tilted") / F.col("all_tilted") / F.col("words"))
    return tilted(cells.where("words > 0")).select("__s", "__l", "source_size", "target", rate.alias("rate")).unionByName(
        cells.where("words = 0").select("__s", "__l", "source_size", "target", F.lit(0.0).alias("rate")))


def _cumulated(joins: DataFrame, targets: DataFrame) -> DataFrame:
    """Words joined by the end of each bin, added to those ``taken`` before; at most 4096 rows per source."""
    bins = joins.groupBy("__s", "bin").agg(F.sum("size").alias("words")).join(targets.select("__s", "target", "taken"), "__s")
    return bins.withColumn("sum", F.col("taken") + F.sum("words").over(Window.partitionBy("__s").orderBy("bin")))


def _key(name: str) -> Column:
    """A text that stands for a value, NULL included, in joins."""
    return F.to_json(F.struct(F.col(name).alias("v")))


def _chance(id_col: str) -> Column:
    """A number in [0, 1) that depends on the id alone."""
    return F.pmod(F.xxhash64(F.lit("mix"), id_col), F.lit(1 << 40)) / float(1 << 40)


def _moment(progress: Column, rate: Column) -> Column:
    """``progress / rate`` on a bounded scale of whole numbers that keeps its order."""
    return (progress / (progress + rate) * (LEVELS * LEVELS)).cast("long")
