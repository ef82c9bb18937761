"""Licence scan: notices in files by TF-IDF cosine to templates, inherited from the nearest directory above.

Only Spark column functions and joins are used, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.session import materialize

#: Least cosine of a passage to a template.
SIMILARITY = 0.75
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense|notice)([.-].*)?$"

#: Short forms of common notices, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def terms(text: Column) -> Column:
    """Distinct lower-case runs of ASCII letters and digits."""
    return F.array_distinct(F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), ""))


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, path_col: str = "path", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The licence of every file: ``path``, ``license``, ``score``, ``found_in`` and ``inherited``.

    Each line of a text and the text as a whole are compared with every template
    (``license``, ``text``; a caller's table should be small) by the cosine of
    their terms, weighted by how rare a term is among the files. The best match
    of at least ``similarity`` is the file's own licence; ties go to the first
    name. A file without one inherits that of a licence file (LICENSE, COPYING,
    ...) in its directory or else in the nearest one above. ``found_in`` is the
    file with the notice. Files without any have NULLs. NULL texts have no notice;
    NULL paths inherit nothing. Repeated rows give one row per distinct path.
    """
    spark = files.sparkSession
    if templates is None:
        templates = spark.createDataFrame(TEMPLATES, "license string, text string")
    known = materialize(
        templates.where("license is not null").select("license", F.xxhash64("license", "text").alias("template"), F.explode(terms(F.col("text"))).alias("term")))
    vocabulary = F.array(*[F.lit(r.term) for r in known.select("term").distinct().orderBy("term").collect()]).cast("array<string>")

    files = files.select(F.col(path_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    held = files.select(F.explode(F.array_intersect(terms(F.col("text")), vocabulary)).alias("term")).groupBy("term").agg(F.count("*").alias("files"))
    n = files.count()
    rarity = lambda count: F.log((n + 1) / (count + F.lit(1.0))) + 1
    weights = materialize(known.select("term").distinct().join(held, "term", "left").select("term", rarity(F.coalesce("files", F.lit(0))).alias("weight")))
    by_term = F.map_from_entries(F.array(*[F.struct(F.lit(r.term), F.lit(r.weight)) for r in weights.collect()])) if not weights.isEmpty() else F.create_map().cast("map<string,double>")
    most = rarity(F.lit(0))

    passages = files.select("path", F.explode(F.array_distinct(F.concat(F.split("text", "\n"), F.array("text")))).alias("passage"))
    passages = passages.withColumn("terms", terms(F.col("passage"))).withColumn("shared", F.array_intersect("terms", vocabulary)).where(F.size("shared") > 0)
    squares = F.aggregate("shared", F.lit(0.0), lambda a, t: a + F.pow(F.element_at(by_term, t), F.lit(2)))
    passages = passages.select("path", "shared", squares.alias("near"), ((F.size("terms") - F.size("shared")) * most * most).alias("far"))
    # no template can be closer than the passage's own part in the templates' terms
    likely = passages.where(F.col("near") >= similarity**2 * (F.col("near") + F.col("far")))
    likely = likely.select("path", "shared", F.sqrt(F.col("near") + F.col("far")).alias("norm")).distinct()
    weighed = known.join(weights, "term")
    norms = weighed.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_norm"))
    products = (
        likely.withColumn("term", F.explode("shared")).join(weighed, "term")
        .groupBy("path", "shared", "norm", "license", "template").agg(F.sum(F.col("weight") ** 2).alias("product"))
        .join(norms, "template").withColumn("score", F.round(F.col("product") / F.col("norm") / F.col("template_norm"), 12))
    )
    own = materialize(
        products.where(F.col("score") >= similarity).groupBy("path")
        .agg(F.min(F.struct((-F.col("score")).alias("less"), "license")).alias("best")).select("path", "best.license", (-F.col("best.less")).alias("score")))

    directory = F.regexp_replace("path", "/?[^/]*$", "")
    name = F.regexp_extract("path", "([^/]*)$", 1)
    licensed = own.where(name.rlike(LICENSE_FILE)).withColumn("directory", directory).groupBy("directory").agg(F.min(F.struct("path", "license", "score")).alias("above"))
    paths = files.select("path").distinct().withColumn("directory", directory)
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    nearest = (
        paths.select("directory").where("directory is not null").distinct().withColumn("ancestor", F.explode(F.array_distinct(ancestors)))
        .join(licensed.withColumnRenamed("directory", "ancestor"), "ancestor")
        .groupBy("directory").agg(F.max_by("above", F.length("ancestor")).alias("above"))
    )
    found = paths.join(own, "path", "left").join(nearest, "directory", "left")
    inherited = F.col("license").isNull() & F.col("above").isNotNull()
    return found.select(
        "path", F.coalesce("license", "above.license").alias("license"), F.coalesce("score", "above.score").alias("score"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("above.path")).alias("found_in"), inherited.alias("inherited"))
