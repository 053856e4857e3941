"""Licences of files, by their notices or by the nearest directory that has a licence file.

Notices and licence files are compared with templates by the cosine of sparse
TF-IDF vectors. Each distinct statement is scored once, however many files
have it. Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furorscope.operators.broadcast import bounded_broadcast

#: Usual notices of licences, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Licensed under the 3-clause BSD License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright. Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
)
#: A line that may be a notice, and the name of a file that holds a licence for its directory.
NOTICE_LINE = r"(?i)licen[cs]e|permission is hereby|public license|copyright"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([-_.].*)?$"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def _weights(statements: DataFrame, frequency: DataFrame) -> DataFrame:
    """``id``, ``term`` and ``weight``, with vectors of length 1."""
    counts = statements.select("id", F.explode(_terms(F.col("statement"))).alias("term")).groupBy("id", "term").agg(F.count("*").alias("n"))
    raw = counts.join(frequency, "term").withColumn("weight", F.col("n") * F.col("idf"))
    norms = raw.groupBy("id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return raw.join(norms, "id").select("id", "term", (F.col("weight") / F.col("norm")).alias("weight"))


def score_statements(statements: DataFrame, templates: DataFrame, threshold: float) -> DataFrame:
    """``id``, ``license`` and ``score`` of the statements that resemble a template.

    Terms are weighted by how few of all distinct statements and templates have
    them. Of equal scores, the first licence by name counts.
    """
    named = templates.withColumn("id", F.xxhash64("license", "statement"))
    both = statements.select("id", "statement").unionByName(named.select("id", "statement"))
    found = both.select(F.explode(F.array_distinct(_terms(F.col("statement")))).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    frequency = found.join(F.broadcast(both.agg(F.count("*").alias("total")))).select(
        "term", (F.log((F.col("total") + 1) / (F.col("df") + 1)) + 1).alias("idf")
    )
    known = _weights(named, frequency).join(named.select("id", "license"), "id")
    known = bounded_broadcast(known.select("term", "license", F.col("id").alias("template"), F.col("weight").alias("other")))
    pairs = _weights(statements, frequency).join(known, "term").groupBy("id", "template", "license")
    scores = pairs.agg(F.round(F.sum(F.col("weight") * F.col("other")), 6).alias("score")).where(F.col("score") >= threshold)
    best = F.min(F.struct((-F.col("score")).alias("minus"), "license")).alias("best")
    return scores.groupBy("id").agg(best).select("id", "best.license", (-F.col("best.minus")).alias("score"))


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    path: str = "path",
    text: str = "text",
    threshold: float = 0.6,
) -> DataFrame:
    """One row per file: ``path``, ``license``, ``score`` and ``license_path``, the file that states the licence.

    A file's own notice comes first, the best one if it has several. Without
    one, the file inherits from the licence files of its directory or, if that
    has none, of the nearest directory above. What neither states nor inherits
    a licence has null in all three. Null and empty texts have no notice; a
    null path inherits nothing. Repeated rows and files with the same path are
    all returned. Other columns of ``files`` are not read.

    ``templates`` has ``license`` and ``statement``, by default `NOTICES`.
    """
    if templates is None:
        templates = files.sparkSession.createDataFrame(list(NOTICES), "license string, statement string")
    parts = F.split(F.col(path), "/")
    is_license = F.coalesce(F.element_at(parts, -1).rlike(LICENSE_FILE), F.lit(False))
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.transform(F.filter(F.split(content, "\n"), lambda x: x.rlike(NOTICE_LINE)), F.trim)
    read = files.select(
        F.col(path).alias("path"),
        F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/").alias("_dir"),
        is_license.alias("_is_license"),
        F.when(content.rlike(NOTICE_LINE), F.array_distinct(lines)).otherwise(F.array().cast("array<string>")).alias("_lines"),
    ).withColumn("_file", F.xxhash64("path", "_lines"))

    stated = read.where(F.size("_lines") > 0).select("_file", F.explode("_lines").alias("statement")).distinct()
    stated = stated.withColumn("id", F.xxhash64("statement"))
    scores = score_statements(stated.select("id", "statement").distinct(), templates, threshold)
    own = stated.select("_file", "id").join(scores, "id").groupBy("_file")
    own = own.agg(F.min(F.struct((-F.col("score")).alias("minus"), "license")).alias("_own"))
    known = read.drop("_lines").join(own, "_file", "left")

    by_dir = known.where("_is_license and _own is not null").groupBy(F.col("_dir").alias("_above"))
    by_dir = by_dir.agg(F.min(F.struct("_own.minus", "_own.license", "path")).alias("_given"))
    folders = F.split("_dir", "/")
    above = known.where("_own is null").select("_dir").where("_dir is not null").distinct()
    above = above.select("_dir", F.explode(F.sequence(F.lit(0), F.size(folders))).alias("_depth"))
    above = above.withColumn("_above", F.array_join(F.slice(folders, 1, F.col("_depth")), "/"))
    nearest = above.join(by_dir, "_above").groupBy("_dir").agg(F.max_by("_given", "_depth").alias("_given"))
    return known.join(nearest, "_dir", "left").select(
        "path",
        F.coalesce("_own.license", "_given.license").alias("license"),
        F.coalesce(-F.col("_own.minus"), -F.col("_given.minus")).alias("score"),
        F.when(F.col("_own").isNotNull(), F.col("path")).otherwise(F.col("_given.path")).alias("license_path"),
    )
