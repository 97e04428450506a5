"""Licence of every file in a source tree.

Lines that speak of a licence, and the whole text of licence files, are
compared with known notices by the cosine of their TF-IDF vectors; document
frequencies cover all files.  A file without a notice of its own takes the
licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.storage import stored

#: Usual notices of common licences.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "under the BSD 3-Clause License."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
#: Words of which a notice has at least one.
SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|permission|redistribution|copyright"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.[a-z]+)?$"
LEAST_COSINE = 0.7

_TERM = r"[^\p{L}\p{N}.-]+"


def _terms(text: Column) -> Column:
    """Lower-case words of a text; a full stop at a word's end is no part of it."""
    return F.filter(F.transform(F.split(F.lower(text), _TERM), lambda w: F.rtrim(w, F.lit(".-"))), lambda w: w != "")


def _weighed(texts: DataFrame, idf: DataFrame, rarest: float, *keys: str) -> DataFrame:
    """Unit-length TF-IDF vectors as rows of ``keys, term, weight``."""
    counts = (texts.select(*keys, F.explode(_terms(F.col("text"))).alias("term")).groupBy(*keys, "term")
              .agg(F.count(F.lit(1)).alias("tf")).join(F.broadcast(idf), "term", "left")
              .withColumn("weight", F.col("tf") * F.coalesce("idf", F.lit(rarest))))
    lengths = counts.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return counts.join(lengths, list(keys)).select(*keys, "term", (F.col("weight") / F.col("length")).alias("weight"))


def licences(files: DataFrame) -> DataFrame:
    """``doc_id, path, licence, similarity`` and ``origin`` of every file.

    ``files``: ``doc_id``, ``path`` (parts separated by ``/``), ``text``.
    ``origin`` is the path that the licence comes from: the file itself, or
    the licence file of the nearest directory above it; equally near ones go by
    path.  Without either, the three last columns are NULL, and so they are for
    NULL texts without a licence file above them.  Of several notices in a
    file the most similar counts, then the first licence by name.  Rows that
    repeat a ``doc_id`` and path are one file.
    """
    spark = files.sparkSession
    files = files.select("doc_id", "path", "text")
    notices = spark.createDataFrame([(i, *notice) for i, notice in enumerate(NOTICES)], "notice int, licence string, text string")
    words = sorted({w for r in notices.select(_terms(F.col("text")).alias("w")).collect() for w in r.w})
    seen = files.select(F.explode(F.array_intersect(_terms(F.col("text")), F.lit(words))).alias("term"))
    total = files.count()
    idf = stored(spark.createDataFrame([(w,) for w in words], "term string")
                 .join(seen.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "term", "left")
                 .select("term", F.log((1.0 + total) / (1 + F.coalesce("df", F.lit(0))) + 1).alias("idf")), "term-weights")
    rarest = float(spark.range(1).select(F.log(F.lit(2.0 + total))).first()[0])

    is_file = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(SPEAKS_OF_LICENCE))
    spoken = (files.select("doc_id", "path", F.posexplode(F.when(is_file, F.concat(F.array("text"), lines)).otherwise(lines))
                           .alias("line", "text")).distinct())
    said = _weighed(spoken, idf, rarest, "doc_id", "path", "line")
    known = _weighed(notices, idf, rarest, "notice", "licence").withColumnRenamed("weight", "other")
    own = (said.join(F.broadcast(known), "term").groupBy("doc_id", "path", "line", "notice", "licence")
           .agg(F.sum(F.col("weight") * F.col("other")).alias("similarity")).where(F.col("similarity") >= LEAST_COSINE)
           .groupBy("doc_id", "path").agg(F.min(F.struct((-F.round("similarity", 9)).alias("minus"), "licence")).alias("best"))
           .select("doc_id", "path", "best.licence", (-F.col("best.minus")).alias("similarity")))
    own = stored(own, "own-licences")

    directory = F.regexp_replace("path", "/?[^/]*$", "")
    above = (own.where(is_file).select(directory.alias("directory"), F.struct("path", "licence", "similarity").alias("above"))
             .groupBy("directory").agg(F.min("above").alias("above")))
    parts = F.split(directory, "/")
    parents = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    names = files.select("doc_id", "path").distinct()
    inherited = (names.select("doc_id", "path", F.explode(F.array_distinct(parents)).alias("directory"))
                 .join(above, "directory").groupBy("doc_id", "path")
                 .agg(F.max(F.struct(F.length("directory").alias("near"), "above"))["above"].alias("above")))
    return (names.join(own, ["doc_id", "path"], "left").join(inherited, ["doc_id", "path"], "left")
            .select("doc_id", "path", F.coalesce("licence", "above.licence").alias("licence"),
                    F.coalesce("similarity", "above.similarity").alias("similarity"),
                    F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("above.path")).alias("origin")))
