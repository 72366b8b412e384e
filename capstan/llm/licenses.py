"""The licence of every file of a source tree.

Whole licence texts, header blocks and single lines are compared with templates by
the cosine of their TF-IDF vectors.  Templates are the full texts in
``license_texts`` and the usual notices.  A file without a notice of its own takes
the licence of the licence file in the nearest directory above it.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan import session as S

# Standard notices by SPDX identifier.  A licence may have several.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]
# The header that the GNU licences ask for differs only in name and version.
NOTICES += [(f"{short}-{version}", f"This program is free software; you can redistribute it and/or modify it under the terms of "
             f"the GNU {name} as published by the Free Software Foundation; either version {version} of the License, or "
             "(at your option) any later version.")
            for short, name, versions in [("GPL", "General Public License", ("1.0", "2.0", "3.0")),
                                          ("LGPL", "Library General Public License", ("2.0",)),
                                          ("LGPL", "Lesser General Public License", ("2.1", "3.0"))] for version in versions]
LEAST_COSINE = 0.7
# Names of files that speak for their whole directory.
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|notice)[^/]*$"
# Words that every template has at least one of; a passage without any is no notice.
NOTICE_WORDS = r"(?i)licen[cs]e|permission is|redistribution and use|public domain"
# Signs around the text of a comment line.
COMMENT_SIGNS = r"(?m)^[ \t\r/*#;%!|<>-]+|[ \t\r/*#|<>-]+$"


def license_texts() -> list[tuple[str, str]]:
    """The full licence texts that come with this module, by SPDX identifier."""
    folder = resources.files("capstan.llm") / "license_texts"
    return sorted((f.name.removesuffix(".txt"), f.read_text()) for f in folder.iterdir() if f.name.endswith(".txt"))


def _words(text: Column) -> Column:
    """A text's words in lower case, one space between them.  A version is one word
    with its number, and 2 is the same as 2.0."""
    marked = F.regexp_replace(F.lower(text), r"\bv(?:ersion|\.)?\s*(\d+)(?:\.0)?(?:\.(\d+))?\b", "version$1x$2")
    return F.trim(F.regexp_replace(marked, r"[^\p{L}\p{N}]+", " "))


def _passages(text: Column) -> Column:
    """What of a text may be a notice: the whole, its blocks between empty lines, and its lines."""
    plain = F.regexp_replace(text, COMMENT_SIGNS, "")
    part = lambda whole: lambda passage: F.struct(_words(passage).alias("notice"), F.lit(whole).alias("whole"))
    parts = F.filter(F.concat(F.split(plain, "\n{2,}"), F.split(plain, "\n")), lambda p: p.rlike(NOTICE_WORDS))
    return F.array_distinct(F.concat(F.transform(F.array(plain), part(True)), F.transform(parts, part(False))))


def classify(notices: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``key``, ``license`` and ``cosine`` for each distinct ``key`` whose ``notice`` (its
    words) is close to one of the ``templates`` (licence and text; by default
    ``NOTICES`` and ``license_texts``).

    Terms weigh more the fewer templates hold them.  Of equally close
    templates, the first licence by name counts.
    """
    templates = templates or NOTICES + license_texts()
    known = notices.sparkSession.createDataFrame(
        [(k, name, text) for k, (name, text) in enumerate(templates)], "template int, license string, text string")
    held = known.select("template", F.explode(F.split(_words(F.col("text")), " ")).alias("term"))
    rarest = F.log(F.lit(len(templates) + 1.0)) + 0.1
    idf = held.groupBy("term").agg((rarest - F.log(F.count_distinct("template"))).alias("idf"))

    def vectors(terms: DataFrame, key: str) -> DataFrame:
        return terms.groupBy(key, "term").agg(F.count("*").alias("tf")).join(F.broadcast(idf), "term", "left").select(
            key, "term", ((1 + F.log("tf")) * F.coalesce("idf", rarest)).alias("weight"))

    def length(vector: DataFrame, key: str, name: str) -> DataFrame:
        return vector.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias(name))

    ours = vectors(notices.dropDuplicates(["key"]).select("key", F.explode(F.split("notice", " ")).alias("term")), "key")
    theirs = vectors(held, "template")
    dots = ours.join(F.broadcast(theirs.withColumnRenamed("weight", "other")), "term").groupBy(
        "key", "template").agg(F.sum(F.col("weight") * F.col("other")).alias("dot"))
    of_template = length(theirs, "template", "their_length").join(known.select("template", "license"), "template")
    close = (dots.join(length(ours, "key", "our_length"), "key").join(F.broadcast(of_template), "template")
             .withColumn("cosine", F.round(F.col("dot") / (F.col("our_length") * F.col("their_length")), 6))
             .filter(F.col("cosine") >= LEAST_COSINE))
    return close.groupBy("key").agg(F.min(F.struct(-F.col("cosine"), "license")).alias("best")).select(
        "key", "best.license", (-F.col("best.col1")).alias("cosine"))


def _directories(path: Column) -> Column:
    """All directories above a path, the root ("") included."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/"))


def file_licenses(files: DataFrame, path: str = "path", text: str = "text",
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``path``, ``license``, ``cosine``, ``origin`` and ``license_file`` of every file.

    ``origin`` is ``own`` where the file holds a notice, ``inherited`` where it
    takes that of ``license_file``, and ``none`` where there is neither.
    A file that is a licence text as a whole has that licence.  Of several notices in
    a file, the closest counts, as it does for rows that repeat a path.  A null text
    has none, and a null path inherits nothing.  Each path comes back once.
    """
    body = F.col(f"`{text}`")
    slim = files.select(F.col(f"`{path}`").alias("path"), F.when(body.rlike(NOTICE_WORDS), _passages(body)).alias("passages"))
    folder = S.work_dir(files.sparkSession, "licenses")
    slim.write.parquet(folder)
    slim = files.sparkSession.read.parquet(folder)
    found = slim.select("path", F.explode("passages").alias("p")).select("path", "p.*", F.md5("p.notice").alias("key"))
    own = found.select("path", "whole", "key").join(classify(found.select("key", "notice"), templates), "key").groupBy("path").agg(
        F.min(F.struct((~F.col("whole")).alias("part"), (-F.col("cosine")).alias("far"), "license")).alias("own"))
    paths = slim.select("path").distinct()
    judged = paths.join(own, paths["path"].eqNullSafe(own["path"]), "left").select(paths["path"], "own")
    directory = F.array_join(F.slice(F.split("path", "/"), 1, F.size(F.split("path", "/")) - 1), "/")
    speaking = (judged.filter(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE))
                .groupBy(directory.alias("above")).agg(F.min(F.struct("path", "own.license")).alias("file")))
    # Directories are few next to files, so the walk upwards is done for them.
    directories = judged.filter(F.col("path").isNotNull()).select(directory.alias("directory")).distinct()
    nearest = (directories.select("directory", F.explode(_directories(F.concat("directory", F.lit("/x")))).alias("above"))
               .join(speaking, "above").groupBy("directory")
               .agg(F.max_by("file", F.length("above")).alias("file")))
    return judged.withColumn("directory", directory).join(nearest, "directory", "left").select(
        "path", F.coalesce("own.license", "file.license").alias("license"), (-F.col("own.far")).alias("cosine"),
        F.when(F.col("own").isNotNull(), "own").when(F.col("file").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(F.col("own").isNull(), F.col("file.path")).alias("license_file"))
