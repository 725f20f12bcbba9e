"""Licences of files: TF-IDF likeness of notices to templates, then inheritance from the nearest directory.

Lines that speak of licensing, alone and joined with the two lines below them,
and their stretches as long as a template are compared with the notices and
opening words of known licences as sparse TF-IDF vectors; SPDX tags name their
licence themselves. A file without a notice of its own takes the
licence file of its own directory or of the nearest directory above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachbook.llm.common import saved

#: Usual wordings of licence notices and openings of licence texts, as (SPDX identifier, text).
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License."),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("proprietary", "All rights reserved. No part of this work may be reproduced without written permission."),
    ("proprietary", "All rights reserved."),
)
#: Its notices also stand beside those of other licences, which then count.
RESERVED = "proprietary"
#: A line is compared with the templates if it holds one of these stems; every template does.
NOTICE = r"(?i)licen[cs]|permission|redistribut|public domain|all rights reserved|copyright|spdx|creative commons"
LEAST_COSINE = 0.6
#: For stretches of a line and for templates of up to SHORT words, where one other word changes the meaning.
LEAST_COSINE_SHORT, SHORT = 0.8, 4
_SPDX_NAME = r"\(*\w(?:[\w.:-]*\w)?\+?\)*"
#: The licence expression of an SPDX tag.
SPDX_TAG = rf"(?i:SPDX-License-Identifier):\s*({_SPDX_NAME}(?:\s+(?:AND|OR|WITH)\s+{_SPDX_NAME})*)"
#: Titles and sentences of licence texts run over so many lines.
JOINED_LINES = 3
#: Names of files that hold the licence of a directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([.-].*)?$"


def notice_terms(text: Column) -> Column:
    """Words and version numbers of a line in lower case; ``BY-NC`` is one word."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def tagged_licence(line: Column) -> Column:
    """What the SPDX tag of a line states, under the name that the templates have for it; null without a tag."""
    stated = F.array_min(F.regexp_extract_all(line, F.lit(SPDX_TAG), F.lit(1)))
    stated = F.regexp_replace(stated, r"^([^(]*)\)+$", "$1")
    names = F.create_map(*[F.lit(n) for name in sorted({name for name, _ in TEMPLATES}) for n in (name.lower(), name)])
    return F.coalesce(names[F.regexp_replace(F.lower(stated), r"(-only|-or-later|\+)$", "")], stated)


def _weight(rarity: Column) -> Column:
    return (1 + F.log("count")) * rarity


def _preferred(*more: str) -> Column:
    """Smallest for the notice that decides: another licence before reserved rights, then the greatest cosine."""
    return F.struct((F.col("licence") == RESERVED).alias("reserved"), (-F.col("cosine")).alias("far"), *more)


def _stretches(words: Column, own: Column, length: Column) -> Column:
    """Runs of ``length`` of the ``words`` of a longer line that start with one of ``own``, and the last run."""
    last = F.size(words) - length + 1
    starts = F.filter(F.sequence(F.lit(1), last), lambda i: F.array_contains(own, F.get(words, i - 1)) | (i == last))
    return F.when(last > 1, F.transform(starts, lambda i: F.slice(words, i, length))).otherwise(F.array())


def match_notices(lines: DataFrame, keys: list[str], least: float = LEAST_COSINE) -> DataFrame:
    """The licence whose template is most like each line (``keys``, line) or a part of it: keys, licence, cosine.

    Lines below ``least`` are left out; ties go to the first identifier by name. Reserved
    rights count where a line names no other licence. Words are as rare as they are among all
    ``lines`` and templates. Pass saved or cheap lines, they are read several times.
    """
    spark = lines.sparkSession
    templates = spark.createDataFrame(
        [(i, name, text) for i, (name, text) in enumerate(TEMPLATES)], "template int, licence string, line string"
    ).withColumn("words", notice_terms(F.col("line")))
    terms = templates.select("template", "licence", F.size("words").alias("length"), F.explode("words").alias("term"))
    terms = terms.groupBy("template", "licence", "length", "term").count()
    heard = lines.select(F.explode(F.array_distinct(notice_terms(F.col("line")))).alias("term"))
    total = lines.count() + len(TEMPLATES)
    rarity = saved(
        heard.union(terms.select("term")).groupBy("term").agg((1 + F.log(F.lit(total) / F.count(F.lit(1)))).alias("idf"))
    )
    weighted = F.broadcast(terms).join(rarity, "term").withColumn("weight", _weight(F.col("idf")))
    known = weighted.groupBy("template", "licence", "length").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("weights"),
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
    )
    strict = max(least, LEAST_COSINE_SHORT)
    words, own = F.col("words"), F.map_keys("weights")
    whole = F.struct(words.alias("words"), F.when(F.col("length") <= SHORT, strict).otherwise(least).alias("least"))
    parts = F.transform(_stretches(words, own, F.col("length")), lambda w: F.struct(w.alias("words"), F.lit(strict).alias("least")))

    def near(part: Column) -> Column:
        """The cosine is at most the share of the template's vector that lies in the words of the part."""
        held = F.array_intersect(part["words"], own)
        square = F.aggregate(held, F.lit(0.0), lambda total, term: total + F.col("weights")[term] ** 2)
        return F.sqrt(square) >= part["least"] * F.col("norm") - 1e-9

    asked = (
        lines.select(*keys, notice_terms(F.col("line")).alias("words"))
        # A row for each template, which are part of the code.
        .crossJoin(F.broadcast(known))
        .withColumn("parts", F.filter(F.concat(F.array(whole), parts), near))
        .select(*keys, "template", "licence", "weights", "norm", F.posexplode("parts").alias("part_no", "part"))
    )
    part = [*keys, "template", "part_no"]
    scored = (
        asked.select(*part, "licence", "norm", "part.least", "weights", F.explode("part.words").alias("term"))
        .withColumn("known", F.coalesce(F.col("weights")[F.col("term")], F.lit(0.0)))
        .groupBy(*part, "licence", "norm", "least", "term", "known").count()
        .join(rarity, "term")
        .withColumn("weight", _weight(F.col("idf")))
        .groupBy(*part, "licence", "norm", "least")
        .agg((F.sum(F.col("weight") * F.col("known")) / F.sqrt(F.sum(F.col("weight") ** 2))).alias("_dot"))
        .withColumn("cosine", F.round(F.col("_dot") / F.col("norm"), 9))
        .where("cosine >= least")
    )
    tagged = lines.select(*keys, tagged_licence(F.col("line")).alias("licence"), F.lit(1.0).alias("cosine"))
    found = scored.select(*keys, "licence", "cosine").union(tagged.where("licence is not null"))
    return found.groupBy(*keys).agg(F.min(_preferred("licence")).alias("_best")).select(
        *keys, F.col("_best.licence").alias("licence"), (-F.col("_best.far")).alias("cosine")
    )


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _notice_lines(text: Column) -> Column:
    """The lines of ``text`` that speak of licensing, each also joined with the lines below it."""
    lines = F.split(text, "\n")
    spoken = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(NOTICE), i)), lambda i: i.isNotNull())
    joined = F.transform(spoken, lambda i: F.array_join(F.slice(lines, i + 1, JOINED_LINES), " "))
    return F.array_union(F.transform(spoken, lambda i: F.get(lines, i)), joined)


def scan_licences(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """One row for each path of ``files`` (path, text): path, licence, cosine, licence_from.

    ``licence_from`` is the path of the file whose notice decided: the file itself,
    or the licence file of the nearest directory at or above it. All three are null
    where neither is found. Null texts have no notice; null paths are left out, and rows
    that repeat a path count as one file with all their lines.
    """
    paths = files.where("path is not null").select("path").distinct()
    lines = saved(
        files.where("path is not null").select("path", F.explode(_notice_lines(F.col("text"))).alias("line"))
        .distinct()
        .withColumn("line_id", F.xxhash64("line"))
    )
    own = saved(
        match_notices(lines, ["path", "line_id"], least)
        .groupBy("path")
        .agg(F.min(_preferred("licence")).alias("_b"))
        .select("path", F.col("_b.licence").alias("licence"), (-F.col("_b.far")).alias("cosine"))
    )
    placed = (
        own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
        .groupBy(_parent(F.col("path")).alias("above"))
        .agg(F.min(_preferred("path", "licence")).alias("found"))
    )
    # Directories look upwards once each, not once for every file in them.
    folders = paths.select(_parent(F.col("path")).alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    inherited = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(placed, "above")
        .groupBy("folder")
        .agg(F.max_by("found", F.length("above")).alias("found"))
    )
    return (
        paths.join(own, "path", "left")
        .withColumn("folder", _parent(F.col("path")))
        .join(inherited, "folder", "left")
        .select(
            "path",
            F.coalesce("licence", "found.licence").alias("licence"),
            F.coalesce("cosine", -F.col("found.far")).alias("cosine"),
            F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("found.path")).alias("licence_from"),
        )
    )
