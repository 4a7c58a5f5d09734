"""Licences of files, from their own notices or from the nearest folder above.

Sentences that speak of licensing are compared with licence templates as sparse TF-IDF
vectors.  A file without a notice of its own takes the licence of the closest folder, its
own first, that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syllabus.llm.staging import Staging

GNU = [("GPL-3.0", "", "3", "29 June 2007"), ("GPL-2.0", "", "2", "June 1991"), ("GPL-1.0", "", "1", "February 1989"),
       ("LGPL-3.0", "Lesser ", "3", "29 June 2007"), ("LGPL-2.1", "Lesser ", "2.1", "February 1999"),
       ("LGPL-2.0", "Lesser ", "2", "June 1991"), ("AGPL-3.0", "Affero ", "3", "19 November 2007")]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Usual notices, titles and first sentences of licence texts, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
            "to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    *((name, f"This work is licensed under the GNU {kind}General Public License, version {version}.")
      for name, kind, version, _ in GNU),
    *((name, f"GNU {kind}General Public License Version {version}") for name, kind, version, _ in GNU),
    *((name, f"GNU {kind}General Public License Version {version}, {date}") for name, kind, version, date in GNU),
    *((name, "This program is free software: you can redistribute it and/or modify it under the terms of "
             f"the GNU {kind}General Public License as published by the Free Software Foundation, either "
             f"version {version} of the License, or (at your option) any later version.")
      for name, kind, version, _ in GNU),
    ("BSD-3-Clause", "Released under the 3-clause BSD License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "Released under the 2-clause BSD License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "This program is made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.") for kind in CREATIVE_COMMONS),
    *((f"CC-{kind}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.")
      for kind, name in CREATIVE_COMMONS.items()),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]
SIGNS = r"(?i)licen[sc]e|spdx|permission (is|to use)|redistribution|neither the name|unencumbered"
# Words that tell one licence from another.  A notice has all of its template's, and no kind
# of GNU licence that the template has not.
TELLING = (r"\d(\.\d+)?|\d-clause|mit|apache|gnu|affero|lesser|bsd|isc|mozilla|eclipse|boost|cc0?|by(-\w+)*|"
           r"attribution(-\w+)*|neither|provided|unencumbered")
KINDS = ("affero", "lesser")
# A tag names its licence, or several joined by operators.
TAG = (r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9.+-]*[A-Za-z0-9+]\)?"
       r"(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(?[A-Za-z0-9.+-]*[A-Za-z0-9+]\)?)*)")
SENTENCE_END = r"(?<=[.!?;])(?<!\bv\.)\s+"
# A line break inside a paragraph, with the comment signs around it.
WRAP = r"[ \t]*\r?\n[ \t]*(?:[#*;%]+|//+|--+)?[ \t]*(?=[^\s#*;%/-])"
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)(\.[a-z]+)?$"


def template_weights() -> tuple[list[tuple[str, int, str, float, float, int]], float]:
    """Rows (word, template, licence, its weight, its rarity, telling words of the template),
    and the rarity of other words."""
    texts = [Counter(re.findall(WORD, text.lower())) for _, text in TEMPLATES]
    spread = Counter(word for words in texts for word in words)
    rarity = {w: math.log((1 + len(texts)) / (1 + n)) + 1 for w, n in spread.items()}
    rows = []
    for number, words in enumerate(texts):
        length = math.sqrt(sum((n * rarity[w]) ** 2 for w, n in words.items()))
        telling = sum(bool(re.fullmatch(TELLING, w)) for w in words)
        rows += [(w, number, TEMPLATES[number][0], n * rarity[w] / length, rarity[w], telling)
                 for w, n in words.items()]
    return rows, math.log(1 + len(texts)) + 1


def scan_notices(files: DataFrame, least: float = 0.7) -> DataFrame:
    """The licence that each file names itself: ``path``, ``license``, ``score``.

    ``score`` is the best cosine of one of its sentences with a template, and 1 for an SPDX
    tag, which goes first; files below ``least`` are not returned.  Equal scores go to the
    licence listed first.  Sentences may be wrapped over lines or stand on a line of their own.
    """
    rows, other = template_weights()
    spark = files.sparkSession
    weights = spark.createDataFrame(
        rows, "word string, template int, license string, weight double, rarity double, telling int")
    rarity = weights.select("word", "rarity").distinct()
    signed = files.filter(F.regexp_like("text", F.lit(SIGNS)))
    lines = F.split("text", SENTENCE_END + r"|\n")
    whole = F.split(F.regexp_replace("text", WRAP, " "), SENTENCE_END + r"|\n")
    # Several texts may share a path; ``key`` keeps their sentences apart.
    sentences = (signed.select("path", F.xxhash64("text").alias("key"), F.posexplode(
        F.concat(lines, F.array_except(whole, lines))).alias("at", "said"))
                 .filter(F.regexp_like("said", F.lit(SIGNS))))
    tags = signed.select("path", F.explode(F.regexp_extract_all("text", F.lit(TAG), F.lit(1))).alias("tag")).select(
        "path", F.lit(1).alias("template"), F.lit(1.0).alias("score"),
        F.regexp_replace("tag", r"(?<=\d)(-only|-or-later|\+)", "").alias("license"))
    # The Lesser licence was first called the Library licence.
    said = F.regexp_replace(F.lower("said"), r"gnu\s+library", "gnu lesser")
    words = (sentences.select("path", "key", "at", F.explode(F.regexp_extract_all(
        said, F.lit(WORD), F.lit(0))).alias("word"))
        .groupBy("path", "key", "at", "word").agg(F.count("*").alias("n")))
    # The templates are a fixed list of this module, so they are sent to every task.
    known = words.join(F.broadcast(rarity), "word", "left").withColumn(
        "part", F.col("n") * F.coalesce("rarity", F.lit(other)))
    length = Window.partitionBy("path", "key", "at")
    scored = (known.withColumn("length", F.sqrt(F.sum(F.col("part") * F.col("part")).over(length)))
              .withColumn("kinds", F.sum(F.col("word").isin(*KINDS).cast("int")).over(length))
              .join(F.broadcast(weights.drop("rarity")), "word")
              .groupBy("path", "key", "at", "template", "license")
              .agg((F.sum(F.col("part") * F.col("weight")) / F.first("length")).alias("score"),
                   F.sum(F.regexp_like("word", F.lit(f"^({TELLING})$")).cast("int")).alias("told"),
                   F.sum(F.col("word").isin(*KINDS).cast("int")).alias("same"),
                   F.first("telling").alias("telling"), F.first("kinds").alias("kinds"))
              .filter("told = telling and same = kinds")
              .select("path", (-F.col("template")).alias("template"), "score", "license"))
    # The 3-clause BSD licence begins like the one with two clauses.
    name = F.when((F.col("best.license") == "BSD-2-Clause") & F.col("third"), "BSD-3-Clause").otherwise(
        F.col("best.license"))
    return (scored.filter(F.col("score") >= least).unionByName(tags).groupBy("path")
            .agg(F.max(F.struct(F.round("score", 12).alias("score"), "template", "license")).alias("best"),
                 F.max(F.col("license") == "BSD-3-Clause").alias("third"))
            .select("path", name.alias("license"), "best.score"))


def file_licenses(files: DataFrame, least: float = 0.7) -> DataFrame:
    """The licence of every file: ``path``, ``license``, ``score``, ``origin``, ``folder``.

    ``files`` has ``path`` (folders separated by ``/``) and ``text``; other columns are
    ignored.  ``origin`` is ``notice`` for a file's own notice and ``folder`` for one taken
    from the licence file in ``folder``; both are NULL without a licence.  NULL and
    empty texts have no notice.  Rows without a path are left out, and rows with the same
    path count as one file that has all their notices.
    """
    staging = Staging(files.sparkSession, "licenses")
    files = files.select("path", "text").filter("path is not null")
    folder_of = F.regexp_replace(F.regexp_replace("path", r"[^/]*$", ""), r"/$", "")
    notices = staging.save(scan_notices(files, least))
    paths = files.select("path").distinct().withColumn("folder", folder_of)

    licensed = (notices.filter(F.regexp_like("path", F.lit(LICENSE_FILE)))
                .withColumn("above", folder_of).groupBy("above")
                .agg(F.max(F.struct("score", "license")).alias("given")))
    # Each folder looks at itself, then at every folder above it up to the root ("").
    parts = F.split("folder", "/")
    above = (paths.select("folder").distinct()
             .select("folder", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"))
             .withColumn("above", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/")))
    nearest = staging.save(above.join(licensed, "above").groupBy("folder").agg(
        F.max(F.struct("depth", "above", "given")).alias("nearest")))

    own = F.col("license").isNotNull()
    taken = F.col("nearest.given")
    return (paths.join(notices, "path", "left").join(nearest, "folder", "left").select(
        "path", F.coalesce("license", taken["license"]).alias("license"),
        F.coalesce("score", taken["score"]).alias("score"),
        F.when(own, "notice").when(F.col("nearest").isNotNull(), "folder").alias("origin"),
        F.when(~own, F.col("nearest.above")).alias("folder")))
