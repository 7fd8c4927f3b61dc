"""Licence notices in texts: a trained paragraph classifier, confirmed against templates.

Everything that reads texts is a DataFrame expression or one of Spark's own
feature transformers; the classifier is fitted by Spark's library on a bounded
sample.
"""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import cut

UNKNOWN = "none"
WEIGHTS = 1 << 13

#: Notices by which works state a licence, by family.
TEMPLATES = {
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Affero General Public License, version 3.",
        "Distributed under the terms of the GNU Affero General Public License v3.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the 3-clause BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "GPL": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "This work is licensed under the GNU General Public License, version 3.",
        "Distributed under the terms of the GNU General Public License v2.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Distributed under the terms of the GNU Lesser General Public License v3.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "Distributed under the terms of the Mozilla Public License v1.1.",
    ],
    "Public domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has dedicated all copyright to the public domain under CC0 1.0.",
    ],
    "Reserved": ["Copyright (c) 2024 Example Ltd. All rights reserved.", "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential."],
}
#: SPDX identifiers by family.  Those of the GNU licences also come with an ending.
IDENTIFIERS = {
    "AGPL": "AGPL-1.0 AGPL-3.0",
    "Apache": "Apache-1.0 Apache-1.1 Apache-2.0",
    "BSD": "0BSD BSD-1-Clause BSD-2-Clause BSD-2-Clause-FreeBSD BSD-2-Clause-NetBSD BSD-2-Clause-Patent BSD-2-Clause-Views BSD-3-Clause BSD-3-Clause-Attribution BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-3-Clause-Modification BSD-4-Clause BSD-4-Clause-UC BSD-Source-Code",
    "CC-BY": "CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0",
    "CC-BY-NC": " ".join(f"CC-BY-NC{x}-{v}" for x in ("", "-SA", "-ND") for v in ("1.0", "2.0", "2.5", "3.0", "4.0")) + " CC-BY-ND-NC-1.0",
    "CC-BY-SA": "CC-BY-SA-1.0 CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0",
    "GPL": "GPL-1.0 GPL-2.0 GPL-3.0",
    "LGPL": "LGPL-2.0 LGPL-2.1 LGPL-3.0",
    "MIT": "MIT MIT-0 MIT-advertising MIT-CMU MIT-feh MIT-Modern-Variant MIT-open-group X11",
    "MPL": "MPL-1.0 MPL-1.1 MPL-2.0 MPL-2.0-no-copyleft-exception",
    "Public domain": "CC0-1.0 CC-PDDC PDDL-1.0 Unlicense",
}
_ENDINGS = {"AGPL": ("", "+", "-only", "-or-later"), "GPL": ("", "+", "-only", "-or-later"), "LGPL": ("", "+", "-only", "-or-later")}
_EXPRESSION = r"(?i)SPDX-License-Identifier\s*:\s*(\(*[a-z0-9.+-]+\)*(?:\s+(?:AND|OR|WITH)\s+\(*[a-z0-9.+-]+\)*)*)"
#: Ordinary sentences that use the words of licences.
OTHERS = [
    "He lost his driving license after the accident and had to take the bus to work.",
    "The public library was released from the old contract, and the terms were fair.",
    "The committee granted permission to use the hall free of charge on Sundays.",
    "Software engineers work with source code and documentation every day.",
]


def words(paragraph: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.filter(F.split(F.lower(paragraph), r"[\s,;:\"()!?*/]+|\.(?=\s|$)"), lambda w: w != "")


def ngrams(own: Column) -> Column:
    """All words, and all pairs of neighbours."""

    def both(w: Column) -> Column:
        pairs = F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(w, F.filter(pairs, lambda x: x.isNotNull()))

    # An array of one binds the words to a name, so they are split once.
    return F.transform(F.array(own), both)[0]


def examples(seed: int = 1, copies: int = 12) -> list[tuple[str, str]]:
    """Templates and their variants with words left out or other words around them."""
    draw, found = random.Random(seed), []
    filler = " ".join(OTHERS).split()
    for family, texts in [*TEMPLATES.items(), (UNKNOWN, OTHERS)]:
        for text in texts:
            found.append((family, text))
            for _ in range(copies):
                kept = [w for w in text.split() if draw.random() > 0.1]
                around = [draw.choice(filler) for _ in range(draw.randrange(6))]
                found.append((family, " ".join([*around, *kept] if draw.random() < 0.5 else [*kept, *around])))
    return found


def fit(paragraphs: DataFrame, sample: int = 4000, precision: float = 0.99) -> tuple[PipelineModel, list[str], float]:
    """The classifier, its families, and the lowest probability at which a notice is trusted.

    It learns from the templates' variants and, as paragraphs of no family,
    about ``sample`` of the corpus that mention no licence.  The threshold is
    where predictions on held-out examples are right often enough.
    """
    spark = paragraphs.sparkSession
    families = [*sorted(TEMPLATES), UNKNOWN]
    told = spark.createDataFrame([(float(families.index(f)), t) for f, t in examples()], "label double, paragraph string")
    plain = paragraphs.where(~F.col("paragraph").rlike(r"(?i)licen[sc]|copyright|copying|permission|redistribut|public domain"))
    ordinary = plain.limit(sample).select(F.lit(float(families.index(UNKNOWN))).alias("label"), "paragraph")
    rows = cut(told.unionByName(ordinary).withColumn("ngrams", ngrams(words(F.col("paragraph")))))
    rows = rows.withColumn("held", F.pmod(F.xxhash64("paragraph"), F.lit(10)) < 3)
    hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=WEIGHTS, binary=True)
    model = LogisticRegression(family="multinomial", maxIter=15, regParam=0.001).fit(hashing.transform(rows.where("not held")))
    fitted = PipelineModel([hashing, model])
    top = F.array_max(vector_to_array("probability"))
    scored = fitted.transform(rows.where("held")).where(F.col("prediction") != families.index(UNKNOWN))
    buckets = scored.groupBy(F.floor(top * 50).alias("score")).agg(F.sum((F.col("prediction") == F.col("label")).cast("int")).alias("right"), F.count("*").alias("all"))
    least, right, total = 0.5, 0, 0
    for row in sorted(buckets.collect(), key=lambda r: -r.score):
        right, total = right + row.right, total + row["all"]
        if right < precision * total:
            least = max(least, (row.score + 1) / 50)
            break
    return fitted, families, min(least, 0.9)


def likeness(family: Column, own: Column) -> Column:
    """How much of the family's best template the n-grams hold, or the template of them: the larger share."""
    known = F.create_map(*[x for name, texts in TEMPLATES.items() for x in (F.lit(name), F.array(*[F.array_distinct(ngrams(words(F.lit(t)))) for t in texts]))])

    def share(template: Column) -> Column:
        return F.size(F.array_intersect(template, own)) / F.least(F.size(template), F.size(F.array_distinct(own)))

    return F.array_max(F.transform(F.element_at(known, family), share))


def identified(paragraph: Column) -> Column:
    """The families that a paragraph's SPDX line names; none where it has no such line."""
    known = [(i + e, f) for f, all_ in IDENTIFIERS.items() for i in all_.split() for e in _ENDINGS.get(f, ("",))]
    family = F.create_map(*[F.lit(x) for i, f in known for x in (i.lower(), f)])
    named = F.transform(words(F.regexp_extract(paragraph, _EXPRESSION, 1)), lambda w: F.try_element_at(family, w))
    found = F.array_distinct(F.filter(named, lambda f: f.isNotNull()))
    return F.when(F.contains(F.lower(paragraph), F.lit("spdx-license-identifier")), found).otherwise(F.array().cast("array<string>"))


def find_notices(docs: DataFrame, similarity: float = 0.6, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, paragraph, family, probability, similarity, notice)`` for each paragraph that states a licence.

    Paragraphs end at line breaks and count from 0.  One is reported when the
    classifier names a family with enough confidence and a template of that
    family confirms it.  An SPDX line names its licences itself, so it is
    reported with certainty, once for each family.  Null and empty texts have no paragraphs with words;
    repeated rows are reported each.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.posexplode(F.split(F.col(text).cast("string"), "\n", -1)).alias("place", "paragraph"))
    rows = rows.where(F.trim("paragraph") != "")
    model, families, least = fit(rows)
    scored = model.transform(rows.withColumn("stated", identified(F.col("paragraph"))).withColumn("ngrams", ngrams(words(F.col("paragraph")))))
    sure = F.size("stated") > 0
    # Over one half, the likeliest family is the prediction; asked in one piece, so each paragraph is scored once.
    named = scored.where(sure | (F.array_max(F.slice(vector_to_array("probability"), 1, len(TEMPLATES))) >= least))
    predicted = F.element_at(F.array(*map(F.lit, families)), F.col("prediction").cast("int") + 1)
    found = named.select(
        "doc_id", F.col("place").alias("paragraph"), F.explode(F.when(sure, F.col("stated")).otherwise(F.array(predicted))).alias("family"),
        F.when(sure, 1.0).otherwise(F.array_max(vector_to_array("probability"))).alias("probability"), sure.alias("sure"), "ngrams", F.col("paragraph").alias("notice"),
    ).withColumn("similarity", F.when(F.col("sure"), 1.0).otherwise(likeness(F.col("family"), F.col("ngrams"))))
    return found.where(F.col("similarity") >= similarity).select("doc_id", "paragraph", "family", "probability", "similarity", "notice")
