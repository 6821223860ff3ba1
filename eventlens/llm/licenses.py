"""Find licence notices anywhere in documents.

Windows of a text are compared with templates of licence notices by the Dice
coefficient of their word bigrams, after case, punctuation and spacing are
levelled.  A window has as many words as its template and may run across line
ends, so wrapped notices and notices within a paragraph are found as well.

Size bounds keep the comparisons few.  A text must have enough of a template's
bigrams at all, and a window is only compared if enough of them lie within its
length.  Everything runs in built-in functions on one document at a time, and
document texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.columns import bound, literal_table
from eventlens.sources.tables import read_table

#: Wordings of common notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "CC-BY-NC-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "proprietary": ["All rights reserved."],
}


def _bigrams(text: Column) -> Column:
    """Hashes of the pairs of neighbouring words, in order."""
    level = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    pairs = lambda w: F.transform(F.slice(w, 1, F.size(w) - 1), lambda x, i: F.xxhash64(x, F.get(w, i + 1)))
    return bound(F.split(level, " "), pairs)


def license_templates(spark: SparkSession, templates: dict[str, list[str]]) -> DataFrame:
    """``license``, ``length`` (bigrams) and the distinct ``wanted`` bigrams of every template of two words or more."""
    rows = [{"license": name, "template": text} for name, texts in templates.items() for text in texts]
    grams = literal_table(spark, rows, "license:string,template:string").select("license", _bigrams(F.col("template")).alias("g"))
    return grams.where("size(g) > 0").select("license", F.size("g").alias("length"), F.array_distinct("g").alias("wanted"))


def _windows(known: Column, grams: Column, places: Column, similarity: float) -> Column:
    """The windows of a text that are similar enough to the template ``known``, as structs.

    ``places`` are the positions of bigrams that occur in any template.  A window starts at one of the template.
    """
    wanted, length = known["wanted"], known["length"]
    # Dice >= s needs 2 * common >= s * (common + wanted), so at least s / (2 - s) of the wanted bigrams.
    least = F.ceil(F.size(wanted) * (similarity / (2 - similarity)) - 1e-9).cast("int")

    def compared(own: Column) -> Column:
        starts = F.filter(own, lambda at, i: F.get(own, i + least - 1) - at < length)
        return F.transform(starts, lambda at: bound(F.array_distinct(F.slice(grams, at + 1, length)), lambda has: F.struct(
            (2 * F.size(F.array_intersect(has, wanted)) / (F.size(has) + F.size(wanted))).alias("similarity"),
            length.alias("length"),
            known["license"].alias("license"),
            at.alias("word"),
        )))

    own = F.filter(places, lambda at: F.array_contains(wanted, F.get(grams, at)))
    return F.filter(bound(own, compared), lambda w: w["similarity"] >= similarity)


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, similarity: float = 0.8) -> DataFrame:
    """One row per document and licence found: ``doc_id``, ``license``, best ``similarity``, its first ``word`` and ``n_notices``.

    ``word`` counts the words of the text from 0.  Where similar windows
    overlap, they are one notice.  It counts for the licence of the most
    similar window, then of the longest, then of the first by name.

    Null and empty texts and texts of one word have no licence.  Texts of any
    length are scanned whole.  Repeated rows count once.  Other columns are
    ignored, whatever their names, and an empty table gives an empty result.
    """
    known = license_templates(docs.sparkSession, templates).collect()  # from the parameter alone
    numbers = lambda values: F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
    table = F.array(*[
        F.struct(F.lit(t.license).alias("license"), F.lit(t.length).alias("length"), numbers(t.wanted).alias("wanted"))
        for t in known
    ])
    anywhere = sorted({gram for t in known for gram in t.wanted})

    # A filter on an exploded column keeps Spark from computing the bigrams again for each later use.
    texts = docs.select("doc_id", F.explode(F.array(_bigrams(F.col("text")))).alias("grams"))
    positions = F.filter(F.transform("grams", lambda g, i: F.when(g.isin(anywhere), i)), lambda i: i.isNotNull())
    places = texts.select("doc_id", "grams", F.explode(F.array(positions)).alias("places")).where("size(places) > 0")
    seen = lambda has: F.filter(
        table, lambda t: F.size(F.array_intersect(has, t["wanted"])) >= F.size(t["wanted"]) * (similarity / (2 - similarity)) - 1e-9
    )
    likely = bound(F.array_distinct(F.transform("places", lambda at: F.get("grams", at))), seen)
    candidates = places.select("doc_id", "grams", "places", F.explode(likely).alias("known"))
    windows = candidates.select(
        "doc_id", F.inline(_windows(F.col("known"), F.col("grams"), F.col("places"), similarity))
    ).distinct()

    # A window beside a more similar one of its own template is the same notice, moved by a few words.
    moved = Window.partitionBy("doc_id", "license", "length").orderBy("word")
    near = lambda side: (F.abs(side("word").over(moved) - F.col("word")) < F.col("length")) & (
        side("similarity").over(moved) > F.col("similarity")
    )
    peaks = windows.withColumn("_moved", F.coalesce(near(F.lag), F.lit(False)) | F.coalesce(near(F.lead), F.lit(False)))
    in_text = Window.partitionBy("doc_id").orderBy("word", F.desc("length"), "license")
    before = F.max(F.col("word") + F.col("length")).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    notices = (
        peaks.where("not _moved")
        .withColumn("_new", F.when(before > F.col("word"), 0).otherwise(1))
        .withColumn("_notice", F.sum("_new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "_notice")
        .agg(F.min(F.struct(-F.col("similarity"), -F.col("length"), "license", "word")).alias("best"))
        .select("doc_id", F.col("best.license").alias("license"), F.col("best.col1").alias("order"), F.col("best.word").alias("word"))
    )
    return (
        notices.groupBy("doc_id", "license")
        .agg(F.min(F.struct("order", "word")).alias("first"), F.count("*").alias("n_notices"))
        .select("doc_id", "license", (-F.col("first.order")).alias("similarity"), "first.word", "n_notices")
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents of the table ``documents``."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
