"""Find license notices in texts by MinHash over overlapping windows, verified by containment.

Texts and license templates are seen as runs of three words. Every window of a few words gets one
MinHash value per band; a text is compared with the templates that share a band value with one of
its windows. Bands have a single value, so a window that shares a part s of a template window's
runs meets it with probability 1 - (1 - s) ^ BANDS, above 0.999 for half of them. Templates shorter
than a window are met by each of their runs instead. A template is reported if the text contains
enough of its runs, counted exactly.

All work is done by column expressions. Only texts with a word that no notice does without are cut
into windows; these words are derived from the templates so that this loses nothing (see
``anchor_words``).
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookback.session import materialize

RUN_WORDS = 3
WINDOW_WORDS = 8
WINDOW_RUNS = WINDOW_WORDS - RUN_WORDS + 1
BANDS = 10
#: Share of a notice's word runs that a text must hold. Short notices differ in one word, a version
#: say, so for them it means all runs.
CONTAINMENT = 0.9

#: Usual notices of common licenses: clauses, file headers, titles, and SPDX lines up to where the
#: versions of one license part.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License 2.0",
        "Apache License Version 2.0, January 2004",
        "SPDX-License-Identifier: Apache-2.0",
        "under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License",
        "licensed under the MIT License",
        "The MIT License (MIT)",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "BSD": [
        "licensed under the BSD License",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistribution and use of this software in source and binary forms, with or without modification, are permitted",
        "This software is provided by the regents and contributors \"as is\" and any express or implied warranties",
        "This software is provided by the author \"as is\" and any express or implied warranties",
        "This software is provided by the author and contributors \"as is\" and any express or implied warranties",
        "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties",
    ],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2",
        "GNU General Public License Version 2, June 1991",
        "SPDX-License-Identifier: GPL-2.0",
        "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "GNU General Public License Version 3, 29 June 2007",
        "SPDX-License-Identifier: GPL-3.0",
        "under the terms of the GNU General Public License version 3 as published by the Free Software Foundation",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; version 3 of the License",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "LGPL": [
        "licensed under the GNU Lesser General Public License",
        "GNU Lesser General Public License Version",
        "SPDX-License-Identifier: LGPL",
        "under the terms of the GNU Library General Public License",
        "under the terms of the GNU Lesser General Public License",
    ],
    "AGPL-3.0": [
        "licensed under the GNU Affero General Public License",
        "GNU Affero General Public License Version 3",
        "SPDX-License-Identifier: AGPL-3.0",
        "under the terms of the GNU Affero General Public License",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "licensed under the Mozilla Public License",
    ],
    "ISC": [
        "licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "Unlicense": ["SPDX-License-Identifier: Unlicense", "This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["SPDX-License-Identifier: CC0-1.0", "CC0 1.0 Universal", "licensed under CC0 1.0"],
    "CC-BY-4.0": ["licensed under CC BY 4.0", "SPDX-License-Identifier: CC-BY-4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["licensed under CC BY-SA 4.0", "SPDX-License-Identifier: CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-NC-4.0": ["licensed under CC BY-NC 4.0", "SPDX-License-Identifier: CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-ND-4.0": ["licensed under CC BY-ND 4.0", "SPDX-License-Identifier: CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International"],
}
#: Between the licenses of one SPDX line, as in "Apache-2.0 OR (MIT AND ISC)".
_SPDX_NEXT = r"\s(?:AND|OR)\s(?<=SPDX-License-Identifier:[^\n]{0,1000})"


def _notice_runs(notice: str) -> set[tuple[str, ...]]:
    words = "".join(c if c.isalnum() else " " for c in notice.lower()).split()
    return {tuple(words[i : i + RUN_WORDS]) for i in range(len(words) - RUN_WORDS + 1)}


def anchor_words(notices: list[str], containment: float) -> list[str]:
    """A few words of which every text has one that contains enough of any notice.

    Without them, a text can only have runs that hold none of them; words are added until these are
    too few in every notice. Long words come first, as few other texts have them.
    """
    anchors: list[str] = []
    every = [_notice_runs(notice) for notice in notices]
    open_ = [(len(runs), runs) for runs in every if runs]
    while open_ := [(n, runs) for n, runs in open_ if runs and len(runs) >= containment * n]:
        gain = Counter(word for _, runs in open_ for word in {word for run in runs for word in run})
        anchors.append(max(gain, key=lambda word: (len(word) >= 6, gain[word], len(word), word)))
        open_ = [(n, {run for run in runs if not any(anchors[-1] in word for word in run)}) for n, runs in open_]
    return anchors


ANCHORS = anchor_words([notice for notices in TEMPLATES.values() for notice in notices], CONTAINMENT)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def _runs(words: Column) -> Column:
    """Hashes of every three consecutive words, in order."""
    last = F.size(words) - RUN_WORDS + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.array_join(F.slice(words, i, RUN_WORDS), " ")))).otherwise(F.array().cast("array<long>"))


def _bands(window: Column) -> Column:
    """The MinHash value of a window in every band."""
    least = [F.array_min(F.transform(window, lambda x: F.xxhash64(x, F.lit(band)))) for band in range(BANDS)]
    return F.array(*[F.struct(F.lit(band).alias("band"), x.alias("least")) for band, x in enumerate(least)])


def _meetings(texts: DataFrame, *keys: str) -> DataFrame:
    """(keys, meet): the band values of all overlapping windows of ``runs``."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("runs") - WINDOW_RUNS + 1, F.lit(1)))
    windows = texts.select(*keys, F.explode(F.transform(starts, lambda i: F.slice("runs", i, WINDOW_RUNS))).alias("window"))
    return windows.select(*keys, F.explode(_bands(F.col("window"))).alias("meet"))


def _short_meetings(texts: DataFrame, runs: str | Column, *keys: str) -> DataFrame:
    """(keys, meet): single runs in the place of band values, for templates shorter than a window."""
    return texts.select(*keys, F.explode(runs).alias("run")).select(*keys, F.struct(F.lit(-1).alias("band"), F.col("run").alias("least")).alias("meet"))


def _templates(docs: DataFrame, templates: dict[str, list[str]]) -> DataFrame:
    rows = [(name, n, text) for name, texts in templates.items() for n, text in enumerate(texts)]
    table = docs.sparkSession.createDataFrame(rows, "license string, notice int, text string")
    return materialize(table.select("license", "notice", _runs(_words(F.col("text"))).alias("runs")))


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, license, containment) for each license whose notice a document contains.

    ``containment`` is the largest share of one notice's word runs that the text holds. Documents
    without a notice, null and empty texts give no row. Repeated rows give one row per license;
    so do different texts with one doc_id. Templates need at least three words.
    """
    known = _templates(docs, templates)
    anchors = anchor_words([notice for notices in templates.values() for notice in notices], containment)
    likely = docs.where(F.col("text").rlike("(?iu)" + "|".join(anchors)))
    text = F.when(F.col("text").contains("SPDX-License-Identifier:"), F.regexp_replace("text", _SPDX_NEXT, " SPDX-License-Identifier: ")).otherwise(F.col("text"))
    # Stored before each step that looks at every word, or Spark would split the text anew for each.
    likely = materialize(likely.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words(text).alias("words")))
    likely = materialize(likely.select("row", "doc_id", _runs(F.col("words")).alias("runs")))
    short = known.where(F.size("runs") < WINDOW_RUNS)
    index = _meetings(known.where(F.size("runs") >= WINDOW_RUNS), "license", "notice").union(_short_meetings(short, "runs", "license", "notice")).distinct()
    sought = short.agg(F.array_distinct(F.flatten(F.collect_list("runs"))).alias("sought"))
    single = _short_meetings(likely.crossJoin(F.broadcast(sought)), F.array_intersect("runs", "sought"), "row")
    met = _meetings(likely, "row").union(single).join(F.broadcast(index), "meet").select("row", "license", "notice").distinct()
    wanted = known.select("license", "notice", F.array_distinct("runs").alias("wanted"))
    return (
        met.join(likely, "row")
        .join(F.broadcast(wanted), ["license", "notice"])  # as large as ``templates``
        .withColumn("containment", F.size(F.array_intersect("wanted", "runs")) / F.size("wanted"))
        .where(F.col("containment") >= containment)
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"))
    )


def anchored_share(notice: str) -> float:
    """The share of a notice's word runs that hold an anchor word.

    Above 1 - CONTAINMENT, no text without any anchor can contain the notice.
    """
    runs = _notice_runs(notice)
    return sum(any(a in w for w in run for a in ANCHORS) for run in runs) / len(runs)
