"""Finds licence notices in documents with a trained classifier of passages, in DataFrame operations only.

A sparse logistic regression over the words and word pairs of a passage tells how likely it gives notice of each
licence family, of a licence that isn't known here, or of none. It learns from notices in many wordings, each put
into passages of the corpus, and from passages without one. Some of these are held back to calibrate how sure the
classifier must be of each family. Every passage of every document is classified. What the classifier names is then
compared with the family's own notices: what agrees is confirmed, the rest is told apart. Punctuation, case and line
breaks never matter.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import pairwise, product
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Family(NamedTuple):
    """The names that follow `under the` or the like in short notices, and longer notices.

    Of a longer notice, the parts in brackets must be there word for word, and SIMILARITY of its terms in all.
    """

    names: tuple[str, ...]
    texts: tuple[str, ...] = ()


NOTICES = {
    "Apache-2.0": Family(
        ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache Version 2.0"),
        ("[Apache License Version 2.0, January 2004]",),
    ),
    "BSD-3-Clause": Family(
        ("BSD-style license", "BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"),
        (
            "Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote "
            "products derived from this software without specific prior written permission]",
        ),
    ),
    "CC-BY-NC-4.0": Family(("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0")),
    "CC-BY-SA-4.0": Family(("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0")),
    "GPL-3.0": Family(
        ("GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL version 3", "GNU GPL v3", "GNU GPLv3",
         "GPL version 3", "GPLv3", "GPL v3", "GPL 3.0"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU General Public "
            "License as published by] the Free Software Foundation, either [version 3 of the License], or (at your option) any "
            "later version.",
            "[GNU General Public License Version 3, 29 June 2007]",
        ),
    ),
    "MIT": Family(
        ("MIT License",),
        (
            "[License: MIT]",
            "[License-Identifier: MIT]",
            "[licensed under MIT]",
            "[Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files] (the \"Software\"), to deal in the Software without restriction",
        ),
    ),
    "MPL-2.0": Family(
        ("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL v2.0"),
    ),
}
#: What the classifier's class for all other licences is called.
UNKNOWN = "unknown"
#: Licences of no family above, from which the classifier learns what notices of unknown licences look like.
OTHER_LICENSES = (
    "Artistic License 2.0", "Boost Software License 1.0", "CC BY-NC-SA 4.0", "CC BY-ND 4.0", "Eclipse Public License 2.0",
    "European Union Public Licence", "GNU Lesser General Public License", "ISC License", "Microsoft Public License",
    "Open Data Commons License", "Python Software Foundation License", "SIL Open Font License", "zlib License",
    "commercial license", "following license", "proprietary license", "license of the author",
)
#: Wordings in which a notice may name its licence.
WORDINGS = (
    "licensed under the {}", "licensed under {}", "released under the {}", "this work is licensed under the {}", "available under {}",
    "distributed under the terms of the {}", "use of this source code is governed by the {}", "license: {}", "see the {} for details",
    "you may use this file under the {}", "published under the conditions of the {}", "everything here is covered by the {}",
    "spdx license identifier: {}",
)
#: Texts that use a notice's words without giving one.
OTHER_USES = (
    "a licensed plumber", "a license for the students", "lost the driving license", "license plates", "under the terms of the treaty",
    "released under the bridge", "general public", "the public license office", "available under the table", "version 3 of the story",
    "see the details", "distributed to the public", "this work is governed by the state", "creative work in common", "version 2",
)
#: What stands before a licence's name where a notice is given, in words without punctuation.
LEADS = "(?:(?:under|governed by|terms of|conditions of)(?: (?:the|a|an|terms|and|conditions|of))*|license identifier|license)"
FEATURES = 1 << 15
#: The classifier learns from up to so many passages of the corpus, each without a notice and with some different ones.
EXAMPLES, NOTICES_EACH = 2000, 3
SIMILARITY = 0.8
#: The words of a passage, and of the overlap of two in a longer paragraph, which is more than most notices have.
PASSAGE, OVERLAP = 128, 48
#: The share of errors among the passages held back: notices missed where a text can confirm them, and false ones elsewhere.
ERRORS = 0.01
#: How sure the classifier must be at least of what no notice confirms.
SURE = 0.9


def _words(notice: str) -> list[str]:
    return re.findall(r"[^\W_]+", notice.lower())


def _terms(words: list[str]) -> list[str]:
    return sorted({*words, *map(" ".join, pairwise(words))})


def terms(words: Column) -> Column:
    """The words, and the pairs of neighbouring words."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.concat(words, F.zip_with(F.slice(words, F.lit(1), F.size(following)), following, lambda a, b: F.concat_ws(" ", a, b)))


def gives_notice(family: Family) -> Column:
    """Whether a passage, with its `line` of words between blanks and its `terms`, holds a notice of the family."""
    names = "|".join(" ".join(_words(name)) for name in family.names)
    found = F.col("line").rlike(f" {LEADS} (?:{names}) ")
    for text in family.texts:
        known = _terms(_words(text))
        alike = F.size(F.array_intersect("terms", F.lit(known))) >= SIMILARITY * len(known)
        parts = (F.contains("line", F.lit(f" {' '.join(_words(part))} ")) for part in re.findall(r"\[(.*?)\]", text))
        found |= reduce(Column.__and__, parts) & alike
    return found


def passages(docs: DataFrame, document: str, text: str) -> DataFrame:
    """The `words` of all passages. Paragraphs end at blank lines; long ones are cut into several passages."""
    # Generated rows keep the optimiser from repeating the work in each expression that reads them.
    low = docs.select(docs[document].alias("document"), F.explode(F.split(F.lower(docs[text]), r"\n[^\S\n]*\n")).alias("text"))
    words = F.filter(F.split("text", r"[^\p{L}\p{N}]+"), lambda word: word != "")
    words = low.select("document", F.explode(F.array(words)).alias("all")).filter(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - OVERLAP, F.lit(1)), F.lit(PASSAGE - OVERLAP))
    return words.select("document", "all", F.explode(starts).alias("at")).select("document", F.slice("all", F.col("at"), F.lit(PASSAGE)).alias("words"))


def known_notices(notices: dict[str, Family]) -> list[tuple[list[str], int]]:
    """The words of notices in all wordings, with the number of their class: 0 for none, the last for unknown ones."""
    found = [(text, 0) for text in OTHER_USES]
    for number, name in enumerate(sorted(notices), 1):
        family = notices[name]
        found += [(wording.format(own), number) for wording, own in product(WORDINGS, family.names)]
        found += [(text, number) for text in family.texts for _ in WORDINGS]
    found += [(wording.format(own), len(notices) + 1) for wording, own in product(WORDINGS, OTHER_LICENSES)]
    return [(_words(text), label) for text, label in found]


def examples(docs: DataFrame, document: str, text: str, notices: dict[str, Family], count: int) -> DataFrame:
    """Passages to learn from: `terms`, `label` and `held_back`.

    Up to `count` passages come from documents drawn by a hash, without those that speak of licences. Each is an
    example of none, and again with one of several notices put into it. The notices by themselves are examples too,
    and never held back.
    """
    drawn = F.xxhash64(docs[document], docs[text]) / 2.0**64 + 0.5 < count / max(docs.count(), 1)
    place = F.xxhash64("words")
    some = passages(docs.filter(drawn), document, text).select("words", place.alias("key"))
    some = some.filter(~F.exists("words", lambda word: word.rlike("^(licen|copyright)"))).orderBy("key").limit(count)
    own = known_notices(notices)
    rows = [(number, words, label) for number, (words, label) in enumerate(own)]
    own = docs.sparkSession.createDataFrame(rows, "number int, notice array<string>, label int")
    some = some.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(NOTICES_EACH))))
    number = F.when(F.col("turn") > 0, F.pmod(F.xxhash64("key", "turn"), F.lit(len(rows))))
    some = some.withColumn("number", number).join(F.broadcast(own), "number", "left")
    spot = F.pmod(F.xxhash64("key", "number"), F.size("words") + 1).cast("int")
    before, behind = F.slice("words", F.lit(1), spot), F.slice("words", spot + 1, F.size("words"))
    mixed = F.concat(before, F.coalesce("notice", F.array().cast("array<string>")), behind)
    held_back = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(5)) == 0
    mixed = some.select(mixed.alias("words"), F.coalesce("label", F.lit(0)).alias("label"), held_back.alias("held_back"))
    together = mixed.union(own.select("notice", "label", F.lit(False)))
    return together.select(terms(F.col("words")).alias("terms"), "label", "held_back")


def threshold(scored: list[tuple[float, bool]], errors: float = ERRORS) -> float:
    """The lowest probability above which at most a share `errors` of the scored passages is wrong."""
    ranked = sorted(scored, reverse=True)
    lowest, wrong = ranked[0][0] if ranked else 0.5, 0
    for number, (sure, right) in enumerate(ranked, 1):
        wrong += not right
        following = ranked[number][0] if number < len(ranked) else 0.0
        if following < sure and wrong <= errors * number:
            lowest = following
    return lowest


def reach(scored: list[tuple[float, bool]], errors: float = ERRORS) -> float:
    """The highest probability below which at most a share `errors` of the right passages lies; 0.05 at most."""
    right = sorted(sure for sure, right in scored if right)
    return min(right[int(errors * len(right))] / 2, 0.05) if right else 0.05


def find_licenses(
    docs: DataFrame, document: str = "doc_id", text: str = "text", notices: dict[str, Family] = NOTICES, count: int = EXAMPLES
) -> DataFrame:
    """One row per row of `docs`: its id, `licenses` and `unconfirmed`, both in order.

    `licenses` are the families that the classifier finds likely enough in a passage which also holds one of the
    family's notices; a passage may give notice of several. `unconfirmed` are those that it is sure of by itself
    where no notice agrees, and `unknown` for licences of no family. Rows with equal ids share their licences; NULL
    and empty texts have none.
    """
    names = sorted(notices)
    hashing = HashingTF(numFeatures=FEATURES, inputCol="terms", outputCol="features", binary=True)
    # So few rows that one task learns from them faster than many.
    known = hashing.transform(examples(docs, document, text, notices, count)).coalesce(1).cache()
    model = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=60, family="multinomial")
    model = model.fit(known.filter("NOT held_back")).setRawPredictionCol("").setPredictionCol("")
    likely = F.explode(F.array(vector_to_array("probability"))).alias("likely")
    tried = model.transform(known.filter("held_back")).select("label", likely).collect()
    known.unpersist()
    # How likely a class is as against none, so that two families in a passage don't stand in each other's way.
    classes = range(1, len(names) + 2)
    scored = [[(row["likely"][k] / (row["likely"][k] + row["likely"][0]), row["label"] == k) for row in tried if row["label"] in (0, k)] for k in classes]
    least, certain = [reach(own) for own in scored], [max(threshold(own), SURE) for own in scored]

    own = passages(docs, document, text)
    judged = model.transform(hashing.transform(own.withColumn("terms", terms(F.col("words"))))).select("document", "words", likely)
    enough = [F.col("likely")[k] > least[k - 1] * (F.col("likely")[k] + F.col("likely")[0]) for k in classes]
    named = judged.filter(reduce(Column.__or__, enough)).select("document", "likely", F.explode(F.array("words")).alias("words"))
    line = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    named = named.select("document", "likely", F.inline(F.array(F.struct(line.alias("line"), terms(F.col("words")).alias("terms")))))
    given = F.explode(F.array(F.array(*(gives_notice(notices[name]) for name in names)))).alias("given")
    named = named.select("document", "likely", given)
    confirmed = [F.when(F.col("given")[k] & enough[k], F.lit(name)) for k, name in enumerate(names)]
    alone = ~F.exists("given", lambda one: one)
    sure = [F.when(alone & (F.col("likely")[k] > certain[k - 1]), F.lit(name)) for k, name in enumerate([*names, UNKNOWN], 1)]
    found = named.select("document", F.array_compact(F.array(*confirmed)).alias("licenses"), F.array_compact(F.array(*sure)).alias("unconfirmed"))
    found = found.filter("size(licenses) + size(unconfirmed) > 0").groupBy("document").agg(
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name) for name in ("licenses", "unconfirmed"))
    )
    found = found.withColumn("unconfirmed", F.array_except("unconfirmed", "licenses"))
    joined = docs.select(docs[document].alias("id")).join(found, F.col("id").eqNullSafe(F.col("document")), "left")
    nothing = F.array().cast("array<string>")
    return joined.select(F.col("id").alias(document), *(F.coalesce(name, nothing).alias(name) for name in ("licenses", "unconfirmed")))
