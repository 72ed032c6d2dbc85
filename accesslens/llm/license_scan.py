"""Licence notices inside documents, by Dice similarity to known notices.

Every sentence of a text is compared with short notices, and passages that start
with a sentence are compared with whole licence texts and file headers of the
same length: the score is the Dice coefficient of their sets of word pairs.  A
template that cannot reach the threshold, by its size or by the pairs that the
text has at all, is never compared, which rules out most texts early.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.sources.tables import read_table

# (licence, notice): the sentences by which texts commonly state a licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
]

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
    "by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
# Headers of source files, and the first paragraph of the MIT licence.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *((licence, _GNU_HEADER.format(name=name, version=version)) for licence, name, version in [
        ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
        ("AGPL-3.0", "Affero General Public License", "3"),
    ]),
]


def license_texts() -> list[tuple[str, str]]:
    """(licence, text): headers and the full texts stored beside this module."""
    stored = sorted((Path(__file__).parent / "licenses").glob("*.txt"))
    return HEADERS + [(path.stem, path.read_text(encoding="utf-8")) for path in stored]


THRESHOLD = 0.8

# Pairs of two of these words are everywhere, so they tell nothing about licences.
_PLAIN_WORDS = set("a an and any are as at be by for from in is it may not of on or that the this to with you".split())

_SENTENCE_END = r"(?<=[.!?])\s+|[\r\n]+"


def _normal_words(text: str) -> list[str]:
    return "".join(letter if letter.isalnum() else " " for letter in text.lower()).split()


def _pairs(words: list[str]) -> list[str]:
    return list(dict.fromkeys(f"{one} {other}" for one, other in zip(words, words[1:])))


def _telling(pairs: list[str]) -> list[str]:
    return [pair for pair in pairs if not set(pair.split()) <= _PLAIN_WORDS]


def _needed(pairs: list[str], threshold: float) -> float:
    """How many telling pairs of a template a passage has at least if it reaches the
    threshold, even if it has all others."""
    return len(pairs) * threshold / (2 - threshold) - (len(pairs) - len(_telling(pairs)))


def _with_telling_pairs(documents: DataFrame, templates: list[list[str]], text: str) -> DataFrame:
    """``documents`` with the distinct telling pairs of the templates in its text."""
    every = ", ".join(f"'{pair}'" for pair in sorted({pair for pairs in templates for pair in _telling(pairs)}))
    found = documents.withColumn("_telling", _pairs_of(_words_of(F.col(text))))
    return found.withColumn("_telling", F.array_distinct(F.expr(f"filter(_telling, pair -> pair in ({every or 'null'}))")))


def _may_hold(pairs: list[str], threshold: float) -> Column:
    """Whether the text can have a passage that reaches the threshold."""
    telling = F.split(F.lit("|".join(_telling(pairs))), "[|]")
    return F.size(F.array_intersect("_telling", telling)) >= _needed(pairs, threshold)


def _joined_words(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _words_of(text: Column) -> Column:
    return F.split(_joined_words(text), " ")


def _pairs_of(words: Column) -> Column:
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, F.lit(1), F.size(following)), following, lambda a, b: F.concat_ws(" ", a, b))


def license_passages(documents: DataFrame, texts: list[tuple[str, str]], threshold: float, text: str) -> DataFrame:
    """``documents`` with a column ``passages``: the passages that reach the
    threshold, in reading order, each as (sentence, license, dice) with the
    sentence it starts with.  Of overlapping ones, the one that shares most word
    pairs with its licence stays.  ``_telling`` has the text's telling pairs."""
    known = [(licence, words, _pairs(words)) for licence, words in ((name, _normal_words(body)) for name, body in texts)]
    nothing = F.array().cast("array<struct<sentence: string, license: string, dice: double>>")
    if not known:
        return documents.withColumn("passages", nothing)
    # Few texts have enough pairs of any template to be looked at closer.
    least = min(_needed(pairs, threshold) for _, _, pairs in known)
    sentences = F.filter(F.split(F.col(text), _SENTENCE_END), lambda s: s.rlike(r"[\p{L}\p{N}]"))
    seen = documents.withColumn("_sentences", F.when(F.size("_telling") >= least, sentences))
    # The words of each sentence, the first one marked, and the places of the marks.
    marked = F.transform("_sentences", lambda s: F.split(F.concat(F.lit("^"), _joined_words(s)), " "))
    seen = seen.withColumn("_words", F.flatten(marked))
    starts = F.filter(F.transform("_words", lambda word, at: F.when(word.startswith("^"), at)), lambda at: at.isNotNull())
    seen = seen.withColumn("_starts", starts).withColumn("_following", _pairs_of(F.transform("_words", lambda word: F.ltrim(word, F.lit("^")))))

    def matches(licence: str, words: list[str], pairs: list[str]) -> Column:
        template = F.split(F.lit("|".join(pairs)), "[|]")

        def compared(start: Column, place: Column) -> Column:
            passage = F.slice("_following", start + 1, F.lit(len(words) - 1))
            return F.struct(
                F.size(F.array_intersect(passage, template)).alias("shared"), F.size(F.array_distinct(passage)).alias("size"),
                start.alias("start"), place.alias("place"),
            )

        def placed(found: Column) -> Column:
            start = found["start"]
            return F.struct(
                found["shared"].alias("shared"), (2 * found["shared"] / (found["size"] + len(pairs))).alias("dice"),
                (-start).alias("before"), (start + len(words)).alias("end"), F.lit(licence).alias("license"),
                F.element_at("_sentences", found["place"] + 1).alias("sentence"),
            )

        scored = F.transform("_starts", compared)
        reached = F.filter(scored, lambda f: 2 * f["shared"] >= threshold * (f["size"] + len(pairs)))
        return F.when(_may_hold(pairs, threshold), F.transform(reached, placed))

    found = F.filter(F.array(*(matches(*template) for template in known)), lambda part: part.isNotNull())
    seen = seen.withColumn("_found", F.when(F.size("_following") > 0, F.sort_array(F.flatten(found), asc=False)))

    def apart(kept: Column, new: Column) -> Column:
        overlaps = F.exists(kept, lambda old: (-old["before"] < new["end"]) & (-new["before"] < old["end"]))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(new)))

    kept = F.aggregate("_found", F.slice("_found", 1, 0), apart)
    ordered = F.array_sort(kept, lambda one, other: other["before"] - one["before"])
    passages = F.transform(ordered, lambda f: F.struct(f["sentence"], f["license"], f["dice"]))
    return seen.select(*documents.columns, F.coalesce(passages, nothing).alias("passages"))


def license_notices(
    documents: DataFrame, templates: list[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD,
    id: str = "doc_id", text: str = "text", texts: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """(doc_id, notices) for every row of ``documents``: ``notices`` lists the
    sentences that reach the threshold in reading order, each as (sentence,
    license, dice) with its most similar licence, the first listed on ties.
    Passages like one of ``texts`` follow, each with its first sentence.

    Case, punctuation and spacing do not count.  Null and empty texts have no
    notices; repeated rows stay repeated; other columns are ignored."""
    known = [(licence, _pairs(_normal_words(notice))) for licence, notice in templates]
    known = [(licence, pairs) for licence, pairs in known if pairs]
    # Two sets can reach the threshold only if neither is much larger.
    ratio = threshold / (2 - threshold)
    least = min([len(pairs) for _, pairs in known], default=0) * ratio
    most = max([len(pairs) for _, pairs in known], default=0) / ratio

    def scored(sentence: Column) -> Column:
        return F.struct(sentence.alias("sentence"), _words_of(sentence).alias("words"))

    # Sizes settle most sentences: n pairs need more than n words, and a set of
    # n different words has at least n - 1 pairs.
    sentences = F.filter(F.split(F.coalesce(text, F.lit("")), _SENTENCE_END), lambda s: F.length(s) > 2 * least)
    sized = F.filter(F.transform(sentences, scored), lambda s: F.size(s["words"]) > least)
    sized = F.filter(sized, lambda s: F.size(F.array_distinct(s["words"])) <= most + 1)

    def paired(found: Column) -> Column:
        return F.struct(found["sentence"].alias("sentence"), F.array_distinct(_pairs_of(found["words"])).alias("pairs"))

    def best(found: Column) -> Column:
        pairs = found["pairs"]
        dice = []
        for place, (licence, template) in enumerate(known):
            size = F.size(pairs)
            fits = (size >= len(template) * ratio) & (size <= len(template) / ratio)
            shared = F.size(F.array_intersect(pairs, F.array(*map(F.lit, template))))
            dice.append(F.struct(
                F.when(fits, 2 * shared / (size + len(template))).otherwise(0.0).alias("dice"),
                F.lit(-place).alias("order"), F.lit(licence).alias("license"),
            ))
        top = F.array_max(F.array(*dice))
        return F.struct(found["sentence"].alias("sentence"), top["license"].alias("license"), top["dice"].alias("dice"))

    if not known:
        empty = F.array().cast("array<struct<sentence: string, license: string, dice: double>>")
        return documents.select(F.col(id).alias("doc_id"), empty.alias("notices"))
    notices = F.transform(F.transform("sized", paired), best)
    texts = license_texts() if texts is None else texts
    rows = documents.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    rows = _with_telling_pairs(rows, [pairs for _, pairs in known] + [_pairs(_normal_words(body)) for _, body in texts], "text")
    may_hold = reduce(Column.__or__, (_may_hold(pairs, threshold) for _, pairs in known))
    rows = rows.withColumn("sized", F.when(may_hold, sized).otherwise(F.array().cast("array<struct<sentence: string, words: array<string>>>")))
    rows = license_passages(rows, texts, threshold, "text")
    rows = rows.select("doc_id", "passages", F.filter(notices, lambda found: found["dice"] >= threshold).alias("notices"))
    # A header on one line is a sentence and a passage; it counts once.
    new = F.filter("passages", lambda p: ~F.exists("notices", lambda n: (n["sentence"] == p["sentence"]) & (n["license"] == p["license"])))
    return rows.select("doc_id", F.concat("notices", new).alias("notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document: how many, which licences, and the
    best match."""
    found = license_notices(read_table(spark, folder, "documents"))
    top = F.array_max(F.transform("notices", lambda n: F.struct(n["dice"], n["license"], n["sentence"])))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("notices").cast("bigint").alias("n_notices"),
        F.array_sort(F.array_distinct(F.col("notices.license"))).alias("licenses"),
        F.col("top.license").alias("license"),
        F.col("top.dice").alias("dice"),
        F.col("top.sentence").alias("sentence"),
    )
