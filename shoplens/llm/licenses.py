"""Licence notices in texts, found by diagonal voting.

Hashes of every k neighbouring words of the texts are joined to the positions
that they have in known notices.  Each match votes for a diagonal, the place in
the text where the notice would begin.  A word put in or left out moves the rest
of a notice to a neighbouring diagonal, so those are merged.  What gathers enough
votes is compared with the notice word by word.
"""

from collections.abc import Iterable
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.llm.documents import map_texts, plain_words, read_documents
from shoplens.sources.checkpoints import materialize

#: Phrases that name a licence; only their exact words count.
PHRASES = [
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
]
#: Label, name and version of licences whose notices differ in little else.
GNU_LICENSES = [
    ("agpl-3", "GNU Affero General Public License", "3"),
    ("gpl-2", "GNU General Public License", "2"),
    ("gpl-3", "GNU General Public License", "3"),
    ("lgpl-2", "GNU Library General Public License", "2"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "3"),
]
GNU_NOTICES = [
    "licensed under the {name}, version {version}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License",
]
CREATIVE_COMMONS = [
    ("cc-by", "Attribution"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-sa", "Attribution-ShareAlike"),
]
CREATIVE_COMMONS_VERSIONS = ["3.0 Unported", "4.0 International"]
#: Opening words of well-known notices, in which small changes are allowed, and the phrases that
#: must stand in them unchanged: they tell a licence from its siblings.
NOTICES = [
    (
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        ["Apache License, Version 2"],
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        [],
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        [],
    ),
    (
        "mpl-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this file except in compliance with the License",
        ["Mozilla Public License", "1.1"],
    ),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["Mozilla Public License", "2.0"]),
    *(
        (label, notice.format(name=name, version=version), [name, f"version {version}"])
        for label, name, version in GNU_LICENSES
        for notice in GNU_NOTICES
    ),
    *(
        (label, f"This work is licensed under a Creative Commons {name} {version} License", [f"Commons {name} {version.split()[0]}"])
        for label, name in CREATIVE_COMMONS
        for version in CREATIVE_COMMONS_VERSIONS
    ),
]
TEMPLATES = [(label, phrase, [phrase]) for label, phrase in PHRASES] + NOTICES
TEMPLATE_WORDS = [plain_words(text) for _, text, _ in TEMPLATES]
#: The phrases that must stand in each template's place, as words between single spaces.
TELLING = [[b" %b " % b" ".join(plain_words(phrase)) for phrase in phrases] for _, _, phrases in TEMPLATES]
GRAM_WORDS = 3
#: Diagonals at most so far apart are merged.
SHIFT = 2
#: Share of a notice's word groups that must vote, and of its words that must then agree.
MIN_VOTES, MIN_WORDS = 0.25, 0.8
#: A word as in ``plain_words``, for texts in either case.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
KNOWN_WORDS = 400_000


class _WordHashes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = xxh64_intdigest(word)
        return found


_HASHES = _WordHashes()


def gram_hashes(words: list[bytes]) -> np.ndarray:
    """A hash of each GRAM_WORDS neighbouring words, by the position of the first."""
    own = np.array([_HASHES[word] for word in words], np.uint64)
    count = max(0, len(words) - GRAM_WORDS + 1)
    hashes = np.zeros(count, np.uint64)
    for i in range(GRAM_WORDS):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + own[i : i + count]
    return hashes.view(np.int64)


def _template_positions(spark: SparkSession) -> DataFrame:
    rows = [(h, t, at) for t, words in enumerate(TEMPLATE_WORDS) for at, h in enumerate(gram_hashes(words).tolist())]
    return spark.createDataFrame(rows, "gram bigint, template int, place int")


def _same_document(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["digest"] == right["digest"])


def candidate_spans(texts: DataFrame) -> DataFrame:
    """``(doc_id, digest, spans)`` of the documents where a template gathers enough votes.

    ``texts`` has (doc_id, digest, text).  Each span says which template may lie between two words.
    """
    grams = map_texts(
        texts, "grams array<bigint>", lambda found: [[gram_hashes(plain_words(t)) for t in found]], ("doc_id", "digest")
    )
    grams = grams.select("doc_id", "digest", F.posexplode("grams").alias("word", "gram"))
    # The templates are a fixed list of a few hundred positions.
    hits = grams.join(F.broadcast(_template_positions(texts.sparkSession)), "gram")
    diagonals = hits.groupBy("doc_id", "digest", "template", (F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.count_distinct("word").alias("votes")
    )
    of_template = Window.partitionBy("doc_id", "digest", "template").orderBy("diagonal")
    needed = F.array(*(F.lit(max(1.0, MIN_VOTES * (len(words) - GRAM_WORDS + 1))) for words in TEMPLATE_WORDS))
    far = F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(of_template) > SHIFT
    # A phrase has to match word by word, so its diagonals stay apart.
    merged = diagonals.withColumn("begins", (far | (F.col("template") < len(PHRASES))).cast("int"))
    merged = (
        merged.withColumn("run", F.sum("begins").over(of_template))
        .groupBy("doc_id", "digest", "template", "run")
        .agg(F.min("diagonal").alias("first"), F.max("diagonal").alias("last"), F.sum("votes").alias("votes"))
        .where(F.col("votes") >= F.get(needed, F.col("template")))
    )
    return merged.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("template", "first", "last")).alias("spans"))


def agreement(words: list[bytes], template: int, first: int, last: int) -> tuple[float, int, int]:
    """Share of a template's words found, in order, where its votes say it lies, and the words ``[start, end)`` that they span.

    Phrases agree wholly or not at all.  So does a notice without the words that tell it from its siblings.
    """
    wanted = TEMPLATE_WORDS[template]
    if template < len(PHRASES):
        end = first + len(wanted)
        return float(first >= 0 and words[first:end] == wanted), first, end
    begin = max(0, first)
    # A word put in near the end moves the last ones too few to vote.
    there = words[begin : last + len(wanted) + SHIFT]
    blocks = [b for b in SequenceMatcher(None, wanted, there, autojunk=False).get_matching_blocks() if b.size]
    if not blocks:
        return 0.0, begin, begin
    start, end = blocks[0].b, blocks[-1].b + blocks[-1].size
    line = b" %b " % b" ".join(there[start:end])
    told = all(phrase in line for phrase in TELLING[template])
    return told * sum(b.size for b in blocks) / len(wanted), begin + start, begin + end


def verified_notices(words: list[bytes], candidates: Iterable[tuple[int, int, int]]) -> list[tuple[int, int, float]]:
    """``(template, first, agreement)`` of the candidates ``(template, first, last)`` that the words bear out.

    Where notices overlap, the one that agrees best stays, then the longest.  Phrases always stay.
    """
    found = [(template, max(0, first), *agreement(words, template, first, last)) for template, first, last in candidates]
    found = [match for match in found if match[2] >= MIN_WORDS]
    taken = bytearray(len(words))
    kept = []
    for template, first, share, start, end in sorted(found, key=lambda m: (-m[2], m[3] - m[4], m[0], m[1])):
        if template >= len(PHRASES):
            if any(taken[start:end]):
                continue
            taken[start:end] = b"\1" * (end - start)
        kept.append((template, first, share))
    return kept


def license_notices(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, found)`` for every row of ``docs``.

    ``found`` is an array of structs (template, first, agreement): the verified
    templates, a position in TEMPLATES each, and the word where they begin.  It
    is empty for texts without a notice, and for null and empty texts.  Rows that
    share an id are told apart by their texts; repeated rows repeat.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("digest"), text.alias("text"))
    spans = materialize(candidate_spans(texts), "license_candidates")
    # Few documents name a licence: a list of their ids is small enough to filter the texts without moving them.
    ids = materialize(spans.select("doc_id").distinct(), "license_documents")
    texts_with = texts.join(ids, texts["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")

    @F.pandas_udf("array<struct<template:int,first:int,agreement:double>>")
    def verified(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            [
                verified_notices(plain_words(text), [(s["template"], s["first"], s["last"]) for s in candidates])
                for text, candidates in zip(texts, spans, strict=True)
            ]
        )

    checked = texts_with.join(spans, _same_document(texts_with, spans)).select(
        spans["doc_id"], spans["digest"], verified("text", "spans").alias("found")
    )
    checked = checked.groupBy("doc_id", "digest").agg(F.first("found").alias("found"))
    counted = texts.select("doc_id", "digest", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n_words"))
    none = F.expr("cast(array() as array<struct<template:int,first:int,agreement:double>>)")
    return counted.join(checked, _same_document(counted, checked), "left").select(
        counted["doc_id"], "n_words", F.coalesce("found", none).alias("found")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names, and where the phrases that name them stand."""
    found = license_notices(read_documents(spark, data_dir))
    exact = F.filter("found", lambda f: f["template"] < len(PHRASES))
    names = F.array(*(F.lit(name) for name, *_ in TEMPLATES))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda f: F.get(names, f["template"])))), ",")
    starts = F.transform(exact, lambda f: f["first"].cast("bigint"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["agreement"])), F.lit(0.0)).alias("score"),
    )
