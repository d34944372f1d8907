"""Licence notices: siblings are told apart, and phrases and words are counted as plain Python counts them."""

import random

import pytest

from shoplens.llm import licenses
from shoplens.llm.documents import plain_words

GNU = "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
SIBLINGS = [
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("gpl-2", GNU.format("program", "", "2")),
    ("gpl-3", GNU.format("program", "", "3")),
    ("lgpl-2.1", GNU.format("library", "Lesser ", "2.1")),
    ("lgpl-3", GNU.format("library", "Lesser ", "3")),
    ("agpl-3", GNU.format("program", "Affero ", "3")),
    ("gpl-2", "Licensed under the GNU General Public License, version 2"),
    ("gpl-3", "It is licensed under the very GNU General Public License, version 3."),
    ("mpl-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this file except in compliance with the License."),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("", "Licensed under the Apache License, Version 1.1 (the License); you may not use this file except in compliance with the License"),
    ("", "You may redistribute it under the terms that the author names."),
]


def labels(row) -> str:
    return ",".join(sorted({licenses.TEMPLATES[f["template"]][0] for f in row.found}))


def test_sibling_licences_are_told_apart(spark):
    rows = [(i, f"Some words before. {text} Some words after.") for i, (_, text) in enumerate(SIBLINGS)]
    rows.append((len(rows), " ".join(text for _, text in SIBLINGS)))
    found = {r.doc_id: labels(r) for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(SIBLINGS))] == [label for label, _ in SIBLINGS]
    assert found[len(SIBLINGS)] == ",".join(sorted({label for label, _ in SIBLINGS if label}))


@pytest.mark.parametrize("rows", [0, 150])
def test_phrases_equal_a_plain_search(spark, tmp_path, rows):
    rng = random.Random(3)
    pieces = ["under the MIT License", "Apache License, Version 2", "cc by-nc", "under", "the", "cc", "by", "É", "\n", "version 2", "MIT"]
    texts = [None, "", *(" ".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(rows))][: rows + 2 if rows else 0]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in licenses.license_labels(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for doc_id, text in enumerate(texts):
        words = plain_words(text or "")
        places = [
            (at, label)
            for label, phrase in licenses.PHRASES
            for at in range(len(words))
            if words[at : at + len(plain_words(phrase))] == plain_words(phrase)
        ]
        row, starts = got[doc_id], [at for at, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
