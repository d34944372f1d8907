"""Quality verdicts against plain Python; the good and bad lines are made up for the test."""

import random
from collections import Counter

from shoplens.llm import quality

WORDS = "river stone quiet lamp garden window paper winter morning bridge valley copper".split()


def content(rng: random.Random, n: int) -> list[str]:
    return [" ".join(rng.choices(WORDS, k=rng.randint(6, 14))) + "." for _ in range(n)]


def boilerplate(rng: random.Random, n: int) -> list[str]:
    return [" | ".join(rng.choices(["Home", "Login", "SALE!", "Menu", "Share"], k=rng.randint(2, 5))) for _ in range(n)]


def test_boilerplate_inside_good_texts_is_labelled(spark):
    rng = random.Random(2)
    rows = [(i, "\n".join((content if i % 3 else boilerplate)(rng, rng.randint(3, 9))), int(i % 3 > 0)) for i in range(150)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    right = total = 0
    for _ in range(40):
        parts = [content(rng, rng.randint(2, 6)), boilerplate(rng, rng.randint(2, 4)), content(rng, rng.randint(2, 6))]
        wanted = [label for part, label in zip(parts, (1, 0, 1), strict=True) for _ in part]
        found = model.labels(quality.line_features(*quality.lines_with_words("\n".join(sum(parts, [])))))
        right, total = right + sum(a == b for a, b in zip(found, wanted, strict=True)), total + len(wanted)
    assert right >= 0.95 * total


def plain_counts(text: str) -> tuple[int, ...]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows, counted one by one."""
    spaces = " \t\n\r\x0b\x0c"
    words = "".join(" " if c in spaces else c for c in text).split(" ")
    words = [w for w in words if w]
    lines = [line for line in text.split("\n") if any(c not in spaces for c in line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(covered),
    )


def test_counts_equal_plain_python(spark):
    rng = random.Random(4)
    pieces = [*WORDS[:4], "É", "中文", "#", "<b>", "\n", "\n", " \n", "\t", "\x0b", "\xa0", "\x1c", " "]
    texts = [None, "", "\n\n", *(" ".join(rng.choices(pieces, k=rng.randrange(150))) for _ in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    empty = docs.limit(0)
    model = quality.train(empty, empty.selectExpr("doc_id", "1 quality"))
    rows = quality.judged(docs, model).collect()
    assert len(rows) == len(texts) and quality.judged(empty, model).count() == 0
    for row in rows:
        counts = plain_counts(texts[row.doc_id] or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert row.base_failed == failed and not (failed and row.kept)
