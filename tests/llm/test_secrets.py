"""Secret spans against plain Python; all keys and texts are made up for the test."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from shoplens.llm import secrets

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the fixed rules find."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def masked(text: str, spans: list) -> str:
    done, pieces = 0, []
    for start, end in sorted(spans):
        if start >= done:
            pieces += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join(pieces) + text[done:]


@pytest.mark.parametrize("block", [2, 256])
def test_spans_of_fixed_rules_equal_plain_python(spark, monkeypatch, block):
    monkeypatch.setattr(secrets, "BLOCK", block)
    rng = random.Random(7)
    pieces = ["token=", "Password: '", "api_key", '"', "= ", "secret", "AKIA", "ABCDEFGHIJKLMNOP12", "0123456789abcdef", "deadbeef", " ", " ", "\n", ".", "É😀", "word", "Zm9vYmFyQUJD"]
    texts = [None, "", *("".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.scan_secrets(docs)
    for row in found.select("*", secrets.redact(F.col("text"), F.col("secrets")).alias("clean")).collect():
        text = texts[row.doc_id] or ""
        spans = [(s["start"], s["kind"], s["end"]) for s in row.secrets]
        rules = [s for s in spans if s[1] < len(secrets.RULES)]
        assert rules == plain_spans(text)
        for start, kind, end in set(spans) - set(rules):
            assert all(end <= a or b <= start for a, _, b in rules)
        assert (row.clean or "") == masked(text, [(a, b) for a, _, b in spans])
    assert secrets.scan_secrets(docs.limit(0)).count() == 0


def test_a_long_list_of_keys_takes_seconds(spark):
    keys = [hashlib.sha256(str(i).encode()).hexdigest()[:32] for i in range(60_000)]
    docs = spark.createDataFrame([(1, "\n".join(keys))], "doc_id long, text string")
    began = time.monotonic()
    row = secrets.scan_secrets(docs).select(F.size("secrets").alias("n"), secrets.redact(F.col("text"), F.col("secrets")).alias("text")).first()
    assert row.n == len(keys) and row.text == "\n".join(["[secret]"] * len(keys))
    assert time.monotonic() - began < 60
