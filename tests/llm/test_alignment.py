"""Aligned tokens against the tokenizers' own output, linked one by one; all texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplens.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in (alignment.BYTE_VOCABULARY, alignment.PIECE_VOCABULARY)]
SCHEMA = "doc_id long, text string, stretch int, pairs int, n_a int"
ODD = [None, "", " ", "  two  spaces \n x", "tab\t end \n\n", "a▁b", "<s> <|endoftext|> </s>", "É́ 中文 😀 ﬁ½", "\x00\x1c x\x85 y　z", "it's 3.14%"]


def random_text(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choices(["river", "stone", "Quiet", " ", " ", " ", "  ", "\n", "ing", "42", "é", "中", "😀", "'s", "."], k=rng.randint(1, 80)))


def token_ends(tokens: list[bytes]) -> list[int]:
    return np.cumsum([len(t) for t in tokens]).tolist()


def plain_alignment(texts):
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    values = alignment._byte_values()
    kept, counts = [], Counter()
    for text in texts:
        whole = f" {text or ''}".encode()
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(values[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            kept.append(None)
            continue
        ends_a, ends_b = token_ends(bytes_a), token_ends(bytes_b)
        links = [
            (a[i], b[j])
            for i, end in enumerate(ends_a)
            for j, other in enumerate(ends_b)
            if max(end - len(bytes_a[i]), other - len(bytes_b[j])) < min(end, other)
        ]
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append([[str(i) for i, e in zip(ids, ends, strict=True) if start < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))])
            start = end
        counts.update(links)
        kept.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for found in kept:
        if found is None:
            yield 0, 0, 0, 0, 0, 0, "", 0
            continue
        n_a, n_b, groups, links = found
        written = ";".join("|".join(",".join(side) for side in group) for group in groups)
        digest = hashlib.sha256(written.encode()).hexdigest()
        n_best, total = sum(counts[pair] == best[pair[1]] for pair in links), sum(counts[pair] for pair in links)
        yield n_a, n_b, len(groups), len(links), n_best, total, digest, sum(len(x) * len(y) for x, y in groups)


@pytest.mark.parametrize("known_length", [alignment.KNOWN_LENGTH, 100])
def test_links_and_groups_are_those_of_the_whole_texts(known_length, monkeypatch):
    monkeypatch.setattr(alignment, "KNOWN_LENGTH", known_length)
    own = alignment.Aligner(*FILES)
    texts = [*ODD, *map(random_text, range(150))]
    expected = list(plain_alignment(texts))
    for start in range(0, len(texts), 40):
        n_a, n_b, n_groups, n_links, group_links, digests, *_ = own.align([t or "" for t in texts[start : start + 40]])
        found = zip(n_a, n_b, n_groups, n_links, digests, group_links, strict=True)
        assert list(found) == [(*e[:4], *e[6:]) for e in expected[start : start + 40]]


def test_counts_cover_all_texts(spark, monkeypatch):
    texts = [*ODD, *map(random_text, range(60)), *[random_text(1)] * 5]
    docs = spark.createDataFrame([(i, t, 1, 1, 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = {row[0]: tuple(row)[1:] for row in alignment.aligned(docs, *FILES).collect()}
    assert found == dict(enumerate(plain_alignment(texts)))
    assert alignment.aligned(docs.limit(0), *FILES).collect() == []


def test_product_of_sparse_matrices():
    a, b = np.array([3, 1, 4, 2]), np.array([2, 2, 5, 1])
    full = [np.repeat(np.eye(len(sizes), dtype=int), sizes, axis=1) for sizes in (a, b)]
    rows, columns = alignment.overlaps(alignment.Rows.of_sizes(a), alignment.Rows.of_sizes(b).transposed(10))
    assert np.stack([rows, columns], axis=1).tolist() == np.argwhere(full[0] @ full[1].T).tolist()
