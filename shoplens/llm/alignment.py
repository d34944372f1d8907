"""How the tokens of two vocabularies line up over the same texts.

For each vocabulary a sparse matrix tells which token covers which byte.  The
product A·Bᵀ of the two holds, for every token of one and every token of the
other, the bytes that they share: where it is not zero, the tokens overlap and are
linked.  Places where tokens of both end cut a text into groups; the product of
the two token-by-group matrices links all tokens of a group.

The matrices are in compressed sparse row form and are multiplied row by row
(Gustavson, 1978).  No token of either vocabulary goes on from a word into the space
before the next one, so tokens of both end there: the matrices are made of the
distinct words of many texts, and a text adds up what its words have.  How often a pair of token ids is
linked in the whole corpus is counted in Spark, and each stretch of texts gets
back the counts of the pairs that it has.
"""

import hashlib
import json
import os
import re
import uuid
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.documents import map_texts, read_documents
from shoplens.sources.checkpoints import materialize

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bits for the second id in the number that stands for a pair.
ID_BITS = 24
#: Words start at a space after anything but white space, unless only spaces follow.
WORD_STARTS = re.compile(r"(?<=\S)(?= +[^ ])")
#: A Python worker forgets the words it has seen beyond so many characters.
KNOWN_LENGTH = 3_000_000
#: A byte takes many times its room in the matrices, so few texts are taken at a time.
CALL_BYTES = 1_000_000
FIELDS = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_group_links bigint, groups_sha256 string, "
    "stretch string, pairs array<int>, times array<int>, stretch_pairs array<bigint>, stretch_times array<bigint>"
)


class Rows(NamedTuple):
    """A sparse matrix of ones: row i has them in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @staticmethod
    def of_sizes(sizes: np.ndarray) -> "Rows":
        """Every row takes the next so many columns."""
        starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        return Rows(starts, np.arange(starts[-1]))

    def transposed(self, n_columns: int) -> "Rows":
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=n_columns))])
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Rows(starts, rows[np.argsort(self.columns, kind="stable")])


    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The columns of the given rows one after the other, and how many each row has."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        skipped = np.cumsum(sizes) - sizes
        return self.columns[np.repeat(self.starts[rows] - skipped, sizes) + np.arange(sizes.sum())], sizes


def overlaps(a: Rows, b_transposed: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every entry of the product that is not zero.

    A row of the product is the sum of those rows of the second matrix that the row
    of the first one names.  Tokens stand in the order of the bytes they cover, so
    equal places of the sum follow each other.
    """
    columns, sizes = b_transposed.entries(a.columns)
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    return rows[new], columns[new]


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Encodes texts with a byte-level vocabulary (A) and one of pieces (B) and links their tokens."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        with open(byte_vocabulary, encoding="utf-8") as file:
            stored = json.load(file)
        special = {token["id"] for token in stored["added_tokens"]}
        values = _byte_values()
        ranks = {bytes(values[c] for c in token): i for token, i in stored["model"]["vocab"].items() if i not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_vocabulary)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [self._piece(i) for i in range(len(self.pieces))]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        self.ids = max(len(self.bytes_a), len(self.bytes_b))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]
        if any("▁" in self.pieces.id_to_piece(i).lstrip("▁") for i in range(len(self.pieces))):
            raise ValueError("a piece spans several words")
        self.forget()

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The words that B gives back byte for byte (A always does), in some order, with their tokens of A and of B in a row."""
        # White space at the end would belong to the next word, so such words are texts of their own.
        words = sorted(words, key=lambda word: word[-1].isspace())
        open_ended = sum(word[-1].isspace() for word in words)
        texts = ["".join(words[: len(words) - open_ended]), *words[len(words) - open_ended :]]
        # The pieces add the space themselves that every word begins with.
        b = list(chain.from_iterable(self.pieces.encode([text[1:] for text in texts], num_threads=1)))
        if b"".join([self.bytes_b[i] for i in b]) != "".join(words).encode():
            each = self.pieces.encode([word[1:] for word in words], num_threads=1)
            pairs = zip(words, each, strict=True)
            kept = [(word, ids) for word, ids in pairs if b"".join([self.bytes_b[i] for i in ids]) == word.encode()]
            words, b = [word for word, _ in kept], [i for _, ids in kept for i in ids]
            texts = words
        a = list(chain.from_iterable([self.encoding.encode_ordinary(text) for text in texts]))
        return words, np.array(a, np.int64), np.array(b, np.int64)

    def groups_written(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
        """The ids as text, group by group: those of A, a bar, those of B, a semicolon."""
        number = np.concatenate([[0], np.cumsum(np.bincount(group_a))]), np.concatenate([[0], np.cumsum(np.bincount(group_b))])
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
        order[np.arange(len(a)) + number[1][group_a]] = a + self.ids * last_a
        order[np.arange(len(b)) + number[0][group_b + 1]] = b + 2 * self.ids * last_b
        return [self.written[i] for i in order.tolist()]

    def learn(self, new: list[str]) -> None:
        """Links the tokens of new words, all at once."""
        words, a, b = self.encode(new)
        by_byte_a, by_byte_b = Rows.of_sizes(self.sizes_a[a]), Rows.of_sizes(self.sizes_b[b])
        row, column = overlaps(by_byte_a, by_byte_b.transposed(by_byte_a.starts[-1]))
        common = np.intersect1d(by_byte_a.starts[1:], by_byte_b.starts[1:], assume_unique=True)
        group_a, group_b = (np.searchsorted(common, m.starts[1:]) for m in (by_byte_a, by_byte_b))
        # A token has one group, so its row of the product has as many links as the group has tokens of B.
        group_links = np.concatenate([[0], np.cumsum(np.bincount(group_b, minlength=len(common))[group_a])])

        ends = np.concatenate([[0], np.cumsum([len(word.encode()) for word in words])]).astype(np.int64)
        ends_a, ends_b = (np.searchsorted(m.starts, ends) for m in (by_byte_a, by_byte_b))
        links = np.searchsorted(row, ends_a)
        sums = [ends_a, ends_b, np.append(group_a, len(common))[ends_a], links, group_links[ends_a]]
        written, places = self.groups_written(a, b, group_a, group_b), (ends_a + ends_b).tolist()
        self.groups += ["".join(written[i:j])[:-1] for i, j in pairwise(places)]

        found, place = np.unique(a[row] << ID_BITS | b[column], return_inverse=True)
        numbers = np.array([self.pairs.setdefault(pair, len(self.pairs)) for pair in found.tolist()], np.int64)
        self.words.update((word, i) for i, word in enumerate(words, len(self.counts)))
        self.counts = np.concatenate([self.counts, np.diff(sums).T])
        self.linked = Rows(
            np.concatenate([self.linked.starts, self.linked.starts[-1] + links[1:]]),
            np.concatenate([self.linked.columns, numbers[place].astype(np.int32)]),
        )
        # The first word of all stands for those that aren't given back.
        self.words.update(dict.fromkeys(set(new).difference(words), 0))

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.pairs: dict[int, int] = {}
        #: For each word: tokens of A and of B, groups, links, and links within groups.
        self.counts = np.zeros((1, 5), np.int64)
        self.linked = Rows(np.zeros(2, np.int64), np.zeros(0, np.int32))
        self.groups = [""]
        self.known_length = 0

    def align(self, texts: list[str]) -> tuple:
        """The columns ``FIELDS`` for a stretch of texts."""
        if self.known_length > KNOWN_LENGTH:
            self.forget()
        split = [WORD_STARTS.split(f" {text}") if text else [] for text in texts]
        new = list({word for parts in split for word in parts if word not in self.words})
        if new:
            self.learn(new)
            self.known_length += sum(map(len, new))

        made, total = [], np.zeros(len(self.pairs), np.int64)
        for parts in split:
            words = [self.words[word] for word in parts]
            if not words or 0 in words:
                made.append((*[0] * 5, "", [], []))
                continue
            distinct, times = np.unique(words, return_counts=True)
            entries, sizes = self.linked.entries(distinct)
            sums = np.bincount(entries, np.repeat(times, sizes), len(total)).astype(np.int64)
            total += sums
            pairs = np.flatnonzero(sums)
            digest = hashlib.sha256(";".join([self.groups[i] for i in words]).encode()).hexdigest()
            made.append((*(times @ self.counts[distinct]).tolist(), digest, pairs, sums[pairs]))
        *columns, pairs, repeats = zip(*made, strict=True)
        used = np.flatnonzero(total)
        place = np.cumsum(total > 0) - 1
        listed = np.array(list(self.pairs), np.int64)[used]
        first = [None] * (len(texts) - 1)
        pairs = [place[own] if len(own) else [] for own in pairs]
        return *columns, [uuid.uuid4().hex] * len(texts), pairs, repeats, [listed, *first], [total[used], *first]


@lru_cache(maxsize=2)
def aligner(byte_vocabulary: str, piece_vocabulary: str) -> Aligner:
    return Aligner(byte_vocabulary, piece_vocabulary)


def pair_counts(texts: DataFrame) -> DataFrame:
    """``(pair, count, best)``: how often each pair of ids is linked, and whether no other pair of its second id is linked more often."""
    listed = texts.where("stretch_pairs is not null").select(F.inline(F.arrays_zip("stretch_pairs", "stretch_times")))
    counts = listed.groupBy(F.col("stretch_pairs").alias("pair")).agg(F.sum("stretch_times").alias("count"))
    counts = materialize(counts, "linked_tokens")
    second = F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("second")
    # One row per id of the second vocabulary.
    most = F.broadcast(counts.groupBy(second).agg(F.max("count").alias("most")))
    return counts.withColumn("second", second).join(most, "second").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def aligned(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Per row of ``docs``: tokens, groups and links of its text, and how common its links are in all of ``docs``.

    Columns: ``doc_id, n_a, n_b, n_groups, n_links, n_group_links`` (links within
    groups), ``n_best`` (links that are the most frequent ones of their B id),
    ``count_sum`` (the frequencies of all links, added up) and ``groups_sha256``.  A text that is null or empty, or that one
    of the vocabularies doesn't give back byte for byte, has no tokens: zeros and an empty digest.  Repeated rows count each time.
    """

    def work(texts: list[str]) -> tuple:
        return aligner(byte_vocabulary, piece_vocabulary).align(texts)

    texts = materialize(map_texts(docs, FIELDS, work, call_bytes=CALL_BYTES), "aligned_texts")
    asked = texts.where("stretch_pairs is not null").select("stretch", F.posexplode("stretch_pairs").alias("place", "pair"))
    answers = asked.join(pair_counts(texts), "pair").groupBy("stretch").agg(
        F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("answers")
    )
    known = texts.drop("stretch_pairs", "stretch_times").join(answers, "stretch", "left")

    def total(value: str) -> F.Column:
        each = F.zip_with("pairs", "times", lambda pair, times: F.get("answers", pair)[value].cast("bigint") * times)
        return F.aggregate(each, F.lit(0).cast("bigint"), lambda sum_, x: sum_ + x)

    return known.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", total("best").alias("n_best"), total("count").alias("count_sum"),
        "groups_sha256", "n_group_links",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in the byte-level and the piece vocabulary, aligned."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned(read_documents(spark, data_dir), os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))
