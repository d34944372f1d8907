"""Quality of texts: counts for fixed rules, and a conditional random field that labels lines as content or boilerplate.

A linear-chain conditional random field scores each line by its features and
each pair of neighbouring lines by their labels.  The Viterbi algorithm finds
the most probable labels of a whole text, and the share of its characters in
content lines decides whether it is kept.
"""

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.documents import hashed_sample, map_texts, read_documents, read_labels
from shoplens.sources.checkpoints import materialize

WHITE_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Percent of words in repeated windows above which a text fails.
MAX_REPEATED = 50
WINDOW_WORDS = 3
#: Share of characters in content lines from which a text is kept.
MIN_CONTENT = 0.5
#: Labelled documents that the model is fitted on at most, picked by a hash of their ids, and lines of each.
MAX_EXAMPLES, EXAMPLE_LINES = 2_000, 1_000
#: In training, longer texts count as several sequences of so many lines.
SEQUENCE_LINES = 16
STEPS = 150
RATE = 0.1
SHRINKAGE = 1e-3
BOILERPLATE, CONTENT = 0, 1


def repeated_words(words: Sequence[bytes], window: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of neighbouring words that occurs at least twice."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    count = len(words) - window + 1
    windows = codes[:count]
    for i in range(1, window):
        # Numbering the windows anew keeps the combined number small for any vocabulary.
        windows = np.unique(windows * len(numbers) + codes[i : i + count], return_inverse=True)[1]
    again = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i : i + count] |= again
    return int(covered.sum())


def lines_with_words(text: str) -> tuple[list[str], list[bool]]:
    """The lines that hold a word, and whether each equals an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    seen: set[str] = set()
    again = []
    for line in lines:
        again.append(line in seen)
        seen.add(line)
    return lines, again


def line_features(lines: list[str], again: list[bool]) -> np.ndarray:
    """One row of features per line, each about 0 to 1."""
    rows = np.empty((len(lines), 9))
    for i, (line, repeated) in enumerate(zip(lines, again, strict=True)):
        words = line.split()
        n = max(len(words), 1)
        rows[i] = (
            1.0,
            repeated,
            line.isupper(),
            min(1.0, sum(map(line.count, SYMBOLS)) / n),
            min(1.0, line.count("!") / n),
            len(set(words)) / n,
            min(1.0, math.log1p(n) / 6),
            min(1.0, len(line) / n / 20),
            line.rstrip().endswith((".", "?", "!", ":", ";", '"')),
        )
    return rows


@dataclass(frozen=True)
class LineModel:
    """Weights of the features (by label) and of label pairs (before, after)."""

    weights: np.ndarray
    pairs: np.ndarray

    def labels(self, features: np.ndarray) -> list[int]:
        """The most probable labels of a text's lines, by the Viterbi algorithm."""
        scores = (features @ self.weights).tolist()
        if not scores:
            return []
        (bb, bc), (cb, cc) = self.pairs.tolist()
        b, c = scores[0]
        before = []
        for own_b, own_c in scores[1:]:
            before.append((int(c + cb > b + bb), int(c + cc > b + bc)))
            b, c = own_b + max(b + bb, c + cb), own_c + max(b + bc, c + cc)
        found = [int(c >= b)]
        for step in reversed(before):
            found.append(step[found[-1]])
        return found[::-1]

    def content_share(self, lines: list[str], again: list[bool]) -> float:
        """Share of a text's characters that lie in content lines; 0 without lines."""
        labels = self.labels(line_features(lines, again))
        return sum(len(line) for line, label in zip(lines, labels, strict=True) if label) / max(1, sum(map(len, lines)))


def interleaved(sequences: list[np.ndarray], labels: list[int], seed: int = 0) -> tuple[list[np.ndarray], list[list[int]]]:
    """The sequences with a label for each line, followed by mixed ones that show the model how labels change.

    Every content sequence occurs once more with a stretch of a boilerplate one put between its lines, before or after them.
    """
    rng = np.random.default_rng(seed)
    rows, wanted = list(sequences), [[label] * len(lines) for lines, label in zip(sequences, labels, strict=True)]
    boilerplate = [lines for lines, label in zip(sequences, labels, strict=True) if label == BOILERPLATE and len(lines)]
    for lines, label in zip(sequences, labels, strict=True):
        if label == BOILERPLATE or not boilerplate:
            continue
        other = boilerplate[rng.integers(len(boilerplate))]
        start = rng.integers(len(other))
        stretch = other[start : start + rng.integers(1, len(other) + 1)]
        at = rng.integers(len(lines) + 1)
        rows.append(np.concatenate([lines[:at], stretch, lines[at:]]))
        wanted.append([CONTENT] * at + [BOILERPLATE] * len(stretch) + [CONTENT] * (len(lines) - at))
    return rows, wanted


def fit(sequences: list[np.ndarray], labels: list[list[int]]) -> LineModel:
    """Fits the model by maximum likelihood to sequences of lines, each line with its own label.

    Without lines of both labels there is nothing to tell apart, and every line is content.
    """
    width = sequences[0].shape[1] if sequences else line_features(["a"], [False]).shape[1]
    if len(set().union(*labels)) < 2:
        return LineModel(np.eye(width, 2)[:, ::-1] if width else np.zeros((0, 2)), np.zeros((2, 2)))
    n, longest = len(sequences), max(map(len, sequences))
    features, real, wanted = np.zeros((n, longest, width)), np.zeros((n, longest), bool), np.zeros((n, longest, 2))
    for i, (rows, own) in enumerate(zip(sequences, labels, strict=True)):
        features[i, : len(rows)], real[i, : len(rows)], wanted[i, : len(rows)] = rows, True, np.eye(2)[own]
    pair_wanted = np.einsum("nti,ntj->ij", wanted[:, :-1], wanted[:, 1:])
    total = real.sum()
    theta, mean, square = np.zeros((3, width * 2 + 4))
    for step in range(1, STEPS + 1):
        weights, pairs = theta[:-4].reshape(width, 2), theta[-4:].reshape(2, 2)
        scores = features @ weights
        # Log sums over all labels of the lines before (forward) and after (backward) each line.
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            came = np.logaddexp.reduce(forward[:, t - 1, :, None] + pairs, axis=1)
            forward[:, t] = np.where(real[:, t, None], scores[:, t] + came, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            goes = np.logaddexp.reduce(pairs + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], goes, 0.0)
        whole = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        single = np.exp(forward + backward - whole) * real[..., None]
        ahead = (scores + backward)[:, 1:, None, :] - whole[..., None]
        double = np.exp(np.where(real[:, 1:, None, None], forward[:, :-1, :, None] + pairs + ahead, -np.inf))
        gradient = np.concatenate(
            [np.einsum("ntf,nti->fi", features, single - wanted).ravel(), (double.sum(axis=(0, 1)) - pair_wanted).ravel()]
        )
        gradient = gradient / total + SHRINKAGE * theta
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return LineModel(theta[:-4].reshape(width, 2), theta[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> LineModel:
    """Fits the line model to documents labelled by ``quality``: lines of good ones are content, of others boilerplate.

    Texts of both kinds are also put together, as pages mix articles with boilerplate.  At most
    ``max_examples`` documents are used, and of each at most EXAMPLE_LINES lines in a row, from a place that
    a hash of the text picks; only these lines' features reach the driver.
    """
    picked = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    picked = materialize(hashed_sample(picked, max_examples), "quality_examples")

    def some_features(text: str) -> np.ndarray:
        lines, again = lines_with_words(text)
        start = zlib.crc32(text.encode()) % max(1, len(lines) - EXAMPLE_LINES + 1)
        part = slice(start, start + EXAMPLE_LINES)
        return line_features(lines[part], again[part]).astype(np.float32).ravel()

    def features(texts: list[str]) -> list[list[np.ndarray]]:
        return [[some_features(text) for text in texts]]

    found = map_texts(docs.select("doc_id", "text").join(picked, "doc_id"), "features array<float>", features, ("doc_id", "quality"))
    sequences, wanted = [], []
    for row in found.orderBy("doc_id", "quality").collect():
        lines = np.array(row.features, float).reshape(-1, line_features([], []).shape[1])
        for start in range(0, len(lines), SEQUENCE_LINES):
            sequences.append(lines[start : start + SEQUENCE_LINES])
            wanted.append(CONTENT if row.quality else BOILERPLATE)
    return fit(*interleaved(sequences, wanted))


def judged(docs: DataFrame, model: LineModel) -> DataFrame:
    """Counts and verdict for every row of ``docs``; a null text has no words and fails."""

    def one(text: str) -> tuple:
        words = text.encode().split()
        lines, again = lines_with_words(text)
        repeated = repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED * len(words)
        share = model.content_share(lines, again)
        spaces, symbols = (sum(map(text.count, chars)) for chars in (WHITE_SPACE, SYMBOLS))
        return len(words), len(text) - spaces, symbols, sum(again), repeated, failed, not failed and share >= MIN_CONTENT, share

    fields = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, content_share double"
    return map_texts(docs, fields, lambda texts: list(zip(*map(one, texts), strict=True)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth keeping, with the counts that the fixed rules use."""
    docs = read_documents(spark, data_dir)
    return judged(docs, train(docs, read_labels(spark, data_dir)))
