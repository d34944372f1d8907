"""A class-based n-gram language model: words are grouped into classes, and classes predict each other.

Exchange clustering moves each of the most frequent words to the class where it
raises the likelihood of the corpus most.  Every other word that is not too rare
then joins the class that fits its neighbours best.  The probability of a word
is that of its class after the class of the word before it, times that of the
word within its class; words that are too rare, or new, share one class.  The
table of all words has no bounded size, so tasks hold its most frequent words in
a list of fixed length, and the others are joined to the texts.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.documents import doc_id_remainder, map_texts, read_documents
from shoplens.sources.checkpoints import materialize

#: Stands after the last word of every text; no word contains white space.
END = b" "
#: Most frequent words, whose counts every task holds.
LISTED_WORDS = 100_000
#: Most frequent words, from which exchange clustering makes the classes, and the number of classes.
CLUSTERED_WORDS = 800
CLASSES = 32
#: Occurrences from which any other word joins one of the classes; rarer words have the class REST.
CLASSED_COUNT = 3
REST = CLASSES
#: Stands for the class of a word that is not listed until it is joined.
OPEN = 255
SWEEPS = 5
#: Pseudo-counts with which a class's own transitions are mixed with those of all classes.
SMOOTHING = 20.0
FOLDS = 5
#: Text whose words a task sums up before they are shuffled.
COUNTED_BYTES = 1_500_000


def tokens(text: str) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case, then END."""
    return [*text.encode().lower().split(), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, count)`` over all texts, summed within each batch before the shuffle."""

    def count(texts: list[str]) -> list[list[list[tuple[str, int]]]]:
        found: Counter[bytes] = Counter()
        for text in texts:
            found.update(tokens(text))
        # The whole batch's counts stand in its first row.
        return [[[(word.decode(), n) for word, n in found.items()]] + [[]] * (len(texts) - 1)]

    batches = map_texts(docs, "counts array<struct<word:string,count:bigint>>", count, (), COUNTED_BYTES)
    return batches.select(F.inline("counts")).groupBy("word").agg(F.sum("count").alias("count"))


def last_frequent(codes: np.ndarray, words: int) -> np.ndarray:
    """For each token of a text, the last token before it whose code is below ``words``; END, code 0, before the first."""
    places = np.where(codes < words, np.arange(1, len(codes) + 1), 0)
    before = np.concatenate([[0], np.maximum.accumulate(places)[:-1]])
    return np.concatenate([[0], codes])[before]


def follow_counts(docs: DataFrame, clustered: list[bytes]) -> np.ndarray:
    """How often each clustered word is followed by each other one; the last column counts all other words.

    The matrix has a fixed size, whatever the size of the corpus.
    """
    codes, n = {word: i for i, word in enumerate(clustered)}, len(clustered)

    def count(texts: list[str]) -> list[list[list[tuple[int, int]]]]:
        total = np.zeros(n * (n + 1), np.int64)
        for text in texts:
            own = np.array([codes.get(word, n) for word in tokens(text)])
            np.add.at(total, last_frequent(own, n) * (n + 1) + own, 1)
        pairs = np.flatnonzero(total)
        return [[list(zip(pairs.tolist(), total[pairs].tolist(), strict=True))] + [[]] * (len(texts) - 1)]

    batches = map_texts(docs, "pairs array<struct<pair:int,count:bigint>>", count, (), COUNTED_BYTES)
    sums = batches.select(F.inline("pairs")).groupBy("pair").agg(F.sum("count").alias("count")).toPandas()
    follows = np.zeros(n * (n + 1))
    follows[sums["pair"].to_numpy(int)] = sums["count"].to_numpy(float)
    return follows.reshape(n, n + 1)


def exchange_clusters(follows: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each word, found by moving one word at a time to where the likelihood is highest."""
    n = len(follows)
    own = np.arange(n) % classes
    member = np.eye(classes)[own]
    # Counts from each word to the classes and the other words, from the classes to each word, and between classes.
    after = np.column_stack([follows[:, :n] @ member, follows[:, n]])
    before = member.T @ follows[:, :n]
    table = member.T @ after
    each = np.arange(classes)

    def change(word: int, group: int, sign: int) -> None:
        after[:, group] += sign * follows[:, word]
        before[group] += sign * follows[word, :n]

    def log_sum(counts: np.ndarray) -> np.ndarray:
        return counts * np.log(np.maximum(counts, 1))

    for _ in range(sweeps):
        moved = False
        for word in range(n):
            old, itself = own[word], follows[word, word]
            change(word, old, -1)
            table[old] -= after[word]
            table[:, old] -= before[:, word]
            table[old, old] -= itself
            # One table of class pairs for each class that the word may join.
            tables = np.repeat(table[None], classes, axis=0)
            tables[each, each] += after[word]
            tables[each, :, each] += before[:, word]
            tables[each, each, each] += itself
            gain = log_sum(tables).sum(axis=(1, 2)) - sum(log_sum(tables.sum(axis=i)).sum(axis=1) for i in (1, 2))
            new = own[word] = int(np.argmax(gain))
            table = tables[new]
            change(word, new, 1)
            moved |= new != old
        if not moved:
            break
    return own


def fitting_classes(
    docs: DataFrame, counts: DataFrame, clustered: list[bytes], classes: np.ndarray, follows: np.ndarray
) -> DataFrame:
    """``(word, group)``: the class of every word with CLASSED_COUNT occurrences that is not clustered.

    ``counts`` are the ``word_counts`` of ``docs``.

    A word fits a class if the clustered words before and after it are likely
    neighbours of that class.  Whole numbers make the sums the same in any order.
    """
    codes, n = {word: i for i, word in enumerate(clustered)}, len(clustered)
    member = np.eye(CLASSES)[classes]
    pairs = member.T @ follows[:, :n] @ member
    sizes = pairs.sum(axis=0) + 0.5
    logs = smoothed_logs(pairs)
    fit = np.rint(1e6 * (logs[:, None, :] + logs.T[None, :, :] - np.log10(sizes))).astype(int).reshape(-1, CLASSES)

    def count(texts: list[str]) -> list[list[list[tuple[str, int, int]]]]:
        total: Counter[tuple[bytes, int]] = Counter()
        for text in texts:
            found = tokens(text)
            own = np.array([codes.get(word, n) for word in found])
            near = classes[last_frequent(own, n)] * CLASSES + classes[last_frequent(own[::-1], n)[::-1]]
            total.update((found[i], k) for i, k in zip(*(a[own == n].tolist() for a in (np.arange(len(own)), near)), strict=True))
        return [[[(word.decode(), k, m) for (word, k), m in total.items()]] + [[]] * (len(texts) - 1)]

    batches = map_texts(docs, "near array<struct<word:string,near:int,count:bigint>>", count, (), COUNTED_BYTES)
    names = [f"fit{i}" for i in range(CLASSES)]
    table = docs.sparkSession.createDataFrame(
        [(i, *row) for i, row in enumerate(fit.tolist())], "near int, " + ", ".join(f"{name} bigint" for name in names)
    )
    # Counts are shuffled narrow; only then, and for words that are not too rare, do they become one sum per class.
    near = batches.select(F.inline("near")).repartition("word")
    known = counts.where(F.col("count") >= CLASSED_COUNT).select("word")
    sums = near.join(known, "word", "left_semi").join(F.broadcast(table), "near").groupBy("word").agg(
        *(F.sum(F.col("count") * F.col(name)).alias(name) for name in names)
    )
    best = F.array_max(F.array(*(F.struct(F.col(name).alias("fit"), F.lit(i).alias("group")) for i, name in enumerate(names))))
    return sums.select("word", best["group"].alias("group"))


def smoothed_logs(pairs: np.ndarray) -> np.ndarray:
    """Log10 probability of each class after each class, from counts of pairs."""
    overall = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * len(pairs))
    return np.log10((pairs + SMOOTHING * overall) / (pairs.sum(axis=1, keepdims=True) + SMOOTHING))


@dataclass(frozen=True)
class ListedWords:
    """The most frequent words, which every task holds: their codes, and counts and classes by code."""

    codes: dict[bytes, int]
    counts: np.ndarray
    groups: np.ndarray

    def look_up(self, text: str) -> tuple[bytes, int, float, list[str]]:
        """The class of each token, how many are listed, the sum of log10 of their counts, and the tokens that are not."""
        found = tokens(text)
        codes = np.array([self.codes.get(word, -1) for word in found])
        listed = codes >= 0
        groups = np.where(listed, self.groups[codes], OPEN).astype(np.uint8)
        known = self.counts[codes[listed]]
        rest = [found[i].decode() for i in np.flatnonzero(~listed)]
        return groups.tobytes(), int((known > 0).sum()), float(np.log10(known + 0.5).sum()), rest


@dataclass(frozen=True)
class ClassModel:
    """What scores texts once the classes of their words are known."""

    listed: ListedWords
    #: Log10 probability of a class after a class, and log10 of the smoothed number of tokens in each class.
    transitions: np.ndarray
    sizes: np.ndarray
    train_tokens: int
    distinct: int

    def score(self, groups: bytes) -> float:
        """Log10 probability of the text, but for the sum of log10 of its words' counts."""
        own = np.frombuffer(groups, np.uint8)
        return float(self.transitions[before(own), own].sum() - self.sizes[own].sum())


def before(groups: np.ndarray) -> np.ndarray:
    """The class before each token; END, the last token, also stands before the first."""
    return np.roll(groups, 1)


def with_groups(docs: DataFrame, listed: ListedWords, words: DataFrame) -> DataFrame:
    """``(doc_id, groups, n_known, logs)`` for every row of ``docs``.

    ``groups`` has one byte for the class of each token and ``logs`` is the sum
    of log10 of their counts in ``words``.  Repeated rows repeat: each row gets a
    number when the listed words are looked up.
    """
    fields = "groups binary, n_known bigint, logs double, unlisted array<string>"
    first = map_texts(docs, fields, lambda texts: list(zip(*map(listed.look_up, texts), strict=True)))
    first = materialize(first.withColumn("row", F.monotonically_increasing_id()), "model_tokens")
    more = first.select("row", F.posexplode("unlisted").alias("place", "word")).join(words, "word").groupBy("row").agg(
        F.collect_list(F.col("place").cast("bigint") * 256 + F.col("group")).alias("joined"),
        F.count("word").alias("known"),
        F.sum(F.log10(F.col("count") + 0.5)).alias("gain"),
    )

    @F.pandas_udf("binary")
    def fill(groups: pd.Series, joined: pd.Series) -> pd.Series:
        def one(own: bytes, found: np.ndarray | None) -> bytes:
            filled = np.frombuffer(own, np.uint8).copy()
            places = np.flatnonzero(filled == OPEN)
            filled[places] = REST
            if found is not None:
                filled[places[found // 256]] = found % 256
            return filled.tobytes()

        return pd.Series([one(*pair) for pair in zip(groups, joined, strict=True)], dtype=object)

    known, gain = F.coalesce("known", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return first.join(more, "row", "left").select(
        "doc_id",
        fill("groups", "joined").alias("groups"),
        (F.col("n_known") + known).alias("n_known"),
        (F.col("logs") + gain + (F.size("unlisted") - known) * F.log10(F.lit(0.5))).alias("logs"),
    )


def class_pairs(grouped: DataFrame) -> np.ndarray:
    """How often each class follows each other one, in a table of fixed size."""
    n = CLASSES + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n * n, np.int64)
        for batch in batches:
            for groups in batch["groups"]:
                own = np.frombuffer(groups, np.uint8).astype(int)
                total += np.bincount(before(own) * n + own, minlength=n * n)
        yield pd.DataFrame({"pair": np.arange(n * n), "count": total})

    sums = grouped.select("groups").mapInPandas(count, "pair int, count bigint").groupBy("pair").agg(F.sum("count").alias("count")).toPandas()
    pairs = np.zeros(n * n)
    pairs[sums["pair"].to_numpy(int)] = sums["count"].to_numpy(float)
    return pairs.reshape(n, n)


def frequent_words(counts: DataFrame, most: int = LISTED_WORDS) -> dict[bytes, int]:
    """At most ``most`` of the most frequent words with their counts, END first.

    A histogram of counts by eighths of a doubling gives the count from which
    few enough words remain, so that no sort is needed.
    """
    level = F.floor(F.log2("count") * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count("word").alias("words")).orderBy(F.desc("level")).collect()
    words, lowest = 0, 1 << 10
    for row in levels:
        words += row.words
        if words > most:
            break
        lowest = row.level
    top = counts.where((level >= lowest) | (F.col("word") == END.decode())).toPandas()
    top = top.sort_values(["count", "word"], ascending=[False, True])
    listed = {word.encode(): int(n) for word, n in zip(top["word"], top["count"], strict=True)}
    return {END: listed.pop(END, 0)} | listed


@dataclass(frozen=True)
class Vocabulary:
    """All words of a corpus: the written table ``(word, count, group)``, its most frequent ones, and totals over it."""

    words: DataFrame
    listed: ListedWords
    #: Log10 of the smoothed number of tokens in each class.
    sizes: np.ndarray
    train_tokens: int
    distinct: int


def learn_words(docs: DataFrame) -> Vocabulary:
    """Counts the words of ``docs`` and groups them into classes; the driver gets lists and tables of fixed size only."""
    spark = docs.sparkSession
    counts = materialize(word_counts(docs), "word_counts")
    frequent = frequent_words(counts)
    clustered = list(frequent)[:CLUSTERED_WORDS]
    follows = follow_counts(docs, clustered)
    classes = exchange_clusters(follows)
    seeds = spark.createDataFrame([(w.decode(), int(g)) for w, g in zip(clustered, classes, strict=True)], "word string, group int")
    groups = seeds.unionByName(fitting_classes(docs, counts, clustered, classes, follows))
    words = counts.join(groups, "word", "left").select("word", "count", F.coalesce("group", F.lit(REST)).alias("group"))
    words = materialize(words, "word_classes")

    least = min(list(frequent.values())[1:], default=1)
    top = words.where((F.col("count") >= least) | (F.col("word") == END.decode())).select("word", "group").toPandas()
    known = {word.encode(): group for word, group in zip(top["word"], top["group"], strict=True)}
    listed = ListedWords(
        {word: i for i, word in enumerate(frequent)},
        np.array(list(frequent.values())),
        np.array([known.get(word, classes[0]) for word in frequent]),
    )
    # Half a count for each word of a class, and for a new word in REST.
    sizes, distinct, train_tokens = np.full(CLASSES + 1, 0.5), 0, 0
    for row in words.groupBy("group").agg(F.sum("count").alias("tokens"), F.count("word").alias("words")).collect():
        sizes[row.group] = row.tokens + 0.5 * (row.words + (row.group == REST))
        distinct, train_tokens = distinct + row.words, train_tokens + row.tokens
    return Vocabulary(words, listed, np.log10(sizes), train_tokens, distinct)


def fit_transitions(vocabulary: Vocabulary, grouped: DataFrame) -> ClassModel:
    """The model of the texts whose words ``grouped`` (from ``with_groups``) replaces by classes."""
    v = vocabulary
    return ClassModel(v.listed, smoothed_logs(class_pairs(grouped)), v.sizes, v.train_tokens, v.distinct)


def train(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Learns the model from ``docs``; also returns the written table of all words, ``(word, count, group)``."""
    vocabulary = learn_words(docs)
    return fit_transitions(vocabulary, with_groups(docs, vocabulary.listed, vocabulary.words)), vocabulary.words


def scored(docs: DataFrame, model: ClassModel, words: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` for every row of ``docs``, both scores in log10.

    A null text counts as an empty one, which has the token END alone.
    """
    return score_groups(with_groups(docs, model.listed, words), model)


def score_groups(grouped: DataFrame, model: ClassModel) -> DataFrame:
    """As ``scored``, for texts whose words are replaced by classes already."""

    @F.pandas_udf("double")
    def score(groups: pd.Series) -> pd.Series:
        return groups.map(model.score).astype(float)

    n_tokens = F.octet_length("groups").cast("bigint")
    each = float(np.log10(model.train_tokens + 0.5 * (model.distinct + 1)))
    return grouped.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        "n_known",
        (F.col("logs") - n_tokens * F.lit(each)).alias("base_score"),
        (F.col("logs") + score("groups")).alias("score"),
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a unigram and the class model; fold 1 is held out of both."""
    docs = read_documents(spark, data_dir)
    held_out = doc_id_remainder(FOLDS) == 1
    vocabulary = learn_words(docs.where(~held_out))
    # Both the transitions and the scores need the classes of all words, so they are looked up once.
    grouped = materialize(with_groups(docs, vocabulary.listed, vocabulary.words), "grouped_words")
    model = fit_transitions(vocabulary, grouped.where(~held_out))
    return score_groups(grouped, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
