"""Toxic texts, learned from confirmed toxic examples and unlabelled text.

Nobody has confirmed which of the other texts are clean, so they are treated as
a mixture: a known share of them, the class prior, is toxic.  The classifier
minimises the non-negative positive-unlabelled risk: the loss of calling
unlabelled text toxic, less the part that its toxic share accounts for.  That
difference estimates a loss and cannot be negative; where fitting has pushed it
below zero the step goes the other way, which keeps the model from memorising
the examples.
"""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.documents import doc_id_remainder, hashed_sample, map_texts, plain_words, read_documents, read_labels, value_of_text
from shoplens.sources.checkpoints import materialize

#: Examples that the model is fitted on at most, picked by a hash of their ids.
MAX_TOXIC = 4_000
MAX_UNLABELLED = 12_000
#: Only words in at least so many examples count, and only if their share among toxic examples
#: lies so many standard errors above that among unlabelled ones: others would let the model memorise.
MIN_EXAMPLES = 5
MIN_ERRORS = 4.5
STEPS = 300
RATE = 0.05
SHRINKAGE = 1e-4
FOLDS = 5

@dataclass(frozen=True)
class ToxicityModel:
    """A linear model of the words present in a text."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str) -> float:
        """Probability, 0 to 1, that a text is toxic."""
        margin = self.bias + sum(self.weights[word] for word in distinct_words(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def distinct_words(text: str) -> set[bytes]:
    return set(plain_words(text))


def telling_words(toxic: list[str], unlabelled: list[str]) -> dict[str, int]:
    """Words clearly more frequent in toxic examples than in unlabelled text, numbered."""
    seen = [Counter(word for text in texts for word in text.split()) for texts in (toxic, unlabelled)]
    p, u = len(toxic), len(unlabelled)
    known = []
    for word, n in seen[0].items():
        share = (n + seen[1][word]) / (p + u)
        error = math.sqrt(share * (1 - share) * (1 / p + 1 / u))
        if n + seen[1][word] >= MIN_EXAMPLES and n / p - seen[1][word] / u > MIN_ERRORS * error:
            known.append(word)
    return {word: i for i, word in enumerate(sorted(known))}


def fit(toxic: list[str], unlabelled: list[str], prior: float) -> ToxicityModel:
    """Fits the model to texts given as space-separated distinct words; without toxic examples all scores are near 0."""
    if not toxic or not unlabelled or not prior:
        return ToxicityModel({}, -50.0)
    known = telling_words(toxic, unlabelled)
    rows, words = [], []
    for row, text in enumerate((*toxic, *unlabelled)):
        found = [known[w] for w in text.split() if w in known]
        rows.append(np.full(len(found), row))
        words.append(np.array(found, int))
    rows, words = np.concatenate(rows), np.concatenate(words)
    n, p = len(toxic) + len(unlabelled), len(toxic)
    # The last place of theta is the bias.
    theta, mean, square = np.zeros((3, len(known) + 1))
    theta[-1] = np.log(prior / (1 - prior)) if prior < 1 else 0.0
    for step in range(1, STEPS + 1):
        margin = np.bincount(rows, theta[words], n) + theta[-1]
        is_toxic = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        # Log loss: its slope for label 1 is is_toxic - 1, for label 0 is_toxic.
        as_clean = np.logaddexp(0, margin)
        clean_risk = as_clean[p:].mean() - prior * as_clean[:p].mean()
        clean = np.concatenate([-prior * is_toxic[:p] / p, is_toxic[p:] / (n - p)])
        slope = -clean if clean_risk < 0 else clean
        if clean_risk >= 0:
            slope[:p] += prior * (is_toxic[:p] - 1) / p
        gradient = np.append(np.bincount(words, slope[rows], len(known)), slope.sum()) + SHRINKAGE * theta
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({w.encode(): float(theta[i]) for w, i in known.items()}, float(theta[-1]))


def _examples(docs: DataFrame, ids: DataFrame, most: int) -> list[str]:
    """The distinct words of at most ``most`` of the documents ``ids``, the same ones in every run."""
    picked = materialize(hashed_sample(ids.select("doc_id").distinct(), most), "toxicity_examples")
    found = docs.join(picked, "doc_id", "left_semi")
    words = map_texts(found, "words string", lambda texts: [[b" ".join(sorted(distinct_words(t))).decode() for t in texts]])
    return [row.words for row in words.orderBy("doc_id", "words").limit(most).collect()]


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, prior: float | None = None) -> ToxicityModel:
    """Fits a model to the documents that ``may_learn``, a condition on doc_id, lets through.

    ``labels`` has (doc_id, toxic).  Its rows with toxic = 1 are the confirmed
    examples; every other document is unlabelled.  ``prior`` is the share of toxic texts, by default their share
    among the labels.  The fit uses at most MAX_TOXIC and MAX_UNLABELLED texts.
    """
    own = labels.where(may_learn).select("doc_id", "toxic")
    if prior is None:
        prior = own.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = _examples(docs, own.where("toxic = 1"), MAX_TOXIC)
    return fit(toxic, _examples(docs, docs.where(may_learn), MAX_UNLABELLED), prior)


def scored(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``score``, 0 to 1; a null text counts as an empty one."""
    return map_texts(docs, "score double", lambda texts: [[model.score(t) for t in texts]], keep)


def without_toxic(docs: DataFrame, model: ToxicityModel, from_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``from_score``."""
    return docs.where(value_of_text("double", model.score) < from_score)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; those whose id falls into fold 0 are held out of the fit."""
    docs = read_documents(spark, data_dir)
    held_out = doc_id_remainder(FOLDS) == 0
    model = train(docs, read_labels(spark, data_dir), ~held_out)
    found = scored(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
