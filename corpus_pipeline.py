"""Turns the documents table into token ids for training, in five stages.

Each stage takes the documents that the one before it kept; all but the last
return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, mixing, secrets, simhash, toxicity
from shoplens.llm.documents import read_documents, read_labels
from shoplens.sources.checkpoints import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not, by a model learned from all labels."""
    model = toxicity.train(docs, read_labels(spark, sf_dir), F.lit(True))
    return toxicity.without_toxic(docs, model)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group whose fingerprints differ in at most 2 bits."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a mask in place of every secret; no document is dropped."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    found = secrets.scan_secrets(rows.select("doc", "doc.text"))
    clean = secrets.redact(F.col("doc.text"), F.col("secrets"))
    return found.select(F.col("doc").withField("text", clean).alias("doc")).select(
        F.col("doc").withField("n_chars", F.length("doc.text").cast("bigint")).alias("doc")
    ).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source comes near its target share of words."""
    return mixing.repeated(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return bpe.encoded(docs, bpe.default_vocabulary(), ("doc_id", "lang", "source"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages; each result is written under the checkpoint folder and read by the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
