"""Token totals by source, language and tokenizer, kept current by committing batches of changes.

A batch inserts, revises and deletes documents.  Committing it writes two things
under the table's folder: the tokens of the batch's documents, and signed totals
in which a revised or deleted document takes away what it had counted before.
The current totals are the sums of all batches, so a batch costs what it
changes, whatever the table holds.  Each batch has a folder of its own and looks
only at earlier batches; committing it again replaces it by the same rows.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.bpe import encoder
from shoplens.llm.documents import map_texts
from shoplens.sources.keyed import BATCH_COLUMN, read_batches, write_batch

GROUP = ["source", "lang", "tokenizer"]
#: What a batch's documents count as from then on; a deleted one has null tokens.
DOCUMENTS = T.StructType().add("doc_id", "long").add("tokenizer", "string").add("source", "string").add("lang", "string").add("tokens", "long")
TOTALS = T.StructType().add("source", "string").add("lang", "string").add("tokenizer", "string").add("documents", "long").add("tokens", "long")


def commit(changes: DataFrame, table: str, batch_id: int, vocabulary: str) -> None:
    """Commits one batch of ``changes``: rows (doc_id, source, lang, text, deleted).

    A document that the table has is revised, any other one inserted; deleting an
    unknown document changes nothing.  A null text has no tokens.  If a batch has
    several rows of one id, a deletion wins, then the text with the most
    tokens; rows with a null id are one document.  ``vocabulary`` is the path of
    a tokenizer file; documents are counted apart for each file name, so a new
    version of a tokenizer gets totals of its own.  Batches are committed in
    order of ``batch_id``.
    """
    spark, tokenizer = changes.sparkSession, os.path.basename(vocabulary)
    keep = ("doc_id", "source", "lang", "deleted")
    counted = map_texts(changes, "tokens bigint", lambda texts: [list(map(len, encoder(vocabulary).encode(texts)))], keep)
    deleted = F.coalesce("deleted", F.lit(False))
    row = F.struct(deleted.alias("deleted"), "tokens", "source", "lang")
    now = counted.groupBy("doc_id").agg(F.max(row).alias("row")).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.lit(tokenizer).alias("tokenizer"),
        "row.source",
        "row.lang",
        F.when(~F.col("row.deleted"), F.col("row.tokens")).alias("tokens"),
    )
    write_batch(now, f"{table}/documents", batch_id)

    now = spark.read.schema(DOCUMENTS).parquet(f"{table}/documents/{BATCH_COLUMN}={batch_id}")
    earlier = read_batches(spark, f"{table}/documents", DOCUMENTS).where(
        (F.col(BATCH_COLUMN) < batch_id) & (F.col("tokenizer") == tokenizer)
    )
    ids = now.select(F.col("doc_id").alias("changed"))
    before = (
        earlier.join(ids, F.col("doc_id").eqNullSafe(F.col("changed")), "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by(F.struct(*GROUP, "tokens"), BATCH_COLUMN).alias("row"))
        .select("row.*")
    )
    signed = now.select(*GROUP, "tokens", F.lit(1).alias("sign")).unionByName(before.withColumn("sign", F.lit(-1)))
    totals = signed.where("tokens is not null").groupBy(*GROUP).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
    )
    write_batch(totals, f"{table}/totals", batch_id)


def totals(spark: SparkSession, table: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, over all committed batches."""
    sums = read_batches(spark, f"{table}/totals", TOTALS).groupBy(*GROUP)
    return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents > 0")
