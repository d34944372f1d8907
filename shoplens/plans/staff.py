"""The staff search index: live documents and hobby search across indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.defaults import STAFF_KEYWORD
from shoplens.operators import documents as D
from shoplens.operators import search as S
from shoplens.operators.ranking import page
from shoplens.sources.checkpoints import materialize
from shoplens.sources.tables import read_doc_mutations

def hit_order():
    """Score descending, then index and id."""
    return [F.desc("score"), F.asc("index_name"), F.asc("doc_id")]


def apply_index_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live documents of each staff index after all writes and deletes."""
    return D.apply_mutations(read_doc_mutations(spark, data_dir))


APPLY_INDEX_MUTATIONS_SQL = """
WITH k AS (SELECT *, coalesce(doc_id, 'auto_' || CAST(seq AS VARCHAR)) AS id FROM doc_mutations),
l AS (SELECT index_name, id, arg_max_null(op, seq) AS op, arg_max_null(doc, seq) AS doc, max(seq) AS seq,
             arg_max_null(written_at, seq) AS written_at FROM k GROUP BY index_name, id)
SELECT index_name, id AS doc_id, doc, seq, written_at FROM l WHERE op = 'index'
"""


def union_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All live staff documents of every index as one table, tagged with their index; ages in whole years."""
    docs = D.staff_fields(apply_index_mutations(spark, data_dir))
    return docs.withColumn("age", F.col("age").try_cast("int"))


UNION_INDEXES_SQL = """
WITH k AS (SELECT *, coalesce(doc_id, 'auto_' || CAST(seq AS VARCHAR)) AS id FROM doc_mutations),
l AS (SELECT index_name, id, arg_max_null(op, seq) AS op, arg_max_null(doc, seq) AS doc FROM k GROUP BY index_name, id),
live AS (SELECT index_name, id AS doc_id, doc FROM l WHERE op = 'index')
SELECT index_name, '_doc' AS doc_type, doc_id, json_extract_string(doc, '$.empid') AS empid,
       json_extract_string(doc, '$.name') AS name, json_extract_string(doc, '$.gender') AS gender,
       json_extract_string(doc, '$.hobby') AS hobby,
       TRY_CAST(trim(json_extract_string(doc, '$.balance')) AS DOUBLE) AS balance,
       CAST(trunc(TRY_CAST(trim(json_extract_string(doc, '$.age')) AS DOUBLE)) AS INTEGER) AS age
FROM live
"""


def search_documents(spark: SparkSession, data_dir: str, keyword: str = STAFF_KEYWORD,
                     from_: int = 0, size: int = 10) -> DataFrame:
    """Hobby search across both indexes: a page of ranked hits and per-gender counts and mean age.

    ``hit`` rows carry the rank, index, id and score; ``bucket`` rows carry
    a gender value, its hit count and mean age.  Total hits and the best
    score repeat on every row.
    """
    docs = materialize(D.staff_fields(apply_index_mutations(spark, data_dir)), "staff_documents")
    hits = S.bm25(docs, "hobby", keyword, corpus=[])
    shown = page(hits, hit_order(), from_, size)
    buckets = S.terms_facet_avg(hits, "gender", "age")
    stats = hits.agg(F.count(F.lit(1)).alias("total"), F.max("score").alias("max_score"))
    hit_rows = shown.select(
        F.lit("hit").alias("kind"), "rank", "index_name", "doc_id", "score",
        F.lit(None).cast("string").alias("key"), F.lit(None).cast("bigint").alias("n"),
        F.lit(None).cast("double").alias("avg_age"),
    )
    bucket_rows = buckets.select(
        F.lit("bucket").alias("kind"), F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("index_name"), F.lit(None).cast("string").alias("doc_id"),
        F.lit(None).cast("double").alias("score"), "key", "n", "avg_age",
    )
    # ``stats`` is one row: its values ride along as scalar subqueries, with no join.
    return hit_rows.unionByName(bucket_rows).select(
        "*", stats.select("total").scalar().alias("total"), stats.select("max_score").scalar().alias("max_score")
    )
