"""Staff search index: applying ordered writes and deletes, and reading live documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INDEX_OP = "index"
AUTO_ID_PREFIX = "auto_"
DOC_TYPE = "_doc"

_STAFF_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in ["empid", "name", "gender", "hobby", "balance", "age"]]
)


def apply_mutations(mutations: DataFrame) -> DataFrame:
    """Live documents after applying writes in ``seq`` order per (index, id).

    The last write of each (index, id) decides: an ``index`` write keeps
    that document, a ``delete`` removes it.  A write without an id gets
    ``auto_<seq>``.  ``max_by`` per key combines map-side, so an id written
    very often does not overload one task.
    """
    keyed = mutations.withColumn(
        "doc_id", F.coalesce(F.col("doc_id"), F.concat(F.lit(AUTO_ID_PREFIX), F.col("seq").cast("string")))
    )
    last = keyed.groupBy("index_name", "doc_id").agg(
        F.max_by(F.struct("op", "doc", "seq", "written_at"), "seq").alias("w")
    )
    return last.where(F.col("w.op") == F.lit(INDEX_OP)).select(
        "index_name", "doc_id", F.col("w.doc").alias("doc"), F.col("w.seq").alias("seq"),
        F.col("w.written_at").alias("written_at"),
    )


def staff_fields(live: DataFrame) -> DataFrame:
    """Live documents with their fields as columns, tagged with their index.

    ``balance`` and ``age`` are doubles read from JSON numbers or numeric text;
    anything else, "NaN" included, gives NULL.
    """

    def number(text: Column) -> Column:
        value = F.trim(text).try_cast("double")
        return F.when(~F.isnan(value), value)

    doc = F.from_json("doc", _STAFF_SCHEMA)
    return live.select("index_name", "doc_id", doc.alias("d")).select(
        "index_name",
        F.lit(DOC_TYPE).alias("doc_type"),
        "doc_id",
        F.col("d.empid").alias("empid"),
        F.col("d.name").alias("name"),
        F.col("d.gender").alias("gender"),
        F.col("d.hobby").alias("hobby"),
        number(F.col("d.balance")).alias("balance"),
        number(F.col("d.age")).alias("age"),
    )
