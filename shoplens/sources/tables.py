"""Batch readers for the three raw feeds.

Each feed is one Parquet table under a data folder: ``app_log``,
``binlog`` and ``doc_mutations``.  The readers only name the table; column
pruning and filter pushdown are left to Catalyst, so a job that needs two
columns scans two columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

APP_LOG = "app_log"
BINLOG = "binlog"
DOC_MUTATIONS = "doc_mutations"

_IMAGE = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))

APP_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("logger_host", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

BINLOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("executed_at", T.TimestampType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField(
            "rows",
            T.ArrayType(T.StructType([T.StructField("before", _IMAGE), T.StructField("after", _IMAGE)])),
        ),
    ]
)

DOC_MUTATIONS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("doc", T.StringType()),
    ]
)

SCHEMAS = {APP_LOG: APP_LOG_SCHEMA, BINLOG: BINLOG_SCHEMA, DOC_MUTATIONS: DOC_MUTATIONS_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one raw table with its declared schema, as it is stored."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APP_LOG)


def read_binlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BINLOG)


def read_doc_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOC_MUTATIONS)
