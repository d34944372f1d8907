"""Streaming readers of the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import SCHEMAS, table_path


def stream_source_path(path: str) -> str:
    """A file-stream path for a feed: a folder of Parquet files, or one file given as a one-file glob."""
    if path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path


def read_stream(spark: SparkSession, source: str | DataFrame, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed ``name`` (``app_log``, ``binlog`` or ``doc_mutations``) as a stream with its fixed schema.

    ``source`` is a path of Parquet files or any streaming DataFrame with the
    feed's columns, such as a decoded message topic.
    """
    if isinstance(source, DataFrame):
        return source.select(*[F.col(field.name).cast(field.dataType).alias(field.name) for field in SCHEMAS[name]])
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(source))


def feed_path(data_dir: str, name: str) -> str:
    """The feed of a data folder as a stream source."""
    return table_path(data_dir, name)
