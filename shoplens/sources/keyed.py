"""Keyed tables on plain Parquet: per-batch folders resolved per key on read.

Writing a micro-batch overwrites ``<table>/batch_id=<n>``, so a replay of
the same batch (after a restart from checkpoint) replaces rather than
duplicates.  Readers pick one row per key with ``max_by`` / ``min_by``,
which aggregate partially before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Writes one micro-batch to its own folder, replacing an earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows written to a keyed table, with ``batch_id``; empty when nothing was written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", table).parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def resolve(df: DataFrame, key: list[str], order: list[str], latest: bool = True) -> DataFrame:
    """One row per key: the greatest (``latest``) or smallest ``order`` tuple."""
    cols = [c for c in df.columns if c not in key]
    pick = F.max_by if latest else F.min_by
    return df.groupBy(*key).agg(pick(F.struct(*cols), F.struct(*order)).alias("_row")).select(*key, "_row.*")


def read_day(resolved: DataFrame, day, date_column: str = "dt") -> DataFrame:
    """One day of a date-partitioned table; the equality on the partition column prunes every other day's folders."""
    return resolved.where(F.col(date_column) == F.lit(day).cast("date"))
