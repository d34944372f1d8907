"""A current copy of every table of the shop database, kept by applying its change log as a stream.

Each table of the shop has a partition of its own.  Removed rows stay as
tombstones, so that a change which arrives late, or again, cannot bring them back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import replica as R
from shoplens.sources.keyed import read_batches, write_batch
from shoplens.streaming.pipelines import start_batches
from shoplens.streaming.sources import read_stream

EFFECT_SCHEMA = (
    T.StructType()
    .add("id", T.StringType())
    .add("image", T.MapType(T.StringType(), T.StringType()))
    .add("seq", T.LongType())
    .add("pos", T.IntegerType())
    .add("step", T.IntegerType())
    .add("changed_at", T.TimestampType())
    .add("table_name", T.StringType())
)
UNNAMED_SCHEMA = (
    T.StructType()
    .add("op", T.StringType())
    .add("seq", T.LongType())
    .add("pos", T.IntegerType())
    .add("reason", T.StringType())
    .add("columns", T.ArrayType(T.StringType()))
    .add("table_name", T.StringType())
)


def start_table_mirror(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str, trigger: str = "10 seconds",
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Applies the change log to ``<out>/rows``; rows whose image has no id go to ``<out>/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = R.changed_rows(batch).drop("old_image").persist()
        effects = R.last_effects(R.table_effects(rows))
        write_batch(effects.select(*EFFECT_SCHEMA.fieldNames()), f"{out}/rows", batch_id, ["table_name"])
        write_batch(R.unnamed_rows(rows).select(*UNNAMED_SCHEMA.fieldNames()), f"{out}/quarantine", batch_id, ["table_name"])
        rows.unpersist()

    return start_batches(read_stream(spark, source, "binlog", max_files_per_trigger), handle, checkpoint, trigger, "table_mirror")


def read_mirror(spark: SparkSession, out: str, table_name: str | None = None) -> DataFrame:
    """The current rows of all shop tables, or of one, whose files alone are then read."""
    effects = read_batches(spark, f"{out}/rows", EFFECT_SCHEMA).drop("batch_id")
    if table_name is not None:
        effects = effects.where(F.col("table_name") == F.lit(table_name))
    return R.current_rows(effects)


def read_unnamed_rows(spark: SparkSession, out: str) -> DataFrame:
    """Changed rows that could not be applied, each once."""
    return read_batches(spark, f"{out}/quarantine", UNNAMED_SCHEMA).drop("batch_id").dropDuplicates(["seq", "pos"])
