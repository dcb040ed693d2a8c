"""Insert-only streaming loads of the fact tables.

A file stream of raw extract rows is processed in micro-batches.  Each
batch keeps its first-arriving row per key (smallest ingest_seq; all null
keys are one key), drops keys already stored by earlier batches (a
null-safe anti join on the key column only), transforms the remaining rows
and writes them to the batch's own folder `batch=<id>` of the target.
Writing a batch replaces that folder, and earlier-batch keys are read only
from folders of smaller ids, so a batch replayed after a failure writes the
same rows again: with the checkpoint, a restart neither loses nor repeats
rows.  A later re-send of a stored key is never applied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake import schemas
from carelake.operators.dedup import dedup_first
from carelake.operators.transforms import enrich_claims, enrich_encounters

BATCH_COLUMN = "batch"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def stored_before(spark: SparkSession, target: str, schema: T.StructType, batch_id: int) -> DataFrame | None:
    """Rows stored by batches before `batch_id`, or None when nothing is stored yet."""
    if not _path_exists(spark, target):
        return None
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).parquet(target).where(F.col(BATCH_COLUMN) < batch_id)


def new_first_arrivals(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    key: str,
    target: str,
    stored_schema: T.StructType,
) -> DataFrame:
    """Rows of `batch` whose key is the first arrival and not yet stored."""
    first = dedup_first(batch, key)
    earlier = stored_before(spark, target, stored_schema, batch_id)
    if earlier is None:
        return first
    seen = earlier.select(F.col(key).alias("_seen")).distinct()
    return first.join(seen, first[key].eqNullSafe(seen["_seen"]), "left_anti")


def append_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Replace the folder of `batch_id` under `target` with `df`."""
    df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_stored(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The stored fact table (all batches), declared columns only."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    if not _path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(full).parquet(target).select(*[f.name for f in schema.fields])


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def raw_stream(spark: SparkSession, source: str, raw_schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Raw extract rows as a file stream of the Parquet files under `source`.

    A single file is watched through a glob matching exactly its name, since
    the file stream source lists directories.
    """
    if _is_file(spark, source):
        source = f"{source[:-1]}[{source[-1]}]"
    reader = spark.readStream.schema(raw_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run_insert_only(
    spark: SparkSession,
    stream: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    stored_schema: T.StructType,
    target: str,
    checkpoint: str,
    on_inserted: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
):
    """Start the insert-only load; returns the streaming query.

    `transform` derives the stored columns row by row.  `on_inserted`, if
    given, also receives the inserted rows of every batch.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = new_first_arrivals(spark, batch, batch_id, key, target, stored_schema)
        append_batch(transform(fresh), target, batch_id)
        if on_inserted is not None:
            on_inserted(read_batch(spark, target, stored_schema, batch_id), batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_batch(spark: SparkSession, target: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows one batch stored (read back from its folder)."""
    return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def stream_ingest_claims(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None):
    """Continuously load claims into the claims fact table; returns the streaming query."""
    stream = raw_stream(spark, source, schemas.CLAIMS_RAW, max_files)
    return run_insert_only(spark, stream, "claim_id", enrich_claims, schemas.FACT_CLAIMS, target, checkpoint)


def stream_ingest_encounters(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None
):
    """Continuously load encounters into the encounters fact table; returns the streaming query."""
    stream = raw_stream(spark, source, schemas.ENCOUNTERS_RAW, max_files)
    return run_insert_only(
        spark, stream, "encounter_id", enrich_encounters, schemas.FACT_ENCOUNTERS, target, checkpoint
    )
