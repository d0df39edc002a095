"""Stream sources, the per-batch log sink and the run helper."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paceboard.sources.readers import table_path
from paceboard.sources.schemas import TABLES


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return fs.exists(p)


def stream_location(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob of itself."""
    p, fs = hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a stream of its files, with the declared schema."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_location(spark, table_path(source_dir, name)))


def write_batch(df: DataFrame, batch_id: int, path: str, *partitions: str) -> None:
    """Store one micro-batch's rows as partition ``batch_id`` of the log, below any given partitions.

    A replayed batch replaces its own partition with the same rows, so the
    log holds every batch exactly once.
    """
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch_id")
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batches of a log, without the batch id; empty when nothing was written yet."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])
    return (spark.read.schema(full).parquet(path) if exists(spark, path) else spark.createDataFrame([], full)).drop("batch_id")


def _newest_batches(spark: SparkSession, path: str, up_to: int | None = None) -> dict[str, int]:
    """The latest batch that wrote each partition of a table kept by ``upsert``, seen from a batch on.

    Every batch stores the whole list anew, a row per partition, so only one is read.
    """
    if not exists(spark, f"{path}-newest"):
        return {}
    folder, fs = hadoop_path(spark, f"{path}-newest")
    batches = [int(name[len("batch_id="):]) for name in (f.getPath().getName() for f in fs.listStatus(folder)) if name.startswith("batch_id=")]
    batches = [batch for batch in batches if up_to is None or batch <= up_to]
    if not batches:
        return {}
    rows = spark.read.schema("part string, newest long").parquet(f"{path}-newest/batch_id={max(batches)}")
    return {r["part"]: r["newest"] for r in rows.collect()}


def _read_partitions(spark: SparkSession, path: str, schema: StructType, batches: dict[str, int]) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], schema)
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])
    folders = [f"{path}/{part}/batch_id={batch}" for part, batch in sorted(batches.items())]
    return spark.read.schema(full).option("basePath", path).parquet(*folders).select(*schema.names)


def read_state(spark: SparkSession, path: str, schema: StructType, up_to: int | None = None) -> DataFrame:
    """The rows that ``upsert`` keeps, as they were after a batch, or now."""
    return _read_partitions(spark, path, schema, _newest_batches(spark, path, up_to))


def upsert(batch: DataFrame, batch_id: int, path: str, partition: str,
           merge: Callable[[DataFrame, int], DataFrame], rows: DataFrame | None = None) -> None:
    """Merge a micro-batch into the stored rows of the partitions that it touches.

    ``merge`` reduces stored and new rows, which have the same columns, to one
    row per key. Each touched partition, named by a date or a whole number, is
    written whole; the others are neither read nor written, and earlier versions are
    never read again, so a batch costs the same however long the table has been kept. A
    replayed batch starts from what earlier batches stored, so it changes nothing.
    ``merge`` also deals the rows to tasks, by the partition and at most a few shares of it,
    as each task writes a file for every partition that it holds. So they move only once.
    It is told how many rows there are, so that tasks can grow in number and not in size.

    The batch is read twice, first for the partitions that it touches. ``rows`` may name
    them instead, where they are cheaper to read than the batch.
    """
    spark = batch.sparkSession
    counts = (batch if rows is None else rows).groupBy(partition).agg(F.count("*")).collect()
    touched, size = [f"{partition}={'__HIVE_DEFAULT_PARTITION__' if r[0] is None else r[0]}" for r in counts], sum(r[1] for r in counts)
    before = _newest_batches(spark, path, int(batch_id) - 1)
    stored = _read_partitions(spark, path, batch.schema, {part: before[part] for part in touched if part in before})
    every = batch
    if before.keys() & set(touched):
        every, size = stored.select(*batch.columns).unionByName(batch), size + stored.count()
    write_batch(merge(every, size), batch_id, path, partition)
    newest = before | dict.fromkeys(touched, int(batch_id))
    spark.createDataFrame(sorted(newest.items()), "part string, newest long").coalesce(1).write.mode("overwrite").parquet(f"{path}-newest/batch_id={int(batch_id)}")


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; the checkpoint records progress."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
