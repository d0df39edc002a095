"""Writers: fresh per-run tables and the date-partitioned snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_new_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` to a folder that must not exist yet and return the stored table.

    Reading the stored files back cuts the lineage: later steps start from
    the written table, not from the raw inputs.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path).select(*df.columns))
