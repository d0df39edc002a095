"""Where jobs keep the tables they write.

Jobs write under one store root, taken from the session so that every
executor sees the same shared folder: ``spark.paceboard.store`` when set,
else a ``paceboard`` folder under ``spark.checkpoint.dir`` (or the
SparkContext checkpoint directory), else under ``spark.sql.warehouse.dir``.
Tables of one source folder sit together under a name derived from that
folder, so two sources never share a snapshot table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.paceboard.store"


def _conf(spark: SparkSession, key: str):
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def store_root(spark: SparkSession) -> str:
    explicit = _conf(spark, STORE_CONF)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _conf(spark, "spark.checkpoint.dir")
    if not checkpoint:
        try:
            checkpoint = spark.sparkContext.getCheckpointDir()
        except Exception:
            checkpoint = None
    if checkpoint:
        return checkpoint.rstrip("/") + "/paceboard"
    warehouse = _conf(spark, "spark.sql.warehouse.dir")
    if not spark.sparkContext.master.startswith("local[") and (not warehouse or warehouse.endswith("/spark-warehouse")):
        # The default warehouse is a folder of each machine's own.
        raise ValueError(f"set {STORE_CONF} or spark.checkpoint.dir to a folder that all executors share")
    warehouse = warehouse or "spark-warehouse"
    return warehouse.rstrip("/") + "/paceboard"


def source_store(spark: SparkSession, source_dir: str) -> str:
    """Store folder for tables derived from one source folder."""
    absolute = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:10]
    name = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.basename(absolute.rstrip("/")) or "source")
    return f"{store_root(spark)}/{name}-{digest}"


def new_run_id() -> str:
    """A fresh, sortable run id: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
