"""The stored current state of every loan, shared by all jobs that count each loan once.

The state holds a row per loan number: its latest version, any other version with
the same time, and a hash of every version seen. Such rows merge in any order,
so new files of the extract are merged into the stored state, and only the ranges
of loan numbers that they touch are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceboard.operators.loans import LOAN_COLUMNS
from paceboard.sources.readers import Sources, table_path
from paceboard.sources.schemas import LOANS
from paceboard.sources.store import new_run_id, source_store
from paceboard.streaming.common import exists, hadoop_path, read_log, read_state, upsert, write_batch

LOANS_PER_RANGE = 1_000_000
SHARES = 4  # tasks, and files, that one range of loan numbers is dealt to
ROWS_PER_TASK = 50_000  # merging sorts whole rows, which should stay in memory


def loan_versions(rows: DataFrame) -> DataFrame:
    """Loan rows in the form of the state, each as the only version of its loan."""
    row = F.struct(*LOAN_COLUMNS)
    # A hash skips nulls, so which columns are null is hashed as well.
    version = F.xxhash64(*LOAN_COLUMNS, F.array(*[F.isnull(c) for c in LOAN_COLUMNS]))
    return rows.where(F.col("loan_id").isNotNull()).select(
        F.expr(f"loan_id div {LOANS_PER_RANGE}").alias("loan_range"), "loan_id", row.alias("latest"),
        F.filter(F.array(row), lambda _: F.lit(False)).alias("conflicting"), F.array(version).alias("seen"))


def merge_versions(states: DataFrame, size: int) -> DataFrame:
    """One row per loan from partial states, ``size`` in number, dealt to tasks by range.

    There are more tasks the more rows there are, whatever the session's shuffle partitions.
    """
    dealt = states.withColumn("share", F.pmod("loan_id", F.lit(SHARES))).repartition(SHARES + size // ROWS_PER_TASK, "loan_range", "share")
    merged = dealt.groupBy("loan_range", "share", "loan_id").agg(
        F.max("latest.updated_ts").alias("updated_ts"),
        F.array_distinct(F.flatten(F.collect_list(F.concat(F.array("latest"), "conflicting")))).alias("rows"),
        F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"))
    newest = F.array_sort(F.filter("rows", lambda row: row["updated_ts"].eqNullSafe(F.col("updated_ts"))))
    return merged.withColumn("rows", newest).select(
        "loan_range", "loan_id", F.col("rows")[0].alias("latest"), F.slice("rows", F.lit(2), F.size("rows")).alias("conflicting"), "seen")


def settled_loans(states: DataFrame) -> DataFrame:
    """The latest version of each loan that has only one, with the number of versions seen."""
    return states.where(F.size("conflicting") == 0).select(*[F.col(f"latest.{c}").alias(c) for c in LOAN_COLUMNS], F.size("seen").cast("long").alias("versions"))


def conflicting_loans(states: DataFrame) -> DataFrame:
    """All latest versions of the loans that have several."""
    return states.where(F.size("conflicting") > 0).select(F.inline(F.concat(F.array("latest"), "conflicting")))


def extract_files(spark: SparkSession, path: str) -> dict[str, str]:
    """A table's present files: path by identity, which changes when a file is rewritten."""
    location, fs = hadoop_path(spark, path)
    files, found = fs.listFiles(location, True), {}
    while files.hasNext():
        status = files.next()
        if status.getPath().getName()[0] not in "_.":
            found[f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"] = str(status.getPath())
    return found


def _latest_run(spark: SparkSession, root: str) -> tuple[str | None, set[str], int]:
    """The newest state, the files that it holds and its last finished batch."""
    folder, fs = hadoop_path(spark, root)
    runs = sorted((str(f.getPath().getName()) for f in fs.listStatus(folder)), reverse=True) if fs.exists(folder) else []
    for run in runs:
        if exists(spark, f"{root}/{run}/files"):
            rows = spark.read.schema("file string, batch_id long").parquet(f"{root}/{run}/files").collect()
            return f"{root}/{run}", {r["file"] for r in rows}, max((r["batch_id"] for r in rows), default=-1)
    return None, set(), -1


def stored_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current-state table of the loan extract as it is now.

    Files added since the last call are merged into the stored state. A file
    that was removed or rewritten starts a new state from all files. A batch counts
    once its list of files is written; one that stopped midway is done again.
    Conflicting latest versions and rows without a loan number are quarantined beside the table.
    """
    source, root = table_path(source_dir, "loans"), f"{source_store(spark, source_dir)}/loans_current"
    files = extract_files(spark, source)
    run, known, batch_id = _latest_run(spark, root)
    if run is None or known - files.keys():
        run, known, batch_id = f"{root}/{new_run_id()}", set(), -1
    added = sorted(files.keys() - known)
    states = loan_versions(spark.createDataFrame([], LOANS)).schema
    if added or batch_id < 0:
        batch_id += 1
        rows = spark.read.schema(LOANS).parquet(*[files[f] for f in added]) if known else Sources(spark, source_dir).loans
        # Copies collapse before rows are dealt by range, so a loan that is repeated very often burdens no task.
        upsert(loan_versions(rows.dropDuplicates()), batch_id, f"{run}/state", "loan_range", merge_versions, loan_versions(rows))
        write_batch(rows.where(F.col("loan_id").isNull()), batch_id, f"{run}/quarantine/unnumbered")
        write_batch(conflicting_loans(read_state(spark, f"{run}/state", states, batch_id)), batch_id, f"{run}/quarantine/conflicts")
        write_batch(spark.createDataFrame([(f,) for f in added], "file string"), batch_id, f"{run}/files")
    return settled_loans(read_state(spark, f"{run}/state", states, batch_id))
