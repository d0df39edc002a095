"""Hand the open loans of agents who left to active colleagues of their division.

Each loan, in order of its number, goes to the colleague with the fewest open
loans. Doing that one loan at a time would need one task per division. The same
result follows from counting: a colleague with 5 open loans can take a 6th, a 7th
and so on. These places, ordered by the load they start from and then by code, are
filled by the loans in order, so loan number n of a division gets its place number n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceboard.functions.keys import key_form, label
from paceboard.operators.roster import agents_of
from paceboard.plans.loan_state import stored_current_state
from paceboard.sources.readers import Sources

# Loan numbers are unique, so a window over one block of numbers holds at most this many rows.
NUMBERS_PER_BLOCK = 100_000
EXITS = ["denied_ts", "funded_ts", "withdrawn_ts", "rescinded_ts"]


def numbered(loans: DataFrame) -> DataFrame:
    """Add ``place``: the number of loans of the same division with a smaller loan number."""
    blocks = loans.withColumn("block", F.floor(F.col("loan_id") / NUMBERS_PER_BLOCK))
    running = Window.partitionBy("division").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.groupBy("division", "block").count().select(
        "division", "block", F.coalesce(F.sum("count").over(running), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("division", "block").orderBy("loan_id")
    return blocks.withColumn("inside", F.row_number().over(inside) - 1).join(earlier, ["division", "block"]).withColumn(
        "place", F.col("earlier") + F.col("inside")).drop("block", "inside", "earlier")


def places(receivers: DataFrame, waiting: DataFrame) -> DataFrame:
    """``division, place, to_employee_code, to_open_loans``: at least as many places as loans wait.

    ``receivers`` has ``division, employee_code, load`` and ``waiting`` one row per
    division with its number of loans, ``waiting``.
    """
    by_load = Window.partitionBy("division").orderBy("load")
    levels = receivers.groupBy("division", "load").agg(F.count("*").alias("n")).select(
        "division", "load", F.sum("n").over(by_load).alias("agents"), F.sum(F.col("n") * F.col("load")).over(by_load).alias("held"))
    # While all agents with at most this load are filled up to a top, they take agents * top - held loans.
    short = F.col("agents") * F.col("load") - F.col("held") < F.col("waiting")
    tops = levels.join(waiting, "division").where(short).groupBy("division").agg(
        F.max_by(F.ceil((F.col("waiting") + F.col("held")) / F.col("agents")), "load").alias("top"))
    free = receivers.join(tops, "division").where(F.col("load") < F.col("top")).select(
        "division", "employee_code", F.explode(F.sequence(F.col("load"), F.col("top") - 1)).alias("level"))
    below = Window.partitionBy("division").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    starts = free.groupBy("division", "level").count().select("division", "level", F.coalesce(F.sum("count").over(below), F.lit(0)).alias("start"))
    among = Window.partitionBy("division", "level").orderBy("employee_code")
    return free.withColumn("among", F.row_number().over(among) - 1).join(starts, ["division", "level"]).select(
        "division", (F.col("start") + F.col("among")).alias("place"), F.col("employee_code").alias("to_employee_code"), (F.col("level") + 1).alias("to_open_loans"))


def loan_handover(current: DataFrame, agents: DataFrame) -> DataFrame:
    """One row per open loan of an agent who is not active, with its receiver.

    The receiver is null where the division is null or has no active agent. Loans
    without a code, or with one that the roster doesn't know, are left out.
    """
    still_open = F.col("in_process_ts").isNotNull()
    for column in EXITS:
        still_open = still_open & F.col(column).isNull()
    held = current.where(still_open).select("loan_id", key_form("employee_code").alias("employee_code"))
    staff = agents.select("employee_code", label("division").alias("division"), "active")
    left = numbered_or_apart(held.join(staff.where(~F.col("active")), "employee_code"))
    loads = held.groupBy("employee_code").agg(F.count("*").alias("load"))
    receivers = staff.where(F.col("active") & F.col("division").isNotNull()).join(loads, "employee_code", "left").select(
        "division", "employee_code", F.coalesce("load", F.lit(0)).alias("load"))
    waiting = left.where(F.col("division").isNotNull()).groupBy("division").agg(F.count("*").alias("waiting"))
    return left.join(places(receivers, waiting), ["division", "place"], "left").select(
        "loan_id", F.col("employee_code").alias("from_employee_code"), "to_employee_code", "to_open_loans")


def numbered_or_apart(loans: DataFrame) -> DataFrame:
    """Loans with their place; those without a division have none."""
    known = F.col("division").isNotNull()
    return numbered(loans.where(known)).unionByName(loans.where(~known).withColumn("place", F.lit(None).cast("long")))


def loan_handover_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loan_handover(stored_current_state(spark, source_dir), agents_of(Sources(spark, source_dir).roster))
