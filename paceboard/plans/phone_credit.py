"""Outbound calls credited to the agent who made them.

Desk phones are shared, moved and missing from the roster, so the extension alone
doesn't tell whose calls a counter holds. Each snapshot is tried against the
roster in order of how telling the evidence is: extension and name, name alone,
extension alone. A test counts only when exactly one agent meets it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceboard.operators.roster import agents_of
from paceboard.sources.readers import Sources

TESTS = [["extension", "name"], ["name"], ["extension"]]


def name_form(name) -> Column:
    """A name as compared: 'LAST,  First' and ' first last' are both 'first last'; accents matter."""
    name = F.col(name) if isinstance(name, str) else name
    comma = F.instr(name, ",")
    turned = F.when(comma > 0, F.concat(F.substr(name, comma + 1), F.lit(" "), F.substr(name, F.lit(1), comma - 1))).otherwise(name)
    return F.trim(F.regexp_replace(F.lower(turned), " +", " "))


def sole_holders(agents: DataFrame, keys: list[str]) -> DataFrame:
    """The agent of every key that exactly one agent has; agents without the key hold none."""
    return agents.dropna(subset=keys).groupBy(*keys).agg(F.min("employee_code").alias("holder"), F.count("*").alias("holders")).where("holders = 1").drop("holders")


def phone_credit(snapshots: DataFrame, agents: DataFrame) -> DataFrame:
    """Per agent, extension and day: the day's outbound calls and the number of snapshots.

    Counters only grow during a day, so the largest one is the day's total.
    Snapshots that no test settles keep a null agent. They are reduced to one row
    per name, extension and day first, so a busy phone's rows never meet in a join.
    """
    roster = agents.select("employee_code", "extension", name_form("agent_name").alias("name"))
    daily = snapshots.groupBy("extension", name_form("agent_name").alias("name"), "call_date").agg(F.max("outbound_count").alias("outbounds"), F.count("*").alias("snapshots"))
    found = [f"by_{'_'.join(keys)}" for keys in TESTS]
    tried = reduce(lambda df, test: df.join(sole_holders(roster, test[0]).withColumnRenamed("holder", test[1]), test[0], "left"), zip(TESTS, found), daily)
    return tried.groupBy(F.coalesce(*found).alias("employee_code"), "extension", "call_date").agg(F.max("outbounds").alias("outbounds"), F.sum("snapshots").alias("snapshots"))


def phone_credit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return phone_credit(src.phone_snapshots, agents_of(src.roster))
