"""Funding forecast: held-out accuracy, and no use of facts from on or after the as-of date."""

import datetime as dt
import os

from pyspark.sql import functions as F

from paceboard.operators import loans as ln
from paceboard.plans.forecast import funding_forecast
from paceboard.sources.readers import Sources

AS_OF = dt.date(2025, 12, 15)


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_held_out_quality(spark, data_root):
    current = ln.current_state(Sources(spark, os.path.join(data_root, "sf0.01")).loans).current
    pred = funding_forecast(current, AS_OF)
    start = F.lit(AS_OF).cast("timestamp_ntz")
    end = F.lit(AS_OF + dt.timedelta(days=30)).cast("timestamp_ntz")
    label = F.coalesce((F.col("funded_ts") >= start) & (F.col("funded_ts") < end), F.lit(False))
    rows = pred.join(current.select("loan_id", label.alias("label")), "loan_id").collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    pairs = [(r.probability, r.label) for r in rows]
    assert _auc(pairs) >= 0.65
    # Training base rate: open loans at the weekly training cuts (held out from the scoring date).
    from paceboard.plans.forecast import training_cuts, training_examples
    base = training_examples(ln.as_seen_on(current, AS_OF), training_cuts(AS_OF)).agg(F.avg("label")).first()[0]
    mse = sum((p - y) ** 2 for p, y in pairs) / len(pairs)
    mse_base = sum((base - y) ** 2 for _, y in pairs) / len(pairs)
    assert mse <= mse_base


def test_future_facts_do_not_change_the_forecast(spark, data_root):
    current = ln.current_state(Sources(spark, os.path.join(data_root, "sf0.001")).loans).current
    cut = F.lit(AS_OF).cast("timestamp_ntz")
    # Move every milestone on or after as_of a year later: only facts before as_of may matter.
    shifted = current.select(*[
        F.when(F.col(c) >= cut, F.col(c) + F.expr("INTERVAL 365 DAYS")).otherwise(F.col(c)).alias(c)
        if c.endswith("_ts") and c != "updated_ts" else F.col(c) for c in current.columns])
    a = sorted(tuple(r) for r in funding_forecast(current, AS_OF).collect())
    b = sorted(tuple(r) for r in funding_forecast(shifted, AS_OF).collect())
    assert a == b and len(a) > 0
