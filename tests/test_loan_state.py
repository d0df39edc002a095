"""The stored current-state table follows the extract it was built from."""

import os

from helpers import loans, ts
from paceboard.plans import loan_state
from paceboard.plans.conform import loans_current_state_job
from paceboard.plans.loan_history import loan_status_job
from paceboard.operators.loans import current_state
from paceboard.plans.loan_state import extract_files, stored_current_state
from paceboard.sources.readers import Sources
from paceboard.streaming import common
from paceboard.streaming.jobs import loans_state_stream_job

OLD, NEW = ts("2024-02-01 05:30:00"), ts("2024-02-02 05:30:00")


def _add(spark, folder, rows):
    loans(spark, rows).coalesce(1).write.mode("append").parquet(os.path.join(folder, "loans.parquet"))


def _state(df):
    return {r.loan_id: (r.program, r.versions) for r in df.collect()}


def test_added_files_are_merged_and_nothing_else_is_read_or_written(spark, scratch):
    _add(spark, scratch, [{"loan_id": 1, "program": "a", "updated_ts": OLD}, {"loan_id": 5_000_000, "updated_ts": OLD}, {"loan_id": None, "updated_ts": OLD}])
    first = stored_current_state(spark, scratch)
    assert _state(first) == {1: ("a", 1), 5_000_000: (None, 1)}
    assert stored_current_state(spark, scratch).inputFiles() == first.inputFiles()
    _add(spark, scratch, [{"loan_id": 1, "program": "b", "updated_ts": NEW}, {"loan_id": 2, "updated_ts": OLD}])
    second = loans_current_state_job(spark, scratch)
    assert _state(second) == {1: ("b", 2), 2: (None, 1), 5_000_000: (None, 1)}
    # The range of loan 5,000,000 is still the one that the first build wrote.
    assert len(set(first.inputFiles()) & set(second.inputFiles())) == 1
    assert loan_status_job(spark, scratch).count() == 3
    assert _state(first) == {1: ("a", 1), 5_000_000: (None, 1)}


def test_a_rewritten_file_starts_a_new_state(spark, scratch):
    _add(spark, scratch, [{"loan_id": 1, "program": "a", "updated_ts": OLD}])
    stored_current_state(spark, scratch)
    before = extract_files(spark, os.path.join(scratch, "loans.parquet"))
    loans(spark, [{"loan_id": 2, "program": "b", "updated_ts": OLD}]).coalesce(1).write.mode("overwrite").parquet(os.path.join(scratch, "loans.parquet"))
    assert not before.keys() & extract_files(spark, os.path.join(scratch, "loans.parquet")).keys()
    assert _state(stored_current_state(spark, scratch)) == {2: ("b", 1)}


def test_a_load_moves_rows_twice_to_collapse_copies_and_to_deal_them_by_range(spark, scratch, monkeypatch):
    _add(spark, scratch, [{"loan_id": i, "program": "a", "updated_ts": t} for i in (1, 1, 2, 3, 5_000_000) for t in (OLD, NEW)])
    plans, write = [], common.write_batch
    monkeypatch.setattr(common, "write_batch", lambda df, *args: (plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df, *args)))
    assert _state(stored_current_state(spark, scratch)) == {i: ("a", 2) for i in (1, 2, 3, 5_000_000)}
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2]


def test_a_larger_load_is_merged_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(loan_state, "ROWS_PER_TASK", 10)
    tasks, write = [], common.write_batch
    monkeypatch.setattr(common, "write_batch", lambda df, *args: (tasks.append(df.rdd.getNumPartitions()), write(df, *args)))
    _add(spark, scratch, [{"loan_id": i, "updated_ts": OLD} for i in range(100)])
    stored_current_state(spark, scratch)
    _add(spark, scratch, [{"loan_id": i, "updated_ts": NEW} for i in range(30)])
    assert _state(stored_current_state(spark, scratch)) == {i: (None, 1 + (i < 30)) for i in range(100)}
    # The second load also reads the 100 loans that are stored.
    assert tasks == [14, 17]


def test_versions_that_differ_only_in_which_column_is_null_count_apart(spark, scratch):
    rows = [{"loan_id": 1, "withdrawn_ts": OLD, "updated_ts": OLD}, {"loan_id": 1, "rescinded_ts": OLD, "updated_ts": OLD}, {"loan_id": 1, "updated_ts": NEW}]
    _add(spark, scratch, rows)
    assert _state(stored_current_state(spark, scratch)) == {1: (None, 3)}
    assert _state(loans_state_stream_job(spark, scratch, os.path.join(scratch, "store"))) == {1: (None, 3)}
    assert _state(current_state(Sources(spark, scratch).loans).current) == {1: (None, 3)}


def test_stream_merges_versions_in_any_order_and_holds_conflicts_back(spark, scratch):
    source, store = os.path.join(scratch, "in"), os.path.join(scratch, "store")
    batches = [
        [{"loan_id": 1, "program": "new", "updated_ts": NEW}, {"loan_id": None, "updated_ts": OLD}],
        [{"loan_id": 1, "program": "old", "updated_ts": OLD}, {"loan_id": 2, "program": "x", "updated_ts": OLD}],
        [{"loan_id": 2, "program": "y", "updated_ts": OLD}, {"loan_id": 1, "program": "new", "updated_ts": NEW}],
    ]
    for rows in batches:
        _add(spark, source, rows)
        got = _state(loans_state_stream_job(spark, source, store))
    assert got == {1: ("new", 2)}
    assert spark.read.parquet(f"{store}/quarantine/unnumbered").count() == 1
    _add(spark, source, [{"loan_id": 2, "program": "z", "updated_ts": NEW}])
    assert _state(loans_state_stream_job(spark, source, store)) == {1: ("new", 2), 2: ("z", 3)}
