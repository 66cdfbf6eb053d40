"""Physical-plan shape: native expressions only, one shuffle to clean, no single-task ranking."""

from __future__ import annotations

import re

from tidyledger.operators import cleaning
from tidyledger.plans import incremental
from tidyledger.sources.tables import read_sales_records


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_native_and_shuffles_once_on_the_id(spark, small_dir):
    plan = plan_text(cleaning.build_cleaned(read_sales_records(spark, small_dir)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\([^\n]*transaction_id", plan)) == 1


def test_survivors_are_sorted_and_shuffled_by_one_packed_key(spark, small_dir):
    raw = read_sales_records(spark, small_dir)
    for table in (cleaning.build_cleaned(raw), incremental.survivors(incremental.keyed_rows(raw))):
        assert "partial_min(k#" in plan_text(table)


def test_lines_are_not_sorted_before_their_shuffle(spark, small_dir):
    plan = plan_text(cleaning.distinct_lines(read_sales_records(spark, small_dir)))
    assert plan.count("Exchange") == 1 and plan.rindex("Sort ") < plan.index("Exchange")
