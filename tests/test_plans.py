"""Physical plan shapes: shuffles, pushed filters, pruned columns and partial limits."""

import contextlib
import io
import re

import pytest

from fxmart.operators import quality
from fxmart.plans import load, marts, reports
from fxmart.sources.tables import read_raw, read_table


def plan(df) -> str:
    """The formatted physical plan (before adaptive changes at run time)."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def count(text: str, node: str) -> int:
    """Occurrences of ``node`` in the plan tree (the formatted plan repeats nodes in its details)."""
    tree = text.split("\n\n")[0]
    return tree.count(node)


@pytest.fixture(scope="module")
def root(sf001):
    return sf001


def final_plan(df) -> str:
    """The adaptive plan after running the query: runtime broadcasts and coalescing applied."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalize_shuffles_only_counts_and_pushes_the_code_filter(spark, root):
    df = load.normalize_rates(read_table(spark, root, "raw_quotes"))
    p = plan(df)
    assert "PushedFilters: [In(CharCode" in p
    read = p.split("ReadSchema:")[1].split("\n")[0]
    assert "landed_at" not in read and "Name" not in read
    # at run time the few failing feed-days are broadcast; the kept rows are not shuffled
    final = final_plan(df)
    assert "BroadcastHashJoin" in final and "LeftAnti" in final
    assert "isFinalPlan=true" in final
    # the only shuffle carries the per-code counts
    assert final.count("ShuffleQueryStage") == 1


def test_weekly_is_one_two_phase_aggregate(spark, root):
    p = plan(marts.weekly_rates(read_table(spark, root, "rates")))
    assert count(p, "Exchange") == 1
    assert count(p, "HashAggregate") >= 2 or count(p, "ObjectHashAggregate") >= 2


def test_volatility_windows_share_one_shuffle(spark, root):
    p = plan(marts.volatility(read_table(spark, root, "rates")))
    assert count(p, "Exchange") == 1
    assert count(p, "Sort (") == 1


def test_daily_slice_is_pushed_to_the_scan(spark, root):
    p = plan(marts.volatility_increment(read_table(spark, root, "rates"), "2024-06-26"))
    assert "GreaterThanOrEqual(rate_date,2024-05-27)" in p
    assert "LessThanOrEqual(rate_date,2024-06-26)" in p


def test_raw_range_read_pushes_date_bounds(spark, root):
    p = plan(read_raw(spark, f"{root}/raw_quotes.parquet", "2025-01-01", "2025-01-31"))
    assert "GreaterThanOrEqual(date,2025-01-01)" in p and "LessThanOrEqual(date,2025-01-31)" in p


def test_top_moves_limit_before_the_shuffle(spark, root):
    p = plan(marts.largest_moves(read_table(spark, root, "rates")))
    # a partial group limit sits below the exchange on currency
    assert count(p, "WindowGroupLimit") == 2


def test_cross_rates_shuffle_once(spark, root):
    p = plan(marts.cross_rates(read_table(spark, root, "rates")))
    assert count(p, "Exchange") == 1 and "Join" not in p


def test_feed_day_quality_aggregates_before_each_shuffle(spark, root):
    p = plan(quality.feed_day_quality(read_table(spark, root, "raw_quotes"), read_table(spark, root, "currencies")))
    # per feed-day, combined map-side; a second one dedupes the dimension
    assert count(p, "Exchange") - count(p, "BroadcastExchange") == 2
    assert "REPARTITION_BY_COL" not in p
    assert count(p, "HashAggregate") == 4


def test_reports_hold_no_group_for_each_code_of_a_day(spark, root):
    """Such groups are nearly as many as the rows, and a task keeps its groups in memory."""
    raw, currencies = read_table(spark, root, "raw_quotes"), read_table(spark, root, "currencies")
    coverage = reports.feed_coverage(read_table(spark, root, "feeds"), raw, read_table(spark, root, "rates"))
    for report in (coverage, quality.feed_day_quality(raw, currencies)):
        assert not re.search(r"Aggregate \[feed_id#\w+, date#\w+, CharCode#", report._jdf.queryExecution().optimizedPlan().toString())


def test_only_repeated_keys_are_grouped_by_value(spark, root):
    violations = quality.quote_key_violations(read_table(spark, root, "raw_quotes"))
    assert "Join LeftSemi" in violations._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_not_sorted_to_find_repeated_keys(spark, root):
    """A sort holds all rows of a task; the repeated keys are few, even where they are too many to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = read_table(spark, root, "raw_quotes")
        for found in (quality.quote_key_violations(raw), quality.quarantine(raw)):
            p = plan(found)
            assert count(p, "ShuffledHashJoin") == 1 and "Sort" not in p
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
