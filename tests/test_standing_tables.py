"""Standing tables: changed in one step, read while they change, started without a copy."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxmart.operators.standing import StandingTable
from fxmart.operators.windows import latest_version
from fxmart.plans import marts
from fxmart.schemas import OUTCOMES, VOLATILITY, VOLATILITY_KEY
from fxmart.sources.tables import read_table

DAYS = [dt.date(2026, 11, 3), dt.date(2026, 12, 3), dt.date(2026, 12, 4)]


def rows(spark, keys, outcome):
    return spark.createDataFrame([(f, d, outcome, None, 0) for f, d in keys], OUTCOMES)


def keys_of(spark, keys):
    return spark.createDataFrame(keys, "feed_id long, date date")


def content(df):
    return {(r.feed_id, r.date): r.outcome for r in df.collect()}


@pytest.fixture
def table(spark, tmp_path):
    return StandingTable(spark, str(tmp_path / "table"), OUTCOMES, "date", ("feed_id", "date"), buckets=4)


def test_changes_and_versions(spark, table):
    everything = [(f, d) for f in range(8) for d in DAYS]
    assert table.read().count() == 0
    table.append(rows(spark, everything, "old"))
    before = table.version()
    table.replace_keys(rows(spark, [(3, DAYS[1])], "new"), keys_of(spark, [(3, DAYS[1]), (4, DAYS[1])]))
    expected = dict.fromkeys(everything, "old") | {(3, DAYS[1]): "new"}
    del expected[(4, DAYS[1])]
    assert content(table.read()) == expected
    assert content(table.read(version=before)) == dict.fromkeys(everything, "old")
    changed = {part for part, at in table.version().folders if at != dict(before.folders).get(part)}
    assert len(changed) <= 2 and all(part.startswith("2026-12") for part in changed)
    assert content(table.read(DAYS[1], DAYS[1])) == {k: v for k, v in expected.items() if k[1] == DAYS[1]}
    assert table.superseded() == []
    table.overwrite(table.read().where("outcome = 'new'"))
    assert content(table.read()) == {(3, DAYS[1]): "new"}
    assert len(table.superseded()) == 2


def test_start_from_files_without_a_copy(spark, table, tmp_path):
    base = str(tmp_path / "base.parquet")
    everything = [(f, d) for f in range(8) for d in DAYS]
    rows(spark, everything, "base").write.parquet(base)
    table.start_from(base)
    table.start_from("ignored, as the table has begun")
    table.replace_keys(rows(spark, [(1, DAYS[2])], "new"), keys_of(spark, [(1, DAYS[2]), (2, DAYS[0])]))
    table.append(rows(spark, [(99, DAYS[0])], "more"))
    expected = dict.fromkeys(everything, "base") | {(1, DAYS[2]): "new", (99, DAYS[0]): "more"}
    del expected[(2, DAYS[0])]
    assert content(table.read()) == expected
    assert content(table.read(DAYS[2], DAYS[2])) == {k: v for k, v in expected.items() if k[1] == DAYS[2]}


def test_stop_before_the_switch_leaves_the_old_table(spark, table, monkeypatch):
    table.append(rows(spark, [(1, DAYS[0])], "old"))
    with monkeypatch.context() as stopped:
        stopped.setattr(StandingTable, "_commit", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            table.replace_keys(rows(spark, [(1, DAYS[0])], "new"), keys_of(spark, [(1, DAYS[0])]))
    assert content(table.read()) == {(1, DAYS[0]): "old"}
    table.replace_keys(rows(spark, [(1, DAYS[0])], "new"), keys_of(spark, [(1, DAYS[0])]))
    assert content(table.read()) == {(1, DAYS[0]): "new"}


def test_second_writer_fails(spark, table, monkeypatch):
    table.append(rows(spark, [(1, DAYS[0])], "first"))
    earlier = table.version()
    table.append(rows(spark, [(2, DAYS[0])], "second"))
    with monkeypatch.context() as late:
        late.setattr(StandingTable, "version", lambda self: earlier)
        with pytest.raises(RuntimeError, match="another writer"):
            table.append(rows(spark, [(3, DAYS[0])], "late"))
    assert content(table.read()) == {(1, DAYS[0]): "first", (2, DAYS[0]): "second"}


def test_rows_without_a_replaced_key_are_refused(spark, table):
    with pytest.raises(Exception, match="none of the replaced keys"):
        table.replace_keys(rows(spark, [(1, DAYS[0]), (2, DAYS[0])], "x"), keys_of(spark, [(1, DAYS[0])]))
    assert table.read().where(F.lit(True)).count() == 0


def test_compaction_keeps_one_row_per_key_in_files_of_few_series(spark, sf001, tmp_path):
    order = ("feed_id", "currency_code", "rate_date")
    mart = StandingTable(spark, str(tmp_path / "mart"), VOLATILITY, "rate_date", order, buckets=1)
    rates = read_table(spark, sf001, "rates")
    for day in (20, 21, 21, 22):
        mart.append(marts.volatility_increment(rates, f"2024-06-{day}", f"2024-06-{day}T12:00:00+00:00"))
    before, latest = mart.version(), latest_version(mart.read(), VOLATILITY_KEY)
    stored = mart.read().count()
    # Tiny partitions stand for a month too large for one file.
    small = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    old = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        mart.compact(VOLATILITY_KEY)
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    after = mart.version()
    assert mart.read(version=before).count() == stored > mart.read().count() == latest.count()
    assert mart.read().exceptAll(latest).isEmpty()
    mart.compact(VOLATILITY_KEY)
    assert mart.version() == after

    files = mart.read().select("feed_id", F.input_file_name().alias("file")).groupBy("file")
    bounds = files.agg(F.min("feed_id").alias("low"), F.max("feed_id").alias("high")).collect()
    feeds = [r.feed_id for r in mart.read().select("feed_id").distinct().collect()]
    assert len(bounds) >= 6
    assert sum(b.low <= f <= b.high for b in bounds for f in feeds) <= len(bounds) + len(feeds)


def test_many_replaced_keys_are_not_broadcast(spark, table, tmp_path, monkeypatch):
    """Stored keys are small on disk, so Spark would broadcast any number of them."""
    spark.range(150_000).select(F.col("id").alias("feed_id"), F.lit(DAYS[0]).alias("date")).write.parquet(str(tmp_path / "keys"))
    keys = spark.read.parquet(str(tmp_path / "keys"))
    table.append(rows(spark, [(1, DAYS[0]), (-1, DAYS[0])], "old"))
    written, write = [], StandingTable._write
    monkeypatch.setattr(StandingTable, "_write", lambda self, df, **how: written.append(df) or write(self, df, **how))
    table.replace_keys(rows(spark, [(2, DAYS[0])], "new"), keys)
    assert "BroadcastHashJoin" not in written[0]._jdf.queryExecution().executedPlan().toString()
    assert content(table.read()) == {(-1, DAYS[0]): "old", (2, DAYS[0]): "new"}
