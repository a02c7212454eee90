"""Tests for output tables: atomic versioned writes, upserts, appends and the shared directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count, lit, raise_error

from eventlake import session
from eventlake.operators.expectations import ExpectationFailed
from eventlake.session import with_settings
from eventlake.sources import keyed
from eventlake.sources.files import FileSystem
from eventlake.sources.keyed import BucketLayout, KeyedTable
from eventlake.sources.layout import daily_layout
from eventlake.sources.logs import AppendOnlyLog
from eventlake.sources.tables import Table, publish
from tests.support import SimulatedCrash, expect_crash, day, collect_sorted


def make_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_failed_write_preserves_last_committed_version_and_bookmarks(spark, out):
    Table(spark, out).overwrite(make_df(spark, ("a", 1)), place=1)
    with pytest.raises(Exception, match="boom"):
        Table(spark, out).overwrite(
            make_df(spark, ("b", 2)).filter(raise_error("boom").isNull()), place=2
        )
    reopened = Table(spark, out)
    assert (collect_sorted(reopened.read()), reopened.bookmark("place")) == (
        [("a", 1)],
        1,
    )


def test_draft_is_not_visible_until_published(spark, out):
    draft = Table(spark, out).draft(make_df(spark, ("a", 1)))
    with pytest.raises(FileNotFoundError):
        Table(spark, out).read()
    assert collect_sorted(draft.read()) == [("a", 1)]
    publish([draft])
    assert collect_sorted(Table(spark, out).read()) == [("a", 1)]


def test_concurrent_writer_cannot_overwrite_committed_version(spark, out):
    first_writer = Table(spark, out)
    second_writer = Table(spark, out)
    first_writer.overwrite(make_df(spark, ("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.overwrite(make_df(spark, ("b", 2)))


def test_replace_with_empty_dataframe_clears_partition(spark, out):
    df = spark.createDataFrame(
        [(day(0),), (day(1),), (day(-30_000),)], "time timestamp"
    )
    table = Table(spark, out, daily_layout("time")).overwrite(df)
    assert table.partitions() == table.layout.touched_by(df)
    table.replace({max(table.partitions())}, df.limit(0))
    assert collect_sorted(table.read()) == [(day(-30_000),), (day(0),)]


def test_append_does_not_rewrite_existing_files(spark, out):
    files = set()
    for value in range(30):
        table = Table(spark, out).append(spark.range(value, value + 1, numPartitions=1))
        assert files < (files := set(table.read().inputFiles()))
    assert collect_sorted(table.read()) == [(value,) for value in range(30)]
    assert collect_sorted(table.appended_since(28)) == [(28,), (29,)]


def test_upsert_replaces_all_rows_for_a_key(spark, out):
    table = KeyedTable(spark, out, BucketLayout(("key",), 3))
    table.upsert(make_df(spark, ("a", 1), ("a", 2), ("b", 1), (None, 1)))
    table.upsert(make_df(spark, ("a", 3), (None, 2)))
    assert collect_sorted(table.read()) == [(None, 2), ("a", 3), ("b", 1)]

    reopened = KeyedTable(spark, out, BucketLayout(("key",), 50))
    publish(
        [
            reopened.draft_upsert(
                make_df(spark, ("c", 1)), make_df(spark, ("b", 0), ("c", 0))
            )
        ]
    )
    assert collect_sorted(Table(spark, out).read()) == [(None, 2), ("a", 3), ("c", 1)]
    assert collect_sorted(reopened.read_keys(make_df(spark, (None, 0), ("b", 0)))) == [
        (None, 2)
    ]


def test_single_key_reads_and_rewrites_one_bucket(spark, out):
    table = KeyedTable(spark, out, BucketLayout(("key",), 8))
    table.upsert(make_df(spark, *[(str(n), n) for n in range(200)]))
    original_files = set(table.read().inputFiles())
    update_df = make_df(spark, ("7", -1))
    assert len(table.read_keys(update_df).inputFiles()) == 1
    table.upsert(update_df)
    assert (
        len(table.changed_since(1))
        == len(set(table.read().inputFiles()) - original_files)
        == 1
    )
    assert table.read().count() == 200


def test_upsert_shuffles_only_incoming_rows(spark, out, monkeypatch, capsys):
    table = KeyedTable(spark, out, BucketLayout(("id",), 8))
    table.upsert(spark.range(20_000).withColumn("value", lit(0)))
    original_save = BucketLayout.save

    def explain_and_save(layout, df, path):
        df.explain()
        original_save(layout, df, path)

    monkeypatch.setattr(BucketLayout, "save", explain_and_save)
    updates_df = spark.range(0, 20_100, 100).withColumn("value", lit(1))
    publish([table.draft_upsert(updates_df, updates_df)])
    plan_above_scan, is_bucketed, _ = capsys.readouterr().out.partition(
        "Bucketed: true"
    )
    assert is_bucketed and "Exchange" not in plan_above_scan
    assert collect_sorted(table.read().groupBy("value").count()) == [
        (0, 19_800),
        (1, 201),
    ]
    assert not spark.catalog.listTables(pattern="eventlake_*")


def test_existing_rows_are_not_shuffled_when_shuffle_partitions_exceed_buckets(
    spark, out, monkeypatch, capsys
):
    table = KeyedTable(spark, out, BucketLayout(("id",), 8))
    table.upsert(spark.range(20_000).withColumn("value", lit(0).cast("long")))
    updates_df = spark.range(402).selectExpr("id % 201 * 100 AS id")
    updates_df = updates_df.groupBy("id").agg(count("*").alias("value"))
    original_save = BucketLayout.save
    original_materialize = keyed.materialize
    monkeypatch.setattr(
        BucketLayout, "save", lambda *args: args[1].explain() or original_save(*args)
    )
    monkeypatch.setattr(
        keyed,
        "materialize",
        lambda *args: args[0].explain() or original_materialize(*args),
    )

    with with_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        matched_df = table.read_keys(updates_df)
        plans = [capsys.readouterr().out]
        publish([table.draft_upsert(updates_df, updates_df)])
        plans.append(capsys.readouterr().out)
    for plan in plans:
        plan_above_scan, is_bucketed, _ = plan.partition("Bucketed: true")
        assert is_bucketed and "Exchange hashpartitioning" not in plan_above_scan
    assert collect_sorted(matched_df) == [(key, 0) for key in range(0, 20_000, 100)]
    assert collect_sorted(table.read().groupBy("value").count()) == [
        (0, 19_800),
        (2, 201),
    ]
    assert len(table.read().inputFiles()) == 8
    assert collect_sorted(
        table.read_keys(updates_df.filter("id = 100"), without=["value"])
    ) == [(100,)]


def test_incremental_read_opens_one_pointer_file_regardless_of_version_lag(
    spark, out, monkeypatch
):
    for day_offset in range(6):
        df = spark.range(1, numPartitions=1).select(lit(day(day_offset)).alias("time"))
        Table(spark, out, daily_layout("time")).append(df)
    original_read_text = FileSystem.read_text
    read_calls = []
    monkeypatch.setattr(
        FileSystem,
        "read_text",
        lambda *args: read_calls.append(args) or original_read_text(*args),
    )
    table = Table(spark, out, daily_layout("time"))
    assert [table.appended_since(version).count() for version in (0, 4, 5, 6)] == [
        6,
        2,
        1,
        0,
    ]
    assert len(read_calls) == 1


def test_table_constraints_persist_across_writers(spark, out):
    Table(spark, out, constraints={"positive": "value > 0"}).append(
        make_df(spark, ("a", 1))
    )
    with pytest.raises(ExpectationFailed, match="2 of 3 rows fail: {'positive': 2}"):
        Table(spark, out).append(make_df(spark, ("b", 0), ("c", None), ("d", 1)))
    Table(spark, out).append(
        make_df(spark, ("e", 0)).repartition(2).filter("value > 5").distinct()
    )
    assert collect_sorted(Table(spark, out).read()) == [("a", 1)]
    assert (
        Table(spark, out, constraints={})
        .append(make_df(spark, ("b", 0)))
        .read()
        .count()
        == 2
    )


def test_reader_recovers_write_that_crashed_after_pointer_commit(
    spark, out, monkeypatch
):
    def raise_crash(*_):
        raise SimulatedCrash("simulated crash")

    first_table, second_table = (
        Table(spark, f"{out}/{name}", pointer=f"{out}/one") for name in ("one", "other")
    )
    drafts = [
        table.draft(make_df(spark, ("a", 1))) for table in (first_table, second_table)
    ]
    with monkeypatch.context() as patched, expect_crash():
        patched.setattr(FileSystem, "move", raise_crash)
        publish(drafts)
    for name in ("other", "one"):
        assert collect_sorted(
            Table(spark, f"{out}/{name}", pointer=f"{out}/one").read()
        ) == [("a", 1)]


def test_append_only_log_deduplicates_by_key(spark, out):
    df = spark.createDataFrame(
        [(1, day(0)), (2, day(1)), (3, day(1))], "id int, time timestamp"
    )
    log = AppendOnlyLog(spark, out, df.schema, ["id"], daily_layout("time"))
    assert log.read().count() == 0
    for batch_df in (df.filter("id < 3"), df, df):
        log.append_new(batch_df)
    assert collect_sorted(log.read()) == collect_sorted(df)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = session.materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
