"""Table sources: the size-checked broadcast of bounded dimensions."""

from __future__ import annotations

from shopwindow.sources.tables import MAX_BROADCAST_BYTES_KEY, Tables


def _plan_of_join(spark, t: Tables) -> str:
    joined = t.sales_fact.join(t.dimension("channels").select("channel_id"), "channel_id")
    return joined._jdf.queryExecution().executedPlan().toString()


def test_small_bounded_dimension_is_broadcast(spark, sf001):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan_of_join(spark, Tables(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_dimension_over_the_byte_limit_is_left_to_the_planner(spark, sf001):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, "10")
    try:
        plan = _plan_of_join(spark, Tables(spark, sf001))
        assert "BroadcastHashJoin" not in plan
        assert "SortMergeJoin" in plan
    finally:
        spark.conf.unset(MAX_BROADCAST_BYTES_KEY)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_tables_given_as_frames_are_not_hinted(spark, sf001):
    on_disk = Tables(spark, sf001)
    given = Tables(spark, frames={"channels": on_disk.channels, "sales_fact": on_disk.sales_fact})
    assert given.dimension("channels") is given.channels


def test_unbounded_table_is_never_hinted(spark, sf001):
    t = Tables(spark, sf001)
    assert t.dimension("customers") is t.customers


def test_views_name_the_tables_for_sql(spark, sf001):
    from shopwindow.sources.tables import register_views

    import pytest

    names = register_views(spark, sf001, ["channels", "film"])
    assert names == ["channels", "film"]
    with pytest.raises(KeyError):
        register_views(spark, sf001, ["no_such_table"])
    n = spark.sql("SELECT COUNT(*) AS n FROM channels").first().n
    assert n == Tables(spark, sf001).channels.count()


def test_integer_series_includes_both_ends(spark):
    from shopwindow.sources.tables import integer_series

    assert [r.n for r in integer_series(spark, -2, 2).collect()] == [-2, -1, 0, 1, 2]
    assert integer_series(spark, 3, 2).count() == 0


def test_create_table_if_absent(spark, scratch):
    import os

    import pytest

    from shopwindow.sources.store import TableStore

    store = TableStore(spark, os.path.join(scratch, "store"))
    first = store.create("t", spark.range(3))
    assert store.create("t", spark.range(10), if_absent=True) == first
    assert store.read("t").count() == 3
    with pytest.raises(FileExistsError):
        store.create("t", spark.range(10))


def test_conform_casts_orders_and_fills(spark):
    from shopwindow.sources.schemas import conform, schema_of

    raw = spark.createDataFrame([("Web", "7", "extra")], "channel_desc string, channel_id string, other string")
    out = conform(raw.select(raw.channel_id, raw.channel_desc, raw.other), "channels")
    assert out.schema == schema_of("channels")
    assert out.first().channel_id == 7


def test_store_keeps_old_versions_for_readers_until_vacuum(spark, scratch):
    import os

    from shopwindow.sources.store import TableStore

    store = TableStore(spark, os.path.join(scratch, "store"))
    first = store.overwrite("t", spark.range(3))
    reader = store.read("t")
    second = store.overwrite("t", spark.range(5))
    assert reader.count() == 3 and store.read("t").count() == 5
    assert os.path.exists(first)
    assert store.vacuum("t") == [first]
    assert not os.path.exists(first) and os.path.exists(second)
    other = TableStore(spark, os.path.join(scratch, "store"))
    other.overwrite("t", spark.range(1))
    assert other.vacuum("t") == []          # versions another writer made are left alone
    assert os.path.exists(second)


def test_staged_rows_are_read_back_and_dropped(spark, scratch):
    import os

    from shopwindow.sources.store import TableStore

    store = TableStore(spark, os.path.join(scratch, "store"))
    staged, path = store.staged(spark.range(4).withColumnRenamed("id", "k"), "check")
    assert sorted(r.k for r in staged.collect()) == [0, 1, 2, 3]
    store.drop_staged(path)
    assert not os.path.exists(path)
