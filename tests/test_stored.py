"""Table loads that stop at any step leave the old or the new table, whole."""

from __future__ import annotations

import pytest

from shelfcast import stored
from shelfcast.sources import tables


class Stop(RuntimeError):
    pass


def held(spark, table):
    return sorted((tuple(r) for r in stored.read(spark, table).collect()), key=repr)


#: The steps of a load, in order: its rows, the count of its parts, its pointer's draft and rename.
STEPS = ["rows", "count", "pointer", "after"]


def stop_at(monkeypatch, step):
    """Stop the next load just after the given step."""
    write, point = stored._write, stored._point

    def writing(df, table, by):
        if step == "rows":
            df.limit(1).write.parquet(f"{table}/{stored.LOG}/load-half")
            raise Stop
        parts = write(df, table, by)
        if step == "count":
            raise Stop
        return parts

    def pointing(spark, table, version):
        if step == "pointer":
            spark.createDataFrame([("{",)], "value STRING").write.text(f"{table}/{stored.LOG}/.draft-half")
            raise Stop
        point(spark, table, version)
        raise Stop

    monkeypatch.setattr(stored, "_write", writing)
    monkeypatch.setattr(stored, "_point", pointing)


@pytest.mark.parametrize("step", STEPS)
@pytest.mark.parametrize("how", ["overwrite", "append", "merge"])
def test_a_stopped_load_changes_all_or_nothing(spark, scratch_dir, monkeypatch, step, how):
    table = f"{scratch_dir}/t.parquet"
    old, new = [(1, "a"), (2, "b")], [(2, "c"), (3, "d"), (4, None)]
    stored.load(spark.createDataFrame(old, "x INT, y STRING"), table)
    frame = spark.createDataFrame(new, "x INT, y STRING")
    wanted = {"overwrite": new, "append": old + new, "merge": [(1, "a"), *new]}[how]

    def load():
        df = stored.read(spark, table).join(frame, "x", "left_anti").union(frame) if how == "merge" else frame
        return stored.load(df, table, "append" if how == "append" else "overwrite", ("job", "1"))

    with monkeypatch.context() as patched:
        stop_at(patched, step)
        with pytest.raises(Stop):
            load()
    now = wanted if step == "after" else old
    assert held(spark, table) == sorted(now, key=repr) and stored.rows(spark, table) == len(now)
    load()  # the restarted job repeats its step
    assert held(spark, table) == sorted(wanted, key=repr)


def test_only_parts_with_new_rows_are_replaced(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    load = lambda rows, step: stored.load(spark.createDataFrame(rows, "m STRING, v INT"), table, step=("s", step), by="m")
    load([("01", 1), ("1", 2), (None, 3)], "0")
    load([("01", 5), ("a/b=c", 6)], "1")
    load([("01", 7)], "1")  # a repeated step
    assert held(spark, table) == sorted([("01", 5), ("1", 2), (None, 3), ("a/b=c", 6)], key=repr)


def test_plain_files_are_taken_over(spark, scratch_dir):
    table = f"{scratch_dir}/item_master.parquet"
    spark.createDataFrame([("A", "a", None)], tables.ITEMS_SCHEMA).write.parquet(table)
    assert stored.load(spark.createDataFrame([("B", "b", "x")], tables.ITEMS_SCHEMA), table, "append") == (1, 1)
    assert {r.item_code for r in tables.Inputs(spark, scratch_dir).items.collect()} == {"A", "B"}
    assert stored.load(spark.createDataFrame([], tables.ITEMS_SCHEMA), table) == (2, 0)
    assert held(spark, table) == [] and stored.exists(spark, table) and len(stored.unused_parts(spark, table)) == 1


def test_a_step_counts_once_whatever_follows(spark, scratch_dir):
    table, one = f"{scratch_dir}/t", spark.createDataFrame([(1,)], "x INT")
    stored.load(one, table, "append", ("stream", "7"))
    stored.load(one, table, "append")
    assert stored.load(one, table, "append", ("stream", "7")) == (2, 0)
    stored.load(one, table, "overwrite", ("cycle", "a"))
    assert stored.load(one, table, "overwrite", ("cycle", "a")) == (1, 0)
    stored.load(one.union(one), table)
    assert stored.load(one, table, "overwrite", ("cycle", "a")) == (2, 1)


def test_the_slower_of_two_loads_fails(spark, scratch_dir, monkeypatch):
    table, one = f"{scratch_dir}/t", spark.createDataFrame([(1,)], "x INT")
    stored.load(one, table)
    write = stored._write

    def overtaken(df, path, by):
        with monkeypatch.context() as usual:
            usual.setattr(stored, "_write", write)
            stored.load(one, path, "append")
        return write(df, path, by)

    monkeypatch.setattr(stored, "_write", overtaken)
    with pytest.raises(stored.ConcurrentLoadError):
        stored.load(one, table)
    assert stored.rows(spark, table) == 2
