"""Milestones kept from a stream equal those of all snapshots at once, however
they arrive. Channels and counts are made up for the tests."""

import datetime as dt
import os
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from fixtures import channel
from trendline import schemas
from trendline.sinks.store import SnapshotStore
from trendline.streaming import milestones


def day(n):
    return dt.date(2024, 1, n)


def land(spark, rows, folder, name):
    spark.createDataFrame(rows, schemas.CHANNELS).coalesce(1).write.parquet(f"{folder}/batch={name}")


def follow(spark, folder, work):
    """Read what has landed since the last call, one file at a time."""
    stream = spark.readStream.schema(schemas.CHANNELS).option("maxFilesPerTrigger", 1).parquet(folder)
    milestones.start_milestones(stream, work).awaitTermination()
    return sorted(tuple(r) for r in milestones.read_milestones(spark, work).collect())


def expected(rows):
    """Milestone by milestone, from the definition."""
    out = []
    for channel_id in {r[0] for r in rows}:
        for metric, column in (("views", 5), ("subs", 7)):
            own = [r for r in rows if r[0] == channel_id]
            daily = {d: max(r[column] for r in own if r[10] == d) for d in {r[10] for r in own}}
            daily = {d: v for d, v in daily.items() if v > 0}
            for m in (digit * 10 ** zeros for digit in range(1, 10) for zeros in range(4, 12)):
                reached = [d for d, v in daily.items() if v >= m]
                if reached and min(reached) > min(daily):
                    first = min(reached)
                    out.append((channel_id, metric, m, first, daily[first], min(r[1] for r in own if r[10] == first)))
    return sorted(out)


def test_late_rows_move_and_withdraw_milestones(spark, workdir):
    folder, work = os.path.join(workdir, "in"), os.path.join(workdir, "out")
    land(spark, [channel("c1", "Kanal", "PL", 9_000, 0, day(2)), channel("c1", "Kanal", "PL", 30_500, 12_000, day(5))], folder, "a")
    assert follow(spark, folder, work) == [("c1", "views", m, day(5), 30_500, "Kanal") for m in (10_000, 20_000, 30_000)]
    # 20,000 was passed two days before, under another name; the hidden subscribers have an earlier first day.
    land(spark, [channel("c1", "Inny", "PL", 20_000, 500, day(3))], folder, "b")
    assert follow(spark, folder, work) == [
        ("c1", "subs", 10_000, day(5), 12_000, "Kanal"), ("c1", "views", 10_000, day(3), 20_000, "Inny"),
        ("c1", "views", 20_000, day(3), 20_000, "Inny"), ("c1", "views", 30_000, day(5), 30_500, "Kanal")]
    # A smaller count of a known day changes its name only; a still earlier first day had it all.
    land(spark, [channel("c1", "Ala", "PL", 1, 0, day(5))], folder, "c")
    assert ("c1", "views", 30_000, day(5), 30_500, "Ala") in follow(spark, folder, work)
    land(spark, [channel("c1", "Kanal", "PL", 50_000, 0, day(1))], folder, "d")
    assert follow(spark, folder, work) == [("c1", "subs", 10_000, day(5), 12_000, "Ala")]


def test_any_order_equals_the_definition(spark, workdir):
    pick = random.Random(7)
    rows = [channel(f"c{pick.randrange(6)}", pick.choice("ABC"), "PL", int(10 ** pick.uniform(3, 8)) * pick.choice((0, 1, 1, 1)),
                    int(10 ** pick.uniform(3, 6)), day(pick.randrange(1, 15))) for _ in range(120)]
    folder, work = os.path.join(workdir, "in"), os.path.join(workdir, "out")
    for i in range(4):
        land(spark, rows[i::4], folder, i)
        if i == 1:
            follow(spark, folder, work)
    assert follow(spark, folder, work) == expected(rows)


def test_a_batch_that_stopped_after_its_notes_is_repeated(spark, workdir, monkeypatch):
    folder, work = os.path.join(workdir, "in"), os.path.join(workdir, "out")
    land(spark, [channel("c1", "Kanal", "PL", 9_000, 1, day(1)), channel("c1", "Kanal", "PL", 10_000, 1, day(2))], folder, "a")
    write = DataFrameWriter.parquet

    def stop_after_write(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(DataFrameWriter, "parquet", stop_after_write)
        follow(spark, folder, work)
    want = [("c1", "views", 10_000, day(2), 10_000, "Kanal")]
    assert follow(spark, folder, work) == want
    assert spark.read.parquet(f"{work}/notes").where("metric = 'views'").count() == 2


def test_snapshots_that_pass_nothing_are_not_noted(spark, workdir):
    folder, work = os.path.join(workdir, "in"), os.path.join(workdir, "out")
    land(spark, [channel("c1", "Kanal", "PL", 11_000 + n, 5, day(n)) for n in range(1, 20)], folder, "a")
    assert follow(spark, folder, work) == []
    assert spark.read.parquet(f"{work}/notes").where("metric = 'views'").count() == 1


def test_a_store_partitioned_by_day_can_be_followed(spark, workdir):
    store = SnapshotStore(spark, workdir)
    rows = [channel("c1", "Kanal", "PL", 9_000, 1, day(1)), channel("c1", "Kanal", "PL", 10_000, 1, day(2))]
    store.seed("channel_info", spark.createDataFrame(rows, schemas.CHANNELS), schemas.CHANNELS, schemas.CHANNEL_DAY)
    got = milestones.channel_milestones_job(spark, workdir).collect()
    assert [tuple(r) for r in got] == [("c1", "views", 10_000, day(2), 10_000, "Kanal")]
