"""Readers beside reloads and clean-ups."""

import os
import tempfile

import pytest

from roadstar.sources.loads import WarehouseLoads


def load(loads, n):
    """A small made-up load whose two tables hold ``n`` rows."""
    wh = loads.begin()
    for table in ("left", "right"):
        df = wh.spark.range(n)
        wh.replace(table, df, schema=df.schema)
    return wh


def seen(reader):
    return [reader.read(t).count() for t in ("left", "right")]


@pytest.fixture
def loads(spark):
    return WarehouseLoads(spark, tempfile.mkdtemp(prefix="roadstar-loads-"))


def test_all_tables_change_at_one_moment(loads):
    with pytest.raises(ValueError, match="no finished load"):
        loads.open()
    loads.finish(load(loads, 1))
    early = loads.open()
    second = load(loads, 2)
    with loads.open() as during:
        assert seen(during) == [1, 1]
    loads.finish(second)
    load(loads, 3)  # this one is never finished
    with loads.open() as late:
        assert seen(early) == [1, 1] and seen(late) == [2, 2]


def test_only_unread_replaced_loads_are_freed(spark, loads):
    names = [loads.finish(load(loads, 1))]
    reader = loads.open()
    names.append(loads.finish(load(loads, 2)))
    loads.open(seconds=0)  # never closed
    names.append(loads.finish(load(loads, 3)))
    assert WarehouseLoads(spark, loads.root).free() == []  # another job's loads are not its own to remove
    assert loads.free() == [names[1]] and not os.path.exists(f"{loads.root}/{names[1]}")
    assert seen(reader) == [1, 1]
    reader.close()
    assert loads.free() == [names[0]]
    assert loads.free() == [] and loads.finished() == [names[2]]
    assert seen(loads.open()) == [3, 3]
