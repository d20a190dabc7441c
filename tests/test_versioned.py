"""Changes of a stored table, also ones that stop halfway."""

from __future__ import annotations

import random

import pytest

from partwise.sources.versioned import VersionedTable

SCHEMA = "k string, v int, note string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upserts_equal_a_dictionary(spark, tmp_path):
    rng, expected = random.Random(3), {}
    table = VersionedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"], buckets=5)
    assert rows(table.read()) == []
    for batch in range(4):
        # Values are given once each, so that none ties.
        new = [(rng.choice([None, "", "a", "b", "c", "ü", str(rng.randrange(30))]), v, rng.choice([None, "x", "y"]))
               for v in rng.sample(range(batch, 4000, 4), 25)]
        for k, v, note in new:
            if k not in expected or v > expected[k][0]:
                expected[k] = (v, note)
        df = spark.createDataFrame(new, SCHEMA)
        table.upsert(df, "v")
        table.upsert(df, "v")
        assert rows(VersionedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"]).read()) == sorted(((k, *v) for k, v in expected.items()), key=repr)


def test_a_change_that_stops_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"], buckets=3)
    old, new = [(str(i), 1, "old") for i in range(20)], [(str(i), 2, "new") for i in range(10, 30)]
    table.overwrite(spark.createDataFrame(old, SCHEMA))
    begun = table.read()

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "_switch", stop)
        with pytest.raises(InterruptedError):
            table.upsert(spark.createDataFrame(new, SCHEMA), "v")
    assert rows(table.read()) == sorted(old)
    table.upsert(spark.createDataFrame(new, SCHEMA), "v")
    assert rows(table.read()) == sorted(old[:10] + new)
    assert rows(begun) == sorted(old)


def test_deletes_keep_nulls_and_other_buckets(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"], buckets=50)
    table.overwrite(spark.createDataFrame([("a", 1, "trash"), ("b", 2, None), ("c", 3, "kept"), ("d", 4, "trash")], SCHEMA))
    before = table._state()["folders"]
    table.delete_where("note", "trash")
    assert rows(table.read()) == [("b", 2, None), ("c", 3, "kept")]
    assert set(table._state()["folders"].items()) < set(before.items())
    table.delete_where("note", "absent")
    table.overwrite(table.read().where("false"))
    assert rows(table.read()) == []
