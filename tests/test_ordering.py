"""Numbering and running sums within groups, with groups that are null."""

from __future__ import annotations

from tollgate.functions.graph import shortest_hops


def test_closure_follows_long_paths(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)] + [(3, 1)], "up int, down int")
    hops = {(r.up, r.down): r.hops for r in shortest_hops(edges).collect()}
    assert hops[0, 12] == 12 and hops[3, 2] == 2 and (1, 1) not in hops


def test_closure_stores_far_fewer_rows_than_pairs(spark, monkeypatch):
    stored, checkpoint = [], type(spark.range(1)).checkpoint

    def counted(df, *args):
        done = checkpoint(df, *args)
        stored.append(done.count())
        return done

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", counted)
    edges = spark.createDataFrame([(i, (i + step) % 200) for i in range(200) for step in (1, 7, 40)], "up int, down int")
    assert shortest_hops(edges).count() == 200 * 199
    assert sum(stored) < 200 * 199
