"""Connected components of made-up graphs."""

from __future__ import annotations

from starboard.operators.components import connected_components


def test_long_chains_are_one_component(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == [(i, 0) for i in range(41)] + [(100, 100), (101, 100)]
