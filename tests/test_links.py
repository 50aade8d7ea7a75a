"""Unmatched rows of the links between extracts, on small invented tables."""

from __future__ import annotations

from purchaselens.plans.links import Link, check_links
from purchaselens.session import new_run_dir


def test_unmatched_rows_are_written_whole(spark):
    lines = spark.createDataFrame([("1", "a", 5), ("1", "a", 5), ("2", "b", 6), ("2", None, 7), ("3", "c", 8), ("3", "c", 8), (" 1", "a", 9)],
                                  "doc string, part string, amount int")
    heads = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "a"), ("2", "b"), (None, "c"), ("9", "z")], "id string, piece string")
    path = new_run_dir(spark, "links")
    links = [Link("lines", "heads", ["doc", "part"], ["id", "piece"]), Link("heads", "lines", ["id", "piece"], ["doc", "part"], optional=True)]
    got = [tuple(r) for r in check_links({"lines": lines, "heads": heads}, path, links).collect()]
    assert got == [("lines-heads", 7, 1, 3, 3), ("heads-lines", 6, 1, 1, 2)]
    assert sorted(map(tuple, spark.read.parquet(f"{path}/lines-heads").collect())) == [(" 1", "a", 9), ("3", "c", 8), ("3", "c", 8)]
    empty = check_links({"lines": lines.where("false"), "heads": heads}, new_run_dir(spark, "links"), links[:1]).first()
    assert tuple(empty) == ("lines-heads", 0, 0, 0, 0)
