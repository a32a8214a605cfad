import random

import pytest
from pyspark.sql import functions as F

from sparkfit.operators.positions import number_rows, zip_by_position


def test_positions_are_exact_over_many_ranges_with_ties(spark):
    draw = random.Random(4)
    # Half of the rows share one value; the second column tells them apart.
    rows = [(draw.choice([7, draw.randrange(1000), None]), i, "own") for i in range(4000)]
    df = spark.createDataFrame(rows, "key long, id long, row string").repartition(7)
    numbered = number_rows(df, "key", F.desc("id"), name="n")
    assert numbered.columns == ["key", "id", "row", "n"]
    got = sorted(numbered.collect(), key=lambda r: r.n)
    assert [r.n for r in got] == list(range(1, 4001))
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, -r[1]))
    assert [(r.key, r.id, r.row) for r in got] == order


def test_an_empty_table_has_no_positions(spark):
    assert number_rows(spark.range(0), "id").count() == 0


def test_tables_are_paired_each_in_its_own_order(spark):
    left = spark.createDataFrame([(5, "l5"), (1, "l1"), (9, "l9")], "k long, pos string")
    right = spark.createDataFrame([("r30", 30), ("r10", 10), ("r20", 20)], "v string, rank long")
    pairs = zip_by_position(left, right, ["k"], [F.desc("rank")]).orderBy("pos").collect()
    assert [(r.pos, r.left_pos, r.right_v) for r in pairs] == [(1, "l1", "r30"), (2, "l5", "r20"), (3, "l9", "r10")]


def test_tables_of_unequal_length_are_refused(spark):
    with pytest.raises(ValueError, match="3 rows, the right one 4"):
        zip_by_position(spark.range(3), spark.range(4), ["id"], ["id"])
