"""Exact medians and task balance over groups of any size."""

import random
import statistics

import pytest

from tidemark.operators.incremental import balance
from tidemark.operators.medians import with_medians


def test_medians_of_large_small_and_empty_groups(spark):
    draw = random.Random(5)
    values = {  # made-up groups: large and even, large and odd, mostly one value, small, without values, without a name
        "even": [draw.gauss(0, 1) for _ in range(20_000)],
        "odd": [draw.random() ** 9 for _ in range(9_001)],
        "tied": [1.0] * 8_000 + [draw.random() for _ in range(7_000)],
        "halves": [1.0] * 5_000 + [2.0] * 5_000,
        "small": [4.0, 1.0, None, 3.0, 2.0], "none": [None, None], None: [7.0, 9.0]}
    rows = [(name, v, v and -v) for name, group in values.items() for v in group]
    draw.shuffle(rows)
    data = spark.createDataFrame(rows, "name string, value double, negative double").repartition(13)
    renamed = data.withColumnsRenamed({"value": "middle", "negative": "opposite"})
    got = with_medians(data.groupBy("name").count(), renamed, ["name"], ["middle", "opposite"], accuracy=1_000).collect()
    assert len(got) == len(values)
    for row in got:
        known = [v for v in values[row["name"]] if v is not None]
        want = statistics.median(known) if known else None
        assert row["middle"] == want
        assert row["opposite"] == (want and -want)


@pytest.mark.parametrize("weights", [[5], [0, 0, 0], [1_000_000] + [1] * 500, list(range(300)), [7] * 64, []])
def test_no_task_exceeds_the_mean_by_more_than_one_parent(spark, weights):
    parents = spark.createDataFrame([(str(i), w) for i, w in enumerate(weights)], "id string, weight long")
    rows = balance(parents, "id", "weight", tasks=8).collect()
    assert sorted(r["id"] for r in rows) == sorted(map(str, range(len(weights))))
    loads = {}
    for row in rows:
        assert row["weight"] == max(1, weights[int(row["id"])]) and 0 <= row["task"] < 8
        loads[row["task"]] = loads.get(row["task"], 0) + row["weight"]
    assert all(load <= sum(loads.values()) / 8 + max(r["weight"] for r in rows) for load in loads.values())
