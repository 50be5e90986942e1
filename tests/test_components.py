"""Components of long paths, and streams over tables of several files."""

from __future__ import annotations

import random

from revlens.operators.components import component_labels


def test_shuffled_path_is_one_component(spark):
    order = list(range(3000))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame([*zip(order, order[1:]), (5000, 4000)], "a int, b int")
    labels = dict(map(tuple, component_labels(edges).collect()))
    assert labels == {**dict.fromkeys(order, 0), 4000: 4000, 5000: 4000}
