import random

from pitchyard.operators.classes import name_classes


def test_classes_are_told_apart_by_what_is_usual_in_each_group(spark):
    """Both groups have the values 0 and 10, but each for the other class."""
    noise = random.Random(1)
    usual = {(1, "a"): 0.0, (1, "b"): 10.0, (2, "a"): 10.0, (2, "b"): 0.0}
    rows = [
        (i, group, side, kind, i % 5 > 0, None if i % 7 == 0 else value + noise.gauss(0, 1), noise.gauss(0, 1), 3.0)
        for i in range(400) for (group, kind), value in usual.items() for side in [group % 2]
    ]
    rows += [(1000, 9, 0, None, False, 10.0, 0.0, 3.0), (1001, None, 1, None, False, 10.0, 0.0, 3.0), (1002, 1, 1, None, False, None, None, None)]
    table = spark.createDataFrame(rows, "id long, owner long, side int, kind string, known boolean, x double, y double, same double")
    named = name_classes(table, "known", "kind", ["c", "a", "b"], "side", "owner", ["x", "y", "same"]).collect()

    assert len(named) == 80 * 4 + 3
    measured = [r for r in named if r.id < 1000 and r.id % 7]
    assert sum(r.predicted == r.kind for r in measured) >= 0.99 * len(measured)
    others = {r.id: r.predicted for r in named if r.id >= 1000}
    assert others[1000] == "a" and others[1001] == "b" and others[1002] in ("a", "b")
