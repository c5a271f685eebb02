import pytest
from oracle import assert_same

from pitchyard.operators.changes import changed_rows
from pitchyard.plans import scouting

CASES = {
    "pitch_values": (scouting.pitch_values_job, scouting.PITCH_VALUES_SQL),
    "pitcher_choices": (scouting.pitcher_choices_job, scouting.PITCHER_CHOICES_SQL),
}


@pytest.mark.parametrize("dirname", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, name, dirname):
    d = request.getfixturevalue(dirname)
    job, sql = CASES[name]
    assert_same(job(spark, d), sql, d)


def test_changes_count_repeated_and_null_rows(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "x"), (3, "gone"), (None, "n")], "g int, v string")
    after = spark.createDataFrame([(1, "a"), (1, None), (1, None), (1, "b"), (2, "x"), (4, "new"), (None, "n")], "g int, v string")
    got = {tuple(r) for r in changed_rows(before, after, "g").collect()}
    assert got == {(1, 3, 4, 2, 1), (3, 1, 0, 0, 1), (4, 0, 1, 1, 0)}
    assert changed_rows(after, after, "g").isEmpty()


def test_rows_to_compare_are_shuffled_before_they_are_counted(spark):
    rows = spark.range(10).selectExpr("id AS g", "id AS v")
    scanned = changed_rows(rows, rows, "g")._jdf.queryExecution().executedPlan().toString().split("Exchange ")[-1]
    assert "Union" in scanned and "Aggregate" not in scanned
