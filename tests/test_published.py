import pytest
from oracle import assert_same

from pitchyard.functions.codes import PITCH_RESULT_LABELS, PITCH_TYPE_LABELS
from pitchyard.plans import published as P


@pytest.mark.parametrize("dirname", ["sf001", "odd"])
def test_build_pitches_matches_sql(spark, request, dirname):
    d = request.getfixturevalue(dirname)
    assert_same(P.build_pitches_job(spark, d), P.BUILD_PITCHES_SQL, d)


@pytest.mark.parametrize("dirname", ["sf001", "odd"])
def test_build_games_matches_sql(spark, request, dirname):
    d = request.getfixturevalue(dirname)
    assert_same(P.build_games_job(spark, d), P.BUILD_GAMES_SQL, d)


@pytest.mark.parametrize("dirname", ["sf001", "odd"])
def test_pitch_mix_matches_sql(spark, request, dirname):
    d = request.getfixturevalue(dirname)
    assert_same(P.pitch_mix_job(spark, d), P.PITCH_MIX_SQL, d)


def test_batter_hits_matches_sql(spark, sf001):
    assert_same(P.batter_hits_job(spark, sf001), P.BATTER_HITS_SQL, sf001)


def test_labels_are_spelled_out():
    # Written out once more here, so a typo shared by the code and its SQL is caught.
    assert PITCH_RESULT_LABELS == {
        "*B": "Ball in dirt", "B": "Ball", "C": "Called Strike", "D": "In play, no out",
        "E": "In play, runs", "F": "Foul", "H": "Hit by pitch", "I": "Intentional Ball",
        "L": "Foul Bunt", "M": "Missed Bunt", "P": "Pitchout", "Q": "Swinging Pitchout",
        "R": "Foul Pitchout", "S": "Swinging Strike", "T": "Foul Tip",
        "W": "Swinging Strike (Blocked)", "X": "In play, out(s)",
    }
    assert PITCH_TYPE_LABELS == {
        "CH": "Changeup", "CU": "Curveball", "EP": "Eephus", "FC": "Cutter",
        "FF": "Four-seam Fastball", "FO": "Pitchout (also PO)", "FS": "Splitter",
        "FT": "Two-seam Fastball", "IN": "intentional ball", "KC": "Knuckle curve",
        "KN": "Knuckleball", "PO": "Pitchout (also FO)", "SC": "Screwball", "SI": "Sinker",
        "SL": "Slider", "UN": "Unknown",
    }


def test_at_bat_without_pitches_keeps_one_row_and_orphans_drop(spark):
    ab = spark.createDataFrame(
        [(1, 10, "hit", 2015000000001, "R", 20), (2, 11, "out", 2015000000001, "L", 20)],
        "ab_id long, batter_id long, event string, g_id long, p_throw string, pitcher_id long",
    )
    pl = spark.createDataFrame(
        [(1, "B", "FF"), (1, "X", None), (1, "B", "FF"), (99, "C", "SL")],
        "ab_id long, code string, pitch_type string",
    )
    names = spark.createDataFrame(
        [(10, "Ann", "Lee"), (20, None, "Roe"), (20, "Bo", "Roe")], "id long, first_name string, last_name string"
    )
    rows = sorted(
        P.build_pitches(pl, ab, names).collect(), key=lambda r: (r.ab_id, str(r.pitch_result), str(r.pitcher_name))
    )
    # at-bat 1: 3 pitches x pitcher listed twice = 6 rows; at-bat 2: 1 NULL-padded row x 2 = 2 rows
    assert len(rows) == 8
    assert {r.ab_id for r in rows} == {"1", "2"}
    empty = [r for r in rows if r.ab_id == "2"]
    assert all(r.pitch_result is None and r.batter_name is None for r in empty)
    assert {r.pitcher_name for r in rows} == {None, "Bo Roe"}
