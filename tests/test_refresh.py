import os
import warnings
import zipfile

import pytest

from pitchyard import schemas
from pitchyard.plans.published import BUILD_GAMES_SQL, BUILD_PITCHES_SQL
from pitchyard.sinks.files import export_csv
from pitchyard.sources.exports import read_export
from pitchyard.sources.raw import MissingColumnsError

FEEDS = ["pitch_log", "at_bats", "game_log", "player_names"]


def test_export_round_trip_keeps_awkward_values(spark, scratch_dir):
    # Made-up values for the test: separators, quotes, line breaks, padding, empty strings and NULL.
    rows = [("a,b", ' q"x" ', ""), (None, "line1\nline2", "  "), ("\\N", "", None), ("x", "y", "z")] * 3
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string")
    export_csv(df, f"{scratch_dir}/out", num_files=3)
    parts = [p for p in os.listdir(f"{scratch_dir}/out") if p.startswith("part-")]
    assert len(parts) == 3
    with open(f"{scratch_dir}/out/notes.txt", "w") as fh:
        fh.write("not a part\n")
    back = read_export(spark, f"{scratch_dir}/out", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_export_with_wrong_field_count_fails(spark, scratch_dir):
    df = spark.createDataFrame([("a", "b", "c")], "c1 string, c2 string, c3 string")
    export_csv(df, f"{scratch_dir}/out")
    with open(f"{scratch_dir}/out/part-99999-extra.csv", "w") as fh:
        fh.write("a,b\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_export(spark, f"{scratch_dir}/out", df.schema).collect()


def test_missing_feed_column_is_named(spark, sf0001, scratch_dir):
    from pitchyard.sources.raw import read_feed

    spark.read.parquet(f"{sf0001}/pitch_log.parquet").drop("code").write.parquet(f"{scratch_dir}/p.parquet")
    with pytest.raises(MissingColumnsError, match="code"):
        read_feed(spark, f"{scratch_dir}/p.parquet", "pitch_log", schemas.REQUIRED_COLUMNS["pitch_log"])
