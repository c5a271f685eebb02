"""Physical plan checks: what is broadcast, what is read, where Python runs, where data is pre-aggregated."""

import re

from pitchyard.plans import at_bats, pitches, published
from pitchyard.plans.inputs import current_at_bats
from pitchyard.sources.raw import load_feeds


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_build_pitches_broadcasts_names_and_prunes_columns(spark, sf001):
    feeds = load_feeds(spark, sf001)
    df = published.build_pitches(feeds.pitch_log, feeds.at_bats, feeds.player_names)
    text = plan_text(df)
    assert "BroadcastHashJoin" in text and "LeftAnti" not in text
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", formatted_plan(df))
    pitch_reads = [s for s in schemas if "code" in s]
    assert pitch_reads and all(set(s.split(",")) == {"ab_id:bigint", "code:string", "pitch_type:string"} for s in pitch_reads)


def test_hot_path_stays_in_the_jvm(spark, sf001):
    for df in [published.pitch_mix_job(spark, sf001), at_bats.pitcher_season_summary_job(spark, sf001),
               pitches.pitch_sequence_transitions_job(spark, sf001)]:
        text = plan_text(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "MapInPandas" not in text


def test_pitch_counts_are_aggregated_before_joining_at_bats(spark, sf001):
    df = at_bats.pitcher_season_summary_job(spark, sf001)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    # The pitch side reaches the at-bat join as (ab_id, n_pitches): an Aggregate on ab_id below the Join.
    join_at = logical.find("Join LeftOuter")
    assert join_at >= 0
    assert "Aggregate [ab_id" in logical[join_at:]


def test_current_versions_read_only_the_columns_asked_for(spark, sf001):
    df = current_at_bats(load_feeds(spark, sf001).at_bats).select("ab_id", "g_id")
    assert "ReadSchema: struct<ab_id:bigint,g_id:bigint,loaded_at:timestamp>" in formatted_plan(df)


def test_flagship_queries_count_pitches_before_joining(spark, sf001):
    feeds = load_feeds(spark, sf001)
    counts = published.counted_pitches(feeds.pitch_log, feeds.at_bats, feeds.player_names)
    logical = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [ab_id" in logical[logical.find("Join LeftOuter") :]
