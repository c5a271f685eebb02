"""pitchyard: a Spark-native pipeline and analytics library for pitch-level baseball data.

The library reads four raw feeds (players, games, at-bats and pitches), builds the
published ``pitches`` and ``games`` tables, checks and publishes them, and answers
analyst questions over the feeds. Every function takes and returns Spark
DataFrames; the caller owns the SparkSession.
"""

__all__ = ["schemas"]
