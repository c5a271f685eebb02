"""Blocking and allowing web pages by their addresses, with rules and a learnt classifier."""

from __future__ import annotations

import string

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path of an address; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def grams(text: Column) -> Column:
    """All runs of GRAM_SIZES characters of a text, its ends marked and its numbers made alike."""
    marked = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]+", "0"), F.lit("$"))

    def runs(letters: Column) -> Column:
        def of_size(n: int) -> Column:
            # transform gives a function with a second parameter, even one with a default, the place as well.
            starts = F.sequence(F.lit(1), F.greatest(F.size(letters) - n + 1, F.lit(1)))
            return F.transform(starts, lambda i: F.array_join(F.slice(letters, i, n), ""))

        return F.concat(*[of_size(n) for n in GRAM_SIZES])

    # The letters are split once: inside the outer transform they are a value, not an expression run again for each place.
    return F.flatten(F.transform(F.array(F.split(marked, "")), runs))


def with_grams(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """``urls`` with host, path and their character runs; those of a host and of a path differ."""
    host, path = host_and_path(F.col(url_col))
    parts = urls.withColumns({"host": host, "path": path})
    return parts.withColumn("grams", F.concat(F.transform(grams(F.col("host")), lambda g: F.concat(F.lit("host "), g)), grams(F.col("path"))))


def learn(labelled: DataFrame) -> PipelineModel | None:
    """A classifier of addresses from ``labelled`` (url, blocked as 0 or 1); None if there are no labels."""
    known = labelled.where("url IS NOT NULL AND blocked IN (0, 1)").select("url", F.col("blocked").cast("double").alias("label"))
    if known.isEmpty():
        return None
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True)
    fitted = LogisticRegression(regParam=0.01, maxIter=50, standardization=False).fit(hashed.transform(with_grams(known)))
    return PipelineModel([hashed, fitted])


def longest_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of ``rules`` (such as ``example.org/en/``) that fits, or null.

    A rule fits its host and all subdomains of it, where the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge(pages: DataFrame, rules: dict[str, str], model: PipelineModel | None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """page_id, host, path, rule, verdict (``block`` or ``allow``) and score of every row of ``pages``.

    The longest fitting rule decides; where none fits, the classifier does: it blocks if its score, the
    probability that the address is unwanted, is over one half. Null addresses have an empty host and
    path and are judged like that. Without a model the score is 0. Repeated rows each get a row.
    """
    parts = with_grams(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url")))
    scored = model.transform(parts).withColumn("score", vector_to_array("probability")[1]) if model else parts.withColumn("score", F.lit(0.0))
    rule = longest_rule(rules, F.col("host"), F.col("path"))
    verdict = F.lit(None).cast("string")
    for name, decision in rules.items():
        verdict = F.when(F.col("rule") == name, F.lit(decision)).otherwise(verdict)
    verdict = F.coalesce(verdict, F.when(F.col("score") > 0.5, "block").otherwise("allow"))
    return scored.withColumn("rule", rule).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
