from pyspark.sql import functions as F

from pitchyard.llm import urls

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow", "example.com/de/": "block"}
#: Addresses made up for the test.
LABELLED = [(f"http://{h}.example.{t}/{p}", int(b)) for b, hosts in ((1, ["win-casino", "casino-night", "my-casino"]), (0, ["garden", "school", "library"])) for h in hosts for t in ("com", "org") for p in ("en/1", "de/22?x")]


def test_parts_and_rules(spark):
    rows = [
        ("HTTP://A.Example.NET/En/x?y#z", "a.example.net", "/En/x", "net/"),
        ("https://example.net/en/1", "example.net", "/en/1", "example.net/en/"),
        ("https://badexample.net/en/1", "badexample.net", "/en/1", "net/"),
        ("x://b.org/fr/#://", "b.org", "/fr/", "org/fr/"),
        ("http://b.org?fr/", "b.org", "", None),
        ("http://b.net", "b.net", "", None),
        ("http://É.com/ä\n/b", "É.com", "/ä\n/b", None),
        ("://", "", "", None),
        ("b.org/fr/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    pages = spark.createDataFrame([(i, r[0], "h") for i, r in enumerate(rows)], "page_id long, url string, host string")
    got = sorted(urls.judge(pages, RULES, None).collect())
    assert [tuple(r)[1:4] for r in got] == [r[1:] for r in rows]
    assert all(r.verdict == RULES.get(r.rule, "allow") for r in got)


def test_grams_are_all_runs_of_three_to_five_characters(spark):
    got = spark.createDataFrame([("ab12c",), ("",)], "t string").select(urls.grams(F.col("t")).alias("g")).collect()
    assert got[0].g == ["^ab", "ab0", "b0c", "0c$", "^ab0", "ab0c", "b0c$", "^ab0c", "ab0c$"]
    assert got[1].g == ["^$"] * 3


def test_classifier_judges_new_hosts_without_python(spark):
    model = urls.learn(spark.createDataFrame(LABELLED, "url string, blocked int"))
    names = ["http://www.best-casino.example.com/fr/7", "http://museum.example.com/fr/7", "http://x.casino.net/", "http://" + "a" * 20_000]
    found = urls.judge(spark.createDataFrame(list(enumerate(names)), "page_id long, url string"), RULES, model)
    assert [r.verdict for r in sorted(found.collect())] == ["block", "allow", "block", "allow"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_no_labels_and_no_pages(spark):
    assert urls.learn(spark.createDataFrame([(None, 1), ("http://a.org", None)], "url string, blocked int")) is None
    assert urls.judge(spark.createDataFrame([], "page_id long, url string"), RULES, None).count() == 0
