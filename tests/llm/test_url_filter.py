"""Url rules on worked examples, and the trees on urls with a known pattern."""

from accesslens.llm.url_filter import judge_urls

SCHEMA = "page_id bigint, url string, verdict string"


def judged(spark, urls, **options):
    table = spark.createDataFrame([(at, url, "kept") for at, url in enumerate(urls)], SCHEMA)
    return [r for r in judge_urls(table, **options).orderBy("page_id").collect()]


def test_parts_and_longest_rule(spark):
    rows = judged(spark, [
        "https://A.Example.ORG/es/1?x=/en/", "http://example.org/en/12", "http://example.org/en/2#a", "http://org",
        "http://org/", "http://notexample.org/es/", "x://m.example.com/fr/a://b", "http://de.com/de/", "org/es/", None,
        "http://?q=1", "",
    ])
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"),
        ("example.org", "/en/2", "org/"), ("org", "", None), ("org", "/", "org/"), ("notexample.org", "/es/", "org/"),
        ("m.example.com", "/fr/a://b", "com/fr/"), ("de.com", "/de/", "com/de/"), ("", "", None), ("", "", None),
        ("", "", None), ("", "", None),
    ]
    assert [r.verdict for r in rows if r.rule] == ["block", "block", "allow", "allow", "allow", "allow", "block"]
    assert {r.verdict for r in rows} == {"allow", "block"}


def test_trees_learn_from_ruled_urls(spark):
    # Made-up urls: the blocked host uses long numbers, as do some without a rule.
    good = [f"http://{name}.net/a/story{'x' * (at % 7)}" for at in range(150) for name in ("good", "fine")]
    bad = [f"http://{name}.net/{at}{at * 7919:09d}?id={at}" for at in range(150) for name in ("evil", "vile")]
    rows = judged(spark, good + bad, rules=[("allow", "good.net/"), ("block", "evil.net/")])
    free = [r for r in rows if r.rule is None]
    assert len(free) == 300
    assert sum(r.verdict == ("allow" if r.host == "fine.net" else "block") for r in free) > 285


def test_empty_and_unlabelled(spark):
    assert judged(spark, []) == []
    assert [r.verdict for r in judged(spark, ["http://a.net/", "http://a.net/", None])] == ["allow"] * 3
