"""Rules decide as a loop over them does, and the regression judges hosts that it has not seen."""

import random

from ledgerlake.llm.url_filters import RULES, decided_urls, judge_urls

URLS = [
    None, "", "no scheme", "http://X.NET/a", "http://net", "http://a.net?q=/", "https://blog.example.net/en/1", "https://example.net/EN/1",
    "x://sub.example.com/de/", "http://notexample.com/de/", "http://n.org/fr/#a\nb", "http://É.Org/fr/x?://b.net/", "http://a.net/" + "x" * 200_000,
]


def test_the_longest_rule_that_fits_decides(spark):
    rows = spark.createDataFrame([(i, url, "x", "x", "x") for i, url in enumerate(URLS)] + [(None, "http://a.net/", "x", "x", "x")] * 2, "page_id long, url string, host string, rule string, score string")
    found = judge_urls(rows, RULES, rows.where("false").selectExpr("url", "true AS blocked")).collect()
    judged = {row.page_id: (row.host, row.path[:9], row.rule, row.verdict) for row in found}
    assert len(found) == len(URLS) + 2 and judged == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("", "", None, "allow"), 3: ("x.net", "/a", "net/", "block"),
        4: ("net", "", None, "allow"), 5: ("a.net", "", None, "allow"), 6: ("blog.example.net", "/en/1", "example.net/en/", "allow"),
        7: ("example.net", "/EN/1", "net/", "block"), 8: ("sub.example.com", "/de/", "example.com/de/", "block"), 9: ("notexample.com", "/de/", None, "allow"),
        10: ("n.org", "/fr/", "org/fr/", "allow"), 11: ("É.org", "/fr/x", "org/fr/", "allow"), 12: ("a.net", "/xxxxxxxx", "net/", "block"), None: ("a.net", "/", "net/", "block"),
    }
    assert judge_urls(rows.where("false"), RULES, decided_urls(rows, RULES)).count() == 0


def test_unseen_hosts_are_judged_by_their_names(spark):
    make = random.Random(7)

    def url(blocked: bool) -> str:
        words = ("casino", "poker", "jackpot", "slots") if blocked else ("garden", "museum", "library", "school")
        return f"http://{make.choice(words)}{make.randrange(10**6)}.example/{make.choice(words)}/{make.randrange(999)}"

    labelled = spark.createDataFrame([(url(i % 3 == 0), i % 3 == 0) for i in range(300)], "url string, blocked boolean")
    unseen = spark.createDataFrame([(i, url(i % 2 == 0)) for i in range(400)], "page_id long, url string")
    found = judge_urls(unseen, (), labelled).collect()
    assert sum((row.verdict == "block") == (row.page_id % 2 == 0) for row in found) >= 390


def test_labelled_urls_are_distinct_and_bounded(spark):
    urls = [f"http://h{i % 50}.net/en/" for i in range(400)] + [f"http://h{i}.org/fr/{i}" for i in range(300)] + ["http://a.com/", None]
    rows = spark.createDataFrame([(url,) for url in urls], "url string")
    found = decided_urls(rows, RULES, limit=1000).collect()
    assert len(found) == len({x.url for x in found}) == 350 and all(x.blocked == (".net" in x.url) for x in found)
    assert 60 <= decided_urls(rows, RULES, limit=80).count() <= 80
