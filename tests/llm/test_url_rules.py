import re

from lease_analytics.llm import url_rules

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(url, rules):
    """Every rule tried on the URL."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = host.translate(LOWER)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_equals_trying_every_rule(spark, rng, monkeypatch):
    hosts = ["example.org", "EXAMPLE.org", "a.b.example.org", "notexample.org", "org", "x.com", "com", "example.com.net", "", "example.org:80", "é.org"]
    paths = ["", "/", "/es/", "/es", "/es/x?q=/en/1", "/en/1", "/en/12#a", "/en/2", "/fr/a/b", "/de/", "/de/x/y", "?x=://b.org/", "#/de/"]
    urls = [f"{s}://{h}{p}" for s in ("http", "HTTPS") for h in hosts for p in paths]
    urls += [None, "", "no scheme", "example.org/es/", "http://a.org/\nes/", "http://x.com/de/" + "z" * 20_000, urls[0]]
    more = [*url_rules.SITE_RULES, ("example.org", "/en/", "allow"), ("b.example.org", "/en/12", "allow"), ("x.com", "/de/x/", "allow")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for rules, at_once in ((url_rules.SITE_RULES, 200_000), (more, 3)):
        monkeypatch.setattr(url_rules, "RULES_PER_SWEEP", at_once)
        listed = spark.createDataFrame(rules, "host string, path string, verdict string")
        found = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_pages(pages, listed).collect()}
        assert found == {i: expected(u, rules) for i, u in enumerate(urls)}
