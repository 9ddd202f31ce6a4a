"""URL rules against checking each rule on its own. URLs and rules are made up for the tests."""

import random
import re

import numpy as np
import pytest

from termvault.llm import urls
from termvault.llm.urls import PatternAutomaton, UrlRule, filter_urls, site_rule

SCHEMA = "page_id bigint, url string, html string, host string, verdict string"
ODD = [
    None, "", "no address", "mailto:a@example.com", "://", "http://", "http://com", "http://com/", "http://COM/EN/",
    "https://example.com/en/x", "https://example.com/en", "https://example.com?/en/", "https://www.example.com/en/x",
    "https://myexample.com/en/x", "https://a.b.www.Example.com/en/x#y", "https://x.net/es/", "https://x.net/ES/",
    "https://net/fr/?q=1", "https://x.org/a.example.com/en/b", "http://é日.com/ü", "a?u=http://x.net/fr/z://", "http://x.org/\n/login",
    "http://x.org/" + "long/" * 3000 + "login", "http://ads-1.x.org/", "http://x.org/a.png", "http://x.org/a.png.html",
]


def pages(spark, rows):
    return spark.createDataFrame([(i, u, "", "clashing", "name") for i, u in enumerate(rows)], SCHEMA)


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = re.split(r"[?#]", url.split("://", 1)[1], maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def site_of(host, path, sites):
    fitting = [s for s in sites if f".{host}".endswith("." + s.split("/", 1)[0]) and path.startswith("/" + s.split("/", 1)[1])]
    return max(fitting, key=len, default=None)


def test_site_rules_equal_checking_each_rule(spark):
    made = random.Random(1)
    hosts = ["com", "example.com", "www.example.com", "Wexample.com", "a.net", "net", "org", "x.example.com.org"]
    rows = ODD + [
        f"http://{made.choice(hosts)}{made.choice(['', '/'])}{made.choice(['en', 'es', 'fr', 'x'])}{made.choice(['', '/', '/y?z', '#'])}"
        for _ in range(400)
    ]
    verdicts = {r.site: r.verdict for r in urls.SITE_RULES}
    found = {r["page_id"]: r for r in filter_urls(pages(spark, rows)).collect()}
    for i, url in enumerate(rows):
        host, path = split(url)
        site = site_of(host, path, verdicts)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, site), url
        if site:
            assert found[i]["verdict"] == verdicts[site]
    assert [found[ODD.index(u)]["verdict"] for u in ODD[-4:]] == ["block", "block", "block", "allow"]
    assert found[0]["verdict"] == found[2]["verdict"] == "allow"


def test_automaton_equals_regular_expressions():
    made = random.Random(2)
    patterns = ["".join(made.choices(["a", "b", "/", "*", "**", "é"], k=made.randint(0, 90))) for _ in range(200)]
    texts = ["".join(made.choices("ab/é", k=made.randint(0, 12))) for _ in range(500)] + ["ab" * 40]
    found = PatternAutomaton(patterns).match([t.encode() for t in texts])
    for column, pattern in enumerate(patterns):
        parts = re.sub(r"\*{2,}", "\0", pattern)
        own = re.compile("".join({"\0": ".*", "*": "[^/]*"}.get(c, re.escape(c)) for c in parts), re.DOTALL)
        assert found[:, column].tolist() == [own.fullmatch(t) is not None for t in texts], pattern


def test_own_rules_and_empty_tables(spark):
    rules = [site_rule("block", "org/a"), UrlRule("block", "**/x"), UrlRule("allow", "**/y/x")]
    found = filter_urls(pages(spark, ["http://b.org/ab", "http://c.com/x", "http://c.com/y/x", "http://c.com/"] * 2), rules, "keep")
    assert [r["verdict"] for r in found.orderBy("page_id").collect()] == ["block", "block", "allow", "keep"] * 2
    assert filter_urls(pages(spark, [])).count() == 0
    assert np.array_equal(PatternAutomaton(["a"]).match([]), np.zeros((0, 1), bool))


@pytest.mark.parametrize("rows_at_once", [1, 7])
def test_small_steps_give_equal_verdicts(monkeypatch, rows_at_once):
    judge = urls.UrlJudge(urls.SITE_RULES + urls.PAGE_RULES)
    addresses = [f".{h}{p}" for h, p in map(split, ODD)]
    whole = list(judge.judge(addresses))
    monkeypatch.setattr(urls, "WORDS_AT_ONCE", rows_at_once * len(judge.automaton.begin))
    assert list(judge.judge(addresses)) == whole
