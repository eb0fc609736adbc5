"""The automaton against regular expressions, and rules on odd addresses."""

import random
import re

from utxolake.llm.url_filter import Automaton, Rule, judge

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]


def test_automaton_matches_regular_expressions():
    rng = random.Random(3)
    patterns = ["".join(rng.choice(["a", "b", "/", "*", "**"]) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    patterns = [re.sub(r"\*{3,}", "**", p) for p in patterns]
    texts = ["".join(rng.choice("ab/") for _ in range(rng.randint(0, 14))) for _ in range(800)]
    forms = [re.compile("".join({"**": ".*", "*": "[^/]*"}.get(x, x) for x in re.findall(r"\*\*|\*|.", p)) + r"\Z", re.S) for p in patterns]
    want = [next((k for k, f in enumerate(forms) if f.match(t)), -1) for t in texts]
    assert Automaton(patterns).words > 2
    assert Automaton(patterns).first_match([t.encode() for t in texts]).tolist() == want


def test_rules(spark):
    cases = {
        "https://WWW.Example.com/en/x?q=1": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://example.com/de/en/": ("example.com", "/de/en/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.org/a.net/es/": ("x.org", "/a.net/es/", None, "allow"),
        "http://a.net/es/1#top": ("a.net", "/es/1", "net/es/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.com?x=://b.net/es/": ("a.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://é.net/es/" + "y" * 5000: ("é.net", "/es/" + "y" * 5000, "net/es/", "block"),
    }
    pages = spark.createDataFrame([(u, "x") for u in [*cases, None]], "url string, rule string")
    got = judge(pages, RULES).select("url", "host", "path", "rule", "verdict").collect()
    assert len(got) == len(cases) + 1 and all(tuple(r)[1:] == cases[r["url"]] for r in got)
    assert judge(pages.where("false"), RULES).count() == 0
