import random

import pytest

from tests.llm.corpus import with_conflicting_columns
from tieout.llm.settings import URL_RULES
from tieout.llm.urls import drop_blocked, evaluate_urls, create_url_rules


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_parses_and_evaluates_example_urls(spark):
    long_host = "a." * 50_000 + "net"
    long_path = "/x" * 50_000
    cases = {
        "http://a.NET/x?y#z": ("a.net", "/x", "net/", "block", None),
        "https://m.example.net/en/1": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
            None,
        ),
        "https://example.net/en": ("example.net", "/en", "net/", "block", None),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block", None),
        "https://myexample.com/de/": ("myexample.com", "/de/", None, "allow", None),
        "x://É.org/fr/://b.net/": ("É.org", "/fr/://b.net/", "org/fr/", "allow", None),
        "http://a.net?/x": ("a.net", "", None, "block", "net/"),
        "http://me@a.net.:80/": ("me@a.net.:80", "/", None, "block", "net/"),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/", "block", None),
        "a.net/x": ("", "", None, "allow", None),
        "": ("", "", None, "allow", None),
        None: ("", "", None, "allow", None),
    }
    results = evaluate_urls(
        pages(spark, cases), create_url_rules(spark, URL_RULES)
    ).collect()
    assert [tuple(row.url_filter) for row in results] == list(cases.values())


@pytest.mark.parametrize("trie_bytes", [1 << 20, 100])
def test_random_rules_match_brute_force(spark, trie_bytes):
    rng = random.Random(1)

    def generate_host_and_path(depth):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, depth)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(0, depth)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(50)
    ]
    url_parts = [generate_host_and_path(5) for _ in range(500)]
    pages_df = pages(spark, [f"http://{host}{path}" for host, path in url_parts])
    result_df = evaluate_urls(
        pages_df, create_url_rules(spark, rules), "block", trie_bytes
    ).orderBy("page_id")
    for (host, path), row in zip(url_parts, result_df.collect(), strict=True):
        matching_rules = [
            (len(h + p), action, h + p)
            for action, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        assert (row.url_filter.rule, row.url_filter.verdict) == (rule, verdict)


def test_block_rule_wins_ties_and_allowed_rows_are_unchanged(spark):
    rules_df = create_url_rules(
        spark, [("allow", "a.b", ""), ("block", "A.b", None), ("block", None, "/")]
    )
    pages_df = pages(spark, ["http://a.b", "http://c.b/", None])
    pages_df = with_conflicting_columns(pages_df.union(pages_df), "url_filter")
    assert (
        drop_blocked(pages_df, rules_df).collect()
        == pages_df.filter("page_id > 0").collect()
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        evaluate_urls(pages(spark, []), create_url_rules(spark, URL_RULES)).collect()
        == []
    )
    assert (
        drop_blocked(
            pages(spark, ["http://a.net/"]), create_url_rules(spark, [])
        ).count()
        == 1
    )


def test_rejects_unknown_action(spark):
    with pytest.raises(ValueError):
        evaluate_urls(pages(spark, []), create_url_rules(spark, [("deny", "a", "/")]))
