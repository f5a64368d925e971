from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from posewright.llm import queries, url_filter
from posewright.llm.url_filter import ALLOW, BLOCK, RuleIndex, pattern_rule, site_rule
from tests.comparing import assert_matches_sql
from tests.llm.corpus import sort_rows, with_conflicting_columns

RULES = [
    *(site_rule(*rule) for rule in queries.SITE_RULES),
    *url_filter.unwanted_host_rules(),
]
# Synthetic URLs with their expected host, path, site rule, pattern rule and verdict.
CASES = [
    (None, "", "", None, None, ALLOW),
    ("", "", "", None, None, ALLOW),
    ("example.net/de/", "", "", None, None, ALLOW),
    (
        "HTTP://WWW.Example.NET/en/x?q=/de/#y",
        "www.example.net",
        "/en/x",
        "example.net/en/",
        None,
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", None, BLOCK),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", None, BLOCK),
    ("http://example.net?/en/", "example.net", "", None, None, ALLOW),
    ("http://example.net:80/", "example.net:80", "/", None, None, ALLOW),
    ("http://a.com/x.net/", "a.com", "/x.net/", None, None, ALLOW),
    ("://net/\n", "net", "/\n", "net/", None, BLOCK),
    (
        "http://É.casino-win.org/fr/1",
        "É.casino-win.org",
        "/fr/1",
        "org/fr/",
        "^casino^",
        ALLOW,
    ),
    (
        "http://casino-win.org/de/?u=http://org/fr/",
        "casino-win.org",
        "/de/",
        None,
        "^casino^",
        BLOCK,
    ),
    (
        "http://roads.org/casino/" + "x" * 100_000,
        "roads.org",
        "/casino/" + "x" * 100_000,
        None,
        None,
        ALLOW,
    ),
]


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), queries.URL_VERDICTS_SQL, data_dir, 0
    )


def test_query_matches_brute_force_rule_evaluation(spark, tmp_path):
    def matches_pattern(pattern: str, text: str) -> bool:
        wildcards = {"*": ".*", "^": "(^|[^a-z0-9]|$)"}
        return bool(
            re.search(
                "".join(wildcards.get(char, re.escape(char)) for char in pattern),
                text.lower(),
            )
        )

    rng, expected = random.Random(0), []
    for page_id in range(2000):
        host = rng.choice(["track.", "ADS.", "", "a.b-"]) + rng.choice(
            ["example.net", "example.com", "x.org"]
        )
        segments = "en de fr ads banner-1 pixel.gif Free download a.exe cart add wp-admin freedom".split()
        path = "/" + "/".join(rng.choices(segments, k=rng.randrange(5)))
        site_matches = [
            rule
            for rule in queries.SITE_RULES
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        blocklist_matches = [
            matches_pattern(f"^{word}^", host)
            for word in url_filter.UNWANTED_HOST_WORDS
        ]
        blocklist_matches += [
            matches_pattern(pattern, f"http://{host}{path}")
            for pattern in url_filter.UNWANTED_URL_PATTERNS
        ]
        longest_match = max(
            site_matches, key=lambda rule: len(rule[1] + rule[2]), default=None
        )
        verdict = (
            (longest_match[1] + longest_match[2], longest_match[0])
            if longest_match
            else (None, BLOCK if any(blocklist_matches) else ALLOW)
        )
        expected.append((f"http://{host}{path}", page_id, host.lower(), path, *verdict))
    pq.write_table(
        pa.table(list(zip(*expected))[:2], ["url", "page_id"]),
        tmp_path / "pages.parquet",
    )
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert sort_rows(verdicts_df) == sort_rows(row[1:] for row in expected)
    assert_matches_sql(verdicts_df, queries.URL_VERDICTS_SQL, str(tmp_path), 0)


def test_classifies_edge_case_and_duplicate_urls(spark):
    rows = [(case[0], 1, 2) for case in CASES * 2]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "url string, host int, token int")
    )
    verdicts_df = url_filter.classify_urls(pages_df, RULES).select(
        "url", "host", "path", "rule", "pattern", "verdict"
    )
    assert sort_rows(verdicts_df) == sort_rows(CASES * 2)
    assert url_filter.classify_urls(pages_df.limit(0), RULES).collect() == []
    assert {
        row.verdict for row in url_filter.classify_urls(pages_df, [], BLOCK).collect()
    } == {BLOCK}


def collect_candidate_names(
    spark, index: RuleIndex, urls: list[str]
) -> dict[str, list[str]]:
    pages_df = spark.createDataFrame(pa.table({"url": urls}))
    return dict(
        pages_df.select("url", index.candidates(F.col("url"))["name"]).collect()
    )


def get_url_verdict(spark, rules, url: str) -> tuple:
    return url_filter.classify_urls(
        spark.createDataFrame(pa.table({"url": [url]})), rules
    ).first()[3:]


def test_index_candidates_include_all_matching_rules(spark):
    rng = random.Random(1)
    rules = [
        pattern_rule(BLOCK, "".join(rng.choices("abA./*^", k=rng.randrange(7))))
        for _ in range(1000)
    ]
    urls = [
        "a://" + "".join(rng.choices("ab./?", k=rng.randrange(11))) for _ in range(400)
    ]
    matchers = {rule.name: re.compile(rule.regex, re.DOTALL).search for rule in rules}
    for url, names in collect_candidate_names(
        spark, RuleIndex(rules, {"a": 5}), urls
    ).items():
        assert {name for name, search in matchers.items() if search(url)} <= set(names)


def test_rules_are_indexed_by_least_frequent_url_token(spark):
    rules = [site_rule(BLOCK, f"shop{n}.example.com") for n in range(2000)] + [
        pattern_rule(BLOCK, "^com/*/banner/")
    ]
    pages_df = spark.createDataFrame(
        [(f"http://shop{n}.example.com/",) for n in range(50)], "url string"
    )
    index = RuleIndex(rules, url_filter.token_frequencies(pages_df, rules))
    url = "http://shop7.example.com/"
    assert collect_candidate_names(spark, index, [url]) == {url: ["shop7.example.com/"]}
    assert get_url_verdict(spark, rules, "http://a.com/img/BANNER/1") == (
        None,
        "^com/*/banner/",
        BLOCK,
    )


def test_block_takes_precedence_on_tie_and_wildcards_avoid_catastrophic_backtracking(
    spark,
):
    rules = [
        site_rule(ALLOW, "a.org"),
        site_rule(BLOCK, "a.org"),
        pattern_rule(BLOCK, "a*a*a*a*a*a*a*b"),
    ]
    assert get_url_verdict(spark, rules, "http://a.org/" + "a" * 5000) == (
        "a.org/",
        None,
        BLOCK,
    )
    with pytest.raises(ValueError, match="verdict"):
        site_rule("maybe", "a.org")


def test_special_characters_in_rules_match_literally(spark):
    path = "/a+b (c)[d]{2}$|\\Q'\"&~\n\tÉ😀/"
    rules = [site_rule(ALLOW, "a.org", path), pattern_rule(BLOCK, path)]
    assert get_url_verdict(spark, rules, f"http://a.org{path}x") == (
        f"a.org{path}",
        path,
        ALLOW,
    )
    assert get_url_verdict(spark, rules, f"http://a.org{path.replace('É', 'é')}x") == (
        None,
        None,
        ALLOW,
    )
