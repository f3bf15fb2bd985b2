"""Tests for URL filtering rules and the term blocklist. All URLs are fictional."""

import pytest

from haulhouse.llm import queries, queries_sql, urls
from tests.llm.corpus import (
    sort_rows,
    run_duckdb_query,
    collect_sorted_tuples,
    add_conflicting_columns,
)


def run_judge_urls(spark, input_urls, *args):
    pages_df = add_conflicting_columns(
        spark.createDataFrame([(url,) for url in input_urls], "url string")
    )
    return urls.classify_urls(pages_df, *args).collect()


@pytest.mark.parametrize(
    ("url", "terms"),
    [
        ("http://sussex.example/specialist/window", set()),
        ("http://FreeCasino.example/", {"free", "casino"}),
        ("http://carefreecasino.example/freecasinoroyale", set()),
        ("http://example.net/%70oker7?x=bets", {"poker", "bets"}),
        ("bet", {"bet"}),
    ],
)
def test_terms_match_only_at_token_boundaries(url, terms):
    assert urls.TermBlocklist().terms_in(url) == terms


def test_blocks_on_one_strict_term_or_multiple_high_weight_soft_terms(spark):
    expected_verdicts = {
        "http://warez.example/": "block",
        "http://casino.example/casino/casino": "allow",
        "http://casino-win.example/": "block",
        "http://free-farm.example/": "allow",
        "no-scheme/cheap-pills": "block",
        f"http://example.net/{'a/' * 200_000}?q=keygen": "block",
    }
    assert [row.verdict for row in run_judge_urls(spark, expected_verdicts)] == list(
        expected_verdicts.values()
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "HTTP://A.Example.ORG/en/12?x#y",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "http://warez.example.org/EN/1",
            "warez.example.org",
            "/EN/1",
            "org/",
            "allow",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        *[("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block")] * 2,
        ("http://É.org?to=/es/", "É.org", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    actual = run_judge_urls(spark, [row[0] for row in expected], queries.URL_RULES)
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in actual
    ] == expected


def test_tied_rules_empty_blocklist_and_empty_input(spark):
    tied_rules = [urls.Rule("allow", "net", "/"), urls.Rule("block", "net", "/")]
    actual = run_judge_urls(
        spark,
        ["http://a.net/", "http://warez.example/"],
        tied_rules,
        urls.TermBlocklist((), {}),
    )
    assert [row.verdict for row in actual] == ["block", "allow"] and run_judge_urls(
        spark, []
    ) == []


def test_query_matches_reference_sql_on_realistic_pages(spark, medium_dir):
    actual = collect_sorted_tuples(
        queries.url_filter(spark, medium_dir), "page_id", "host", "path", "rule"
    )
    assert actual == sort_rows(
        run_duckdb_query(queries_sql.URL_RULE_MATCHES, medium_dir)
    )
