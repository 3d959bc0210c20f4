from crewledger.llm.queries import URL_RULES, url_verdicts
from crewledger.llm.queries_sql import URL_VERDICTS
from crewledger.llm.url_filter import filter_urls, index_rules, create_rules_df
from tests.llm.support import collect_by_key, run_corpus_sql, add_conflicting_columns
from tests.support import (
    assert_rows,
    assert_tables_equal,
    make_df,
    get_query_plan,
    get_sample_dir,
)


def pages(urls):
    return make_df("url string", [(url,) for url in urls])


def test_url_verdicts_matches_brute_force_without_python_udfs(spark):
    verdicts_df = url_verdicts(spark, get_sample_dir("sf0.1"))
    assert_tables_equal(verdicts_df.toArrow(), run_corpus_sql(URL_VERDICTS, "sf0.1"))
    assert not any(
        operator in get_query_plan(verdicts_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_handles_edge_case_urls(spark):
    long_path = "/es/" + "x/" * 100_000
    expected = [
        (
            "HTTP://A.Example.ORG/en/12?x#y",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("http://example.net/x.com/de/", "example.net", "/x.com/de/", None, "allow"),
        ("a://É.COM/de/\n://b", "É.com", "/de/\n://b", "com/de/", "block"),
        ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        (
            f"x://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls_df = add_conflicting_columns(pages(row[0] for row in expected))
    verdicts_df = filter_urls(urls_df, create_rules_df(spark, URL_RULES))
    assert verdicts_df.columns == urls_df.columns
    assert_rows(verdicts_df.select("url", "host", "path", "rule", "verdict"), expected)


def test_handles_wildcards_ties_and_edge_case_rules(spark):
    rules = [
        ("ads*.example.com", None, "block"),
        ("*", "/*.exe", "block"),
        ("*", "*", "allow"),
        ("Example.net", "a+b(", "allow"),
        ("example.net", "/a+b(", "block"),
        ("example.net", "/a+b(", "block"),
        (None, "/", "block"),
        ("example.org", "/", None),
    ]
    expected = [
        ("x://my.ads7.example.com", "ads*.example.com", "block"),
        ("x://ads.example.community", None, "review"),
        ("x://example.org/a/setup.exe", "*/*.exe", "block"),
        ("x://example.org/", "*/*", "allow"),
        ("x://example.net/a+b(1)", "example.net/a+b(", "block"),
        ("x://example.net/aab(", "*/*", "allow"),
    ]
    urls_df = pages(row[0] for row in expected)
    verdicts_df = filter_urls(urls_df, create_rules_df(spark, rules), default="review")
    assert_rows(verdicts_df.select("url", "rule", "verdict"), expected)


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = make_df("token string", [("org",)] * 3 + [("example",)] * 2 + [("en",)])
    rules_df = create_rules_df(
        spark, [("example.org", "/en/1", "block"), ("ex*", "/a", "block")]
    )
    token_by_rule = collect_by_key(
        index_rules(rules_df, tokens_df), "token", key="rule"
    )
    assert token_by_rule == {"example.org/en/1": "en", "ex*/a": ""}


def test_handles_empty_input_or_empty_rules(spark):
    assert filter_urls(pages([]), create_rules_df(spark, URL_RULES)).count() == 0
    unmatched_df = filter_urls(pages(["x://example.org/"]), create_rules_df(spark, []))
    assert_rows(unmatched_df.select("rule", "verdict"), [(None, "allow")])
