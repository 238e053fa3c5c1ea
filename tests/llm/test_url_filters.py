import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from casewright.llm.queries import SCREENING_RULES, SITE_RULES
from casewright.llm.url_filters import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    apply_url_rules,
)
from tests.llm.support import sort_rows, add_conflicting_columns


def matches_rule(rule: UrlRule, host: str, path: str) -> bool:
    def glob_to_regex(glob: str) -> str:
        return "".join(
            {"*": ".*", "?": "."}.get(character, re.escape(character))
            for character in glob
        )

    path_glob = rule.path[:-1] if rule.path.endswith("$") else rule.path + "*"
    return bool(
        re.fullmatch(rf"(.*\.)?{glob_to_regex(rule.host)}", host)
        and re.fullmatch(glob_to_regex(path_glob), path)
    )


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.builds(
            UrlRule,
            st.just(BLOCK),
            st.text("ab.*?", max_size=4),
            st.text("aé/*?$", max_size=5),
        ),
        max_size=30,
    ),
    st.lists(
        st.tuples(st.text("abé.", max_size=5), st.text("aé/😀", max_size=5)),
        min_size=1,
        max_size=10,
    ),
)
def test_automaton_matches_per_rule_regex(rules, urls):
    rule_indices = pa.chunked_array(
        GlobAutomaton(rules).first_fit(
            pa.array([f".{host}/{path}" for host, path in urls])
        )
    )
    assert rule_indices.to_pylist() == [
        next((n for n, rule in enumerate(rules) if matches_rule(rule, *url)), None)
        for url in urls
    ]


def test_matches_rules_spanning_multiple_bitset_words_in_large_rule_set():
    rules = [
        UrlRule(BLOCK, f"site{i}.example", "/" + "long/" * (i % 40)) for i in range(500)
    ]
    match_inputs = pa.array([f".www.{rule.host}/{rule.path}page" for rule in rules])
    assert pa.chunked_array(
        GlobAutomaton(rules).first_fit(match_inputs)
    ).to_pylist() == list(range(500))


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/en/" + "a" * 20_000
    cases = [
        (
            "https://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
            None,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK, None),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK, None),
        ("http://magnet/x#://a.net/", "magnet", "/x", None, ALLOW, None),
        ("http://a.com/b.net/", "a.com", "/b.net/", None, ALLOW, None),
        (
            "http://É.example.com/de/",
            "É.example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
            None,
        ),
        (
            "http://casino.example.org/fr/",
            "casino.example.org",
            "/fr/",
            "org/fr/",
            ALLOW,
            None,
        ),
        (
            "http://casino.example.org/es/",
            "casino.example.org",
            "/es/",
            "*casino*",
            BLOCK,
            None,
        ),
        ("http://a.org/setup.exe?x", "a.org", "/setup.exe", "**.exe$", BLOCK, None),
        ("http://a.org/setup.exe.html", "a.org", "/setup.exe.html", None, ALLOW, None),
        ("http://a.net?x=/", "a.net", "", None, BLOCK, "net/"),
        (
            "http://me@example.com.:80//%64e/",
            "me@example.com.:80",
            "//%64e/",
            None,
            BLOCK,
            "example.com/de/",
        ),
        (
            "http://example.net" + long_path,
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
            None,
        ),
        ("example.net/de/", "", "", None, ALLOW, None),
        ("", "", "", None, ALLOW, None),
        (None, "", "", None, ALLOW, None),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    verdicts_df = apply_url_rules(
        make_pages_df(spark, [(n, case[0]) for n, case in cases_with_ids]),
        SITE_RULES + SCREENING_RULES,
    )
    assert sort_rows(verdicts_df.collect()) == sort_rows(
        (n, *case[1:]) for n, case in cases_with_ids
    )


def test_block_rule_wins_ties_and_unmatched_urls_use_default(spark):
    pages_df = make_pages_df(spark, [(1, "http://ab.org/")])
    assert (
        apply_url_rules(pages_df, [UrlRule(ALLOW, "a?.org"), UrlRule(BLOCK, "?b.org")])
        .first()
        .verdict
        == BLOCK
    )
    assert apply_url_rules(pages_df, [], default=BLOCK).first().verdict == BLOCK


def test_empty_input_returns_no_rows(spark):
    assert apply_url_rules(make_pages_df(spark, []), SITE_RULES).collect() == []
