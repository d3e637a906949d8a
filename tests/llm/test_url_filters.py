"""Tests for the wildcard automaton against a per-rule regex reference. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from barflow.llm import queries
from barflow.llm.url_filters import (
    ALLOW,
    BLOCK,
    MAX_STATES,
    Automaton,
    Rule,
    apply_url_rules,
)
from tests.builders import make_df, sort_rows, collect_sorted
from tests.duck import assert_same_as_sql
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.physical import get_physical_plan, count_shuffles

LONG_HOST = "a." * 5000 + "com"
# url, host, path, rule, verdict
EXAMPLES = [
    (
        "https://WWW.Example.ORG/es/1?x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    ("http://example.org/en/15", "example.org", "/en/15", "example.org/en/1", BLOCK),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", ALLOW),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", ALLOW),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("http://example.org?/es/", "example.org", "", None, ALLOW),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
    ("http://É.net/a.com/de/\n", "É.net", "/a.com/de/\n", None, ALLOW),
    ("x://com/de/://org/", "com", "/de/://org/", "com/de/", BLOCK),
    (f"x://{LONG_HOST}/de/", LONG_HOST, "/de/", "com/de/", BLOCK),
    ("example.com/de/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def matches_rule(rule: Rule, host: str, path: str) -> bool:
    def glob_to_regex(glob: str) -> str:
        return "".join(
            {"*": ".*", "?": "."}.get(char, re.escape(char)) for char in glob
        )

    return bool(
        re.fullmatch(rf"(.*\.)?{glob_to_regex(rule.host)}", host)
        and re.match(glob_to_regex(rule.path), path)
    )


@pytest.mark.parametrize("rule_count", [0, 1, 12, 400])
def test_automaton_matches_per_rule_regex_reference(rule_count):
    rng = random.Random(rule_count)

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    rules = [
        Rule(BLOCK, random_string("abé.*?", 3, 6), "/" + random_string("ab😀/*?", 2, 6))
        for _ in range(rule_count)
    ]
    urls = [
        (random_string("abé.", 0, 9), "/" + random_string("ab😀/.", 0, 8))
        for _ in range(600)
    ]
    expected = [
        next(
            (index for index, rule in enumerate(rules) if matches_rule(rule, *url)),
            rule_count,
        )
        for url in urls
    ]
    assert (
        Automaton(rules)
        .first_fitting(pa.array([f".{host}#{path}" for host, path in urls]))
        .tolist()
        == expected
    )


def test_applies_rules_to_typical_and_edge_case_urls(spark):
    pages_df = with_conflicting_columns(
        make_df(spark, [example[:1] for example in EXAMPLES], "url string")
    )
    verdicts_df = apply_url_rules(pages_df, queries.URL_RULES)
    assert collect_sorted(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(EXAMPLES)
    assert_conflicting_columns_preserved(verdicts_df, "host", "path", "rule", "verdict")
    assert apply_url_rules(pages_df.limit(0), queries.URL_RULES).collect() == []


def test_block_rule_wins_ties_and_default_applies_to_unmatched_urls(spark):
    pages_df = make_df(
        spark, [("x://a.org/b",), ("x://a.org/c",), ("x://a.net/b",)], "url string"
    )
    verdicts_df = apply_url_rules(
        pages_df, [Rule(ALLOW, "ORG", "/?"), Rule(BLOCK, "org", "/b")], default=BLOCK
    )
    assert collect_sorted(verdicts_df, "rule", "verdict") == [
        (None, BLOCK),
        ("ORG/?", ALLOW),
        ("org/b", BLOCK),
    ]


def test_rejects_invalid_rules():
    with pytest.raises(ValueError, match="verdict"):
        Rule("maybe", "org")
    with pytest.raises(ValueError, match="states"):
        Automaton([Rule(BLOCK, "a" * MAX_STATES)])


def test_url_verdicts_query_matches_sql_without_shuffle(spark, data_dir):
    result_df = queries.url_verdicts(spark, data_dir)
    assert count_shuffles(result_df) == 0 and "html" not in get_physical_plan(result_df)
    assert_same_as_sql(result_df, queries.URL_VERDICTS_SQL, data_dir)
