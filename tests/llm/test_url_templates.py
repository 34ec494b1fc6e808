import re

import pytest
from pyspark.sql.functions import col, lit

from lakewake.llm.queries import URL_RULES, url_verdicts
from lakewake.llm.url_templates import (
    Rule,
    TreeSettings,
    classify_urls,
    looks_like_spam,
)
from lakewake.small_tables import create_local_df
from tests.llm.support import CLASHING_NAMES, random_text
from tests.support.rows import plan_text, values

PAGE_SCHEMA = "page_id bigint, url string, bad boolean"
COLUMNS = ("page_id", "host", "path", "rule")


def expected_rule_match(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = (
        rule.host + rule.path
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    )
    return host, path, max(matching_rules, key=len, default=None)


def judge_labelled_urls(spark, labelled_urls, *args):
    rows = [(page_id, *page) for page_id, page in enumerate(labelled_urls)]
    return classify_urls(create_local_df(spark, rows, PAGE_SCHEMA), col("bad"), *args)


def test_url_verdicts_applies_rules_without_python_udfs(spark, corpus):
    result_df = url_verdicts(spark, corpus.folder)
    expected = [
        (page["page_id"], *expected_rule_match(page["url"]))
        for page in corpus.table("pages")
    ]
    assert values(result_df, *COLUMNS) == expected
    verdicts = {(rule.host + rule.path, rule.verdict) for rule in URL_RULES}
    assert set(values(result_df, "rule", "verdict")) == verdicts | {
        (None, "allow"),
        (None, "block"),
    }
    assert not re.search("Python|Arrow|Pandas", plan_text(result_df))


def test_infers_wildcards_merges_similar_branches_and_blocks_bad_template(tiny_slices):
    # Synthetic sites. Only the user downloads on a.test should be blocked.
    names = random_text(1, 30).split()
    pages = [
        *((f"https://a.test/user/{name}/files", True) for name in names),
        *((f"https://a.test/user/{name}/posts", False) for name in names),
        ("https://a.test/user/newcomer/files", None),
        *(
            (f"https://b.test/{section}/{n}", n == 0)
            for section in ("news", "sport")
            for n in range(10)
        ),
        *((f"https://c.test/{n:032x}/files", None) for n in range(6)),
    ]
    result_df = (
        judge_labelled_urls(tiny_slices, pages)
        .groupBy("host", "template", "verdict", "purity")
        .count()
    )
    host_a_purity = (30 + 5 * 0.9) / 65
    host_b_purity = (18 + 5 * 0.9) / 25
    assert values(result_df, "host", "template", "verdict", "count", "purity") == [
        ("a.test", "/user/*/files", "block", 31, pytest.approx(5 * host_a_purity / 35)),
        (
            "a.test",
            "/user/*/posts",
            "allow",
            30,
            pytest.approx((30 + 5 * host_a_purity) / 35),
        ),
        ("b.test", "/*/{n}", "allow", 20, pytest.approx((18 + 5 * host_b_purity) / 25)),
        ("c.test", "/{id}/files", "allow", 6, pytest.approx(0.9)),
    ]


def test_rules_override_labels_and_ties_prefer_first_rule_and_allow(spark):
    rules = [Rule("test", "/ab", "allow"), Rule("a.test", "/", "block")]
    pages = [*[("http://a.test/ab", True)] * 20, ("http://b.test/", None)]
    result_df = judge_labelled_urls(spark, pages, rules, TreeSettings(prior_purity=0.5))
    assert set(values(result_df, "rule", "verdict")) == {
        ("test/ab", "allow"),
        (None, "allow"),
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    urls = [
        *[
            None,
            "",
            "example.org/es/",
            "://",
            "http://example.org",
            "http://example.org?/es/",
        ],
        *[
            "HTTP://WWW.Example.ORG/es/",
            "x://É.org/ES/",
            "http://notexample.org/en/12#/a",
        ],
        *[
            "http://example.org:80/",
            "a/b://com/de/://org/",
            "http://a.com/fr/\n" + "x/" * 3000,
        ],
    ]
    rows = [*enumerate(urls), (1, ""), (None, urls[6])]
    pages_df = create_local_df(spark, rows, "page_id bigint, url string")
    pages_df = pages_df.withColumns(
        dict.fromkeys([*CLASHING_NAMES, "shape", "rule"], lit(1))
    )
    result_df = classify_urls(pages_df, lit(None), URL_RULES)
    expected = [(page_id, *expected_rule_match(url)) for page_id, url in rows]
    assert sorted(values(result_df, *COLUMNS), key=repr) == sorted(expected, key=repr)
    assert set(values(result_df.where("rule IS NULL"), "verdict")) == {"allow"}
    assert classify_urls(pages_df.limit(0), lit(True)).isEmpty()


def test_deeply_nested_urls_are_classified_by_full_path(spark):
    # A synthetic crawler trap.
    trap_path = "/loop" * 50_000
    pages = [
        (f"http://a.test{trap_path}/junk", True),
        (f"http://a.test{trap_path}/news", False),
    ] * 10
    actual = set(values(judge_labelled_urls(spark, pages), "template", "verdict"))
    assert actual == {(f"{trap_path}/junk", "block"), (f"{trap_path}/news", "allow")}


def test_spam_detection_uses_only_visible_text(spark):
    # Synthetic pages.
    expected_by_html = {
        "<p>Best Casino, today</p>": True,
        "<p>buy### now!!!</p>": True,
        "<script>casino &&&&&&</script><a href='poker'>Two alphabets &amp; more</a>": False,
        "": False,
        None: None,
    }
    pages_df = create_local_df(spark, zip(expected_by_html), "html string")
    assert (
        dict(pages_df.select("html", looks_like_spam("html")).collect())
        == expected_by_html
    )
