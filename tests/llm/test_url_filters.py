"""Tests for URL filtering and page labelling. All URLs and pages are synthetic."""

from __future__ import annotations

import pytest

from starkpi.llm import jobs
from starkpi.llm.page_labels import label_pages
from starkpi.llm.url_filters import TemplateTree, classify_urls
from tests.llm.corpora import collect_by_id, table, words
from tests.support import assert_same_rows

pytestmark = [pytest.mark.side_by_side, pytest.mark.usefixtures("jvm_only")]

PAGES = "page_id long, url string"
LABELS = "page_id long, bad boolean"
URL_RULE_CASES = [
    ("http://a.com/x?y=/z#w", "a.com", "/x", "com/", "allow"),
    ("http://a.com", "a.com", "", None, "allow"),
    ("http://a.com?next=http://b.net/es/", "a.com", "", None, "allow"),
    ("https://Example.COM/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    ("https://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    (
        "https://m.www.example.com/en/#top",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", "block"),
    ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
    (
        "http://a.net/es" + "/x" * 20_000,
        "a.net",
        "/es" + "/x" * 20_000,
        "net/es/",
        "block",
    ),
    ("a.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_takes_precedence(spark):
    indexed_cases = [*enumerate(URL_RULE_CASES), (0, URL_RULE_CASES[0])]
    pages_df = table(
        spark, [(page_id, case[0]) for page_id, case in indexed_cases], PAGES
    )
    classified_df = classify_urls(
        pages_df, table(spark, [], LABELS), jobs.URL_RULES, TemplateTree(depth=2)
    )
    assert_same_rows(
        classified_df.drop("template", "bad_share"),
        [(page_id, *case[1:]) for page_id, case in indexed_cases],
    )


def test_templates_generalise_merge_and_block_urls(spark, either_join):
    slugs = iter(sorted(set(words(400, "slug"))))
    # Each entry is (URL pattern, label, expected template, expected verdict).
    page_types = [
        ("a.org/news/{n}", False, "a.org/{~sport}/{n}", "allow"),
        ("a.org/sport/{n}", False, "a.org/{~sport}/{n}", "allow"),
        ("a.org/promo/{slug}", True, "a.org/promo/{*}", "block"),
        ("b.org/promo/{n:032x}.html", False, "b.org/promo/{id}.html", "allow"),
        # These two branches have the same overall bad-page rate, but on different subpaths.
        ("c.org/x/in", True, "c.org/x/in", "block"),
        ("c.org/x/out", False, "c.org/x/{~out}", "allow"),
        ("c.org/y/in", False, "c.org/{~y}/in", "allow"),
        ("c.org/y/out", True, "c.org/{~y}/{~out}", "block"),
    ]
    cases = [
        (f"http://{url.format(n=n, slug=next(slugs))}", *rest)
        for url, *rest in page_types
        for n in range(20)
    ]
    cases.append(("http://d.org/only", True, "d.org/{*}", "allow"))
    pages_df = table(
        spark, [(page_id, case[0]) for page_id, case in enumerate(cases)], PAGES
    )
    labels = [
        (page_id, None if page_id % 10 == 9 else case[1])
        for page_id, case in enumerate(cases)
        if page_id % 10 != 8
    ]
    classified_df = classify_urls(
        pages_df, table(spark, labels, LABELS), tree=TemplateTree(reject_at=0.8)
    )
    assert_same_rows(
        classified_df.select("page_id", "template", "verdict"),
        [(n, *case[2:]) for n, case in enumerate(cases)],
    )

    host_bad_share = (1 + 2 * 49 / 129) / 3
    assert collect_by_id(classified_df, "page_id")[160].bad_share == pytest.approx(
        (1 + 2 * host_bad_share) / 3
    )


def test_labels_pages_by_visible_text(spark):
    cases = [
        ("<p>Win at our CASINO-club</p>", True),
        ("<p>a ### b $$$ c</p>", True),
        (
            '<script>casino("</p>")</script><!-- pills --><a href="/ads">Roads &amp; loads</a>',
            False,
        ),
        ("<p>" + "plain words " * 100_000, False),
        ("<p> </p>", None),
        (None, None),
    ]
    pages_df = table(
        spark,
        [(page_id, html) for page_id, (html, _) in enumerate(cases)],
        "page_id long, html string",
    )
    assert_same_rows(
        label_pages(pages_df),
        [(page_id, is_bad) for page_id, (_, is_bad) in enumerate(cases)],
    )


def test_empty_table(spark):
    assert (
        classify_urls(table(spark, [], PAGES), table(spark, [], LABELS)).collect() == []
    )


def test_sample_pages_without_matching_rule_are_blocked_only_on_spam_hosts(
    spark, sample_dir
):
    unmatched_rows = (
        jobs.url_verdicts(spark, sample_dir).filter("rule IS NULL").collect()
    )
    blocked_hosts = [row.host for row in unmatched_rows if row.verdict == "block"]
    assert blocked_hosts and all(
        any(word in host for word in "ads adult bets casino pills spam".split())
        for host in blocked_hosts
    )
