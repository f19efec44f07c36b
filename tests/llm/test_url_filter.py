"""Test URL list matching against hand-written cases, and rule mining and matching against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.samples import as_multiset
from tillhouse.llm.queries import URL_LIST, read_corpus_table, url_verdicts
from tillhouse.llm.url_filter import (
    UrlListEntry,
    MiningThresholds,
    apply_url_list,
    filter_urls,
    mine_url_rules,
)
from tillhouse.sources.tables import create_small_df

PAGES = "page_id long, url string"
LABELLED = "url string, verdict string"

# All URLs and labels in this module are synthetic.
URL_CASES = [
    (
        "https://WWW.Example.ORG/es/7?a=/b#c",
        "www.example.org",
        "/es/7",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, None),
    ("http://a.com?next=http://b.com/de/", "a.com", "", None, None),
    ("://com/de/\nx", "com", "/de/\nx", "com/de/", "block"),
    ("http://É.telecom/de/", "É.telecom", "/de/", None, None),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def tokens(url: str | None) -> set[str]:
    match = re.search(r"://([^/?#]*)([^?#]*)([^#]*)", (url or "").lower())
    components = (
        zip(("host", "path", "query"), match.groups(), strict=True) if match else ()
    )
    return {
        f"{name}:{word}"
        for name, component in components
        for word in re.findall(r"[^\W_]+", component)
    }


def mine_expected_rules(
    labelled: list[tuple], thresholds: MiningThresholds = MiningThresholds()
) -> list[tuple]:
    """Return the expected rules in priority order by counting every combination of each URL's frequent tokens."""
    examples = [(tokens(url), label) for url, label in labelled if label]
    min_support = max(thresholds.fewest_urls, thresholds.least_support * len(examples))
    token_counts = Counter(token for url_tokens, _ in examples for token in url_tokens)
    counts = Counter()
    for url_tokens, label in examples:
        frequent = sorted(
            token for token in url_tokens if token_counts[token] >= min_support
        )
        counts.update(
            (itemset, label)
            for size in range(len(frequent))
            for itemset in combinations(frequent, size + 1)
        )

    def compute_confidence(itemset: tuple, verdict: str) -> float:
        return counts[itemset, verdict] / max(
            1, counts[itemset, "allow"] + counts[itemset, "block"]
        )

    rules = [
        (list(itemset), verdict, confidence, support)
        for (itemset, verdict), support in counts.items()
        if support >= min_support
        and (confidence := compute_confidence(itemset, verdict))
        >= thresholds.least_confidence
        if all(
            compute_confidence(subset, verdict) < confidence
            for subset in combinations(itemset, len(itemset) - 1)
        )
    ]
    rules.sort(
        key=lambda rule: (-rule[2], -rule[3], len(rule[0]), rule[1] != "block", rule[0])
    )
    return [(*rule, position) for position, rule in enumerate(rules, start=1)]


def collect_ordered_rules(rules_df) -> list[tuple]:
    return [tuple(row) for row in rules_df.orderBy("position").collect()]


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    """Labelled URLs: "free" and "spins" are blocked only together, "ads" usually, and low-support "rare" always."""
    patterns = [
        ("free", "spins", "block"),
        ("free", "books", "allow"),
        ("dance", "spins", "allow"),
    ]
    rows = [
        (f"http://{host}.site{n}.test/{path}/{n}", label)
        for n in range(30)
        for host, path, label in patterns
    ]
    rows += [
        (f"http://ads.other{n}.test/", "block" if n % 5 else "allow") for n in range(30)
    ]
    return [
        *rows,
        ("http://rare.test/", "block"),
        (None, "block"),
        ("http://free.test/spins", None),
    ]


@pytest.fixture(scope="module")
def rules(spark, labelled):
    return mine_url_rules(create_small_df(spark, labelled, LABELLED))


def test_url_list_uses_longest_matching_entry(corpus):
    pages_df = corpus([(n, case[0]) for n, case in enumerate(URL_CASES)], PAGES)
    assert as_multiset(
        apply_url_list(pages_df, URL_LIST).drop("page_id")
    ) == as_multiset(URL_CASES)


def test_url_list_prefers_block_for_equal_length_matches(corpus):
    entries = [
        UrlListEntry("allow", "a.test", "/"),
        UrlListEntry("block", "test", "/xy"),
    ]
    assert (
        apply_url_list(corpus([(1, "http://a.test/xyz")], PAGES), entries)
        .first()
        .verdict
        == "block"
    )


def test_rule_support_and_confidence_are_exact_and_meet_thresholds(rules, labelled):
    mined_rules = rules.collect()
    assert [row.antecedent for row in mined_rules if row.verdict == "block"] == [
        ["host:free", "path:spins"]
    ]
    for rule in mined_rules:
        labels = [
            label
            for url, label in labelled
            if label and tokens(url) >= set(rule.antecedent)
        ]
        assert (
            rule.support == labels.count(rule.verdict) >= MiningThresholds.fewest_urls
        )
        assert (
            rule.confidence
            == rule.support / len(labels)
            >= MiningThresholds.least_confidence
        )


@pytest.mark.parametrize(
    "tracking", ["?utm_source=feed&page=2&ref=x", "?utm_source=feed&page=2&ref=x&a=b&c"]
)
def test_tracking_parameters_do_not_suppress_rules(spark, corpus, labelled, tracking):
    tracked_rows = [(url and url + tracking, label) for url, label in labelled]
    rules_df = mine_url_rules(create_small_df(spark, tracked_rows, LABELLED))
    assert (
        filter_urls(corpus([(1, "http://free.new/spins")], PAGES), [], rules_df)
        .first()
        .verdict
        == "block"
    )
    assert collect_ordered_rules(rules_df) == mine_expected_rules(tracked_rows)


@pytest.mark.usefixtures("as_if_large")
def test_mines_all_rules_from_mixed_length_urls(spark):
    rng, rows = random.Random(0), []
    for _ in range(200):
        words = {word for word in "abcdefg" if rng.random() < 0.6}
        is_blocked = (words >= set("abc") or words >= set("efg")) != (
            rng.random() < 0.05
        )
        url = f"http://site.test/{'/'.join(sorted(words))}{rng.choice(['', '?utm_source=feed&page=2&ref=x'])}"
        rows.append((url, "block" if is_blocked else "allow"))
    assert {len(tokens(url)) > 12 for url, _ in rows} == {True, False}
    assert collect_ordered_rules(
        mine_url_rules(create_small_df(spark, rows, LABELLED))
    ) == mine_expected_rules(rows)


def test_shared_tokens_do_not_cause_combinatorial_explosion(spark, labelled):
    base_rows = [(url, label) for url, label in labelled if url]
    tracked_rows = [
        (f"{url}?{'&'.join(f'p{n}' for n in range(60))}", label)
        for url, label in base_rows
    ]
    assert collect_ordered_rules(
        mine_url_rules(create_small_df(spark, tracked_rows, LABELLED))
    ) == mine_expected_rules(base_rows)


@pytest.mark.usefixtures("as_if_large")
def test_frequent_tokens_and_rules_are_not_truncated(spark, corpus):
    sites = [
        (f"http://site{n}.test/", "block" if n % 2 else "allow") for n in range(10_100)
    ]
    thresholds = MiningThresholds(least_support=0, fewest_urls=2)
    rules_df = mine_url_rules(create_small_df(spark, sites * 2, LABELLED), thresholds)
    assert rules_df.count() == len(sites)
    assert collect_ordered_rules(rules_df) == mine_expected_rules(sites * 2, thresholds)
    verdicts_df = filter_urls(
        corpus([(n, url) for n, (url, _) in enumerate(sites)], PAGES),
        [],
        rules_df,
        default="none",
    )
    assert as_multiset(verdicts_df.select("page_id", "verdict")) == as_multiset(
        (n, label) for n, (_, label) in enumerate(sites)
    )


@pytest.mark.usefixtures("as_if_large")
def test_rule_index_returns_first_matching_rule(corpus, rules):
    urls = [
        "http://FREE.new/x/spins",
        "http://free.new/",
        "http://free.dance/spins",
        "http://spins.new/free",
        None,
        "",
    ]
    pages = [
        *enumerate(urls),
        (None, urls[0]),
        (0, urls[0]),
        (7, "http://free.new/" + "long/" * 20_000 + "spins"),
    ]
    ranked_rules = rules.orderBy("position").collect()
    expected = [
        (
            n,
            next(
                (r.verdict for r in ranked_rules if tokens(url) >= set(r.antecedent)),
                "allow",
            ),
        )
        for n, url in pages
    ]
    assert (0, "block") in expected
    verdicts_df = filter_urls(
        corpus([*pages, (8, "http://free.org/spins")], PAGES), URL_LIST, rules
    )
    assert as_multiset(verdicts_df.select("page_id", "verdict")) == as_multiset(
        [*expected, (8, "allow")]
    )


def test_handles_empty_training_data_and_empty_input(spark, corpus):
    rules_df = mine_url_rules(create_small_df(spark, [], LABELLED))
    assert (
        filter_urls(corpus([(1, "http://a.test/")], PAGES), [], rules_df)
        .first()
        .verdict
        == "allow"
    )
    assert filter_urls(corpus([], PAGES), URL_LIST, rules_df).count() == 0


def test_classifies_sample_pages_without_python_udfs(spark, smallest):
    verdicts_df = url_verdicts(spark, smallest)
    assert (
        verdicts_df.where("verdict IN ('allow', 'block')").count()
        == read_corpus_table(spark, smallest, "pages").count()
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )
