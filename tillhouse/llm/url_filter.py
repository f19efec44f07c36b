"""URL filtering with a curated allow/block list, falling back to association rules mined from labelled URLs.

The rules are class association rules; see Liu, Hsu and Ma, "Integrating Classification and Association Rule
Mining" (KDD 1998). Everything here runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.functions.sql import array, case_when, literal, aliased_columns, is_in
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import number_rows
from tillhouse.sources.files import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query string.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"

_RULE_KEY = ["antecedent", "verdict"]

# The leave-one-out subsets of a rule's antecedent.
_ANTECEDENT_SUBSETS_SQL = (
    "transform(antecedent, token -> array_remove(antecedent, token))"
)


class UrlListEntry(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def condition(self) -> str:
        return f"endswith('.' || host, {literal('.' + self.host)}) AND startswith(path, {literal(self.path)})"


def _url_part_sql(group_index: int) -> str:
    return f"coalesce(regexp_extract(url, {literal(_URL_PARTS_PATTERN)}, {group_index}), '')"


def _url_tokens_sql(vocabulary: Iterable[str] | None = None) -> str:
    """Return SQL for the sorted distinct tokens of ``url``, each prefixed with its URL part, as in ``host:shop``."""
    parts = (
        f"transform(regexp_extract_all(lower({_url_part_sql(group_index)}), {literal(_TOKEN_PATTERN)}, 0), word -> '{name}:' || word)"
        for group_index, name in enumerate(("host", "path", "query"), start=1)
    )
    in_vocabulary = "true" if vocabulary is None else is_in("token", vocabulary)
    return f"sort_array(array_distinct(filter(concat({', '.join(parts)}), token -> {in_vocabulary})))"


def apply_url_list(pages: DataFrame, entries: Iterable[UrlListEntry]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and the longest matching ``rule`` and its ``verdict``, or nulls.

    Ties on length go to the block entry. A URL that is null or lacks ``://`` has an empty host and path.
    """
    ranked_entries = sorted(
        entries,
        key=lambda entry: (-len(entry.name), entry.verdict != BLOCK, entry.name),
    )
    host = f"translate({_url_part_sql(1)}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return pages.select(
        "page_id", "url", *aliased_columns(host=host, path=_url_part_sql(2))
    ).select(
        "*",
        *aliased_columns(
            rule=f"string({case_when((entry.condition(), entry.name) for entry in ranked_entries)})",
            verdict=f"string({case_when((entry.condition(), entry.verdict) for entry in ranked_entries)})",
        ),
    )


@dataclass(frozen=True)
class MiningThresholds:
    """Minimum support and confidence for a rule; there is no other cap on candidate tokens or retained rules.

    A rule's support must reach both ``least_support`` (a fraction of all labelled URLs) and ``fewest_urls``. FP-growth
    enumerates exponentially many frequent itemsets per URL, so URLs with more than ``short_url_tokens`` frequent
    tokens are mined in a second pass. That setting only splits the work and does not affect the resulting rules.
    """

    least_support: float = 0.005
    fewest_urls: int = 10
    least_confidence: float = 0.95
    short_url_tokens: int = 12


def mine_url_rules(
    labelled_urls: DataFrame, thresholds: MiningThresholds = MiningThresholds()
) -> DataFrame:
    """Mine association rules from ``url`` and ``verdict`` rows, ignoring verdicts other than allow and block.

    Each rule has an ``antecedent`` (tokens a URL must contain), ``verdict``, ``confidence``, ``support`` (a URL count)
    and ``position`` (its precedence rank). Rules are mined and scored on all labelled URLs and all their tokens.
    """
    valid_df = labelled_urls.where(is_in("verdict", (ALLOW, BLOCK)))
    examples = materialize(
        valid_df.select(*aliased_columns(label="verdict", tokens=_url_tokens_sql()))
    )
    min_support_count = max(
        1, thresholds.fewest_urls, ceil(thresholds.least_support * examples.count())
    )
    token_counts = (
        examples.selectExpr("explode(tokens) AS token").groupBy("token").count()
    )
    is_frequent = is_in(
        "token",
        (
            row.token
            for row in token_counts.where(f"count >= {min_support_count}").collect()
        ),
    )
    examples = examples.select(
        "label", *aliased_columns(tokens=f"filter(tokens, token -> {is_frequent})")
    )
    token_sets = materialize(
        examples.groupBy("label", "tokens").agg(*aliased_columns(urls="count(*)"))
    )

    # A rule that matches no long URL has the same counts on short URLs alone, so the two passes cover every rule.
    is_long = f"size(tokens) > {thresholds.short_url_tokens}"
    short_url_rules = _mine_candidate_rules(
        examples.where(f"NOT {is_long}"), min_support_count, thresholds
    )
    long_url_rules = _mine_long_url_rules(
        token_sets, is_long, min_support_count, thresholds
    )
    candidates = materialize(
        reduce(DataFrame.unionByName, long_url_rules, short_url_rules)
    )

    rules_to_score = candidates.select(
        "verdict",
        *aliased_columns(
            antecedent=f"explode(array_append({_ANTECEDENT_SUBSETS_SQL}, antecedent))"
        ),
    )
    support_sql = "sum(if(label = verdict, urls, 0))"
    matches_by_rule = _match_rules(token_sets, rules_to_score.distinct()).groupBy(
        *_RULE_KEY
    )
    rules = matches_by_rule.agg(
        *aliased_columns(confidence=f"{support_sql} / sum(urls)", support=support_sql)
    )
    strong_rules = materialize(
        rules.where(
            f"confidence >= {thresholds.least_confidence} AND support >= {min_support_count}"
        )
    )
    return _rank_rules(
        _keep_most_general_rules(strong_rules).join(candidates, _RULE_KEY, "left_semi")
    )


def _mine_candidate_rules(
    examples: DataFrame, min_support_count: int, thresholds: MiningThresholds
) -> DataFrame:
    """Run FP-growth and return the rules that meet the thresholds and have a verdict as their consequent."""
    # FP-growth rounds minSupport up to a URL count; subtract 0.5 so floating-point error cannot raise it by one.
    min_support = (min_support_count - 0.5) / max(examples.count(), min_support_count)
    fp_growth = FPGrowth(
        minSupport=min_support, minConfidence=thresholds.least_confidence
    )
    rules = fp_growth.fit(
        examples.selectExpr("array_append(tokens, label) AS items")
    ).associationRules
    verdict_rules = rules.where(is_in("consequent[0]", (ALLOW, BLOCK)))
    return verdict_rules.selectExpr(
        "sort_array(antecedent) AS antecedent", "consequent[0] AS verdict"
    )


def _mine_long_url_rules(
    token_sets: DataFrame,
    is_long: str,
    min_support_count: int,
    thresholds: MiningThresholds,
) -> Iterator[DataFrame]:
    """Yield high-confidence rules that match a long URL, adding one token per iteration and scoring on all URLs.

    Each token in a rule must exclude a counterexample that the remaining tokens match. Otherwise the rule and all
    its extensions are at least as confident without that token, so the branch can be safely pruned.
    """
    if token_sets.where(is_long).isEmpty():
        return
    verdicts = f"explode({array(map(literal, (ALLOW, BLOCK)))}) AS verdict"
    aggregations = aliased_columns(
        support="sum(support)", against="sum(against)", fits_long="any(fits_long)"
    )
    # A search branch groups the URLs that contain a prefix (``stem``) and share the same extension ``tokens``.
    branches = token_sets.selectExpr("*", verdicts).select(
        "verdict",
        "tokens",
        *aliased_columns(
            stem="cast(array() AS array<string>)",
            support="if(label = verdict, urls, 0)",
            against="if(label = verdict, 0, urls)",
            fits_long=is_long,
        ),
    )
    frontier = None
    while not branches.isEmpty():
        extension_counts = (
            branches.selectExpr("*", "explode(tokens) AS token")
            .groupBy("verdict", "stem", "token")
            .agg(*aggregations)
        )
        frequent_extensions = extension_counts.where(
            f"fits_long AND support >= {min_support_count}"
        )
        rules = frequent_extensions.select(
            "*", *aliased_columns(antecedent="array_append(stem, token)")
        )
        rules = materialize(
            rules
            if frontier is None
            else _prune_rules_with_redundant_tokens(rules, frontier)
        )
        yield rules.where(
            f"support / (support + against) >= {thresholds.least_confidence}"
        ).select(*_RULE_KEY)

        frontier = rules.where("against > 0")
        next_tokens = materialize(
            frontier.groupBy("verdict", "stem").agg(
                *aliased_columns(onward="collect_list(token)")
            )
        )
        extended_branches = (
            skew_join(branches, next_tokens, ["verdict", "stem"], spread_by=["tokens"])
            .withColumn("tokens", expr("sort_array(array_intersect(tokens, onward))"))
            .selectExpr("*", "posexplode(tokens) AS (place, token)")
            .withColumn("stem", expr("array_append(stem, token)"))
            .withColumn("tokens", expr("slice(tokens, place + 2, size(tokens))"))
        )
        branches = materialize(
            extended_branches.where("size(tokens) > 0")
            .groupBy("verdict", "stem", "tokens")
            .agg(*aggregations)
        )


def _prune_rules_with_redundant_tokens(
    rules: DataFrame, parent_rules: DataFrame
) -> DataFrame:
    """Keep the rules for which removing any one token gives a rule in ``parent_rules`` with more counterexamples."""
    general_rules = parent_rules.selectExpr(
        "antecedent AS shorter", "verdict", "against AS without"
    )
    pairs = rules.selectExpr(
        "*", f"explode({_ANTECEDENT_SUBSETS_SQL}) AS shorter"
    ).join(general_rules, ["shorter", "verdict"])
    informative_token_counts = (
        pairs.where("without > against").groupBy(*rules.columns).count()
    )
    return informative_token_counts.where("count = size(antecedent)").drop("count")


def _keep_most_general_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if removing one of its tokens gives a rule with equal or higher confidence."""
    subsets_sql = f"explode({_ANTECEDENT_SUBSETS_SQL}) AS shorter"
    general_rules = rules.selectExpr(
        "antecedent AS shorter", "verdict", "confidence AS without"
    )
    redundant_rules = (
        rules.selectExpr("*", subsets_sql)
        .join(general_rules, ["shorter", "verdict"])
        .where("without >= confidence")
    )
    return rules.join(
        redundant_rules.select("antecedent", "verdict"),
        ["antecedent", "verdict"],
        "left_anti",
    )


def _rank_rules(rules: DataFrame) -> DataFrame:
    precedence = f"struct(-confidence, -support, size(antecedent), verdict != '{BLOCK}', antecedent)"
    rules_with_precedence = materialize(rules).select(
        "*", *aliased_columns(precedence=precedence)
    )
    return number_rows(rules_with_precedence, ["precedence"], "position").drop(
        "precedence"
    )


def _collect_vocabulary(rules: DataFrame) -> list[str]:
    return sorted(
        row.token
        for row in rules.selectExpr("explode(antecedent) AS token").distinct().collect()
    )


def _match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose antecedent is a subset of its ``tokens``.

    The inverted index lists each rule once, under whichever of its tokens appears in the fewest rules. A shuffle
    join is used when the index is too large to broadcast.
    """
    postings = rules.selectExpr("struct(*) AS rule", "explode(antecedent) AS token")
    postings_by_rule = postings.join(
        broadcast(postings.groupBy("token").count()), "token"
    ).groupBy("rule")
    index = materialize(
        postings_by_rule.agg(
            *aliased_columns(token="min(struct(count, token)).token")
        ).select("token", "rule.*")
    )
    candidate_matches = skew_join(
        token_sets.selectExpr("*", "explode(tokens) AS token"),
        index,
        ["token"],
        spread_by=["tokens"],
    )
    return candidate_matches.where("size(array_except(antecedent, tokens)) = 0").drop(
        "token"
    )


def filter_urls(
    pages: DataFrame,
    entries: Iterable[UrlListEntry],
    rules: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Classify each ``page_id`` and ``url`` row by the list, then the first matching mined rule, then ``default``.

    Returns ``page_id``, ``host``, ``path``, the list's ``rule``, the ``verdict``, and the ``mined_rule`` and its
    ``confidence`` if one set the verdict. Null and malformed URLs get the default. Duplicate rows are preserved and
    get the same verdict. Rule matching runs only once per distinct set of relevant tokens.
    """
    tokens = _url_tokens_sql(_collect_vocabulary(rules))
    matches = _match_rules(
        pages.select(*aliased_columns(tokens=tokens)).distinct(), rules
    )
    best_rule_sql = "min_by(struct(array_join(antecedent, ' ') AS name, verdict, confidence), position)"
    mined_verdicts = materialize(
        matches.groupBy(*aliased_columns(profile="array_join(tokens, ' ')")).agg(
            *aliased_columns(mined=best_rule_sql)
        )
    )
    list_verdicts = (
        apply_url_list(pages, entries)
        .select("*", *aliased_columns(profile=f"array_join({tokens}, ' ')"))
        .drop("url")
    )
    return skew_join(
        list_verdicts, mined_verdicts, ["profile"], "left", spread_by=["page_id"]
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        *aliased_columns(
            verdict=f"coalesce(verdict, mined.verdict, {literal(default)})",
            mined_rule="if(rule IS NULL, mined.name, NULL)",
            confidence="if(rule IS NULL, mined.confidence, NULL)",
        ),
    )
