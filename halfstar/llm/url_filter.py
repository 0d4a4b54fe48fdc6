"""Classify pages by URL alone, using rules first and falling back to boosted trees.

Implemented entirely with DataFrame operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from halfstar.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from halfstar.llm.staging import stage

MAX_TRAINING_URLS = 100_000

_FOLDS = 3
# Pseudo-count used to smooth each suffix's block rate toward the global rate.
_PRIOR_URLS = 5

_CHARACTER_SHARES = (
    "transform(array_distinct(regexp_extract_all(url, '(?s).', 0)),"
    " c -> 1 - length(replace(url, c, '')) / length(url))"
)
_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": f"aggregate({_CHARACTER_SHARES}, 0D, (sum, p) -> sum - coalesce(p * log2(p), 0))",
    "n_parameters": r"regexp_count(regexp_extract(url, r'^[^?#]*\?([^#]*)'), '[^&]+')",
}
# URL components that are target-encoded with their block rate.
_SUFFIXES = {
    "top_domain_share": "substring_index(host, '.', -1)",
    "domain_share": "substring_index(host, '.', -2)",
    "site_share": "substring_index(host, '.', -3)",
    "extension_share": r"regexp_extract(path, r'\.([^./]*)\z')",
    "section_share": "regexp_extract(path, '^/([^/]*)/')",
}


class Rule(NamedTuple):
    """An allow or block `verdict` for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the block rate lookup table for their target-encoded features."""

    trees: BoostedTrees
    shares: DataFrame
    overall_share: float

    def score(self, urls: DataFrame) -> DataFrame:
        """Add `block_probability` to the output of `parse_urls`."""
        features_df = _with_features(urls, self.shares, self.overall_share)
        return features_df.select(
            *urls.columns, self.trees.probability().alias("block_probability")
        )


def parse_urls(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` along with `url`, its lowercase `host`, and its `path`.

    The host runs from the first `://` to the next `/`, `?` or `#`, and the path from there to the
    next `?` or `#`. Both are empty if there is no `://`. Null URLs are treated as empty strings.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host_lower = translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return df.select(
        *keep_cols, url.alias("url"), host_lower.alias("host"), path.alias("path")
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_urls: int = MAX_TRAINING_URLS,
    config: BoostingConfig = BoostingConfig(),
) -> UrlModel:
    """Train a model on up to `max_urls` distinct (`url`, `blocked`) rows, sampled by hash.

    Rows with null labels are ignored. Suffix statistics use out-of-fold target encoding, so a
    URL's own label does not leak into its features.
    """
    distinct_df = (
        labelled_df.filter("blocked IS NOT NULL").select("url", "blocked").distinct()
    )
    sampled_df = distinct_df.orderBy(xxhash64("url"), "url", "blocked").limit(max_urls)
    sample = stage(parse_urls(sampled_df, "blocked"))
    global_rate = sample.rows.agg(avg(col("blocked").cast("int"))).first()[0] or 0.0
    block_rate = (count_if("blocked") + _PRIOR_URLS * global_rate) / (
        count("*") + _PRIOR_URLS
    )
    other_folds = array_remove(lit(list(range(_FOLDS))), _fold_id())
    keys = array(*(_suffix_key(name, col("fold")) for name in _SUFFIXES))
    rates_df = stage(
        sample.rows.withColumn("fold", explode(other_folds))
        .select(explode(keys).alias("key"), "blocked")
        .groupBy("key")
        .agg(block_rate.alias("share"))
    ).rows
    features = stage(_with_features(sample.rows, rates_df, global_rate))
    trees = fit_trees(
        features.rows, [*_LEXICAL_FEATURES, *_SUFFIXES], "blocked", config
    )
    sample.discard()
    features.discard()
    return UrlModel(trees, rates_df, global_rate)


def labels_from_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Derive weak labels from `rules`. Returns `url` and `blocked` (null if no rule matches).

    A model trained on these labels can only generalize the rules to similar URLs.
    """
    is_blocked = _longest_matching_rule(rules).verdict == "block"
    return parse_urls(pages).select("url", is_blocked.alias("blocked"))


def evaluate_on_unseen_hosts(
    labelled_df: DataFrame,
    max_urls: int = MAX_TRAINING_URLS,
    config: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Train on 80% of hosts and return one row of metrics over all URLs of the held-out hosts.

    `baseline` is the majority-class accuracy. Metrics with a zero denominator are null.
    """
    urls = parse_urls(labelled_df.filter("blocked IS NOT NULL"), "blocked")
    is_held_out = pmod(F.hash("host"), lit(5)) == 0
    model = fit_url_model(urls.filter(~is_held_out), max_urls, config)
    scored_df = model.score(urls.filter(is_held_out)).selectExpr(
        "*", "block_probability > 0.5 blocks"
    )
    return scored_df.selectExpr(
        "count(DISTINCT host) AS n_hosts",
        "count(1) AS n_urls",
        "avg(int(blocks = blocked)) AS accuracy",
        "avg(IF(blocks, int(blocked), NULL)) AS precision",
        "avg(IF(blocked, int(blocks), NULL)) AS recall",
        "greatest(avg(int(blocked)), avg(int(NOT blocked))) AS baseline",
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), model: UrlModel | None = None
) -> DataFrame:
    """Allow or block each page using the longest matching rule, falling back to `model`.

    By default the model is trained on the pages that match a rule. It blocks when the probability
    exceeds 0.5, so it allows everything if there is no training data. Returns `page_id`, `host`,
    `path`, `rule` (the rule's host and path, or null), `verdict` and `block_probability` per row.

    Ties between rules of equal length go to the first listed. Null and malformed URLs fall back to
    the model, and long URLs are not truncated. IDs are passed through, so they may be null or
    duplicated. Other columns are ignored. Empty input produces an empty result.
    """
    with_rules_df = parse_urls(pages, "page_id").withColumn(
        "fitting", _longest_matching_rule(rules)
    )
    model = model or fit_url_model(labels_from_rules(pages, rules))
    return model.score(with_rules_df).selectExpr(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        "coalesce(fitting.verdict, if(block_probability > 0.5, 'block', 'allow')) AS verdict",
        "block_probability",
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    match_exprs = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {verdict!r}")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        rule_struct = struct(
            lit(host + path).alias("rule"), lit(verdict).alias("verdict")
        )
        match_exprs.append(
            when(host_matches & col("path").startswith(path), rule_struct)
        )
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_features(
    urls: DataFrame, rates_df: DataFrame, global_rate: float
) -> DataFrame:
    """Add lexical and target-encoded features.

    `rates_df` is safe to broadcast because it has a few small rows per URL of a bounded sample.
    """
    df = urls.withColumns({name: expr(sql) for name, sql in _LEXICAL_FEATURES.items()})
    for name in _SUFFIXES:
        df = df.withColumn("key", _suffix_key(name, _fold_id()))
        df = df.join(broadcast(rates_df), "key", "left")
        df = df.withColumn(name, coalesce("share", lit(global_rate))).drop(
            "key", "share"
        )
    return df


def _fold_id() -> Column:
    return pmod(F.hash("url"), lit(_FOLDS))


def _suffix_key(name: str, fold: Column) -> Column:
    return xxhash64(lit(name), expr(_SUFFIXES[name]), fold)
