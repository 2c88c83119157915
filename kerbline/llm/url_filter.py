"""Classify URLs with allow/block rules, falling back to gradient-boosted trees on lexical features.

Parsing, rule matching, feature extraction and model scoring all use built-in column expressions.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.frames import bounded_sample, named
from kerbline.llm.trees import BoostedTrees, BoostingParams, fit_boosted_trees
from kerbline.operators.joins import lookup_join
from kerbline.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_ROWS = 20_000
URL_BOOSTING_PARAMS = BoostingParams(
    trees=30, depth=3, learning_rate=0.3, min_leaf_rows=5
)
NUM_FOLDS = 5

# Pseudo-count used to smooth each suffix's block rate towards the global block rate.
PRIOR_URL_COUNT = 10

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Hostname keywords that indicate advertising, adult, gambling, drug and spam sites.
UNWANTED_HOST_WORDS = (
    "ads adserver adult bet bets betting casino escort gambling jackpot malware phishing pills poker porn slots spam "
    "tracker viagra warez xxx"
).split()


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees and a materialized table of labelled and blocked URL counts per suffix and fold."""

    trees: BoostedTrees
    suffix_counts: DataFrame
    blocked_share: float


def split_url(url: Column) -> list[Column]:
    """Parse a URL into `url`, `host`, `path` and `query` columns.

    The host is ASCII-lowercased and includes any port and user info. Host, path and query are empty without `://`.
    """
    url = F.coalesce(url, F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [
        url.alias("url"),
        host.alias("host"),
        path.alias("path"),
        query.alias("query"),
    ]


def match_longest_rule(rules: Mapping[str, str]) -> Column:
    """Return the `rule` matching `host` and `path` with its `verdict`, or null. Rules are inlined in the query plan.

    A rule such as `example.org/es/` matches that host and its subdomains when the path has the rule's prefix. The
    longest matching rule takes precedence, with ties broken by the longer host.
    """
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    ):
        host, slash, path = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(slash + path)
        matched_rule = matched_rule.when(
            is_match,
            F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")),
        )
    return matched_rule


def label_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    blocklist: Sequence[str] = UNWANTED_HOST_WORDS,
    url_column: str = "url",
) -> DataFrame:
    """Generate weak labels for `fit_url_model` when no manual labels are available.

    A URL is `blocked` if its matching rule blocks it or its host contains a word from `blocklist`. All other URLs
    serve as negative examples; without them, a suffix with no rule would be represented only by its blocked hosts.
    """
    parsed = pages.select(*split_url(named(url_column)))
    is_blocklisted = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(blocklist)).cast("array<string>")
    )
    return parsed.select(
        "url",
        (is_blocklisted | match_longest_rule(rules)["verdict"].eqNullSafe(BLOCK)).alias(
            "blocked"
        ),
    )


def fit_url_model(
    labelled_urls: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = URL_BOOSTING_PARAMS,
    url_column: str = "url",
    label_column: str = "blocked",
) -> UrlModel:
    """Count suffixes over all labelled URLs, and fit the trees on at most `max_training_rows` of them.

    Suffix features use out-of-fold counts to prevent target leakage. Rows with a null URL or label are dropped.
    URLs are deduplicated and treated as blocked if any duplicate is labelled blocked. With no training data, the
    model scores every URL 0.5, which is allowed at the default threshold.
    """
    labels = labelled_urls.select(
        named(url_column).alias("url"), named(label_column).cast("int").alias("blocked")
    ).dropna()
    urls = labels.groupBy("url").agg(F.max("blocked").alias("blocked"))
    fold = F.pmod(F.xxhash64("url"), F.lit(NUM_FOLDS)).cast("int").alias("fold")
    urls = materialize(
        urls.select(*split_url(F.col("url")), "blocked", fold), "labelled-urls"
    )

    suffixes = urls.withColumns(_suffix_columns()).unpivot(
        ["fold", "blocked"], list(_suffix_columns()), "kind", "suffix"
    )
    fold_filters = [F.col("fold") == fold_id for fold_id in range(NUM_FOLDS)]
    counts = suffixes.groupBy("kind", "suffix").agg(
        F.array(*map(F.count_if, fold_filters)).alias("n_urls"),
        F.array(
            *(F.count_if(in_fold & (F.col("blocked") == 1)) for in_fold in fold_filters)
        ).alias("n_blocked"),
    )
    counts = materialize(counts, "suffixes", partition_by=["kind"])
    global_block_rate = urls.agg(F.avg("blocked")).first()[0] or 0.0

    sample = _with_features(
        bounded_sample(urls, max_training_rows, "url"), counts, global_block_rate
    )
    table = (
        sample.select("url", "blocked", "features.*")
        .toArrow()
        .sort_by("url")
        .drop_columns("url")
    )
    columns = np.array([column.to_numpy() for column in table.columns], np.float64)
    return UrlModel(
        fit_boosted_trees(columns[1:], columns[0], params), counts, global_block_rate
    )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel,
    *,
    block_threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matching `rule`, `verdict` and `block_score` for each input row.

    A matching rule takes precedence over the model. A URL that is null or lacks `://` gets an empty host and path
    and is classified by the model. Long URLs are not truncated. Null and duplicate ids pass through, other columns
    are ignored, and empty input produces no rows.
    """
    parsed = pages.select(
        named(id_column).alias("page_id"),
        *split_url(named(url_column)),
        F.lit(-1).alias("fold"),
    )
    featurized = _with_features(parsed, model.suffix_counts, model.blocked_share)
    feature_names = featurized.schema["features"].dataType.names
    scored = featurized.select(
        *("page_id", "host", "path"),
        match_longest_rule(rules).alias("fit"),
        model.trees.probability(
            [F.col("features")[name] for name in feature_names]
        ).alias("block_score"),
    )
    prediction = F.when(F.col("block_score") > block_threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fit.verdict", prediction).alias("verdict")
    return scored.select("page_id", "host", "path", "fit.rule", verdict, "block_score")


def lexical_features() -> dict[str, Column]:
    """Return the feature expressions that depend only on the `split_url` columns."""

    def count_matches(column: str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def match_ratio(column: str, pattern: str) -> Column:
        return count_matches(column, pattern) / F.greatest(F.length(column), F.lit(1))

    return {
        **{
            f"{column}_length": F.length(column)
            for column in ("url", "host", "path", "query")
        },
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "digit_ratio": match_ratio("url", "[0-9]"),
        "host_digit_ratio": match_ratio("host", "[0-9]"),
        "host_hyphens": count_matches("host", "-"),
        "entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "parameters": count_matches("query", "[^&;]+"),
        "escapes": count_matches("url", "%[0-9A-Fa-f]{2}"),
    }


def _entropy(column: str) -> Column:
    """Compute Shannon entropy in bits per character from the run lengths of the sorted characters."""
    runs = F.regexp_extract_all(
        F.array_join(F.sort_array(F.split(column, "")), ""), F.lit(r"(?s)(.)\1*+"), 0
    )
    weighted_log_sum = F.aggregate(
        runs, F.lit(0.0), lambda acc, run: acc + F.length(run) * F.log2(F.length(run))
    )
    length = F.greatest(F.length(column), F.lit(1))
    return F.log2(length) - weighted_log_sum / length


def _suffix_columns() -> dict[str, Column]:
    """Return the URL suffixes to target-encode. A section is the domain plus the first path segment."""
    domain = F.substring_index("host", ".", -2)
    return {
        "top_level": F.substring_index("host", ".", -1),
        "domain": domain,
        "section": F.concat(domain, F.substring_index("path", "/", 2)),
        "extension": F.regexp_extract("path", r"\.[^./]*+\z", 0),
    }


def _with_features(
    parsed: DataFrame, suffix_counts: DataFrame, global_block_rate: float
) -> DataFrame:
    """Add a `features` struct column. Suffix statistics exclude the row's own `fold`."""

    def count_out_of_fold(counts_column: str) -> Column:
        total = sum(F.col(counts_column)[fold_id] for fold_id in range(NUM_FOLDS))
        return F.coalesce(total, F.lit(0)) - F.coalesce(
            F.get(counts_column, F.col("fold")), F.lit(0)
        )

    features, df = lexical_features(), parsed
    for kind, suffix in _suffix_columns().items():
        lookup = suffix_counts.filter(F.col("kind") == kind).select(
            "suffix", "n_urls", "n_blocked"
        )
        lookup = lookup.toDF(kind, f"{kind}_urls", f"{kind}_blocked")
        df = lookup_join(
            df.withColumn(kind, suffix), lookup, [kind], salt_by=["url"], how="left"
        )
        n_urls = count_out_of_fold(f"{kind}_urls")
        n_blocked = count_out_of_fold(f"{kind}_blocked")
        features[f"{kind}_blocked_share"] = (
            n_blocked + PRIOR_URL_COUNT * global_block_rate
        ) / (n_urls + PRIOR_URL_COUNT)
    feature_struct = F.struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )
    # Wrap the struct in explode() so each feature is computed once instead of in every tree node that uses it.
    return df.select(
        *parsed.columns, F.explode(F.array(feature_struct)).alias("features")
    )
