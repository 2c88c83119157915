"""An interpretable quality classifier based on a sparse rule ensemble (Friedman and Popescu, 2008).

Boosted trees fitted on text statistics generate one candidate rule per path. Lasso logistic regression selects a
small subset, which is compiled into a single column expression.
"""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.frames import bounded_sample, named
from kerbline.llm.lasso import fit_lasso_logistic
from kerbline.llm.statistics import compute_text_statistics
from kerbline.llm.trees import (
    BoostingParams,
    SplitCondition,
    fit_boosted_trees,
    logistic,
)

MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.3
RULE_BOOSTING_PARAMS = BoostingParams(
    trees=30, depth=3, learning_rate=0.1, min_leaf_rows=2, feature_share=0.5
)

# Each feature is a (numerator, optional denominator) pair of counts from `compute_text_statistics`.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "short_word_share": ("n_short_words", "n_words"),
    "long_word_share": ("n_long_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "echoed_word_share": ("n_echoed_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("top_word_count", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "repeat_line_share": ("n_dup_lines", "n_lines"),
    "closed_line_share": ("n_closed_lines", "n_lines"),
    "vowel_share": ("n_vowels", "word_chars"),
    "beyond_ascii_share": ("n_beyond_ascii", "word_chars"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_case_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "other_mark_share": ("n_other_marks", "word_chars"),
    "pauses_per_word": ("n_pauses", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}

Rule = tuple[SplitCondition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log-odds of high quality: an intercept plus the weight of each rule whose conditions all hold."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...]

    def score(self, counts: Column) -> Column:
        """Return P(high quality) as a native expression over a `compute_text_statistics` struct; 0 if no words."""
        features = _build_feature_columns(counts)
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for weight, rule in self.rules
        ]
        return F.when(counts["n_words"] > 0, logistic(self.intercept, terms)).otherwise(
            0.0
        )

    def describe(self) -> list[str]:
        """Return human-readable rules, sorted by descending absolute weight."""
        names = list(FEATURES)
        return [
            f"{weight:+.2f} if "
            + " and ".join(
                f"{names[cond.feature]} {'>' if cond.above else '<='} {cond.threshold:.4g}"
                for cond in rule
            )
            for weight, rule in sorted(
                self.rules, key=lambda weighted_rule: -abs(weighted_rule[0])
            )
        ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    penalty: float = 5e-4,
    boosting: BoostingParams = RULE_BOOSTING_PARAMS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> RuleEnsemble:
    """Fit the classifier on at most `max_training_rows` labelled documents, sampled by a hash of their id.

    Only text statistics are collected to the driver. Labels other than 0 and 1, null ids and labels without a document
    are ignored. Rows are deduplicated, and conflicting labels for an id resolve to the minimum. With a single class
    or no labels, the model has no rules and predicts the smoothed positive rate (0.5 if there are no labels).
    """
    texts = docs.select(named(id_column).alias("id"), named(text_column).alias("text"))
    raw_labels = labels.select(
        named(id_column).alias("id"), named(label_column).cast("double").alias("label")
    )
    valid_labels = (
        raw_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    sample = bounded_sample(
        valid_labels.join(texts.select("id").distinct(), "id"), max_training_rows, "id"
    )
    stats = texts.join(F.broadcast(sample), "id").select(
        "id", "label", compute_text_statistics("text").alias("counts")
    )
    examples = stats.distinct().orderBy("id", "counts").limit(max_training_rows)
    table = examples.select("label", *_build_feature_columns(F.col("counts"))).toArrow()
    columns = np.array([column.to_numpy() for column in table.columns])
    return fit_rules(columns[1:], columns[0], penalty, boosting)


def fit_rules(
    features: np.ndarray, labels: np.ndarray, penalty: float, boosting: BoostingParams
) -> RuleEnsemble:
    """Extract candidate rules from boosted tree paths, and keep those with a non-zero lasso weight."""
    trees = fit_boosted_trees(features, labels, boosting).trees
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(
        (_simplify_path(path) for tree in trees for path in tree.paths()), key=len
    ):
        # Deduplicate rules with identical or complementary masks on the training data, keeping the shortest.
        mask = _evaluate_rule(rule, features)
        rules_by_mask.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    rules = list(rules_by_mask.values())
    design = (
        np.array([_evaluate_rule(rule, features) for rule in rules], bool)
        .reshape(len(rules), len(labels))
        .T
    )
    intercept, weights = fit_lasso_logistic(design, labels, penalty)
    return RuleEnsemble(
        intercept,
        tuple((float(weight), rule) for weight, rule in zip(weights, rules) if weight),
    )


def score_documents(
    docs: DataFrame,
    model: RuleEnsemble,
    min_score: float = MIN_SCORE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each row without a shuffle, returning `doc_id`, `score`, `predicted`, and the original row as `document`.

    The score depends only on the text, which is not truncated. Null or blank text scores 0. Null and duplicate ids
    pass through, other columns appear only inside `document`, and empty input returns no rows.
    """
    stats = docs.select(
        named(id_column).alias("doc_id"),
        compute_text_statistics(named(text_column)).alias("counts"),
        F.struct("*").alias("document"),
    )
    scored = stats.withColumn("score", model.score(F.col("counts")))
    return scored.select(
        "doc_id",
        "score",
        (F.col("score") >= min_score).cast("int").alias("predicted"),
        "document",
    )


def filter_by_quality_score(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE, **columns: str
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged."""
    return (
        score_documents(docs, model, min_score, **columns)
        .filter("predicted = 1")
        .select("document.*")
    )


def _build_feature_columns(counts: Column) -> list[Column]:
    return [
        (
            counts[numerator]
            / (F.greatest(counts[denominator], F.lit(1)) if denominator else 1)
        ).alias(name)
        for name, (numerator, denominator) in FEATURES.items()
    ]


def _evaluate_rule(rule: Rule, features: Sequence):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _simplify_path(path: Iterable[SplitCondition]) -> Rule:
    """Keep only the last condition per feature and direction, since it implies the earlier ones in the path."""
    return tuple(
        {(condition.feature, condition.above): condition for condition in path}.values()
    )
