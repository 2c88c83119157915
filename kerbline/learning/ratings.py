"""Bradley-Terry ratings from finishing orders.

A duel is a pairwise comparison of two entries in a session with different drivers and positions. A driver rated `r`
beats one rated `s` with probability `r / (r + s)`, and ratings are fitted so that each driver's expected wins equal
their actual wins. As a prior, every driver gets one win and one loss against a rating of 1, which keeps the ratings of
unbeaten drivers finite and fixes the scale. The code works with `strength` (log rating) and `margin` (wins minus
losses). The expected margin of a duel is `tanh` of half the difference in strength.

Duels are never materialized, because a session with n entries has O(n^2) of them.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY
from kerbline.operators.components import connected_components
from kerbline.operators.joins import lookup_join
from kerbline.operators.numbering import with_row_number
from kerbline.operators.rows import spread, union_by_name
from kerbline.session import run_concurrently
from kerbline.sources.scratch import materialize

# Maximum relative error of a fitted rating.
TOLERANCE = 0.004
MAX_ITERATIONS = 300
ANDERSON_HISTORY_SIZE = 12

# Maximum size (drivers x entries) of a connected component whose initial strengths are fitted in a single task.
MAX_COMPONENT_CELLS = 2_000_000

# Terms below exp(-TRUNCATION_EXPONENT) are lost in double precision.
# A sum over duels can be off by ROUNDING_ERROR_PER_DUEL for each duel.
TRUNCATION_EXPONENT = 34
ROUNDING_ERROR_PER_DUEL = 1e-12


def get_classified_entries(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return `session_id`, `person` and `position` for each classified result. Inputs must hold current rows."""
    driver_names = drivers.where("full_name IS NOT NULL").selectExpr(
        *CAR_KEY, "full_name AS person"
    )
    return (
        results.where("position >= 1")
        .join(driver_names, list(CAR_KEY))
        .select("session_id", "person", "position")
    )


def fit_ratings(
    entries: DataFrame, max_component_cells: int = MAX_COMPONENT_CELLS
) -> DataFrame:
    """Fit the model and return `duels`, `wins` and `rating` for each driver with at least one duel.

    Each iteration updates all strengths at once and applies Anderson acceleration, until every rating is guaranteed
    to be within the tolerance. `max_component_cells` affects only the number of iterations needed to converge.
    """
    entries = materialize(entries, "entries")
    comparison_groups, duel_counts, initial_strengths = run_concurrently(
        entries.sparkSession,
        [
            lambda: _build_comparison_groups(entries),
            lambda: _count_duels(entries),
            lambda: _estimate_initial_strengths(entries, max_component_cells),
        ],
    )
    state = duel_counts.join(initial_strengths, "person", "left").selectExpr(
        *duel_counts.columns,
        "coalesce(strength, ln((wins + 1) / (duels - wins + 1))) AS strength",
        "CAST(array() AS array<array<double>>) AS passes",
    )
    state = materialize(state, "people")
    max_gap_expr = "coalesce(max(strength) - min(strength), 0)"
    (max_gap,) = state.selectExpr(max_gap_expr).first()

    for iteration in range(1, MAX_ITERATIONS + 1):
        # Each strength has changed by at most 1 since the gap was measured, so the gap has grown by at most 2.
        state = materialize(
            _update_strengths(state, comparison_groups, max_gap + 2), "people"
        )
        lags = range(min(iteration, ANDERSON_HISTORY_SIZE))
        inner_products = ", ".join(
            f"sum(slope * passes[{i}][1] * passes[{j}][1])" for i in lags for j in lags
        )
        num_unconverged, max_gap, gram_values = state.selectExpr(
            "count_if(NOT settled)", max_gap_expr, f"array({inner_products})"
        ).first()
        if not num_unconverged:
            return state.where("duels > 0").selectExpr(
                "person", "duels", "wins", "exp(strength) AS rating"
            )
        weights = _compute_anderson_weights(
            np.reshape(gram_values, (len(lags), len(lags)))
        )
        weighted_sum = " + ".join(
            f"passes[{lag}][0] * {weight!r}D" for lag, weight in enumerate(weights)
        )
        state = state.withColumn(
            "strength",
            F.expr(f"least(greatest({weighted_sum}, strength - 1), strength + 1)"),
        )
    raise RuntimeError(f"The ratings did not settle within {MAX_ITERATIONS} passes")


def _estimate_initial_strengths(entries: DataFrame, max_cells: int) -> DataFrame:
    """Estimate an initial `strength` for drivers whose connected component (via shared sessions) fits in one task."""
    representatives = entries.groupBy("session_id").agg(F.min("person").alias("b"))
    edges = lookup_join(
        entries, representatives, ["session_id"], salt_by=["person"], salts=2
    ).withColumnRenamed("person", "a")
    components = connected_components(edges).toDF("person", "league")
    with_component = materialize(
        lookup_join(entries, components, ["person"], salt_by=["session_id"], salts=2),
        "leagues",
    )

    cell_count = F.count_distinct("person").cast("double") * F.count("*")
    small_components = (
        with_component.groupBy("league")
        .agg(cell_count.alias("cells"))
        .where(F.col("cells") <= max_cells)
    )
    eligible_entries = lookup_join(
        with_component,
        small_components,
        ["league"],
        salt_by=["session_id", "person"],
        how="left_semi",
    )
    return (
        spread(eligible_entries, "league")
        .groupBy("league")
        .applyInPandas(_fit_component_strengths, "person string, strength double")
    )


def _fit_component_strengths(entries: pd.DataFrame) -> pd.DataFrame:
    """Fit the strengths of one connected component using Newton's method on its pairwise win matrix."""
    position_counts = (
        entries.groupby(["session_id", "position", "person"])
        .size()
        .unstack(fill_value=0)
        .astype(float)
    )
    ahead_counts = position_counts.groupby("session_id").cumsum() - position_counts
    win_matrix = ahead_counts.to_numpy().T @ position_counts.to_numpy()
    np.fill_diagonal(win_matrix, 0)
    duel_counts = win_matrix + win_matrix.T
    margin = (win_matrix - win_matrix.T).sum(axis=1)

    strength = np.zeros(len(duel_counts))
    for _ in range(MAX_ITERATIONS):
        pair_margins = np.tanh((strength[:, None] - strength) / 2)
        prior_margin = np.tanh(strength / 2)
        pair_slopes = duel_counts * (1 - pair_margins**2) / 2
        jacobian = np.diag(pair_slopes.sum(axis=1) + 1 - prior_margin**2) - pair_slopes
        step = np.linalg.solve(
            jacobian,
            margin - (duel_counts * pair_margins).sum(axis=1) - 2 * prior_margin,
        )
        strength += step / max(1, np.abs(step).max())
        if np.allclose(step, 0):
            break
    return pd.DataFrame({"person": position_counts.columns, "strength": strength})


def _count_duels(entries: DataFrame) -> DataFrame:
    """Count each driver's duels and wins from session ranks, excluding ties and pairs of their own entries."""

    def count_wins_and_losses(keys: list[str], sign: int) -> DataFrame:
        numbered = with_row_number(entries, keys, [F.col("position")], "place")
        rank_bounds = numbered.groupBy(*keys, "position").agg(
            F.min("place").alias("first"), F.max("place").alias("last")
        )
        rank_stats = lookup_join(
            rank_bounds,
            entries.groupBy(*keys).count(),
            keys,
            salt_by=["position"],
            salts=2,
        )
        ranked = lookup_join(
            entries, rank_stats, [*keys, "position"], salt_by=["person"], salts=2
        )
        return ranked.selectExpr(
            "person",
            f"{sign} * (count - last) AS wins",
            f"{sign} * (first - 1) AS losses",
        )

    signed_counts = count_wins_and_losses(["session_id"], 1).union(
        count_wins_and_losses(["session_id", "person"], -1)
    )
    return signed_counts.groupBy("person").agg(
        F.expr("sum(wins + losses) AS duels"), F.expr("sum(wins) AS wins")
    )


def _build_comparison_groups(entries: DataFrame) -> DataFrame:
    """Assign each entry to its session's group (`sign` 1) and, if tied, to a group that cancels the tie (`sign` -1)."""
    position_key = ["session_id", "position"]
    tied_positions = entries.groupBy(*position_key).count().where("count > 1")
    tied_entries = lookup_join(
        entries, tied_positions, position_key, salt_by=["person"], how="left_semi"
    )
    comparison_groups = union_by_name(
        [
            entries.selectExpr("person", "session_id", "0L AS field", "1 AS sign"),
            tied_entries.selectExpr(
                "person", "session_id", "position AS field", "-1 AS sign"
            ),
        ]
    )
    return materialize(comparison_groups, "seats")


def _compute_expected_margins(
    state: DataFrame, comparison_groups: DataFrame, max_gap: float
) -> DataFrame:
    """Compute each driver's `expected_margin` and its derivative with respect to their strength, `duel_slope`.

    tanh(d / 2) is the integral of 2 sin(w d) / sinh(pi w) over w > 0, which a few dozen frequencies approximate to
    double precision. The sine of a difference expands into products of per-driver terms, so a comparison group of
    any size reduces to one sum of sines and one sum of cosines per frequency.
    """
    step = 2 * math.pi / (max_gap + TRUNCATION_EXPONENT)
    group_key = ["session_id", "field"]
    frequencies = np.arange(step / 2, TRUNCATION_EXPONENT / math.pi, step).tolist()
    sine = "sin(frequency * strength)"
    cosine = "cos(frequency * strength)"
    with_strength = lookup_join(
        comparison_groups,
        state.select("person", "strength"),
        ["person"],
        salt_by=group_key,
        salts=2,
    )
    weight = 2 * step / F.sinh(math.pi * F.col("frequency"))
    spectra = (
        with_strength.withColumn("frequency", F.explode(F.lit(frequencies)))
        .groupBy(*group_key, "frequency")
        .agg(
            (weight * F.sum(F.expr(sine))).alias("sines"),
            (weight * F.sum(F.expr(cosine))).alias("cosines"),
        )
        .groupBy(*group_key)
        .agg(F.expr("collect_list(struct(frequency, sines, cosines)) AS spectrum"))
    )
    return (
        lookup_join(with_strength, spectra, group_key, salt_by=["person"], salts=2)
        .selectExpr("person", "sign", "strength", "inline(spectrum)")
        .groupBy("person")
        .agg(
            F.expr(
                f"sum(sign * ({sine} * cosines - {cosine} * sines)) AS expected_margin"
            ),
            F.expr(
                f"sum(sign * frequency * ({cosine} * cosines + {sine} * sines)) AS field_slope"
            ),
            F.sum(F.col("sign") * F.col("frequency") * weight).alias("own_slope"),
        )
        .selectExpr(
            "person", "expected_margin", "field_slope - own_slope AS duel_slope"
        )
    )


def _update_strengths(
    state: DataFrame, comparison_groups: DataFrame, max_gap: float
) -> DataFrame:
    """Run one iteration, prepending each driver's updated strength and update step to the history in `passes`.

    Shifting all strengths equally affects only the prior, not the duels. A driver has converged (`settled`) if shifting
    all strengths up by the tolerance would overrate them and shifting down would underrate them. A stronger opponent
    never increases an expected margin, so once this holds for all drivers the two shifts bracket the solution.
    """
    history_entry = "array(strength + surprise / slope, surprise / slope)"
    lower_bound, upper_bound = (
        f"2 * tanh((strength {sign} {TOLERANCE}) / 2) {sign} duels * {ROUNDING_ERROR_PER_DUEL}"
        for sign in "-+"
    )
    updated = (
        state.drop("slope")
        .join(_compute_expected_margins(state, comparison_groups, max_gap), "person")
        .selectExpr(
            "person",
            "duels",
            "wins",
            "strength",
            "2 * wins - duels - expected_margin AS unexplained",
            f"unexplained BETWEEN {lower_bound} AND {upper_bound} AS settled",
            "unexplained - 2 * tanh(strength / 2) AS surprise",
            # The 0.5 damping term keeps the step finite for drivers who never lose or never win.
            "duel_slope + pow(cosh(strength / 2), -2) + 0.5 AS slope",
            f"slice(array_prepend(passes, {history_entry}), 1, {ANDERSON_HISTORY_SIZE}) AS passes",
        )
    )
    return updated.drop("unexplained", "surprise")


def _compute_anderson_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimize the norm of the weighted sum of recent update steps."""
    weights = np.linalg.solve(
        gram_matrix + 1e-10 * np.diag(np.diag(gram_matrix)), np.ones(len(gram_matrix))
    )
    return (weights / weights.sum()).tolist()
