"""Ordinary least squares for all groups and folds in a single pass over the data.

Spark aggregates means and covariances per group and fold. Each fit then solves a small linear system
whose size depends on the number of features rather than the number of rows.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.functions.numbers import is_finite
from staycast.operators.profile import compute_pairwise_moments
from staycast.operators.rows import join_group_stats

INTERCEPT = "intercept"

_FIT_SCHEMA = "fold int, n_rows long, unique boolean, weights array<double>"


def fit_coefficients(
    df: DataFrame, features: Sequence[str], target: str, by: str
) -> DataFrame:
    """Fit each group on its ``n_rows`` complete rows and return one ``coefficient`` per group and ``term``.

    Constant features get 0. All coefficients are null if there are no complete rows or no unique solution.
    """
    fits = _fit_by_group(
        df.withColumn("fold", F.lit(0)), features, target, by, leave_out=False
    )
    return explode_coefficients(
        fits.withColumn("weights", F.when(F.col("unique"), F.col("weights"))), features
    ).drop("fold")


def fit_per_fold(
    df: DataFrame, features: Sequence[str], target: str, by: str
) -> DataFrame:
    """For each group and non-empty fold, fit ``weights`` on the complete rows of the other folds.

    The intercept is the last weight. An extra row with a null fold holds the group's mean weights. If
    the solution is not unique, the minimum-norm solution in standardised weights is used.
    """
    return _fit_by_group(
        df.where(F.col("fold").isNotNull()), features, target, by, leave_out=True
    )


def score_out_of_fold(
    df: DataFrame, fits: DataFrame, features: Sequence[str], by: str, output_col: str
) -> DataFrame:
    """Score each row with its fold's ``fit_per_fold`` weights. The score is null if a feature or the fit is missing."""
    weights = F.col("weights")
    terms = [F.col(name) * weights[i] for i, name in enumerate(features)]
    prediction = sum(terms, start=weights[len(features)])
    return (
        join_group_stats(df, fits.select(by, "fold", "weights"), [by, "fold"])
        .withColumn(output_col, prediction)
        .drop("weights")
    )


def explode_coefficients(fits: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode the weights into one row per fit and ``term``, with its signed ``coefficient``."""
    return (
        fits.select(
            "*", F.posexplode(F.lit([*features, INTERCEPT])).alias("position", "term")
        )
        .withColumn("coefficient", F.get("weights", "position"))
        .drop("position", "weights", "unique")
    )


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are finite. Only such rows are used for fitting."""
    return reduce(and_, (is_finite(F.col(name)) for name in columns))


def _fit_by_group(
    df: DataFrame, features: Sequence[str], target: str, by: str, leave_out: bool
) -> DataFrame:
    columns = [*features, target]
    complete = is_complete(columns)
    # Null out incomplete rows instead of dropping them, so their group and fold still get a fit.
    masked_df = df.select(
        by, "fold", *[F.when(complete, F.col(name)).alias(name) for name in columns]
    )
    output_schema = StructType([df.schema[by], *StructType.fromDDL(_FIT_SCHEMA)])
    solver = _make_group_solver(len(columns), leave_out, output_schema.names)
    return (
        compute_pairwise_moments(masked_df, columns, [by, "fold"])
        .groupBy(by)
        .applyInPandas(solver, output_schema)
    )


def _make_group_solver(
    n_cols: int, leave_out: bool, output_cols: list[str]
) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Build the per-group solver as a closure, so executors need numpy and pandas but not this package."""

    def solve(
        counts: np.ndarray, means: np.ndarray, covariances: np.ndarray
    ) -> tuple[int, bool, np.ndarray | None]:
        n_rows = int(counts.sum())
        if not n_rows:
            return 0, False, None
        # Pool the folds: within-fold plus between-fold covariance. Using offsets from the first fold's
        # mean keeps the variance of a constant feature at exactly 0.
        fold_weights = counts / n_rows
        offsets = means - means[0]
        mean = means[0] + fold_weights @ offsets
        deviations = offsets - fold_weights @ offsets
        pooled_cov = (
            np.tensordot(fold_weights, covariances, 1)
            + (deviations.T * fold_weights) @ deviations
        )
        non_constant = np.flatnonzero(np.diag(pooled_cov)[:-1] > 0)
        scale = np.sqrt(np.diag(pooled_cov)[non_constant])
        correlations = pooled_cov[np.ix_(non_constant, non_constant)] / np.outer(
            scale, scale
        )
        solution, _, rank, _ = np.linalg.lstsq(
            correlations, pooled_cov[non_constant, -1] / scale, rcond=1e-11
        )
        slopes = np.zeros(n_cols - 1)
        slopes[non_constant] = solution / scale
        return (
            n_rows,
            bool(rank == len(non_constant)),
            np.append(slopes, mean[-1] - slopes @ mean[:-1]),
        )

    def solve_group(key: tuple, moments: pd.DataFrame) -> pd.DataFrame:
        non_empty = moments[moments["n_pairs"] > 0]
        folds, fold_idx = np.unique(non_empty["fold"], return_inverse=True)
        a = non_empty["a"].to_numpy()
        b = non_empty["b"].to_numpy()
        counts = np.zeros(len(folds))
        counts[fold_idx] = non_empty["n_pairs"]
        means = np.zeros((len(folds), n_cols))
        means[fold_idx, a] = non_empty["mean_a"]
        covariances = np.zeros((len(folds), n_cols, n_cols))
        entries = np.where(a == b, non_empty["variance_a"], non_empty["covariance"])
        covariances[fold_idx, a, b] = covariances[fold_idx, b, a] = entries
        fits = []
        for fold in sorted(moments["fold"].unique()):
            train_mask = (folds != fold) if leave_out else (folds == fold)
            fits.append(
                (
                    *key,
                    fold,
                    *solve(
                        counts[train_mask], means[train_mask], covariances[train_mask]
                    ),
                )
            )
        solutions = [fit[-1] for fit in fits if fit[-1] is not None]
        if leave_out and solutions:
            fits.append(
                (*key, None, int(counts.sum()), False, np.mean(solutions, axis=0))
            )
        return pd.DataFrame(fits, columns=output_cols).astype({"fold": "Int32"})

    return solve_group
