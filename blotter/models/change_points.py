"""Change point detection for persistent level shifts in each category's monthly incident counts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.models.convergence import iterate_or_raise
from blotter.operators.counting import COUNT_COLUMN, count_by
from blotter.reports.enrich import filter_dated
from blotter.reports.trends import month_number, month_start
from blotter.session import register_pickle_by_value
from blotter.storage import materialize

register_pickle_by_value(__name__)

# Periods whose total counts stay below this fraction of a typical month are assumed to contain only outlier dates.
STRAY_SHARE = 0.01

# A small ridge penalty keeps the coefficients finite when a segment has no incidents.
_RIDGE_PENALTY = 0.01

_SHIFT_SCHEMA = "primary_type string, month_number int, level_before double, level_after double, z_score double"


class _MonthlySeries(NamedTuple):
    """A category's monthly ``counts`` and ``coverage``, the expected fraction of incidents recorded in each month."""

    counts: np.ndarray
    coverage: np.ndarray


def detect_level_shifts(
    enriched_df: DataFrame,
    min_months: int = 12,
    min_z_score: float = 4.0,
    min_change: float = 0.1,
) -> DataFrame:
    """Return one row per category and level shift, with its first month, monthly level before and after, and z-score.

    Each category's monthly counts are fitted with a Poisson regression that controls for trend and seasonality, so
    neither is mistaken for a shift. Change points are added while they are significant given the series' dispersion.
    Each must persist for ``min_months`` and have a relative change of at least ``min_change``. Levels are seasonally
    adjusted. Spark aggregates the rows to monthly counts and fits the categories in parallel.

    The fit covers every month from the first dated row to the last. Periods in which the whole export contains only
    outlier dates get their own coverage estimate, so the start and end of data collection are not reported as shifts.
    """
    counts_df = count_by(
        filter_dated(enriched_df), "primary_type", month_number().alias("month_number")
    )
    return detect_shifts_in_counts(
        materialize(counts_df, "months"), min_months, min_z_score, min_change
    )


def detect_shifts_in_counts(
    counts_df: DataFrame, min_months: int, min_z_score: float, min_change: float
) -> DataFrame:
    """Like ``detect_level_shifts``, but for counts already aggregated by ``primary_type`` and ``month_number``."""
    totals = dict(counts_df.groupBy("month_number").agg(F.sum(COUNT_COLUMN)).collect())
    months = range(min(totals, default=0), max(totals, default=0) + 1)
    coverage = _estimate_coverage(
        np.array([totals.get(month, 0) for month in months]), min_months
    )
    schema = to_arrow_schema(StructType.fromDDL(_SHIFT_SCHEMA))

    def fit_category(table: pa.Table) -> pa.Table:
        monthly_counts = np.bincount(
            table["month_number"].to_numpy() - months.start,
            table[COUNT_COLUMN].to_numpy(),
            len(months),
        )
        category = table["primary_type"][0].as_py()
        change_points = _find_change_points(
            _MonthlySeries(monthly_counts, coverage),
            min_months,
            min_z_score,
            min_change,
        )
        shifts = [
            (category, months[month_idx], *stats) for month_idx, *stats in change_points
        ]
        return pa.Table.from_pylist(
            [dict(zip(schema.names, shift)) for shift in shifts], schema
        )

    return (
        counts_df.groupBy("primary_type")
        .applyInArrow(fit_category, _SHIFT_SCHEMA)
        .select(
            "primary_type",
            month_start(F.col("month_number")).alias("month_start"),
            "level_before",
            "level_after",
            (F.col("level_after") / F.col("level_before") - 1).alias("relative_change"),
            "z_score",
        )
    )


def _estimate_coverage(totals: np.ndarray, min_months: int) -> np.ndarray:
    """Estimate monthly coverage: 1 for recorded months, otherwise the ratio to the incident-weighted median total."""
    sorted_totals = np.sort(totals)
    weighted_median = sorted_totals[
        sorted_totals.cumsum().searchsorted(sorted_totals.sum() / 2)
    ]
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(totals, min_months // 2, "reflect"), min_months | 1
    )
    is_unrecorded = np.median(windows, axis=1) < STRAY_SHARE * weighted_median
    return np.where(
        is_unrecorded, (totals + STRAY_SHARE) / max(weighted_median, 1), 1.0
    )


def _find_change_points(
    series: _MonthlySeries, min_months: int, min_z_score: float, min_change: float
) -> list[tuple[int, float, float, float]]:
    """Return the month index, level before, level after and z-score of each change point.

    Uses backward elimination: the weakest candidate is dropped until all that remain are significant and large enough.
    """
    change_points = _propose_change_points(series, min_months, min_z_score)
    while change_points:
        design = _build_design_matrix(series, change_points)
        coefs, expected, _ = _fit_poisson(design, series)
        # Likelihood ratios remain valid for sparse series, where a score test can mistake one incident for a shift.
        lr_stats = [
            _likelihood_ratio_statistic(
                series, expected, np.delete(design, column, axis=1)
            )
            for column in range(len(change_points))
        ]
        dispersion = _long_run_dispersion(series.counts, expected)
        z_scores = np.sign(coefs[: len(change_points)]) * np.sqrt(
            np.divide(lr_stats, dispersion)
        )
        rate_ratios = np.exp(coefs[: len(change_points)])
        is_weak = (np.abs(z_scores) < min_z_score) | (
            np.abs(rate_ratios - 1) < min_change
        )
        if not is_weak.any():
            level_terms = slice(len(change_points) + 2)
            levels = np.exp(design[change_points, level_terms] @ coefs[level_terms])
            return list(zip(change_points, levels / rate_ratios, levels, z_scores))
        del change_points[np.where(is_weak, np.abs(z_scores), np.inf).argmin()]
    return []


def _propose_change_points(
    series: _MonthlySeries, min_months: int, min_z_score: float
) -> list[int]:
    """Greedily add the highest-scoring change point until no candidate reaches ``min_z_score``.

    Dispersion is estimated from first differences of the residuals, so other level shifts barely inflate it.
    """
    change_points = []
    candidates = np.arange(min_months, len(series.counts) - min_months + 1)
    while len(candidates):
        _, expected, _ = _fit_poisson(
            _build_design_matrix(series, change_points), series
        )
        dispersion = max(
            1.0, np.sum(np.diff(series.counts - expected) ** 2) / (2 * expected.sum())
        )
        z_scores = np.abs(
            _score_change_points(series, change_points, candidates)
        ) / np.sqrt(dispersion)
        if z_scores.max() < min_z_score:
            break
        change_points.append(int(candidates[z_scores.argmax()]))
        candidates = candidates[np.abs(candidates - change_points[-1]) >= min_months]
    return change_points


def _build_design_matrix(
    series: _MonthlySeries, change_points: list[int]
) -> np.ndarray:
    """Build the regressors: step indicators, intercept, trend over covered time, annual and semiannual harmonics."""
    time = np.arange(len(series.counts))
    cum_coverage = np.minimum(series.coverage, 1).cumsum()
    harmonics = [
        trig_fn(time * cycles * np.pi / 6)
        for cycles in (1, 2)
        for trig_fn in (np.sin, np.cos)
    ]
    return np.column_stack(
        [
            *(time >= point for point in change_points),
            np.ones(len(time)),
            cum_coverage / cum_coverage[-1],
            *harmonics,
        ]
    )


def _score_change_points(
    series: _MonthlySeries, change_points: list[int], candidates: np.ndarray
) -> np.ndarray:
    """Compute the Poisson score test statistic for adding a change point at each of ``candidates``."""

    def suffix_sums(values: np.ndarray) -> np.ndarray:
        return values[::-1].cumsum(axis=0)[::-1][candidates]

    design = _build_design_matrix(series, change_points)
    _, expected, hessian = _fit_poisson(design, series)
    covariance = suffix_sums(design * expected[:, None])
    variance = suffix_sums(expected) - (
        covariance.T * np.linalg.solve(hessian, covariance.T)
    ).sum(axis=0)
    # Floor the variance at 1 so that a single incident does not look like a shift where less than one is expected.
    return suffix_sums(series.counts - expected) / np.sqrt(np.maximum(variance, 1))


def _fit_poisson(
    design: np.ndarray, series: _MonthlySeries
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a Poisson regression and return its coefficients, expected counts and Hessian.

    Runs Newton's method until the remaining improvement is negligible. Steps are damped so that no month's log level
    increases by more than 1.
    """
    coefs = np.linalg.lstsq(
        design,
        np.full(len(design), np.log(series.counts.sum() / series.coverage.sum())),
    )[0]
    for _ in iterate_or_raise("the regression of monthly counts"):
        expected = series.coverage * np.exp(design @ coefs)
        hessian = design.T @ (design * expected[:, None]) + _RIDGE_PENALTY * np.eye(
            len(coefs)
        )
        gradient = design.T @ (series.counts - expected) - _RIDGE_PENALTY * coefs
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-6:
            break
        coefs = coefs + step / max(1, (design @ step).max())
    return coefs, expected, hessian


def _likelihood_ratio_statistic(
    series: _MonthlySeries, expected: np.ndarray, reduced_design: np.ndarray
) -> float:
    """Return twice the log-likelihood gain of the full model over the model fitted on ``reduced_design``."""
    _, reduced_expected, _ = _fit_poisson(reduced_design, series)
    is_nonzero = series.counts > 0
    return max(
        0,
        2
        * (
            series.counts[is_nonzero]
            @ np.log(expected[is_nonzero] / reduced_expected[is_nonzero])
            - (expected - reduced_expected).sum()
        ),
    )


def _long_run_dispersion(counts: np.ndarray, expected: np.ndarray) -> float:
    """Estimate the residuals' long-run variance relative to Poisson. Near-empty months have negligible weight.

    A drifting level causes autocorrelated residuals. In a high-volume series this dominates the Poisson
    noise, so without the correction every slow fluctuation would be detected as a level shift.
    """
    residuals = counts - expected
    sum_squares = max(residuals @ residuals, expected.sum())
    autocorrelation = max(residuals[1:] @ residuals[:-1] / sum_squares, 0)
    return sum_squares / expected.sum() * (1 + autocorrelation) / (1 - autocorrelation)
