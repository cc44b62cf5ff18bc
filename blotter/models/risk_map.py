"""A self-exciting risk map: steady background rates plus short-lived risk after each incident.

The model is a Hawkes process over grid cells and days (based on Mohler et al., 2011). A cell's expected daily
count is its background rate, scaled by that month's citywide incident volume, plus a fitted contribution
from each recent incident in the same or an adjacent cell.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import SECONDS_PER_DAY, period_number
from blotter.models.convergence import iterate_or_raise
from blotter.operators.counting import COUNT_COLUMN
from blotter.operators.grid import CELL_COLUMNS, explode_to_neighbours
from blotter.reports.enrich import filter_dated
from blotter.session import register_pickle_by_value
from blotter.spatial.hotspots import CELL_FEET, count_by_cell
from blotter.storage import materialize

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

# One coefficient is fitted per trigger: (location of the earlier incident, number of cells, lag range in days).
TRIGGERS = (
    ("own", 1, range(1, 4)),
    ("own", 1, range(4, 15)),
    ("beside", 8, range(1, 4)),
    ("beside", 8, range(4, 15)),
)

# A weak prior, as an incident pseudocount, that keeps every cell's background rate positive.
PRIOR_INCIDENTS = 0.1

_TRIGGER_CELL_DAYS = np.array(
    [num_cells * len(lags) for _, num_cells, lags in TRIGGERS]
)
_HISTORY_SCHEMA = "cell_x int, cell_y int, own array<bigint>, pace array<double>, exposed array<bigint>"
_CELL_RISK_SCHEMA = "cell_x int, cell_y int, incident_count bigint, background_count double, triggered_per_day double"


def build_risk_map(
    enriched: DataFrame, cell_feet: int = CELL_FEET, on: date | None = None
) -> DataFrame:
    """Decompose each cell's dated incidents into background and triggered counts, with a daily rate for each.

    ``background_per_day`` is the cell's rate in a typical month, defined by the incident-weighted median volume,
    which is robust to outlier dates and single-day spikes. ``triggered_per_day`` is the excess risk on the date
    ``on``, which defaults to the day after the latest incident.
    """
    day = period_number("occurred_at", SECONDS_PER_DAY).cast("int").alias("day")
    counts_df = materialize(
        count_by_cell(filter_dated(enriched), cell_feet, per=[day]), "cell-days"
    )
    totals = dict(counts_df.groupBy("day").agg(F.sum(COUNT_COLUMN)).collect()) or {0: 1}
    paces = _DailyWeights(totals)
    map_day = max(totals) + 1 if on is None else (on - date(1970, 1, 1)).days
    histories_df = materialize(
        _build_cell_histories(counts_df, paces, map_day), "cell-histories"
    )

    decomposed_df = histories_df.mapInArrow(
        partial(_decompose_cell_counts, _fit_trigger_coefficients(histories_df)),
        _CELL_RISK_SCHEMA,
    )
    triggered_count = F.col(COUNT_COLUMN) - F.col("background_count")
    return decomposed_df.select(
        *CELL_COLUMNS,
        COUNT_COLUMN,
        "background_count",
        triggered_count.alias("triggered_count"),
        (triggered_count / F.col(COUNT_COLUMN)).alias("triggered_share"),
        (F.col("background_count") * paces.typical).alias("background_per_day"),
        "triggered_per_day",
    )


class _DailyWeights:
    """Each day's weight (``pace``): its share of all incidents, averaged by month. Sparse months get low weights."""

    def __init__(self, daily_totals: dict[int, int]) -> None:
        self._months, month_indices = np.unique(
            self._month_of(np.array([*daily_totals])), return_inverse=True
        )
        shares = np.bincount(month_indices, [*daily_totals.values()]) / sum(
            daily_totals.values()
        )
        self._paces = shares / (
            (self._months + 1).astype("datetime64[D]") - self._months
        ).astype(int)
        sort_order = self._paces.argsort()
        self.typical = float(
            self._paces[sort_order[shares[sort_order].cumsum().searchsorted(0.5)]]
        )

    def of(self, days: np.ndarray) -> np.ndarray:
        return self._paces[self._months.searchsorted(self._month_of(days))]

    @staticmethod
    def _month_of(days: np.ndarray) -> np.ndarray:
        return days.astype("datetime64[D]").astype("datetime64[M]")


def _build_cell_histories(
    counts_df: DataFrame, paces: _DailyWeights, map_day: int
) -> DataFrame:
    """Build one row per cell, with arrays covering its days with incidents followed by ``map_day``.

    Each day has a count (``own``), a weight (``pace``) and the number of earlier incidents per trigger
    (``exposed``). A cell's series is shuffled to its neighbours as one row, whose size is bounded by the date range.
    """
    points_df = counts_df.groupBy(*CELL_COLUMNS).agg(
        F.collect_list(F.struct("day", COUNT_COLUMN)).alias("points")
    )
    series_df = points_df.select(*CELL_COLUMNS, "points.day", f"points.{COUNT_COLUMN}")
    source_filters = {"own": F.col("is_own"), "beside": ~F.col("is_own")}
    aggregates = (
        F.flatten(F.collect_list(F.when(condition, F.col(field)))).alias(
            f"{source}_{field}"
        )
        for source, condition in source_filters.items()
        for field in ("day", COUNT_COLUMN)
    )
    neighbourhoods_df = (
        explode_to_neighbours(series_df)
        .groupBy(*CELL_COLUMNS)
        .agg(*aggregates)
        .filter(F.size("own_day") > 0)
    )
    return neighbourhoods_df.mapInArrow(
        partial(_compute_exposures, paces, map_day), _HISTORY_SCHEMA
    )


def _compute_exposures(
    paces: _DailyWeights, map_day: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each cell's exposure history from its own and its neighbours' series, using prefix sums."""

    def build_prefix_sums(
        batch: pa.RecordBatch, row: int, source: str
    ) -> tuple[np.ndarray, np.ndarray]:
        days, counts = (
            batch[f"{source}_{field}"][row].values.to_numpy()
            for field in ("day", COUNT_COLUMN)
        )
        sort_order = days.argsort()
        return days[sort_order], np.append(0, counts[sort_order].cumsum())

    def count_between(
        days: np.ndarray, prefix_sums: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        return (
            prefix_sums[days.searchsorted(end, "right")]
            - prefix_sums[days.searchsorted(start)]
        )

    for batch in batches:
        histories = {"own": [], "pace": [], "exposed": []}
        for row in range(len(batch)):
            series = {
                source: build_prefix_sums(batch, row, source)
                for source in ("own", "beside")
            }
            own_days, own_prefix_sums = series["own"]
            days = np.append(own_days, map_day)
            exposures = [
                count_between(*series[source], days - lags[-1], days - lags[0])
                for source, _, lags in TRIGGERS
            ]
            histories["own"].append(np.append(np.diff(own_prefix_sums), 0))
            histories["pace"].append(np.append(paces.of(own_days), 1.0))
            histories["exposed"].append(np.ravel(exposures, "F"))
        yield pa.record_batch(
            {**{axis: batch[axis] for axis in CELL_COLUMNS}, **histories}
        )


def _fit_trigger_coefficients(histories_df: DataFrame) -> np.ndarray:
    """Maximize the likelihood with Newton's method. Each iteration is one pass that returns partial sums per batch."""
    size = len(TRIGGERS)
    strengths = np.zeros(size)
    for _ in iterate_or_raise("the fit of trigger strengths"):
        partial_sums_df = histories_df.mapInArrow(
            partial(_compute_gradient_and_hessian, strengths), "sums array<double>"
        )
        sums = np.array(
            partial_sums_df.agg(
                *(F.sum(F.col("sums")[i]) for i in range(size + size**2))
            )
            .fillna(0)
            .first()
        )
        gradient = sums[:size]
        neg_hessian = sums[size:].reshape(size, size)
        free_mask = (strengths > 0) | (gradient > 0)
        step = np.zeros(size)
        step[free_mask] = np.linalg.lstsq(
            neg_hessian[np.ix_(free_mask, free_mask)], gradient[free_mask]
        )[0]
        previous_strengths = strengths
        strengths = np.clip(strengths + step, 0, 1 / _TRIGGER_CELL_DAYS)
        if np.abs(strengths - previous_strengths) @ _TRIGGER_CELL_DAYS < 1e-3:
            break
    log.info(
        "an incident triggers %.3f others on average", strengths @ _TRIGGER_CELL_DAYS
    )
    return strengths


class _CellBatch:
    """A batch of cell histories as flat arrays, with each cell's background fitted for the given trigger strengths."""

    def __init__(self, batch: pa.RecordBatch, strengths: np.ndarray) -> None:
        self.cell = batch["own"].value_parent_indices().to_numpy()
        self.counts, self.pace, exposures = (
            batch[name].flatten().to_numpy() for name in ("own", "pace", "exposed")
        )
        self.exposed = exposures.reshape(-1, len(strengths)).astype(float)
        self.triggered = self.exposed @ strengths
        self.background = self.per_cell(self.counts) + PRIOR_INCIDENTS
        # The optimal background equals its attributed incidents plus the prior; Newton's method converges from above.
        for _ in iterate_or_raise("the fit of background rates"):
            background_rate = self.background[self.cell] * self.pace
            self.rate = background_rate + self.triggered
            share = background_rate / self.rate
            self.background_counts = self.per_cell(self.counts * share)
            residual = self.background - self.background_counts - PRIOR_INCIDENTS
            if (np.abs(residual) <= 1e-9 * self.background).all():
                break
            self.background -= residual / (
                1 - self.per_cell(self.counts * share * (1 - share)) / self.background
            )

    def per_cell(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.cell, values)


def _compute_gradient_and_hessian(
    strengths: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's log-likelihood gradient and negative Hessian, with the background rates profiled out."""
    for batch in batches:
        cells = _CellBatch(batch, strengths)
        gradient = (
            cells.counts / cells.rate
        ) @ cells.exposed - cells.counts.sum() * _TRIGGER_CELL_DAYS
        weight = cells.counts / cells.rate**2
        cross_terms = np.array(
            [
                cells.per_cell(weight * cells.pace * exposure)
                for exposure in cells.exposed.T
            ]
        )
        background_curvature = (
            cells.per_cell(weight * cells.pace**2)
            + PRIOR_INCIDENTS / cells.background**2
        )
        neg_hessian = (cells.exposed.T * weight) @ cells.exposed - (
            cross_terms / background_curvature
        ) @ cross_terms.T
        yield pa.record_batch(
            {"sums": [np.concatenate([gradient, neg_hessian.ravel()])]}
        )


def _decompose_cell_counts(
    strengths: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = _CellBatch(batch, strengths)
        yield pa.record_batch(
            {
                **{axis: batch[axis] for axis in CELL_COLUMNS},
                COUNT_COLUMN: cells.per_cell(cells.counts).astype(np.int64),
                "background_count": cells.background_counts,
                "triggered_per_day": cells.per_cell(
                    cells.triggered * (cells.counts == 0)
                ),
            }
        )
