"""Detect calm and turbulent regimes with a two-state hidden Markov model of absolute returns.

Returns are normalized by each symbol's geometric mean absolute return, so one model covers all
symbols and "turbulent" is relative to the symbol. Emissions follow a Student's t distribution,
whose heavy tail keeps an isolated spike from triggering a regime change. Zero returns are treated
as missing: they indicate a stalled feed or coarse prices, and would otherwise get their own state.

Training runs Baum-Welch on each symbol's full history. Each tick is a 2 x 2 step matrix that
advances the state probabilities, and a sequence of ticks is the product of its matrices. Each
segment of a long history is therefore reduced to one matrix, and these matrices determine the
boundary probabilities of every segment. Segmentation does not affect the model or the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.distributed.segments import Segments
from tickwright.operators.history import segment_ticks
from tickwright.sources.scratch import materialize, stage

REGIMES = ("calm", "turbulent")
DEGREES_OF_FREEDOM = 6
MAX_ITERATIONS = 500
# Training has converged when the log-likelihood per observation improves by less than this.
TOLERANCE = 1e-4
# Normalized absolute returns are clipped to this range; otherwise bad prices would get their own
# state.
SIZE_RANGE = (0.25, 8.0)

_STATISTICS = ("stays", "leaves", "moves", "squares", "log_likelihood")
_TICKS_PER_SLICE = 2**16
# Further decimal places depend on the order of floating-point operations.
_PROBABILITY_PLACES = 6


@dataclass(frozen=True, eq=False)
class MoveSeries:
    """One row per symbol and segment, with its `ticks` and the symbol's `typical` return size."""

    rows: DataFrame
    segments: Segments

    @classmethod
    def of(cls, writes: DataFrame) -> MoveSeries:
        """Stage the deduplicated ticks once, for reuse in every training and labelling pass."""
        segments = Segments.by_time(writes)
        log_magnitude = F.log(F.abs("pct_change")).cast("decimal(20,14)")
        rows = stage(
            segment_ticks(writes, segments)
            .groupBy(*segments.partition)
            .agg(
                F.sort_array(F.collect_list(F.struct("ts", "pct_change"))).alias(
                    "ticks"
                ),
                F.struct(
                    F.sum(log_magnitude).alias("sum"), F.count(log_magnitude).alias("n")
                ).alias("logs"),
            )
        )
        if segments.slots is not None:
            log_totals = F.struct(
                F.sum("logs.sum").alias("sum"), F.sum("logs.n").alias("n")
            )
            symbol_totals = (
                rows.filter(segments.is_cut)
                .groupBy("symbol")
                .agg(log_totals.alias("whole"))
            )
            rows = rows.join(
                segments.join_side(materialize(symbol_totals)), "symbol", "left"
            )
            rows = rows.withColumn("logs", F.coalesce("whole", "logs"))
        geometric_mean = F.exp(
            F.try_divide(F.col("logs.sum").cast("double"), F.col("logs.n"))
        )
        return cls(
            rows.select(*segments.partition, "ticks", geometric_mean.alias("typical")),
            segments,
        )


@dataclass(frozen=True, eq=False)
class RegimeModel:
    """HMM parameters per regime: emission `scale` and self-transition probability (`stays`)."""

    scale: np.ndarray
    stays: np.ndarray
    iterations: int = 0
    converged: bool = False

    @classmethod
    def fit(
        cls, series: MoveSeries, max_iterations: int = MAX_ITERATIONS
    ) -> RegimeModel:
        """Fit the model, recording whether training `converged` within `max_iterations`."""
        model = cls(scale=np.array([1.25, 2.5]), stays=np.array([0.99, 0.975]))
        mean_ll = -np.inf
        while not model.converged and model.iterations < max_iterations:
            stays, leaves, moves, squares, log_likelihood = model._expected_counts(
                series
            )
            # One pseudo-observation from the current model keeps an unused state well defined.
            scale = np.sqrt((squares + model.scale**2) / (moves + 1))
            persistence = (stays + model.stays) / (stays + leaves + 1)
            state_order = np.argsort(scale)
            previous_ll = mean_ll
            mean_ll = log_likelihood.sum() / max(moves.sum(), 1)
            model = cls(
                scale[state_order], persistence[state_order], model.iterations + 1
            )
            model = replace(model, converged=bool(mean_ll - previous_ll < TOLERANCE))
        return model

    @classmethod
    def from_table(cls, table: DataFrame) -> RegimeModel:
        """Load a model from the output of `to_table`."""
        rows = sorted(table.collect(), key=lambda row: REGIMES.index(row["regime"]))
        scale, stays = (
            np.array([row[name] for row in rows]) for name in ("scale", "stays")
        )
        return cls(scale, stays, rows[0]["iterations"], rows[0]["converged"])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row of parameters per regime, with iteration count and convergence status."""
        params = pa.table({"regime": REGIMES, "scale": self.scale, "stays": self.stays})
        fit_status = {
            "iterations": F.lit(self.iterations),
            "converged": F.lit(self.converged),
        }
        return spark.createDataFrame(params).withColumns(fit_status)

    def label(self, series: MoveSeries) -> DataFrame:
        """Return each tick's `regime` and turbulence probability, given the returns up to it."""

        def forward_filter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                _, steps, lengths = self._steps(batch)
                state_probs = _advance_states(
                    _propagate_states(
                        steps, lengths, _state_probabilities(batch["entry"])
                    ),
                    steps,
                )
                ts, pct_change = batch["ticks"].flatten().flatten()
                symbols = batch["symbol"].take(
                    np.repeat(np.arange(len(batch)), lengths)
                )
                p_turbulent = state_probs[1].round(_PROBABILITY_PLACES)
                yield pa.record_batch(
                    {
                        "symbol": symbols,
                        "ts": ts,
                        "pct_change": pct_change,
                        "p_turbulent": p_turbulent,
                    }
                )

        schema = "symbol string, ts timestamp, pct_change double, p_turbulent double"
        regime = F.when(F.col("p_turbulent") > 0.5, REGIMES[1]).otherwise(REGIMES[0])
        labelled = self._with_ends(series).mapInArrow(forward_filter, schema)
        return labelled.withColumn("regime", regime)

    @property
    def _long_run_turbulence(self) -> float:
        return float((1 - self.stays[0]) / (2 - self.stays.sum()))

    def _closeness(self, magnitudes: np.ndarray) -> np.ndarray:
        """Return the base of the t density per state and tick; it falls from 1 as returns grow."""
        return 1 / (
            1 + np.square(magnitudes / self.scale[:, None]) / DEGREES_OF_FREEDOM
        )

    def _steps(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return normalized magnitudes, step matrices (from, to, tick) and tick counts per row."""
        lengths = np.asarray(batch["moves"].value_lengths())
        returns = batch["moves"].flatten()
        magnitudes = np.abs(np.asarray(returns)) / np.repeat(
            np.asarray(batch["typical"]), lengths
        )
        magnitudes = np.where(magnitudes > 0, magnitudes.clip(*SIZE_RANGE), np.nan)
        density = (
            self._closeness(magnitudes) ** ((DEGREES_OF_FREEDOM + 1) / 2)
            / self.scale[:, None]
        )
        transitions = np.where(np.eye(2), self.stays[:, None], 1 - self.stays[:, None])
        return (
            magnitudes,
            transitions[..., None] * np.nan_to_num(density, nan=1.0),
            lengths,
        )

    def _with_ends(self, series: MoveSeries) -> DataFrame:
        """Add each segment's forward (`entry`) and backward (`exit`) turbulence probabilities."""
        segments = series.segments
        rows = series.rows.withColumn("moves", F.col("ticks.pct_change"))
        defaults = {"entry": self._long_run_turbulence, "exit": 0.5}
        if segments.slots is None:
            return rows.withColumns(
                {name: F.lit(value) for name, value in defaults.items()}
            )

        def reduce_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                _, steps, lengths = self._steps(batch)
                products = _cumulative_products(steps, lengths)[
                    ..., np.cumsum(lengths) - 1
                ]
                matrices = pa.array(list(products.reshape(4, -1).T))
                yield batch.select(["symbol", "segment"]).append_column(
                    "matrix", matrices
                )

        def compute_boundaries(table: pa.Table) -> pa.Table:
            table = table.sort_by("segment")
            steps = np.asarray(table["matrix"].combine_chunks().flatten()).reshape(
                -1, 2, 2
            )
            initial = (
                _state_probabilities([defaults[name]]) for name in ("entry", "exit")
            )
            entry_probs, exit_probs = _forward_backward(
                steps.transpose(1, 2, 0), np.array([len(table)]), *initial
            )
            keys = table.select(["symbol", "segment"])
            return keys.append_column("entry", [entry_probs[1]]).append_column(
                "exit", [exit_probs[1]]
            )

        boundaries = (
            rows.filter(segments.is_cut)
            .drop("ticks")
            .mapInArrow(
                reduce_segments, "symbol string, segment long, matrix array<double>"
            )
            .groupBy("symbol")
            .applyInArrow(
                compute_boundaries,
                "symbol string, segment long, entry double, exit double",
            )
        )
        return rows.join(
            segments.join_side(boundaries), ["symbol", "segment"], "left"
        ).fillna(defaults)

    def _expected_counts(self, series: MoveSeries) -> np.ndarray:
        """Run the E-step: sum `_STATISTICS` over all ticks, with one column per state."""

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(self._count_rows, _slice_batches(batches))

        columns = ", ".join(f"{name} double" for name in _STATISTICS)
        partial_sums = (
            self._with_ends(series)
            .drop("ticks")
            .mapInArrow(aggregate_batches, f"state long, {columns}")
        )
        totals = np.zeros((len(_STATISTICS), len(REGIMES)))
        for state, *sums in partial_sums.groupBy("state").sum(*_STATISTICS).collect():
            totals[:, state] = sums
        return totals

    def _count_rows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        magnitudes, steps, lengths = self._steps(batch)
        forward, backward = _forward_backward(
            steps,
            lengths,
            _state_probabilities(batch["entry"]),
            _state_probabilities(batch["exit"]),
        )
        predicted = forward[:, None] * steps
        transitions = predicted * backward
        transitions /= transitions.sum(axis=(0, 1))
        posteriors = transitions.sum(axis=0) * ~np.isnan(magnitudes)
        transitions = transitions.sum(axis=2)
        # Outliers are down-weighted when estimating the scale of a t distribution.
        squares = (
            self._closeness(magnitudes) * (1 + 1 / DEGREES_OF_FREEDOM) * magnitudes**2
        )
        return pa.record_batch(
            {
                "state": np.arange(len(REGIMES)),
                "stays": transitions.diagonal(),
                "leaves": transitions.sum(axis=1) - transitions.diagonal(),
                "moves": posteriors.sum(axis=1),
                "squares": np.nansum(posteriors * squares, axis=1),
                "log_likelihood": posteriors @ np.log(predicted.sum(axis=(0, 1))),
            }
        )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_ids = np.cumsum(batch["moves"].value_lengths()) // _TICKS_PER_SLICE
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, counts)


def _state_probabilities(p_turbulent: pa.Array | list[float]) -> np.ndarray:
    return np.stack([1 - np.asarray(p_turbulent), np.asarray(p_turbulent)])


def _advance_states(state_probs: np.ndarray, steps: np.ndarray) -> np.ndarray:
    unnormalized = (state_probs[:, None] * steps).sum(axis=0)
    return unnormalized / unnormalized.sum(axis=0)


def _cumulative_products(steps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute normalized matrix prefix products within sequences of the given lengths."""
    positions = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    products, stride = steps.copy(), 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[..., indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products


def _propagate_states(
    steps: np.ndarray, lengths: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Return the state probabilities before each step, starting each sequence from `initial`."""
    after = _advance_states(
        np.repeat(initial, lengths, axis=1), _cumulative_products(steps, lengths)
    )
    before = np.roll(after, 1, axis=1)
    before[:, np.cumsum(lengths) - lengths] = initial
    return before


def _forward_backward(
    steps: np.ndarray,
    lengths: np.ndarray,
    entry_probs: np.ndarray,
    exit_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward probabilities before each step and the backward probabilities after it."""
    backward = _propagate_states(
        steps[..., ::-1].swapaxes(0, 1), lengths[::-1], exit_probs[:, ::-1]
    )
    return _propagate_states(steps, lengths, entry_probs), backward[:, ::-1]
