"""Temperature-based source mixing, implemented with DataFrame operations only.

A source with share `p` of all tokens gets a weight proportional to `p ** exponent`. An exponent of
1 preserves the natural distribution; lower values flatten it by upsampling small sources.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.distributed.skew import broadcast_if_small
from tickwright.llm.corpus import WORD_PATTERN, select_texts
from tickwright.sources.scratch import stage

# Each pass over the sources evaluates every midpoint reachable in this many bisection steps.
_BISECTIONS_PER_PASS = 6
_PASSES = 5


@dataclass(frozen=True)
class MixtureTarget:
    """Mixture constraints. With a fixed `budget`, `max_epochs` takes precedence over `entropy`."""

    # Minimum entropy of the weights, as a fraction of the entropy of uniform weights.
    entropy: float = 0.95
    # Maximum number of passes over any one source.
    max_epochs: float = 4.0
    # Tokens to sample, as a multiple of the corpus token count. If None, only `entropy` determines
    # the weights, and the budget is the largest that keeps the smallest source within `max_epochs`.
    budget: float | None = 1.0

    def __post_init__(self) -> None:
        budget = self.max_epochs if self.budget is None else self.budget
        if not 0 <= self.entropy <= 1 or not 0 < budget <= self.max_epochs:
            raise ValueError("need 0 <= entropy <= 1 and 0 < budget <= max_epochs")


@dataclass(frozen=True)
class Mixture:
    """Source weights and the documents sampled according to them."""

    exponent: float
    # source, source_docs, source_tokens, weight, budget_tokens
    weights: DataFrame
    # doc_id, source, n_tokens, epoch, start (token offset within the source's sample), weight
    draws: DataFrame


def mix_sources(
    docs: DataFrame, target: MixtureTarget = MixtureTarget(), seed: int = 0
) -> Mixture:
    """Compute source weights and sample whole documents until each source meets its token budget.

    Each word counts as one token. A source's documents are hashed into blocks, and the block order
    is permuted for each epoch. A document is sampled if it starts within the budget, so a source
    overshoots by less than one document and its documents' sample counts differ by at most one.

    A null source is treated as a regular source. Documents with no words do not contribute to any
    budget and are never sampled. See the `corpus` module for how other edge-case rows are handled.
    """
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = stage(
        select_texts(docs, "source").select(
            "doc_id", "source", word_count.alias("n_tokens")
        )
    )
    doc_sizes = doc_sizes.filter("n_tokens > 0")
    source_stats = stage(
        doc_sizes.groupBy("source").agg(
            F.count("*").alias("source_docs"), F.sum("n_tokens").alias("source_tokens")
        )
    )
    exponent, weights = _compute_source_weights(source_stats, target)
    return Mixture(exponent, weights, _sample_documents(doc_sizes, weights, seed))


def _compute_source_weights(
    source_stats: DataFrame, target: MixtureTarget
) -> tuple[float, DataFrame]:
    n_sources, total_tokens, min_tokens = source_stats.agg(
        F.count("*"), F.sum("source_tokens"), F.min("source_tokens")
    ).first()
    share = F.col("source_tokens") / (total_tokens or 1)
    exponent, norm = (
        _bisect_exponent(
            source_stats, share, n_sources, min_tokens / total_tokens, target
        )
        if n_sources
        else (1.0, 1.0)
    )
    weight = F.pow(share, exponent) / norm
    budget = target.budget
    if budget is None:
        # The smallest source has the lowest share-to-weight ratio, so it hits `max_epochs` first.
        budget = (
            target.max_epochs * norm * (min_tokens / total_tokens) ** (1 - exponent)
            if n_sources
            else 0.0
        )
    target_tokens = F.round(weight * budget * (total_tokens or 0)).cast("long")
    token_cap = F.ceil(F.col("source_tokens") * target.max_epochs)
    budget_columns = {
        "weight": weight,
        "budget_tokens": F.least(target_tokens, token_cap),
    }
    return exponent, source_stats.withColumns(budget_columns)


def _bisect_exponent(
    source_stats: DataFrame,
    share: Column,
    n_sources: int,
    min_share: float,
    target: MixtureTarget,
) -> tuple[float, float]:
    """Lower the exponent from 1 by bisection until the entropy target or epoch limit is reached.

    Entropy and repetition both increase as the exponent decreases. Returns the exponent and the
    normalisation constant (the sum of the exponentiated shares). Sources are not collected to the
    driver, since there may be one per web host.
    """

    def is_too_low(exponent: float, norm: float, moment: float) -> bool:
        entropy = math.log(norm) - exponent * moment / norm
        # Without a fixed budget, no source can exceed `max_epochs`.
        epochs = (target.budget or 0) * min_share ** (exponent - 1) / norm
        return (
            entropy >= target.entropy * math.log(n_sources)
            or epochs > target.max_epochs
        )

    high, high_norm, step = 1.0, 1.0, 1.0
    for _ in range(_PASSES):
        step /= 2**_BISECTIONS_PER_PASS
        midpoints = [high - step * index for index in range(1, 2**_BISECTIONS_PER_PASS)]
        raw_weight = F.pow(share, "exponent")
        midpoint_stats = (
            source_stats.withColumn("exponent", F.explode(F.lit(midpoints)))
            .groupBy("exponent")
            .agg(_exact_sum(raw_weight), _exact_sum(raw_weight * F.log(share)))
        )
        for exponent, norm, moment in sorted(midpoint_stats.collect(), reverse=True):
            if is_too_low(exponent, norm, moment):
                break
            high, high_norm = exponent, norm
    return high, high_norm


def _exact_sum(value: Column) -> Column:
    """Sum using decimal arithmetic so the result does not depend on row order."""
    return F.sum(value.cast("decimal(38,24)")).cast("double")


def _sample_documents(doc_sizes: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Order each epoch's documents by block and truncate the last epoch at the token budget.

    A source with n documents has about sqrt(n) blocks of sqrt(n) documents each, which limits every
    window partition to about sqrt(n) rows.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    source_budgets = weights.filter("budget_tokens > 0").withColumnRenamed(
        "source", "funded_source"
    )
    n_epochs = F.ceil(F.col("budget_tokens") / F.col("source_tokens")).cast("int")
    candidates = doc_sizes.join(
        broadcast_if_small(source_budgets),
        F.col("source").eqNullSafe(F.col("funded_source")),
    ).select(
        "*",
        source_key,
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.sqrt("source_docs"))).alias(
            "block"
        ),
        F.explode(F.sequence(F.lit(0), n_epochs - 1)).alias("epoch"),
    )

    def compute_token_offset(id_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.xxhash64(F.lit(seed), *partition_cols, id_col), id_col
        )
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    block_keys = ["origin", "epoch", "block"]
    block_offsets = (
        candidates.groupBy(*block_keys)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            *block_keys,
            compute_token_offset("block", "origin", "epoch").alias("block_start"),
        )
    )
    epoch_start = F.col("epoch") * F.col("source_tokens")
    return (
        candidates.join(block_offsets, block_keys)
        .withColumn(
            "start",
            epoch_start
            + F.col("block_start")
            + compute_token_offset("doc_id", *block_keys),
        )
        .filter(F.col("start") < F.col("budget_tokens"))
        .select("doc_id", "source", "n_tokens", "epoch", "start", "weight")
    )
