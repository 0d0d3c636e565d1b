"""Sample a corpus to target token shares using iterative proportional fitting (raking).

Token counts are summed per cell, a combination of categories such as source, language and topic.
Cell sampling rates are scaled to each margin in turn until all margins converge, and each document
is then sampled at its cell's rate. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    count_if,
    create_map,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from stopclock.llm.workspace import Store, materialise_result, workspace

log = logging.getLogger(__name__)

_SWEEPS_PER_CHECK = 4
# Fitting has stalled if the relative change in the gap between two checks is below this threshold.
_STALL_THRESHOLD = 0.01
# Cap sampling rates to prevent overflow when a margin is infeasible.
_MAX_RATE = 1e12


@dataclass(frozen=True)
class FixedWeights:
    """Target weights by category. The ``None`` key matches null; unlisted categories get 0."""

    weights: Mapping[str | None, float]

    def weight(self, category: Column, natural_share: Column) -> Column:
        if any(weight < 0 for weight in self.weights.values()):
            raise ValueError("a target weight cannot be negative")
        entries = [(str(k), float(v)) for k, v in self.weights.items() if k is not None]
        weight_map = create_map(*map(lit, chain(*entries))).cast("map<string, double>")
        fallback = when(category.isNull(), float(self.weights.get(None, 0))).otherwise(
            0.0
        )
        return coalesce(try_element_at(weight_map, category), fallback)


@dataclass(frozen=True)
class TemperatureWeights:
    """Temperature-scaled weights: exponent 1 keeps the natural shares, and 0 makes them uniform."""

    exponent: float = 0.7

    def weight(self, category: Column, natural_share: Column) -> Column:
        return F.pow(natural_share, self.exponent)


@dataclass(frozen=True)
class Margin:
    """A stratification variable and the target token shares of its categories."""

    name: str
    value: Column
    target: FixedWeights | TemperatureWeights = TemperatureWeights()


@dataclass(frozen=True)
class RakingConfig:
    """Settings for sampling ``keep_share`` of all tokens without replacement.

    Fitting converges when every category's share of the sample is within ``tolerance`` of its
    target. A category with fewer tokens than its target is kept in full, and the shortfall is
    redistributed to the others. If margins conflict, the last one wins and a warning is logged.
    """

    keep_share: float = 0.6
    tolerance: float = 1e-3
    max_sweeps: int = 48
    seed: int = 0


def word_count(text: Column) -> Column:
    """Count whitespace-separated words to approximate the token count without a tokenizer."""
    return array_size(array_remove(split(text, r"\s"), ""))


def vocabulary_topic(text: Column, topics: int = 8, shortest_word: int = 8) -> Column:
    """Assign a pseudo-topic to unlabelled text by bucketing the MinHash of its long words.

    Two texts select the same word with probability equal to the Jaccard similarity of their long
    words. Words here are runs of lowercase letters. A text with no long word gets a null topic.
    """
    words = regexp_extract_all(text, lit(rf"\p{{Ll}}{{{shortest_word},}}+"), 0)
    min_hash = array_min(transform(words, lambda word: xxhash64(word)))
    return pmod(min_hash, lit(topics))


def mix(
    docs: DataFrame,
    margins: Sequence[Margin],
    n_tokens: Column,
    config: RakingConfig = RakingConfig(),
) -> DataFrame:
    """Return the sampled rows of ``docs`` unchanged. See :func:`calibrated_sample`."""
    return _draw_sample(docs, margins, n_tokens, config).select("row.*")


def calibrated_sample(
    docs: DataFrame,
    margins: Sequence[Margin],
    n_tokens: Column,
    config: RakingConfig = RakingConfig(),
) -> DataFrame:
    """Return each sampled document's ``doc_id``, categories, ``n_tokens`` and ``probability``.

    Sampling hashes the seed, ``doc_id`` and full ``text``, so it is deterministic and duplicate
    rows are kept or dropped together. Null is its own category. Null and negative token counts are
    treated as 0; those documents are sampled at their cell's rate, unless one of their categories
    has no tokens at all. Other columns are ignored, and empty input returns no rows.
    """
    categories = (
        col(f"cell.class{i}").alias(margin.name) for i, margin in enumerate(margins)
    )
    sample = _draw_sample(docs, margins, n_tokens, config)
    return sample.select(
        "row.doc_id", *categories, col("tokens").alias("n_tokens"), "probability"
    )


def _draw_sample(
    docs: DataFrame, margins: Sequence[Margin], n_tokens: Column, config: RakingConfig
) -> DataFrame:
    categories = (
        margin.value.cast("string").alias(f"class{i}")
        for i, margin in enumerate(margins)
    )
    hash_bits = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 11)
    rows = docs.select(
        struct(*categories).alias("cell"),
        greatest(n_tokens.cast("long"), lit(0)).alias("tokens"),
        (hash_bits / float(1 << 53)).alias("draw"),
        struct("*").alias("row"),
    )
    cells = rows.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    rates = rake(cells, [margin.target for margin in margins], config)
    return rows.join(rates, "cell").filter("draw < probability")


def rake(
    cells: DataFrame,
    targets: Sequence[FixedWeights | TemperatureWeights],
    config: RakingConfig,
) -> DataFrame:
    """Fit a sampling ``probability`` for each ``cell`` from the counts in ``tokens``.

    ``cell`` is a struct with one category per target. The result is materialised, so Spark knows
    its size and broadcasts it only if it is small.
    """
    if not 0 < config.keep_share <= 1:
        raise ValueError("keep_share must be above 0 and at most 1")
    categories = [col("cell")[name] for name in cells.schema["cell"].dataType.names]
    probability = least("rate", lit(1.0))
    marginals = [
        F.sum(col("tokens") * probability).over(Window.partitionBy(c))
        for c in categories
    ]
    with workspace(cells.sparkSession) as store:
        cells = store(cells)
        total_tokens = cells.agg(F.sum("tokens")).first()[0] or 1
        budget = config.keep_share * total_tokens
        state = cells.withColumn("rate", lit(config.keep_share))
        for i, (category, target) in enumerate(zip(categories, targets, strict=True)):
            quotas = _allocate_quotas(
                cells, category, target, total_tokens, budget, store
            )
            state = state.join(quotas, category.eqNullSafe(col("value"))).drop("value")
            rate = when(col("whole"), _MAX_RATE).otherwise(col("rate"))
            state = state.withColumns({"rate": rate, f"quota{i}": col("quota")})
            state = state.drop("whole", "quota")

        gap = math.inf
        for _ in range(0, config.max_sweeps, _SWEEPS_PER_CHECK):
            for _ in range(_SWEEPS_PER_CHECK):
                state = _run_raking_sweep(state, marginals)
            state = store(state)
            previous_gap, gap = gap, (state.agg(F.max("gap")).first()[0] or 0) / budget
            if gap <= config.tolerance or math.isclose(
                gap, previous_gap, rel_tol=_STALL_THRESHOLD
            ):
                break
        if gap > config.tolerance:
            log.warning(
                "The margins do not hold together: one share is off by %.4f.", gap
            )
        return materialise_result(
            state.select("cell", probability.alias("probability"))
        )


def _run_raking_sweep(state: DataFrame, marginals: Sequence[Column]) -> DataFrame:
    """Scale rates to each margin in turn, recording the largest pre-scaling error in ``gap``."""
    state = state.withColumn("gap", lit(0.0))
    for i, marginal in enumerate(marginals):
        quota = col(f"quota{i}")
        factor = coalesce(try_divide(quota, "kept"), lit(0.0))
        state = state.withColumn("kept", marginal).withColumns(
            {
                "rate": least(col("rate") * factor, lit(_MAX_RATE)),
                "gap": greatest("gap", F.abs(quota - col("kept"))),
            }
        )
    return state


def _allocate_quotas(
    cells: DataFrame,
    category: Column,
    target: FixedWeights | TemperatureWeights,
    total_tokens: int,
    budget: float,
    store: Store,
) -> DataFrame:
    """Allocate each category a token ``quota`` proportional to its weight, capped at its supply."""
    supply, weight = col("supply"), col("weight")
    categories = cells.groupBy(category.alias("value")).agg(
        F.sum("tokens").alias("supply")
    )
    target_weight = when(
        supply > 0, target.weight(col("value"), supply / total_tokens)
    ).otherwise(0.0)
    categories = store(categories.withColumn("weight", target_weight))

    # Water-filling: redistribute the shortfall of capped categories until no more reach their cap.
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * level >= supply)
        n_capped, capped_tokens, uncapped_weight = categories.agg(
            count_if(is_capped),
            F.sum(when(is_capped, supply)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            quota = least(supply, weight * level)
            return categories.select(
                "value", quota.alias("quota"), is_capped.alias("whole")
            )
        level = max(level, (budget - (capped_tokens or 0)) / uncapped_weight)
        prev_n_capped = n_capped
