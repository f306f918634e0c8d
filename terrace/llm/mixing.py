"""Temperature-based mixing of sources to target weights, using only native Spark expressions.

A source's weight is its fraction of all tokens raised to an exponent, then normalised: 1 keeps the
natural distribution and 0 makes it uniform. The exponent is found by bisection. Each source gets a
token quota proportional to its weight. Its documents are hashed into blocks, the block order is
permuted for each epoch, and the last epoch is truncated at the quota.

The sampling schedule is built from token counts alone, then joined back to the documents.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.documents import WORD_PATTERN, nest_row, unnest_row
from terrace.scratch import materialize

_BISECTION_STEPS = 50
_MAX_DRAW = 2**63 - 1


def choose_exponent(
    source_counts_by_size: Mapping[int, int],
    budget: int,
    target_entropy: float | None,
    max_epochs: float,
) -> float:
    """Return the highest exponent meeting the entropy target, raised if `max_epochs` requires it.

    `source_counts_by_size` maps each positive token count to the number of sources of that size.
    `target_entropy` is a fraction of the uniform distribution's entropy; the default target is
    three quarters of the way from the natural entropy to the uniform one. No source may be read
    more than `max_epochs` times. Raises `ValueError` if `budget` makes that impossible.
    """
    if budget > max_epochs * _normaliser(source_counts_by_size, 1):
        raise ValueError(
            f"{budget} tokens are more than {max_epochs} epochs of all sources"
        )

    def compute_entropy(exponent: float) -> float:
        total = _normaliser(source_counts_by_size, exponent)
        weights = (
            (size**exponent / total, count)
            for size, count in source_counts_by_size.items()
        )
        return -math.fsum(
            count * weight * math.log(weight) for weight, count in weights
        )

    uniform_entropy = compute_entropy(0)
    natural_entropy = compute_entropy(1)
    required_entropy = (
        (natural_entropy + 3 * uniform_entropy) / 4
        if target_entropy is None
        else target_entropy * uniform_entropy
    )

    def is_below_entropy_target(exponent: float) -> bool:
        return compute_entropy(exponent) < required_entropy

    def is_within_epoch_limit(exponent: float) -> bool:
        # Flattening the distribution upsamples the smallest source the most.
        weight_per_token = min(source_counts_by_size) ** (exponent - 1)
        return budget * weight_per_token <= max_epochs * _normaliser(
            source_counts_by_size, exponent
        )

    return max(
        _find_min_exponent(is_below_entropy_target),
        _find_min_exponent(is_within_epoch_limit),
    )


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled document and epoch, with `epoch`, `position` and `weight`.

    `budget` is in tokens and defaults to the corpus total. `tokens` is the per-document token count
    and defaults to the word count. `weight` is the mixing weight of the row's `source`, and `epoch`
    is zero-based. `position` is the progress through the source's quota, from 0 to 1, so sorting by
    it interleaves sources by weight. A source stops before the first document exceeding its quota.

    A null source is treated as its own source. Null texts and null or negative counts are 0 tokens:
    such documents are sampled with their block, and sources or tables with no tokens yield no rows.
    Duplicate rows all count and are included or excluded together. Existing columns with the output
    names are overwritten. The result is deterministic for given rows and `seed`, regardless of row
    order or partitioning.
    """
    tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    nested_docs = nest_row(
        docs,
        source=F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        draw=F.xxhash64(F.lit(seed), "doc_id", "text"),
        tokens=F.greatest(tokens.cast("bigint"), F.lit(0)),
    )
    token_counts = materialize(
        nested_docs.groupBy("source", "draw").agg(F.sum("tokens").alias("tokens"))
    )
    source_stats = token_counts.groupBy("source").agg(
        F.sum("tokens").alias("size"), F.count("*").alias("docs")
    )
    source_stats = source_stats.where(F.col("size") > 0)
    # Safe to collect for any number of sources: n tokens give at most sqrt(2n) distinct sizes.
    size_stats = source_stats.groupBy("size").agg(F.count("*"), F.max("docs")).collect()
    source_counts_by_size = {size: count for size, count, _ in size_stats}
    if budget is None:
        budget = sum(size * count for size, count in source_counts_by_size.items())
    exponent = (
        choose_exponent(source_counts_by_size, budget, target_entropy, max_epochs)
        if size_stats
        else 1
    )
    weight = F.pow("size", float(exponent)) / (
        _normaliser(source_counts_by_size, exponent) or 1
    )
    quota = F.round(weight * budget).cast("bigint")
    quotas = source_stats.select(
        "source", "size", weight.alias("weight"), quota.alias("quota")
    )

    # The square root keeps both the documents per block and the blocks per source small.
    n_blocks = (
        math.isqrt(max((max_docs for _, _, max_docs in size_stats), default=0)) + 1
    )
    block = F.pmod("draw", F.lit(n_blocks))
    schedule = materialize(
        _build_sampling_schedule(token_counts.withColumn("block", block), quotas, seed)
    )
    scheduled_docs = nested_docs.withColumn("block", block).join(
        schedule, ["source", "block"]
    )
    return unnest_row(
        scheduled_docs.where(F.col("draw") <= F.col("last_draw")),
        epoch=F.col("epoch"),
        position=F.col("position"),
        weight=F.col("weight"),
    )


def _build_sampling_schedule(
    token_counts: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return one row per sampled block and epoch, with `last_draw` as the inclusive quota cutoff."""
    blocks = token_counts.groupBy("source", "block").agg(
        F.sum("tokens").alias("block_tokens")
    )
    epochs = F.sequence(F.lit(0), F.expr("int(quota div size)"))
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "source", "epoch", "block"), "block"
    )
    cumulative_tokens = F.col("epoch") * F.col("size") + F.sum("block_tokens").over(
        epoch_window
    )
    scheduled_blocks = (
        blocks.join(quotas, "source")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("room", F.col("quota") - cumulative_tokens + F.col("block_tokens"))
        # A complete epoch also includes its trailing zero-token blocks.
        .where("room > 0 OR (epoch + 1) * size <= quota")
        .withColumn("position", 1 - F.col("room") / F.col("quota"))
    )
    schedule_cols = ["source", "block", "epoch", "position", "weight"]
    fits_quota = F.col("block_tokens") <= F.col("room")
    full_blocks = scheduled_blocks.where(fits_quota).select(
        *schedule_cols, F.lit(_MAX_DRAW).alias("last_draw")
    )
    block_window = Window.partitionBy("source", "block").orderBy("draw")
    truncated_blocks = (
        scheduled_blocks.where(~fits_quota)
        .join(token_counts, ["source", "block"])
        .withColumn("taken", F.sum("tokens").over(block_window))
        .where(F.col("taken") <= F.col("room"))
        .groupBy(*schedule_cols)
        .agg(F.max("draw").alias("last_draw"))
    )
    return full_blocks.unionByName(truncated_blocks)


def _normaliser(source_counts_by_size: Mapping[int, int], exponent: float) -> float:
    return math.fsum(
        count * size**exponent for size, count in source_counts_by_size.items()
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the smallest exponent satisfying `predicate`; return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
