"""Distributed `kneser_ney` models, for n-gram sets too large to fit in a task's memory.

All n-grams are counted and stored without pruning. Tasks receive precomputed surprisals for the
most frequent ones as a hash-sorted array. The rest, seen or unseen, are scored through joins.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.arrays import from_list_array
from terrace.llm.kneser_ney import CODE_POINTS, DISCOUNT_RANGE, HashArray
from terrace.llm.words import encode_characters
from terrace.scratch import materialize


@dataclass(frozen=True)
class NgramTables:
    """Kneser-Ney models stored as one DataFrame per n-gram order, starting with unigrams.

    Each level has `lang`, `gram`, `share` (discounted probability) and `leftover` (the context's
    backoff weight). `head` caches the surprisal of each frequent n-gram, in bits, with one column
    per language in `names`.
    """

    names: list[str]
    levels: list[DataFrame]
    head: HashArray

    @classmethod
    def fit(cls, counts: DataFrame, order: int, head_size: int) -> Self:
        """Fit on all `lang`, `gram`, `n` rows, caching at most `head_size` values in `head`."""
        languages = sorted(
            lang for (lang,) in counts.select("lang").distinct().collect()
        )
        levels = _estimate_levels(counts, order)
        top_ngrams = materialize(_get_top_ngrams(counts, head_size // len(languages)))
        head = _compute_surprisal(top_ngrams, levels, languages).toArrow()
        code_points, _ = encode_characters(head["gram"].combine_chunks(), ord)
        bits, _ = from_list_array(head["bits"].combine_chunks())
        ngrams = code_points.reshape(-1, order)
        bits = bits.reshape(-1, len(languages))
        return cls(languages, levels, HashArray.of(ngrams, bits))

    def bits(self, ngrams: DataFrame) -> DataFrame:
        """Return each distinct `gram` with `bits`, its surprisal in each language."""
        return _compute_surprisal(
            materialize(ngrams.select("gram").distinct()), self.levels, self.names
        )


def _estimate_levels(counts: DataFrame, order: int) -> list[DataFrame]:
    n1 = F.count_if(F.col("n") == 1)
    n2 = F.count_if(F.col("n") == 2)
    min_discount, max_discount = map(F.lit, DISCOUNT_RANGE)
    discount = F.least(
        F.greatest(n1 / F.greatest(n1 + 2 * n2, F.lit(1)), min_discount), max_discount
    )
    # Skew is bounded: even a frequent context has at most one row per character.
    context_window = Window.partitionBy("lang", _ngram_context())
    total = F.sum("n").over(context_window)
    num_successors = F.count("*").over(context_window)
    discounted_prob = (
        ((F.col("n") - F.col("discount")) / total).cast("float").alias("share")
    )
    backoff_weight = (
        (F.col("discount") * num_successors / total).cast("float").alias("leftover")
    )
    levels = []
    for _ in range(order):
        discounts = F.broadcast(counts.groupBy("lang").agg(discount.alias("discount")))
        level = materialize(
            counts.join(discounts, "lang").select(
                "lang", "gram", discounted_prob, backoff_weight
            )
        )
        levels.insert(0, level)
        # Lower orders use continuation counts: the number of distinct preceding characters.
        counts = level.groupBy("lang", _backoff_ngram().alias("gram")).agg(
            F.count("*").alias("n")
        )
    return levels


def _get_top_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequent n-grams, using a histogram to avoid a sort."""
    totals = counts.groupBy("gram").agg(F.sum("n").alias("n"))
    histogram = totals.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    return totals.where(F.col("n") > int(excluded_counts.max(initial=0))).select("gram")


def _compute_surprisal(
    ngrams: DataFrame, levels: list[DataFrame], languages: list[str]
) -> DataFrame:
    """Interpolate from the lowest order up, scoring each suffix once to avoid join skew."""

    def interpolate(lang: Column, lower_order_prob: Column) -> Column:
        discounted_prob = F.coalesce(
            F.try_element_at("share", lang).cast("double"), F.lit(0.0)
        )
        backoff_weight = F.coalesce(
            F.try_element_at("leftover", lang).cast("double"), F.lit(1.0)
        )
        return discounted_prob + backoff_weight * lower_order_prob

    uniform_probs = F.array_repeat(F.lit(1 / CODE_POINTS), len(languages))
    probs = ngrams.sparkSession.range(1).select(F.lit(""), uniform_probs)
    for n, level in enumerate(levels, start=1):
        suffixes = ngrams.select(F.right("gram", F.lit(n)).alias("gram")).distinct()
        contexts = level.select(
            "lang", _ngram_context().alias("context"), "leftover"
        ).distinct()
        probs = (
            suffixes.withColumns(
                {"context": _ngram_context(), "shorter": _backoff_ngram()}
            )
            .join(_collect_language_map(level, "gram", "share"), "gram", "left")
            .join(
                _collect_language_map(contexts, "context", "leftover"),
                "context",
                "left",
            )
            .join(probs.toDF("shorter", "chances"), "shorter")
            .select(
                "gram",
                F.zip_with(F.lit(languages), "chances", interpolate).alias("chances"),
            )
        )
    bits = F.transform("chances", lambda p: -F.log2(p))
    return materialize(probs.select("gram", bits.alias("bits")))


def _collect_language_map(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    entries = F.collect_list(F.struct("lang", value_col))
    # Avoid a broadcast join: the maps use far more memory than their stored size suggests.
    return (
        df.groupBy(key_col)
        .agg(F.map_from_entries(entries).alias(value_col))
        .hint("merge")
    )


def _ngram_context() -> Column:
    return F.left("gram", F.length("gram") - 1)


def _backoff_ngram() -> Column:
    return F.substr("gram", F.lit(2))
