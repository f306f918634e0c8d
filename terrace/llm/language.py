"""Language identification using one Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy (bits per character). It is
rejected if that value is too far above the language's baseline. The rejection threshold is
calibrated on a holdout set of labelled texts, scored by models fitted without them.

Texts are lowercased and split on anything but letters and marks. Each word is scored independently.
"""

import math
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.arrays import (
    sizes_to_offsets,
    iter_chunks,
    to_list_array,
    offsets_to_row_indices,
    from_list_array,
    row_sums,
)
from terrace.llm.documents import nest_row, unnest_row, sanitized_text
from terrace.llm.kneser_ney import KneserNey, hash_columns
from terrace.llm.ngram_tables import NgramTables
from terrace.llm.words import encode_characters
from terrace.scratch import materialize, materialize_with_cleanup

UNDETERMINED = "und"

_SPACE = ord(" ")
_CHUNK_BYTES = 2**21
# Hold out one in this many labelled texts for calibration.
_HOLDOUT_INTERVAL = 4
# Below roughly this length, sampling noise affects bits per character more than writing style does.
_SHORT_TEXT_CHARS = 200
_ANOMALY_SCORE_STEPS = 200
_FIT_SCHEMA = "struct<lang string, bits double, score double, chars bigint>"

type Models = Mapping[str, KneserNey] | NgramTables


@dataclass(frozen=True)
class LanguageModels:
    """Fitted models, per-language baseline bits per character, and the rejection threshold."""

    models: Models
    usual_bits: Mapping[str, float]
    strangeness_limit: float


def fit_languages(
    docs: DataFrame,
    order: int = 4,
    false_rejections: float = 0.001,
    max_ngrams: int = 2_000_000,
) -> LanguageModels:
    """Fit models on the full `text` of every row with a non-null `lang`, including duplicates.

    N-grams of `order` characters are counted over all those rows, without pruning.
    At most `max_ngrams` across all languages are sent to each task, and the rest are looked up
    with joins. This limit bounds task memory and does not affect results.
    `false_rejections` is the approximate rejection rate for texts similar to the training data.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(
        sanitized_text().alias("text"),
        F.col("lang").cast("string"),
        # Split by text hash so that duplicates of holdout texts can't leak into the training set.
        (F.pmod(F.xxhash64("text"), F.lit(_HOLDOUT_INTERVAL)) == 0).alias("held_back"),
    )
    counts = materialize(_count_ngrams(labelled, order))
    models = _fit_models(counts, F.col("n"), order, max_ngrams)
    calibration_models = _fit_models(
        counts, F.col("n") - F.col("n_held_back"), order, max_ngrams
    )
    holdout = labelled.where(F.col("held_back") & _has_letter())
    predictions = materialize(
        _with_best_fit(holdout.select("text"), calibration_models).select("fit.*")
    )
    predictions = predictions.where(F.col("lang").isNotNull())
    mean_bits = F.sum(F.col("bits") * F.col("chars")) / F.sum("chars")
    baseline_bits = dict(predictions.groupBy("lang").agg(mean_bits).collect())
    anomaly_scores = predictions.select(
        _anomaly_score(F.struct("*"), baseline_bits).alias("strangeness")
    )
    return LanguageModels(
        models,
        baseline_bits,
        _compute_rejection_threshold(anomaly_scores, false_rejections),
    )


def identify_languages(docs: DataFrame, language_models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, `score`, `bits_per_char` and `rejected` to every row.

    Predictions use the full `text` and no other column. `lang_pred` is the closest language, even
    for rejected texts, with ties broken alphabetically. `score` is its confidence, from 0 to 1.
    Texts that are null or contain no letters are labelled 'und', scored 0 and rejected. If no
    language was fitted, all texts are 'und', but only those that are null or contain no letters
    are rejected. A text is never rejected if its predicted language has no holdout baseline.
    Existing columns with the output names are overwritten.

    No shuffle is needed if the models fit in a task.
    """
    predictions = _with_best_fit(docs, language_models.models, has_letter=_has_letter())
    fit = F.when(F.col("has_letter"), F.col("fit"))
    is_anomalous = (
        _anomaly_score(fit, language_models.usual_bits)
        > language_models.strangeness_limit
    )
    return unnest_row(
        predictions,
        lang_pred=F.coalesce(fit["lang"], F.lit(UNDETERMINED)),
        score=F.coalesce(fit["score"], F.lit(0.0)),
        bits_per_char=fit["bits"],
        rejected=F.coalesce(is_anomalous, ~F.col("has_letter")),
    )


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count each (`lang`, `gram`) pair overall (`n`) and in the holdout set (`n_held_back`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for chunk in iter_chunks(
                    [batch.filter(pc.equal(batch["lang"], lang))], _CHUNK_BYTES
                ):
                    ngrams, ngram_ids, offsets = _extract_ngrams(chunk["text"], order)
                    is_holdout = np.repeat(
                        np.asarray(chunk["held_back"]), np.diff(offsets)
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": pa.array(
                                ngrams.view(f"<U{order}").ravel(), pa.string()
                            ),
                            "n": np.bincount(ngram_ids, minlength=len(ngrams)),
                            "n_held_back": np.bincount(
                                ngram_ids[is_holdout], minlength=len(ngrams)
                            ),
                        }
                    )

    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, gram string, n bigint, n_held_back bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), F.sum("n_held_back").alias("n_held_back")
    )


def _fit_models(
    counts: DataFrame, count_expr: Column, order: int, max_ngrams: int
) -> Models:
    observed = counts.select("lang", "gram", count_expr.alias("n")).where("n > 0")
    if observed.count() > max_ngrams:
        return NgramTables.fit(observed, order, max_ngrams)
    counts_table = observed.toArrow()
    models = {}
    for lang in sorted(pc.unique(counts_table["lang"]).to_pylist()):
        lang_counts = counts_table.filter(pc.equal(counts_table["lang"], lang))
        code_points, _ = encode_characters(lang_counts["gram"].combine_chunks(), ord)
        models[lang] = KneserNey.fit(
            code_points.reshape(-1, order), lang_counts["n"].to_numpy()
        )
    return models


def _with_best_fit(docs: DataFrame, models: Models, **extra_cols: Column) -> DataFrame:
    """Nest each row in a struct and add the `fit` computed by `_select_closest_language`."""
    if not isinstance(models, NgramTables):
        return nest_row(docs, fit=_predict_best_fit(models), **extra_cols)
    digest = F.unhex(F.sha2(sanitized_text(), 256))
    texts = docs.select(digest.alias("digest"), sanitized_text().alias("text"))
    fits = materialize_with_cleanup(
        docs.sparkSession, lambda: _predict_best_fit_by_join(texts, models)
    )
    return nest_row(docs, digest=digest, **extra_cols).join(fits, "digest", "left")


def _predict_best_fit(models: Mapping[str, KneserNey]) -> Column:
    if not models:
        return F.lit(None).cast(_FIT_SCHEMA)
    languages = list(models)
    order = len(next(iter(models.values())).levels)

    def score_texts(texts: pa.Array) -> pa.Array:
        ngrams, ngram_ids, offsets = _extract_ngrams(texts, order)
        total_bits = [
            row_sums(model.bits(ngrams).take(ngram_ids), offsets)
            for model in models.values()
        ]
        return _select_closest_language(
            languages, np.array(total_bits), np.diff(offsets)
        )

    @F.arrow_udf(_FIT_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
        return pa.concat_arrays([score_texts(chunk["text"]) for chunk in chunks])

    # Mark as nondeterministic to block predicate pushdown, which would score every text twice.
    return predict_language.asNondeterministic()(sanitized_text())


def _predict_best_fit_by_join(texts: DataFrame, tables: NgramTables) -> DataFrame:
    """Compute `fit` per distinct `digest`, scoring frequent n-grams in memory and others by join."""
    languages = tables.names

    @F.arrow_udf(_FIT_SCHEMA)
    def select_language(total_bits: pa.Array, n_chars: pa.Array) -> pa.Array:
        return _select_closest_language(
            languages,
            from_list_array(total_bits)[0].reshape(-1, len(languages)).T,
            n_chars.to_numpy(),
        )

    head_scores = _score_frequent_ngrams(texts, tables).dropDuplicates(["digest"])
    head_scores = materialize(
        head_scores.withColumn("nth", F.monotonically_increasing_id())
    )
    tail_ngrams = head_scores.select("nth", F.inline("rest"))
    sum_exprs = (F.sum(F.col("bits")[i] * F.col("n")) for i in range(len(languages)))
    tail_scores = (
        tail_ngrams.join(tables.bits(tail_ngrams), "gram")
        .groupBy("nth")
        .agg(F.array(*sum_exprs).alias("added"))
    )
    total_bits = F.coalesce(
        F.zip_with("totals", "added", lambda head, tail: head + tail), "totals"
    )
    return head_scores.join(tail_scores, "nth", "left").select(
        "digest", select_language(total_bits, "chars").alias("fit")
    )


def _score_frequent_ngrams(texts: DataFrame, tables: NgramTables) -> DataFrame:
    """Score each text against the frequent n-grams in `tables.head`.

    Returns `chars`, per-language bit `totals`, and counts of the unmatched n-grams in `rest`.
    """
    head, order = tables.head, len(tables.levels)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ngrams, ngram_ids, offsets = _extract_ngrams(chunk["text"], order)
            bits = head.get(ngrams, np.nan)
            is_missing = np.isnan(bits[:, 0]).take(ngram_ids)
            total_bits = np.column_stack(
                [
                    row_sums(np.nan_to_num(lang_bits).take(ngram_ids), offsets)
                    for lang_bits in bits.T
                ]
            )
            pair_keys = (
                offsets_to_row_indices(offsets)[is_missing] * len(ngrams)
                + ngram_ids[is_missing]
            )
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            text_ids, missing_ngram_ids = np.divmod(pair_keys, len(ngrams))
            ngram_strings = pa.array(
                ngrams.view(f"<U{order}").ravel().astype(object), pa.string()
            )
            tail_counts = pa.StructArray.from_arrays(
                [ngram_strings.take(missing_ngram_ids), counts], ["gram", "n"]
            )
            row_offsets = np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "digest": chunk["digest"],
                    "chars": np.diff(offsets),
                    "totals": to_list_array(
                        total_bits.ravel(), row_offsets * total_bits.shape[1]
                    ),
                    "rest": to_list_array(
                        tail_counts, np.searchsorted(text_ids, row_offsets)
                    ),
                }
            )

    return texts.mapInArrow(
        score_partition,
        "digest binary, chars bigint, totals array<double>, "
        "rest array<struct<gram string, n bigint>>",
    )


def _select_closest_language(
    languages: list[str], total_bits: np.ndarray, n_chars: np.ndarray
) -> pa.Array:
    """Return each text's closest `lang`, `bits` per character, `score` and `chars` scored.

    `total_bits` has one row per language and one column per text.
    """
    n_chars = np.maximum(n_chars, 1)
    bits_per_char = total_bits / n_chars
    min_bits = bits_per_char.min(axis=0)
    # Characters are strongly correlated, so scale the evidence by the square root of the length.
    score = 1 / np.exp2((min_bits - bits_per_char) * np.sqrt(n_chars)).sum(axis=0)
    lang = pa.array(languages).take(bits_per_char.argmin(axis=0))
    return pa.StructArray.from_arrays(
        [lang, min_bits, score, n_chars], ["lang", "bits", "score", "chars"]
    )


def _anomaly_score(fit: Column, baseline_bits: Mapping[str, float]) -> Column:
    """Compute the relative excess in bits over the baseline, scaled down for short texts."""
    baseline_map = F.map_from_arrays(
        F.lit(list(baseline_bits)).cast("array<string>"),
        F.lit(list(baseline_bits.values())).cast("array<double>"),
    )
    excess = F.try_divide(fit["bits"], F.try_element_at(baseline_map, fit["lang"])) - 1
    return excess / F.sqrt(1 + _SHORT_TEXT_CHARS / fit["chars"])


def _compute_rejection_threshold(
    anomaly_scores: DataFrame, false_rejection_rate: float
) -> float:
    """Compute the threshold that rejects at most `false_rejection_rate` of in-distribution texts."""
    bucket = F.ceil(F.col("strangeness") * _ANOMALY_SCORE_STEPS) / _ANOMALY_SCORE_STEPS
    histogram = sorted(anomaly_scores.dropna().groupBy(bucket).count().collect())
    if len(histogram) < 2:
        return math.inf
    values, counts = np.transpose(histogram)
    rank = math.ceil((counts.sum() + 1) * (1 - false_rejection_rate))
    if rank <= counts.sum():
        return float(values[np.searchsorted(counts.cumsum(), rank)])
    # Too few samples for this quantile; Cantelli's inequality bounds it for any distribution.
    mean = np.average(values, weights=counts)
    variance = np.average((values - mean) ** 2, weights=counts)
    return float(
        mean + math.sqrt(variance * (1 - false_rejection_rate) / false_rejection_rate)
    )


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract and dictionary-encode the n-grams ending at each letter or word end.

    Returns the distinct n-grams, each occurrence's index into them, and the per-text offsets.
    """
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    code_points, offsets = encode_characters(padded, _normalize_character)
    in_word = code_points != _SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    code_points = code_points[keep_mask]
    offsets = sizes_to_offsets(row_sums(keep_mask, offsets))
    columns = [code_points]
    for lag in range(1, order):
        lagged = np.roll(code_points, lag)
        if lag > 1:
            np.putmask(lagged, columns[0] == _SPACE, _SPACE)
        columns.insert(0, lagged)
    encoded = pc.dictionary_encode(pa.array(hash_columns(columns, len(code_points))))
    ngram_ids = encoded.indices.to_numpy().astype(np.intp)
    representative_indices = np.empty(len(encoded.dictionary), np.intp)
    representative_indices[ngram_ids] = np.arange(len(code_points))
    return (
        np.column_stack([column[representative_indices] for column in columns]),
        ngram_ids,
        offsets,
    )
