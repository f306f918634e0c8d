"""Deduplicate passages across documents using a sparse word-level suffix array.

A word is removed if it falls in a *window* of `min_words` consecutive words that also appears in an
earlier document. A small sample of suffixes is enough to find all such windows:

1. Each window selects its minimizer, the *head* (a short word n-gram) with the lowest hash.
   Identical windows select the same position, and adjacent windows usually do. Only suffixes at
   these positions are kept. The windows that selected a suffix form its *context*.
2. The suffixes are sorted globally and compared with their neighbours. Most have a unique head.
   Inside a long duplicate the entire context matches, so no further check is needed.
3. Where only the heads match, the words are fetched and the match is extended in both directions
   (seed and extend).

No step generates pairs, and even a passage quoted by a third of the corpus is distributed across
tasks. Words and word sequences are compared by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    run_start_mask,
    iter_chunks,
    to_list_array,
    offsets_to_row_indices,
    from_list_array,
    concat_ranges,
    row_sums,
)
from terrace.llm.documents import nest_row, document_rank, unnest_row, sanitized_text
from terrace.llm.words import Words
from terrace.operators.skew import prepare_skew_join
from terrace.scratch import materialize, materialize_with_cleanup

# The text hash distinguishes rows with duplicate or null ids.
_DOCUMENT_KEY = ["rank", "text_hash"]
_SPAN_COLUMNS = [*_DOCUMENT_KEY, "first", "stop"]
_SUFFIX_SCHEMA = (
    "rank bigint, text_hash bigint, head bigint, first int, position int, stop int"
)
_HEADS_PER_WINDOW = 4
_LEFT, _RIGHT = -1, 1
_LOW_32_MASK = np.uint64(2**32 - 1)


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = 50, largest_run: int = 2_000
) -> DataFrame:
    """Remove passages of at least `min_words` words from `text` if an earlier document has them.

    Returns every row, adding `removed_words` and `removed`, a list of spans with a zero-based
    `start` and a `length` in code points of the original text. Spans include trailing whitespace.
    Words must match exactly, but the whitespace between them is ignored. The document with the
    lowest `doc_id` keeps the passage.

    Duplicates within a document are kept. Rows with the same id are treated as one document, and
    rows with a null id as one document that sorts last. Null, empty and short texts are unchanged;
    a full duplicate becomes empty. Existing output columns are overwritten.

    A single task extends at most `largest_run` suffixes with the same head. Longer runs are
    distributed across tasks, with the same result.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    df = nest_row(docs, rank=document_rank(), text_hash=F.xxhash64("text"))
    texts = docs.select(
        document_rank().alias("rank"),
        F.xxhash64("text").alias("text_hash"),
        sanitized_text().alias("text"),
    )

    def find_spans_by_document() -> DataFrame:
        spans = _find_duplicate_spans(texts, min_words, largest_run)
        return spans.groupBy(*_DOCUMENT_KEY).agg(
            F.collect_set(F.struct("first", "stop")).alias("spans")
        )

    df = df.join(
        materialize_with_cleanup(docs.sparkSession, find_spans_by_document),
        _DOCUMENT_KEY,
        "left",
    )
    affected_text = F.when(
        F.col("spans").isNotNull(), F.make_valid_utf8("row.text")
    ).otherwise("")
    df = df.withColumn("cut", _remove_spans(affected_text, F.col("spans")))
    return unnest_row(
        df,
        text=F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
            F.col("cut.text")
        ),
        removed_words=F.col("cut.words"),
        removed=F.col("cut.removed"),
    )


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, largest_run: int
) -> DataFrame:
    """Return possibly overlapping word spans [`first`, `stop`) covering all duplicate passages."""
    matches = materialize(
        _compare_neighbours(materialize(_sample_suffixes(texts, min_words)))
    )
    seeds = matches.where(~F.col("settled"))
    skewed_heads = materialize(
        seeds.groupBy("head").count().where(F.col("count") > largest_run)
    )
    contexts = materialize(_with_context_words(seeds, texts))
    spans = _extend_runs(contexts.join(skewed_heads, "head", "left_anti"), min_words)
    if not skewed_heads.isEmpty():
        spans = spans.union(
            _extend_skewed_runs(
                contexts.join(skewed_heads, "head", "left_semi"), min_words
            )
        )
    return matches.where("settled").select(*_SPAN_COLUMNS).union(spans)


def _sample_suffixes(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the `position`, head hash and context hash of the suffix at each minimizer."""
    head_words = max(1, min_words // _HEADS_PER_WINDOW)

    def select_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"])
            window_starts = concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
            )
            if not len(window_starts):
                continue
            positions = np.arange(len(words.hashes) - head_words + 1)
            head_hashes = words.digests(positions, positions + head_words)
            minimizers = _sliding_argmin(head_hashes, min_words - head_words + 1)[
                window_starts
            ]
            is_new = run_start_mask(minimizers)
            position = minimizers[is_new]
            start = window_starts[is_new]
            stop = window_starts[np.roll(is_new, -1)] + min_words
            row_idx = np.searchsorted(words.bounds, position, "right") - 1
            positions = {"first": start, "position": position, "stop": stop}
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(row_idx) for name in _DOCUMENT_KEY},
                    "head": head_hashes[position].view(np.int64),
                    **{
                        name: np.int32(pos - words.bounds[row_idx])
                        for name, pos in positions.items()
                    },
                    "context": words.digests(start, stop).view(np.int64),
                }
            )

    suffixes = texts.mapInArrow(select_minimizers, f"{_SUFFIX_SCHEMA}, context bigint")
    # Salt the sort key so that even a heavily duplicated row's suffixes can be range partitioned.
    return suffixes.withColumn("origin", F.spark_partition_id())


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the first argmin of each window of `width` hashes, comparing the upper 32 bits."""
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _LOW_32_MASK).view(np.int64)


def _compare_neighbours(suffixes: DataFrame) -> DataFrame:
    """Return the suffixes that match a neighbour in sort order.

    `settled` marks those whose context appears in an earlier document. The rest are seeds to extend.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            head, context, rank = (
                batch[name].to_numpy() for name in ("head", "context", "rank")
            )
            new_head = run_start_mask(head)
            new_context = new_head | run_start_mask(context)
            is_duplicate = rank > rank[new_context][np.cumsum(new_context) - 1]
            run_ids = np.cumsum(new_head) - 1
            doc_counts = np.bincount(
                run_ids[~is_duplicate],
                new_head[~is_duplicate] | run_start_mask(rank[~is_duplicate]),
            )
            # The first and last runs may continue in another batch, so keep them for extension.
            is_candidate = (
                (doc_counts[run_ids] > 1) | (run_ids == 0) | (run_ids == run_ids[-1])
            )
            result = batch.drop_columns(["context", "origin"])
            yield result.append_column("settled", pa.array(is_duplicate)).filter(
                is_duplicate | is_candidate
            )

    sort_cols = ["head", "context", *_DOCUMENT_KEY, "position", "origin"]
    sorted_suffixes = suffixes.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return sorted_suffixes.mapInArrow(compare, f"{_SUFFIX_SCHEMA}, settled boolean")


def _with_context_words(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `words`, the word hashes of each seed's context."""
    fields = ["head", "first", "position", "stop"]

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, flat_seeds = Words(chunk["text"]), chunk["seeds"].flatten()
            row_idx = offsets_to_row_indices(
                sizes_to_offsets(chunk["seeds"].value_lengths().to_numpy())
            )
            starts = flat_seeds.field("first").to_numpy()
            sizes = flat_seeds.field("stop").to_numpy() - starts
            hashes = words.hashes[
                concat_ranges(words.bounds[row_idx] + starts, sizes)
            ].view(np.int64)
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(row_idx) for name in _DOCUMENT_KEY},
                    **{name: flat_seeds.field(name) for name in fields},
                    "words": to_list_array(hashes, sizes_to_offsets(sizes)),
                }
            )

    seeds_by_doc = seeds.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(F.struct(*fields)).alias("seeds")
    )
    texts_with_seeds = texts.join(
        prepare_skew_join(seeds_by_doc, "rank"), _DOCUMENT_KEY
    )
    return texts_with_seeds.mapInArrow(
        extract_contexts, f"{_SUFFIX_SCHEMA}, words array<bigint>"
    )


def _extend_runs(contexts: DataFrame, min_words: int) -> DataFrame:
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            seeds = pa.concat_batches([*pending, batch])
            last_run_start = np.flatnonzero(run_start_mask(seeds["head"].to_numpy()))[
                -1
            ]
            pending = [seeds[last_run_start:]]
            yield _extend_matches(seeds[:last_run_start], min_words)
        for seeds in pending:
            yield _extend_matches(seeds, min_words)

    runs = contexts.repartition("head").sortWithinPartitions("head", "rank")
    return runs.mapInArrow(extend, "rank bigint, text_hash bigint, first int, stop int")


def _extend_matches(seeds: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Extend each seed to the span that matches seeds from earlier documents.

    Seeds must be sorted by head and rank. When sorted by the words on one side, two seeds share `n`
    words on that side if all adjacent seeds between them do. A match qualifies if its left and
    right lengths add up to a full window, regardless of the split.
    """
    rank = seeds["rank"].to_numpy()
    position = seeds["position"].to_numpy()
    left_side, right_side = (
        _SortedSide(seeds, direction, min_words) for direction in (_LEFT, _RIGHT)
    )
    left_extent = np.zeros_like(position)
    right_extent = np.zeros_like(position)
    for num_left in range(min_words):
        num_right = min_words - num_left
        eligible = np.flatnonzero(
            (left_side.reach >= num_left) & (right_side.reach >= num_right)
        )
        class_ids = (
            left_side.classes(num_left)[eligible] * (len(rank) + 1)
            + right_side.classes(num_right)[eligible]
        )
        _, first_idx, inverse = np.unique(
            class_ids, return_index=True, return_inverse=True
        )
        duplicates = eligible[rank[eligible] > rank[eligible[first_idx]][inverse]]
        left_extent[duplicates] = num_left
        right_extent[duplicates] = np.maximum(right_extent[duplicates], num_right)
    spans = seeds.select(_DOCUMENT_KEY).append_column(
        "first", pa.array(position - left_extent)
    )
    return spans.append_column("stop", pa.array(position + right_extent)).filter(
        right_extent > 0
    )


class _SortedSide:
    """Seeds sorted by their words in one direction, with a longest common prefix (LCP) array."""

    def __init__(self, seeds: pa.RecordBatch, direction: int, width: int):
        words, offsets = from_list_array(seeds["words"])
        head_idx = (
            offsets[:-1] + seeds["position"].to_numpy() - seeds["first"].to_numpy()
        )
        self.reach = (
            offsets[1:] - head_idx if direction == _RIGHT else head_idx - offsets[:-1]
        )
        distance = np.arange(width + 1)
        sort_keys = words.take(
            head_idx[:, None] + min(direction, 0) + direction * distance, mode="clip"
        )
        sort_keys[distance >= self.reach[:, None]] = 0
        order = np.argsort(
            sort_keys.view(f"S{sort_keys.itemsize * len(distance)}").ravel()
        )
        mismatches = sort_keys[order] != sort_keys[np.roll(order, 1)]
        mismatches[:, -1] = True
        self._shared = mismatches.argmax(axis=1)
        self._place = np.argsort(order)

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return equivalence class ids that group seeds by their first `prefix_length` words."""
        return np.cumsum(self._shared < prefix_length)[self._place]

    def longest_matches(self) -> np.ndarray:
        """Return the length in words of each seed's longest common prefix with any other seed."""
        max_lcp = np.maximum(self._shared, np.roll(self._shared, -1))
        return np.minimum(max_lcp[self._place], self.reach)


def _extend_skewed_runs(contexts: DataFrame, min_words: int) -> DataFrame:
    """Extend seeds like `_extend_runs`, for heads with too many seeds for a single task.

    Trimming contexts to their longest match drops seeds in short common lines and makes seeds at
    the boundary of a common passage identical. Only the earliest copy is compared window by window.
    """
    for direction in (_RIGHT, _LEFT):
        contexts = materialize(_trim_contexts(contexts, direction, min_words))
    contexts = materialize(
        _with_min_rank(contexts.withColumn("digest", F.xxhash64("words")))
    )
    window_hashes = F.transform(
        F.sequence(F.lit(1), F.size("words") - min_words + 1),
        lambda start: F.xxhash64(F.slice("words", start, min_words)),
    )
    windows = contexts.where("rank = earliest").select(
        *_DOCUMENT_KEY,
        "head",
        "first",
        F.posexplode(window_hashes).alias("nth", "digest"),
    )
    window_start = F.col("first") + F.col("nth")
    windows = _with_min_rank(
        windows.withColumns({"first": window_start, "stop": window_start + min_words})
    )
    context_spans, window_spans = (
        df.where("rank > earliest").select(*_SPAN_COLUMNS) for df in (contexts, windows)
    )
    return context_spans.union(window_spans)


def _trim_contexts(contexts: DataFrame, direction: int, min_words: int) -> DataFrame:
    """Trim one side of each context to its longest match and drop those under `min_words` words."""

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seeds in filter(len, batches):
            side = _SortedSide(seeds, direction, min_words)
            excess = np.int32(side.reach - side.longest_matches())
            # Skip the first and last rows, whose longest match may be in another batch.
            excess[[0, -1]] = 0
            left_trim = excess * (direction == _LEFT)
            right_trim = excess * (direction == _RIGHT)
            words, offsets = from_list_array(seeds["words"])
            sizes = np.diff(offsets) - excess
            trimmed = {
                "first": seeds["first"].to_numpy() + left_trim,
                "stop": seeds["stop"].to_numpy() - right_trim,
                "words": to_list_array(
                    words[concat_ranges(offsets[:-1] + left_trim, sizes)],
                    sizes_to_offsets(sizes),
                ),
            }
            columns = dict(zip(seeds.schema.names, seeds.columns)) | trimmed
            yield pa.record_batch(columns).filter(sizes >= min_words)

    left_length = F.col("position") - F.col("first")
    left_words = F.reverse(F.slice("words", 1, left_length))
    side_words = (
        F.slice("words", left_length + 1, min_words)
        if direction == _RIGHT
        else left_words
    )
    sort_cols = ["head", "side", *_DOCUMENT_KEY, "position"]
    keyed_contexts = contexts.withColumn("side", side_words)
    sorted_contexts = keyed_contexts.repartitionByRange(
        *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return sorted_contexts.drop("side").mapInArrow(trim, contexts.schema)


def _with_min_rank(df: DataFrame) -> DataFrame:
    """Add `earliest`, the minimum rank among rows with the same `head` and `digest`."""
    min_ranks = df.groupBy("head", "digest").agg(F.min("rank").alias("earliest"))
    return df.join(prepare_skew_join(min_ranks, "digest"), ["head", "digest"])


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return a struct of the text with `spans` removed, the removed word count and their ranges."""

    @F.arrow_udf(
        "text string, words bigint, removed array<struct<start: bigint, length: bigint>>"
    )
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts, "spans": span_lists})])
        return pa.concat_arrays(
            [
                _remove_spans_from_chunk(chunk["text"], chunk["spans"])
                for chunk in chunks
            ]
        )

    # Mark as nondeterministic to prevent filter pushdown, which would evaluate the UDF twice.
    return remove_spans_udf.asNondeterministic()(text, spans)


def _remove_spans_from_chunk(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    words, spans = Words(texts), span_lists.flatten()
    row_offsets = np.repeat(
        words.bounds[:-1], span_lists.value_lengths().fill_null(0).to_numpy()
    )
    is_removed = _coverage_mask(
        *(row_offsets + spans.field(name).to_numpy() for name in ("first", "stop")),
        len(words.hashes),
    )
    row_idx = offsets_to_row_indices(words.bounds)
    is_run_start = run_start_mask(is_removed) | run_start_mask(row_idx)
    first_words = np.flatnonzero(is_removed & is_run_start)
    last_words = np.flatnonzero(is_removed & np.roll(is_run_start, -1))
    next_word_starts = np.append(words.starts, len(words.content))[last_words + 1]
    starts = words.starts[first_words]
    stops = np.minimum(next_word_starts, words.byte_bounds[row_idx[first_words] + 1])

    keep_mask = ~_coverage_mask(starts, stops, len(words.content))
    cleaned_texts = to_binary_array(
        words.content[keep_mask],
        sizes_to_offsets(row_sums(keep_mask, words.byte_bounds)),
    )
    char_offsets = sizes_to_offsets((words.content & 0xC0) != 0x80)
    removed_spans = pa.StructArray.from_arrays(
        [
            char_offsets[starts]
            - char_offsets[words.byte_bounds[row_idx[first_words]]],
            char_offsets[stops] - char_offsets[starts],
        ],
        ["start", "length"],
    )
    return pa.StructArray.from_arrays(
        [
            cleaned_texts.cast(pa.string()),
            row_sums(is_removed, words.bounds),
            to_list_array(removed_spans, np.searchsorted(first_words, words.bounds)),
        ],
        ["text", "words", "removed"],
    )


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions in any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return deltas[:-1].cumsum() > 0
