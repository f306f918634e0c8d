"""Near-duplicate detection using an exact Jaccard similarity join and connected components.

Each document is represented by its set of `width`-word shingles, with A-Z lowercased. A shorter
text forms a single shingle. Two documents are linked if the Jaccard similarity of their sets is at
least `threshold`. Shingles are compared by 64-bit hashes.

Identical texts are deduplicated before the join, and texts with too many unshared shingles to reach
the threshold are filtered out. `token_groups` finds all links among the remaining candidates.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.arrays import (
    sizes_to_offsets,
    iter_chunks,
    to_list_array,
    concat_ranges,
    unique_per_row,
)
from terrace.llm.documents import (
    WORD_PATTERN,
    nest_row,
    document_rank,
    unnest_row,
    sanitized_text,
)
from terrace.llm.token_groups import GROUP_TOKENS, connect_sets, min_overlap, link_sets
from terrace.llm.words import Words
from terrace.operators.components import connected_components
from terrace.operators.skew import prepare_skew_join
from terrace.scratch import materialize, materialize_with_cleanup

# A token's high bits encode the shingle length so that long shingles, which are rare, sort first.
_LENGTH_BITS = 7
# The prefix filter uses one extra token per this many shingles; see `_select_prefix_tokens`.
_SHINGLES_PER_WITNESS = 20


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and, if `count_links`, `n_links` for each row.

    `component_id` is the lowest id in the row's connected component, including its own. `n_links`
    is the number of other rows directly linked to it. `threshold` is inclusive. Counting links
    requires pairwise comparison of all near-duplicates of a text; clustering alone does not.

    Texts that are null or have no words are never linked. Duplicate rows are treated like any other
    exact copies. Rows with a null id are linked too, but never supply the `component_id`, which is
    null if all ids in the component are. Other columns are ignored. `group_tokens` bounds task
    memory and does not affect results.
    """

    def build_clustered_docs() -> DataFrame:
        hashed_docs, clusters = _cluster_texts(
            docs, width, threshold, count_links, group_tokens
        )
        clustered = hashed_docs.join(clusters, "digest", "left").fillna({"n_links": 0})
        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        return clustered.select(
            "doc_id", "n_shingles", component_id, *["n_links"] * count_links
        )

    return materialize_with_cleanup(docs.sparkSession, build_clustered_docs)


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from `cluster_near_duplicates`.

    The row with the lowest `doc_id` is kept, with nulls last and ties broken arbitrarily.
    Rows without words are not clustered and are all kept.
    """

    def find_duplicate_digests() -> DataFrame:
        _, clusters = _cluster_texts(docs, width, threshold, False, group_tokens)
        return clusters.where("NOT leads").select("digest")

    duplicate_digests = materialize_with_cleanup(
        docs.sparkSession, find_duplicate_digests
    )
    has_words = F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False))
    nested_docs = nest_row(
        docs.where(has_words), digest=_text_digest(), rank=document_rank()
    )
    deduplicated = nested_docs.groupBy("digest").agg(
        F.min_by("row", "rank").alias("row")
    )
    return unnest_row(
        deduplicated.join(duplicate_digests, "digest", "left_anti")
    ).union(docs.where(~has_words))


def _cluster_texts(
    docs: DataFrame, width: int, threshold: float, count_links: bool, group_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their text `digest`, and the cluster of each linked or duplicated text."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        _text_digest().alias("digest"),
        sanitized_text().alias("text"),
    )
    prefixes = materialize(_select_prefix_tokens(texts, width, exact_threshold))
    distinct_texts = materialize(_prefilter_texts(prefixes))
    shingle_sets = materialize(
        _build_shingle_sets(texts, distinct_texts.where("may_link"), width)
    )
    if count_links:
        links = link_sets(shingle_sets, exact_threshold, group_tokens)
    else:
        links = connect_sets(shingle_sets, exact_threshold, group_tokens).withColumn(
            "links", F.lit(0)
        )
    return prefixes, _assign_clusters(
        distinct_texts.where("may_link OR copies > 1"), links
    )


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as 64-bit tokens, longest first, and the row offsets."""
    words = Words(pc.ascii_lower(texts))
    starts, stops, offsets = words.shingles(width)
    byte_offsets = sizes_to_offsets(words.stops - words.starts)
    inverted_lengths = np.maximum(
        2**_LENGTH_BITS - 1 - (byte_offsets[stops] - byte_offsets[starts]), 0
    )
    tokens = inverted_lengths.view(np.uint64) << (64 - _LENGTH_BITS)
    tokens, offsets = unique_per_row(
        tokens | words.digests(starts, stops) >> _LENGTH_BITS, offsets
    )
    return tokens.view(np.int64), offsets


def _select_prefix_tokens(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's prefix tokens (`probes`) and how many a match may be missing (`may_lack`).

    Prefix filtering: the first `n` tokens shared by two linked sets lie within the first `n + d`
    tokens of each, where `d` is the most tokens they can differ by. Since this holds for both
    sets, those shared tokens appear in both prefixes.
    """

    def compute_prefix_overlap(sizes: np.ndarray) -> np.ndarray:
        return sizes // _SHINGLES_PER_WITNESS + 1

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens, offsets = _hash_shingles(chunk["text"], width)
            sizes = np.diff(offsets)
            min_match_sizes = min_overlap(sizes, threshold)
            prefix_lengths = np.minimum(
                sizes - min_match_sizes + compute_prefix_overlap(sizes), sizes
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": chunk["digest"],
                    "n_shingles": sizes,
                    "probes": to_list_array(
                        tokens[concat_ranges(offsets[:-1], prefix_lengths)],
                        sizes_to_offsets(prefix_lengths),
                    ),
                    "may_lack": prefix_lengths
                    - compute_prefix_overlap(min_match_sizes),
                }
            )

    return texts.mapInArrow(
        extract_prefixes,
        "doc_id bigint, digest binary, n_shingles bigint, probes array<bigint>, may_lack bigint",
    )


def _prefilter_texts(prefixes: DataFrame) -> DataFrame:
    """Return one `node` per distinct text with words, with its `copies` and `may_link` flag."""
    text_hash = F.xxhash64("digest").alias("owner")
    unshared_counts = (
        prefixes.select(text_hash, F.explode("probes").alias("token"))
        .groupBy("token")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .where("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("unshared"))
    )
    distinct_texts = (
        prefixes.where("n_shingles > 0")
        .groupBy("digest", "may_lack")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    return (
        distinct_texts.select("*", text_hash)
        .join(unshared_counts, "owner", "left")
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "doc_id",
            "copies",
            (F.zeroifnull("unshared") <= F.col("may_lack")).alias("may_link"),
        )
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens = to_list_array(*_hash_shingles(chunk["text"], width))
            yield chunk.select(["node", "copies"]).append_column("tokens", tokens)

    # Include the text's first document in the join key to avoid skew from heavily duplicated texts.
    texts, candidates = (
        df.withColumn("doc_id", document_rank()) for df in (texts, candidates)
    )
    candidate_texts = texts.join(candidates, ["digest", "doc_id"]).select(
        "node", "copies", "text"
    )
    return candidate_texts.dropDuplicates(["node"]).mapInArrow(
        shingle_partition, "node bigint, copies bigint, tokens array<bigint>"
    )


def _assign_clusters(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return `digest`, `component_id`, `n_links` and `leads` (true for cluster representatives)."""
    clustered = (
        texts.join(connected_components(links, "node", "root"), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    representatives = clustered.groupBy("component").agg(
        F.min(F.struct(document_rank(), "digest", "doc_id")).alias("leader")
    )
    return clustered.join(
        prepare_skew_join(representatives, "component"), "component"
    ).select(
        "digest",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        (F.col("digest") == F.col("leader.digest")).alias("leads"),
    )
