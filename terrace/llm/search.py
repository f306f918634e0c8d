"""Exact top-k maximum inner product search, based on FEXIPRO (Li et al., 2017).

Vectors are scanned in descending norm order, and a query terminates early once the product of the
two norms falls below its k-th best score. An SVD rotation first concentrates most of each inner
product in the leading dimensions. Their partial sum plus the Cauchy-Schwarz bound on the remaining
dimensions prunes most vectors, and only the remaining candidates are scored exactly.

Both sides are partitioned into blocks, and each task compares one block from each side. All queries
search the highest-norm block first; those scores determine which other blocks they are routed to.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from terrace.llm.arrays import from_list_array
from terrace.llm.gram import compute_gram_matrix
from terrace.scratch import materialize

# An integer inner product cannot overflow int64 if the product of the two norms is below this.
_INT64_SAFE_BOUND = 2.0**62
_INT64_INFO = np.iinfo(np.int64)
_QUERY_KEY = ["query_id", "variant"]
# Fraction of the vectors' total squared norm covered by the leading (head) dimensions.
_HEAD_ENERGY = 0.85
# Bounds are relaxed by this fraction of the norm product, well above any rounding error.
_TOLERANCE = 1e-9
# Blocks are aggregated into at most this many bands, whose max norms are collected to the driver.
_BANDS = 256
_STEP_ROWS = 1024
_SCORING_BATCH_SIZE = 16_384


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    block_rows: int = 16_384,
    round_down: bool = False,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, `rank` (1-based), `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Ties go to the smaller
    `vec_id`. A query never matches a row with its own id, and returns fewer than `k` rows if there
    are too few candidates. Scores are exact integers if both sides are integral, or if `round_down`
    floors the components, regardless of their magnitude. The search fails if an integer score in
    the result overflows int64. In all other cases scores are doubles. The search also fails if a
    vector's squared norm overflows a double.

    Rows with a null id or a non-finite vector are dropped. Missing dimensions are treated as 0.
    Duplicate vectors are all returned. Duplicate queries are deduplicated; different queries that
    share an id are ranked independently.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    integer_scores = is_integral or round_down
    queries, vectors = (
        _prepare_vectors(df, is_integral, round_down) for df in (queries, vectors)
    )
    queries = queries.withColumnRenamed("vec_id", "query_id").distinct()
    queries = materialize(queries.withColumn("variant", F.xxhash64("embedding")))
    vectors = _partition_by_norm(materialize(vectors), block_rows)
    stats = vectors.agg(
        F.min("block"), F.max("block"), F.max(F.size("embedding"))
    ).first()
    first_block, last_block, width = (value or 0 for value in stats)
    scan = _plan_scan(vectors, max(width, 1), k, integer_scores)
    num_batches = max(1, math.ceil(queries.count() / block_rows))
    queries = queries.withColumn(
        "batch", F.pmod(F.hash("query_id"), F.lit(num_batches))
    )

    def search_blocks(query_df: DataFrame, vector_df: DataFrame) -> DataFrame:
        score_type = "bigint" if integer_scores else "double"
        vector_df = vector_df.withColumn(
            "batch", F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1)))
        )
        cogrouped = query_df.groupBy("batch", "block").cogroup(
            vector_df.groupBy("batch", "block")
        )
        return cogrouped.applyInArrow(
            lambda left, right: scan.search(left, right),
            f"query_id bigint, variant bigint, vec_id bigint, score {score_type}, overflow tinyint",
        )

    initial_queries = queries.withColumns(
        {"block": F.lit(first_block), "floor": F.lit(-math.inf)}
    )
    hits = search_blocks(initial_queries, vectors.where(F.col("block") == first_block))
    if last_block > first_block:
        hits = materialize(hits)
        remaining = vectors.where(F.col("block") > first_block)
        routed = _route_to_candidate_blocks(
            _with_score_thresholds(queries, hits, k), remaining, last_block
        )
        hits = hits.unionByName(search_blocks(routed, remaining))
    rank_window = Window.partitionBy(*_QUERY_KEY).orderBy(
        F.desc("overflow"), F.desc("score"), "vec_id"
    )
    top_hits = hits.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
    error_msg = F.format_string(
        "the score of query %d and vector %d doesn't fit in 64 bits",
        "query_id",
        "vec_id",
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error_msg)
    )
    return top_hits.select("query_id", "rank", "vec_id", score.alias("score"))


def _prepare_vectors(rows: DataFrame, is_integral: bool, round_down: bool) -> DataFrame:
    vec_id = F.col("vec_id").cast("bigint")
    vector = F.col("embedding").cast(
        "array<bigint>" if is_integral else "array<double>"
    )
    if round_down and not is_integral:
        # `floor` saturates at the maximum long, but doubles this large are already whole numbers.
        vector = F.transform(
            vector, lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x)).otherwise(x)
        )
    squared_norm = F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    with_norms = rows.where(vec_id.isNotNull() & is_finite(F.col("embedding"))).select(
        vec_id, vector.alias("embedding"), F.sqrt(squared_norm).alias("norm")
    )
    error_msg = F.format_string(
        "the squared length of vector %d doesn't fit in a double", "vec_id"
    )
    norm = F.when(F.col("norm") < math.inf, F.col("norm")).otherwise(
        F.raise_error(error_msg)
    )
    return with_norms.withColumn("norm", norm)


def _partition_by_norm(vectors: DataFrame, block_rows: int) -> DataFrame:
    num_blocks = max(1, math.ceil(vectors.count() / block_rows))
    partitioned = vectors.repartitionByRange(num_blocks, F.desc("norm"), "vec_id")
    # Range boundaries are sampled, so materialize to give every consumer the same partitioning.
    return materialize(partitioned.withColumn("block", F.spark_partition_id()))


def _with_score_thresholds(queries: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """Add `floor`, each query's current k-th best score and the minimum needed to enter its top k."""
    thresholds = hits.groupBy(*_QUERY_KEY).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("floor")
    )
    threshold = F.coalesce(F.col("floor").cast("double"), F.lit(-math.inf))
    return queries.join(thresholds, _QUERY_KEY, "left").withColumn("floor", threshold)


def _route_to_candidate_blocks(
    queries: DataFrame, vectors: DataFrame, last_block: int
) -> DataFrame:
    """Replicate each query to every `block` whose band's max norm can reach its score threshold."""
    band_id = F.floor(F.col("block") / (last_block // _BANDS + 1))
    bands = (
        vectors.groupBy(band_id)
        .agg(F.min("block"), F.max("block"), F.max("norm"))
        .collect()
    )
    band_exprs = (
        f"({low} AS low, {high} AS high, {norm!r}D AS norm)"
        for _, low, high, norm in bands
    )
    candidate_bands = F.filter(
        F.expr(f"array({', '.join(band_exprs)})"),
        lambda band: band["norm"] * F.col("norm") * (1 + _TOLERANCE) >= F.col("floor"),
    )
    banded = queries.withColumn("band", F.explode(candidate_bands))
    return banded.withColumn(
        "block", F.explode(F.sequence("band.low", "band.high"))
    ).drop("band")


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `width`; later dimensions score 0."""
    values, offsets = from_list_array(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :width]


@dataclass(frozen=True)
class _VectorBlock:
    """Original vectors with their rotated leading dimensions (`heads`) and tail norms (`rests`).

    `narrow` holds the vectors cast to the score dtype; integer vectors that could overflow it are
    zeroed.
    """

    ids: np.ndarray
    vectors: np.ndarray
    narrow: np.ndarray
    norms: np.ndarray
    heads: np.ndarray
    rests: np.ndarray


@dataclass(frozen=True)
class _BlockScan:
    """Top-k search of one query block against one vector block."""

    rotation: np.ndarray
    head_width: int
    k: int
    integers: bool = True

    def search(self, query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        queries = self._block(query_rows, "query_id")
        items = self._block(vector_rows.sort_by([("norm", "descending")]), "vec_id")
        thresholds = query_rows["floor"].to_numpy().copy()
        chunks = np.array_split(
            np.arange(len(thresholds)), len(thresholds) // _STEP_ROWS + 1
        )
        hits = zip(*(self._walk(queries, chunk, items, thresholds) for chunk in chunks))
        query, item, score, overflow = map(np.concatenate, hits)
        query_keys = query_rows.select(_QUERY_KEY).take(query)
        result = query_keys.append_column("vec_id", [items.ids[item]]).append_column(
            "score", [score]
        )
        return result.append_column("overflow", [overflow])

    def _block(self, rows: pa.Table, id_column: str) -> _VectorBlock:
        vectors = _to_matrix(rows["embedding"].combine_chunks(), len(self.rotation))
        heads, tails = np.hsplit(vectors @ self.rotation, [self.head_width])
        ids = rows[id_column].to_numpy()
        norms = rows["norm"].to_numpy()
        cast_vectors = vectors
        if self.integers:
            cast_vectors = np.where(
                norms[:, None] < _INT64_SAFE_BOUND, vectors, 0
            ).astype(np.int64)
        return _VectorBlock(
            ids, vectors, cast_vectors, norms, heads, np.linalg.norm(tails, axis=1)
        )

    def _walk(
        self,
        queries: _VectorBlock,
        active: np.ndarray,
        items: _VectorBlock,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, item indices, scores and overflow signs of the top-k hits.

        The scan starts with small batches to raise the pruning thresholds early.
        """
        query, item = np.empty(0, int), np.empty(0, int)
        score = np.empty(0, np.int64 if self.integers else float)
        overflow = np.empty(0, np.int8)
        start = 0
        while start < len(items.ids) and len(active):
            norm_bounds = queries.norms[active] * items.norms[start]
            can_improve = norm_bounds * (1 + _TOLERANCE) >= thresholds[active]
            active = active[can_improve]
            norm_bounds = norm_bounds[can_improve]
            batch = slice(start, start + min(start + self.k + 1, _STEP_ROWS))
            upper_bounds = queries.heads[active] @ items.heads[batch].T
            upper_bounds += np.outer(queries.rests[active], items.rests[batch])
            is_candidate = (
                upper_bounds >= (thresholds[active] - _TOLERANCE * norm_bounds)[:, None]
            )
            rows, columns = np.nonzero(
                is_candidate & (queries.ids[active, None] != items.ids[batch])
            )
            rows, columns = active[rows], columns + start
            query = np.append(query, rows)
            item = np.append(item, columns)
            scores, overflows = self._scores(queries, rows, items, columns)
            score = np.append(score, scores)
            overflow = np.append(overflow, overflows)

            # Negating the minimum int64 overflows, so use the bitwise complement to sort descending.
            descending_key = ~score if self.integers else -score
            order = np.lexsort((items.ids[item], descending_key, -overflow, query))
            rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            kth = order[rank == self.k - 1]
            top = order[rank < self.k]
            thresholds[query[kth]] = np.maximum(thresholds[query[kth]], score[kth])
            query = query[top]
            item = item[top]
            score = score[top]
            overflow = overflow[top]
            start = batch.stop
        return query, item, score, overflow

    def _scores(
        self,
        queries: _VectorBlock,
        rows: np.ndarray,
        items: _VectorBlock,
        columns: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's score and overflow sign (-1, 0 or 1), clamping overflows to int64."""
        scores = _products(queries.narrow, rows, items.narrow, columns)
        overflows = np.zeros(len(rows), np.int8)
        if self.integers:
            for pair in np.flatnonzero(
                queries.norms[rows] * items.norms[columns] >= _INT64_SAFE_BOUND
            ):
                left = queries.vectors[rows[pair]]
                right = items.vectors[columns[pair]]
                exact = math.sumprod(map(int, left.tolist()), map(int, right.tolist()))
                scores[pair] = min(max(exact, _INT64_INFO.min), _INT64_INFO.max)
                overflows[pair] = (exact > _INT64_INFO.max) - (exact < _INT64_INFO.min)
        return scores, overflows


def _products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
):
    scores = np.empty(len(rows), left.dtype)
    for start in range(0, len(rows), _SCORING_BATCH_SIZE):
        batch = slice(start, start + _SCORING_BATCH_SIZE)
        scores[batch] = np.einsum("ij,ij->i", left[rows[batch]], right[columns[batch]])
    return scores


def _plan_scan(
    vectors: DataFrame, width: int, k: int, integer_scores: bool
) -> _BlockScan:
    """Build a scan that rotates by the data's right singular vectors, taken from its Gram matrix."""
    gram = compute_gram_matrix(
        vectors.select("embedding"),
        lambda batch: _to_matrix(batch["embedding"], width).astype(float),
        width,
    )
    rotation, energies, _ = np.linalg.svd(gram, hermitian=True)
    head_width = np.searchsorted(energies.cumsum(), _HEAD_ENERGY * energies.sum()) + 1
    return _BlockScan(rotation, int(head_width), k, integer_scores)
