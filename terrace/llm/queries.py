"""Queries that run each corpus operator with production settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import (
    language,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeats,
    search,
    urls,
)
from terrace.llm.tokens import tokenize, resolve_tokenizer_path
from terrace.session import create_local_df
from terrace.sources.extracts import read_input

TOKENIZER = "byte_bpe_50k.json"
GOOD_QUALITY_SCORE = 0.3
# Vector components are quantized to integer multiples of 1 / VECTOR_SCALE.
VECTOR_SCALE = 1024
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a fifth of the labels."""
    held_out = _is_in_fold(0, of=5)
    labels = read_input(spark, data_dir, "labels").where(~held_out)
    return quality.score_quality(
        read_input(spark, data_dir, "documents"), labels
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    cleaned = repeats.remove_duplicate_passages(
        read_input(spark, data_dir, "documents")
    )
    return cleaned.select("doc_id", "text", "removed_words", "removed")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = tokenize(
        read_input(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_input(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    models = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text"), models).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_char",
        "rejected",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at 90% three-word shingle similarity."""
    docs = read_input(spark, data_dir, "documents")
    return near_duplicates.cluster_near_duplicates(
        docs, width=3, threshold=0.9, count_links=True
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to rebalance its sources, using its total token count as the budget."""
    return mixing.mix_sources(read_input(spark, data_dir, "documents"))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors for every 100th embedding, by exact integer inner product."""
    embeddings = read_input(spark, data_dir, "embeddings")
    scaled = F.transform("embedding", lambda x: x.cast("double") * VECTOR_SCALE)
    vectors = embeddings.select("vec_id", scaled.alias("embedding"))
    return search.top_k(
        vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10, round_down=True
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = urls.apply_url_rules(
        read_input(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def _is_in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of `doc_id`, for portability. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
