"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return the document columns: `doc_id`, `text`, `lang`, `source` and `n_chars`.
Extra columns are dropped, all five columns are nullable, and empty input produces empty output.

Usage: `spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder>`.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.documents import WORD_PATTERN
from terrace.llm.language import UNDETERMINED, fit_languages, identify_languages
from terrace.llm.mixing import mix_sources
from terrace.llm.near_duplicates import drop_near_duplicates
from terrace.llm.packing import assemble_sequences, pack
from terrace.llm.queries import TOKENIZER
from terrace.llm.repeats import remove_duplicate_passages
from terrace.llm.tokens import tokenize, resolve_tokenizer_path
from terrace.scratch import materialize_with_cleanup
from terrace.session import with_task_limits, build_session
from terrace.sources.extracts import read_input

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match no labelled language, and impute null `lang`."""
    docs = _prepare_documents(spark, docs)
    accepted_docs = identify_languages(docs, fit_languages(docs)).where(
        ~F.col("rejected")
    )
    lang = F.coalesce("lang", F.nullif(F.col("lang_pred"), F.lit(UNDETERMINED)))
    return accepted_docs.withColumn("lang", lang).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate cluster (5-word shingles, 80% similarity)."""
    return drop_near_duplicates(_prepare_documents(spark, docs), width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate 50-word passages, keeping each in its first document; drop emptied documents."""
    cleaned = remove_duplicate_passages(_prepare_documents(spark, docs), min_words=50)
    is_unchanged = F.col("removed_words") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_docs = cleaned.where(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return filtered_docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones up to 4x, targeting the same word count."""
    return mix_sources(_prepare_documents(spark, docs)).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates, into sequences of at most 2,048 two-byte token IDs."""
    token_chunks = tokenize(
        _prepare_documents(spark, docs), resolve_tokenizer_path(TOKENIZER), id_bytes=2
    )
    return assemble_sequences(pack(token_chunks))


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", even_out_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing the output of each stage."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


def _prepare_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Select the document columns and set task limits, in case a stage is run standalone."""
    with_task_limits(spark)
    return docs.select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
