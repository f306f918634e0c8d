"""Predict a product's category from the words in its name.

Each word votes for the categories it occurs in, weighted by the squared share of its products in
that category, so words spread evenly across categories carry little weight. The model is a table
of word weights and prediction is a join; neither has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.text import normalize_text
from terrace.operators.extremes import last_per_key
from terrace.operators.skew import prepare_skew_join
from terrace.scratch import materialize

MIN_SHARE = 0.05


def learn_word_votes(products: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Return a `vote` per `word` and `categoria` with at least `min_share` of the word's products."""
    counts = _explode_words(products, "name").groupBy(
        "word", F.col("category").alias("categoria")
    )
    counts = materialize(counts.count())
    totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    # Add one to the denominator to down-weight words seen only once or twice.
    share = F.col("count") / (F.col("total") + 1)
    return (
        counts.join(totals, "word")
        .where(share >= min_share)
        .select("word", "categoria", (share * share).cast("decimal(8,7)").alias("vote"))
    )


def assign_categories(
    names: DataFrame, products: DataFrame, min_share: float = MIN_SHARE
) -> DataFrame:
    """Predict `categoria` for rows unique by `produto`, falling back to the most common category."""
    vote_totals = (
        _explode_words(names, "produto")
        .join(prepare_skew_join(learn_word_votes(products, min_share), "word"), "word")
        .groupBy("produto", "categoria")
        .agg(F.sum("vote").alias("votes"))
    )
    predictions = last_per_key(vote_totals, ["produto"], ["votes"]).drop("votes")
    category_counts = products.groupBy("category").count()
    most_common = category_counts.agg(
        F.max(F.struct("count", "category"))["category"]
    ).scalar()
    return names.join(predictions, "produto", "left").withColumn(
        "categoria", F.coalesce("categoria", most_common)
    )


def _explode_words(df: DataFrame, text_col: str) -> DataFrame:
    words = F.array_distinct(
        F.regexp_extract_all(normalize_text(text_col), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    return df.withColumn("word", F.explode(words))
