"""Entity resolution for duplicate customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.text import normalize_text
from terrace.operators.components import connected_components
from terrace.operators.skew import prepare_skew_join
from terrace.scratch import materialize

_PROFILE_COLUMNS = ("name", "city", "state")


def group_accounts(customers: DataFrame) -> DataFrame:
    """Return each account with its group ID (the group's lowest customer ID) and group size.

    Accounts match on normalized email address, or on normalized name, city and state.
    Matching is transitive: each group is a connected component of the match graph.
    """
    match_keys = materialize(_build_match_keys(customers))
    # Linking each account to the lowest ID per key gives the same components as linking all pairs.
    key_stats = match_keys.groupBy("trait")
    key_stats = key_stats.agg(
        F.min("customer_id").alias("first"), F.count("*").alias("n")
    )
    edges = match_keys.join(
        prepare_skew_join(key_stats.where("n > 1"), "trait"), "trait"
    )
    components = connected_components(edges, "customer_id", "first").toDF(
        "customer_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = group_sizes.withColumn("customer_id", F.col("group_id"))
    members = components.join(
        prepare_skew_join(group_sizes, "group_id"), "group_id"
    ).unionByName(roots)
    return customers.join(members, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _build_match_keys(customers: DataFrame) -> DataFrame:
    """Build up to two match keys per account. Newline is a safe delimiter for normalized text."""
    normalized = customers.select(
        "customer_id",
        *(normalize_text(c).alias(c) for c in ("email", *_PROFILE_COLUMNS))
    )
    email_key = F.when(F.col("email").contains("@"), F.col("email"))
    profile_key = F.when(
        F.least(*map(F.length, _PROFILE_COLUMNS)) > 0,
        F.concat_ws("\n", *_PROFILE_COLUMNS),
    )
    return normalized.select(
        "customer_id", F.explode(F.array(email_key, profile_key)).alias("trait")
    ).dropna()
