"""Predict product categories from names and prices with naive Bayes.

The model is a table of counts that is joined to the products, so neither the vocabulary nor the
set of categories has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import has_real_price, normalize_text
from tallyhouse.operators.enrichment import UNKNOWN
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sizes import compute_task_count
from tallyhouse.storage.scratch import stage

# Products whose id is divisible by this are held out as a test set for measuring accuracy.
HOLD_OUT_EVERY = 5


def known_categories(lookup_df: DataFrame) -> DataFrame:
    """Return the products with exactly one category in the lookup table, ignoring ``UNKNOWN``."""
    return (
        lookup_df.filter(F.col("category") != UNKNOWN)
        .groupBy("product_id")
        .agg(
            F.min("category").alias("known_category"), F.max("category").alias("other")
        )
        .filter("known_category = other")
        .drop("other")
    )


def product_tokens(extracted_df: DataFrame) -> DataFrame:
    """Return each product's feature tokens: the words in its names and one price bucket token."""
    valid_df = extracted_df.filter(F.col("product_id").isNotNull())
    names_df = normalize_text(valid_df.select("product_id", "product_name").distinct())
    word = F.explode(F.regexp_extract_all("product_name", F.lit(r"[\p{L}\p{N}]+"), 0))
    price_bucket = F.floor(F.round(F.avg(F.when(has_real_price(), F.log2("price"))), 6))
    price_token = F.concat_ws(" ", F.lit("price"), price_bucket.cast("string"))
    words_df = names_df.select("product_id", word.alias("token")).distinct()
    return words_df.unionByName(
        valid_df.groupBy("product_id").agg(price_token.alias("token"))
    )


def _compute_token_weights(
    tokens_df: DataFrame, train_df: DataFrame, priors_df: DataFrame
) -> DataFrame:
    """Compute each token's log-odds weight per category, relative to one where it never occurs.

    Brands and adjectives occur in all categories and only add noise, so each token is smoothed
    toward the priors by the odds that two products containing it have different categories.
    """
    grouped = join_lookup(tokens_df, train_df, ["product_id"], "inner").groupBy(
        "token", "category"
    )
    counts_df = stage(grouped.agg(F.count("*").alias("together")), "token-counts")
    pair_count = F.col("together")
    total = F.sum("together")
    smoothing = (total * (total - 1.0) + 2) / (
        F.sum(pair_count * (pair_count - 1.0)) + 1
    ) - 1
    smoothing_df = counts_df.groupBy("token").agg(smoothing.alias("smoothing"))
    weight = F.log1p(pair_count / (F.col("prior") * F.col("smoothing")))
    return join_lookup(
        counts_df.join(smoothing_df, "token"), priors_df, ["category"]
    ).select("token", "category", "prior", weight.alias("weight"))


def _select_best_categories(tokens_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Select each product's most likely category among those associated with its tokens.

    The join fans out each token row by category, which Spark doesn't account for when sizing tasks.
    Its output is therefore counted first and repartitioned by product before being held in memory.
    """
    spark = tokens_df.sparkSession
    token_counts_df = tokens_df.groupBy("token").count()
    join_row_count = (
        token_counts_df.join(weights_df, "token").agg(F.sum("count")).first()[0] or 0
    )
    num_partitions = max(
        compute_task_count(spark, join_row_count), spark.sparkContext.defaultParallelism
    )
    scored_df = (
        join_lookup(tokens_df, weights_df, ["token"], "inner")
        .repartition(num_partitions, "product_id")
        .groupBy("product_id", "category", "prior")
        .agg(F.round(F.log("prior") + F.sum("weight"), 9).alias("score"))
    )
    # Subtract the max score to avoid overflow. Each window partition has one row per category.
    with_max_df = scored_df.withColumn(
        "top", F.max("score").over(Window.partitionBy("product_id"))
    )
    matched_odds = F.sum(F.exp(F.col("score") - F.col("top")))
    # Categories with no matching token use their prior as their odds.
    unmatched_odds = F.abs(1 - F.sum("prior")) * F.exp(-F.max("top"))
    return with_max_df.groupBy("product_id").agg(
        F.max(F.struct("score", "category"))["category"].alias("predicted_category"),
        (1 / (matched_odds + unmatched_odds)).alias("confidence"),
    )


def predict_product_category(
    extracted_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Return the ``predicted_category`` and ``confidence`` for every extracted product.

    The model is fitted only on products whose ``data_split`` is ``train``. Products with no known
    tokens fall back to the most frequent category.
    """
    data_split = (
        F.when(F.isnull("known_category"), "unlabelled")
        .when(F.col("product_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    product_ids_df = extracted_df.select("product_id").dropna().distinct()
    labelled_df = product_ids_df.join(known_categories(lookup_df), "product_id", "left")
    products_df = stage(
        labelled_df.withColumn("data_split", data_split), "labelled-products"
    )
    train_products_df = products_df.filter("data_split = 'train'")
    train_df = train_products_df.select(
        "product_id", F.col("known_category").alias("category")
    )
    class_counts_df = train_df.groupBy("category").agg(F.count("*").alias("size"))
    total, majority_class = class_counts_df.agg(
        F.sum("size"), F.max(F.struct("size", "category"))
    ).first()
    if total is None:
        null_col = F.lit(None)
        return products_df.withColumns(
            {
                "predicted_category": null_col.cast("string"),
                "confidence": null_col.cast("double"),
            }
        )

    tokens_df = stage(product_tokens(extracted_df), "product-tokens")
    priors_df = class_counts_df.select(
        "category", (F.col("size") / total).alias("prior")
    )
    weights_df = stage(
        _compute_token_weights(tokens_df, train_df, priors_df), "token-weights"
    )
    return (
        products_df.join(
            _select_best_categories(tokens_df, weights_df), "product_id", "left"
        )
        .fillna(
            {
                "predicted_category": majority_class.category,
                "confidence": majority_class.size / total,
            }
        )
        .withColumn("confidence", F.round("confidence", 6))
    )
