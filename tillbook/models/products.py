"""Imputation of missing product prices and categories from the rest of the catalogue.

Products with an id divisible by five are held out from training and returned with both actual and
predicted values, so that imputation accuracy can be evaluated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import prepare_for_skew_join
from tillbook.sources.scratch import keeps_only_result, materialize
from tillbook.sources.tables import Tables

HELD_OUT = "product_id % 5 = 0"

_NAME_WORDS = r"array_distinct(regexp_extract_all(lower(product_name), r'\p{L}+', 0))"

# Feature hashing bounds the price model's size and handles unseen words and values.
_HASHED_FEATURES = 2**14

# Pseudo-count added to each word, split across categories by their share of the catalogue, so that
# rare words carry little weight.
_PRIOR_NAMES = 10

# Variance floor for log prices within a category.
_LEAST_PRICE_VARIANCE = 0.01


def estimate_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prices for held-out products and products without a positive list price.

    A ridge regression predicts log price from brand, category, year and name tokens, so each
    feature has a multiplicative effect on the price.
    """
    attributes = (
        "array('brand=' || brand_id, 'category=' || category_id, 'year=' || model_year)"
    )
    tokens = F.expr(f"array_compact({attributes}) || {_NAME_WORDS}")
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_HASHED_FEATURES
    )
    products = hasher.transform(
        Tables(spark, data_dir)["products"].withColumn("tokens", tokens)
    )
    is_train = F.expr(f"coalesce(list_price > 0, false) AND NOT {HELD_OUT}")
    train_df = products.filter(is_train).withColumn("label", F.log("list_price"))
    count, min_label, max_label = train_df.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()

    inference_df = products.filter(~is_train)
    if min_label == max_label:
        predictions = inference_df.withColumn(
            "prediction", F.lit(min_label).cast("double")
        )
    else:
        ridge = LinearRegression(regParam=1 / count, standardization=False, tol=1e-4)
        predictions = ridge.fit(train_df).transform(inference_df)
    return predictions.selectExpr(
        "product_id", "list_price", "exp(prediction) AS estimated_price"
    )


@keeps_only_result
def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for held-out products and products with a null or unknown category.

    Naive Bayes combines each category's prior with the likelihood of the name tokens and of the
    price, adjusted for the brand's average markup.
    """
    tables = Tables(spark, data_dir)
    known_categories = tables.keys("categories").selectExpr("*", "true AS known")
    products = (
        tables["products"]
        .join(known_categories, "category_id", "left")
        .selectExpr("*", f"known IS NOT NULL AND NOT {HELD_OUT} AS teaches")
    )
    markups = materialize(_compute_brand_markups(products.filter("teaches")))
    adjusted_df = products.join(markups, "brand_id", "left").selectExpr(
        "*", "ln(list_price) - coalesce(markup, 0) AS level"
    )
    categories = _compute_category_stats(adjusted_df.filter("teaches"))
    inference_df = adjusted_df.filter("NOT teaches")
    prediction = "bigint(NULL)"
    if categories:
        scores = ", ".join(
            f"struct({category.fit} + coalesce(wording[{index}], 0) AS score, {category.id}L AS id)"
            for index, category in enumerate(categories)
        )
        inference_df = inference_df.join(
            _score_product_names(products, categories), "product_id", "left"
        )
        prediction = f"array_max(array({scores})).id"
    return inference_df.selectExpr(
        "product_id", "category_id", f"{prediction} AS predicted_category_id"
    )


@dataclass(frozen=True)
class _CategoryStats:
    """A category's prior, fraction of priced products, and adjusted log-price mean and variance."""

    id: int
    share: float
    priced_share: float
    level: float
    variance: float

    @property
    def fit(self) -> str:
        """SQL for the joint log-likelihood of this category and the adjusted log price ``level``.

        ``level`` is modelled with a logistic distribution, whose heavier tails prevent a mistyped
        price from outweighing the name.
        """
        scale = math.sqrt(3 * self.variance) / math.pi
        distance = f"abs(level - {self.level}D) / {scale}D"
        log_density = f"- {distance} - 2 * log1p(exp(-{distance})) - ln({scale}D)"
        return f"""IF(level IS NULL, ln({self.share * (1 - self.priced_share)}D),
                                     ln({self.share * self.priced_share}D) {log_density})"""


def _compute_category_stats(train_df: DataFrame) -> list[_CategoryStats]:
    """Compute per-category statistics, using the global mean and variance if there are no prices."""
    rows = (
        train_df.rollup("category_id")
        .agg(F.count("*"), F.count("level"), F.avg("level"), F.var_pop("level"))
        .toDF("id", "size", "priced", "level", "variance")
        .fillna(0.0, ["level", "variance"])
        .collect()
    )
    if not rows:
        return []
    overall, *category_rows = sorted(rows, key=lambda row: (row.id is not None, row.id))
    pooled_var = sum(row.priced * row.variance for row in category_rows) / max(
        overall.priced, 1
    )
    return [
        _CategoryStats(
            id=row.id,
            share=row.size / overall.size,
            priced_share=(row.priced + 0.5) / (row.size + 1),
            level=row.level if row.priced else overall.level,
            variance=max(
                pooled_var if row.priced else overall.variance, _LEAST_PRICE_VARIANCE
            ),
        )
        for row in category_rows
    ]


def _compute_brand_markups(train_df: DataFrame) -> DataFrame:
    """Compute each brand's smoothed mean log-price offset from the category means."""
    totals = train_df.groupBy("brand_id", "category_id").agg(
        F.expr("count(ln(list_price)) AS prices"),
        F.expr("sum(ln(list_price)) AS total"),
    )
    means = totals.groupBy("category_id").agg(
        F.expr("try_divide(sum(total), sum(prices)) AS mean")
    )
    markup = F.expr("sum(total - prices * mean) / (sum(prices) + 1) AS markup")
    return totals.join(means, "category_id").groupBy("brand_id").agg(markup)


def _score_product_names(
    products: DataFrame, categories: Sequence[_CategoryStats]
) -> DataFrame:
    """Score the name of each product outside the training set against every category."""
    words = products.selectExpr("*", f"explode({_NAME_WORDS}) AS word")
    weights = ", ".join(
        f"log1p(count_if(category_id = {category.id}L) / {_PRIOR_NAMES * category.share}D)"
        for category in categories
    )
    vocabulary = (
        words.filter("teaches")
        .groupBy("word")
        .agg(F.expr(f"array({weights}) AS weights"))
    )
    totals = ", ".join(f"sum(weights[{index}])" for index in range(len(categories)))
    return (
        words.filter("NOT teaches")
        .join(prepare_for_skew_join(vocabulary), "word")
        .groupBy("product_id")
        .agg(F.expr(f"array({totals}) AS wording"))
    )
