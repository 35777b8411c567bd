"""Suggest a category for quarantined products that have none, so that they can return to the catalog."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import ascii_lower
from lakeshore.plans.cleaning import common_spelling
from lakeshore.plans.silver import quarantine_products, valid_products
from lakeshore.session import materialize
from lakeshore.sources.extracts import Extracts
from lakeshore.store.lakehouse import Lakehouse

PRODUCT = ["product_id", "product_name"]
#: Share of the product ids, in percent, that the check of the suggestions keeps out of learning.
HELD_OUT = 10


def with_words(products: DataFrame) -> DataFrame:
    """The words of each product's name, numbers left out; the last two also as one phrase.

    The kind of product stands at the end of a name, often in two words.
    """
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"(\p{L}+)"), 1)
    kind = F.concat_ws(" ", F.slice(F.reverse(words), 1, 2))
    return products.withColumn("words", F.coalesce(F.array_append(words, kind), F.array().cast("array<string>")))


def learn(known: DataFrame):
    """A classifier of ``label`` by ``words``; one pass over the products, one weight per word and category."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_number", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 16),
        NaiveBayes(labelCol="label_number", smoothing=0.1),
    ]).fit(known)


def suggest(model, products: DataFrame) -> DataFrame:
    """``products`` with the likeliest category (``guess``) and its probability (``sure``)."""
    labels = F.array(*[F.lit(label) for label in model.stages[0].labels])
    scored = PipelineModel(model.stages[1:]).transform(products)  # there are no labels to number
    return scored.select(*products.columns, F.get(labels, F.col("prediction").cast("int")).alias("guess"),
                         F.array_max(vector_to_array("probability")).alias("sure"))


def suggest_missing_categories(valid: DataFrame, quarantined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A category for each quarantined product without one, and a check of how often that is right.

    A product that is also in the catalog gets the category it mostly has there.  The others get the
    likeliest one by their name, spelled as most products spell it.  The check learns without a tenth
    of the product ids and counts the right suggestions for them (``right`` of ``tested``).
    """
    targets = quarantined.filter("category IS NULL AND product_id IS NOT NULL").select(*PRODUCT).distinct()
    known = materialize(with_words(
        valid.join(common_spelling(valid, "category"), ascii_lower("category") == F.col("folded"))
        .select(*PRODUCT, F.col("spelling").alias("label")).distinct()))
    untested = valid.sparkSession.range(1).select(F.lit(0).alias("right"), F.lit(0).alias("tested"))
    if known.isEmpty():
        nothing = targets.limit(0).select(*PRODUCT, F.lit("").alias("suggested_category"), F.lit(0.0).alias("confidence"))
        return nothing, untested

    counts = valid.groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("n"))
    listed = counts.groupBy("product_id").agg(
        F.min_by("category", F.struct(-F.col("n"), F.col("category"))).alias("listed"),
        (F.max("n") / F.sum("n")).alias("share"))
    suggestions = (suggest(learn(known), with_words(targets)).join(listed, "product_id", "left")
                   .select(*PRODUCT, F.coalesce("listed", "guess").alias("suggested_category"),
                           F.coalesce("share", "sure").alias("confidence")))

    held_out = F.pmod(F.xxhash64("product_id"), F.lit(100)) < HELD_OUT
    learned, tested = known.filter(~held_out), known.filter(held_out)
    if learned.isEmpty():
        return suggestions, untested
    check = suggest(learn(learned), tested).agg(F.count_if(F.col("guess") == F.col("label")).alias("right"),
                                                F.count(F.lit(1)).alias("tested"))
    return suggestions, check


def suggest_missing_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The suggestions; their check is stored as audit table ``category_suggestions``."""
    products = Extracts(spark, source_dir).products
    suggestions, check = suggest_missing_categories(valid_products(products), quarantine_products(products))
    Lakehouse.fresh(spark).overwrite("audit", "category_suggestions",
                                     check.withColumn("share_right", F.try_divide("right", "tested")))
    return suggestions
