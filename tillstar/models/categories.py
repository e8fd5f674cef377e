"""Product category prediction from the words in a product's name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
)

from tillstar.models.base import TableModel
from tillstar.operators.dedup import keep_first_per_key
from tillstar.operators.joins import lookup


@dataclass(frozen=True)
class CategoryModel(TableModel):
    """A weighted voting classifier. Each word's vote for a category is the squared share of its occurrences there.

    Squaring lets one discriminative word, such as "kettle", outweigh several generic ones. Names with no known
    words fall back to the most frequent category.
    """

    votes: DataFrame
    commonest: DataFrame

    @classmethod
    def fit(cls, products: DataFrame) -> CategoryModel:
        """Fit on the products that have both a name and a category."""
        examples = products.dropna(subset=["product_name", "category"])
        # Smooth the denominator by 1 so that a word seen only once carries less weight than a frequent one.
        share = col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
        votes = (
            examples.select("category", explode(_words()).alias("word"))
            .groupBy("word", "category")
            .count()
            .select(
                "word",
                col("category").alias("suggested"),
                ceil(share * share * 1_000_000).alias("votes"),
            )
        )
        return cls(
            votes,
            examples.groupBy("category")
            .count()
            .orderBy(desc("count"), "category")
            .limit(1),
        )

    def predict(self, products: DataFrame) -> DataFrame:
        """Add ``predicted_category`` to distinct products. It is null only if the training set was empty."""
        vote_totals = (
            lookup(
                products.withColumn("word", explode_outer(_words())),
                self.votes,
                ["word"],
                "left",
            )
            .groupBy(*products.columns, "suggested")
            .agg(F.sum("votes").alias("votes"))
        )
        top_categories = keep_first_per_key(
            vote_totals, products.columns, [desc_nulls_last("votes"), "suggested"]
        )
        prediction = coalesce("suggested", self.commonest.select("category").scalar())
        return top_categories.select(
            *products.columns, prediction.alias("predicted_category")
        )


def _words() -> Column:
    return array_distinct(regexp_extract_all(lower("product_name"), lit(r"\p{L}+"), 0))
