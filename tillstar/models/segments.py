"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillstar.models.base import DECIMALS, TableModel
from tillstar.operators.frames import kept, small_frame

_RFM_FEATURES = ("recency_days", "order_count", "spend")
_BUYERS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SegmentModel(TableModel):
    """Scaling parameters for the log-transformed features, and segment centroids numbered by ascending spend."""

    scaling: DataFrame
    centres: DataFrame

    @classmethod
    def fit(
        cls, rfm_df: DataFrame, num_segments: int = 5, seed: int = 42
    ) -> SegmentModel:
        """Fit the model on the output of ``compute_rfm``."""
        agg_exprs = [
            struct(avg(_safe_log1p(name)), stddev_pop(_safe_log1p(name)))
            for name in _RFM_FEATURES
        ]
        count, *feature_stats = rfm_df.agg(F.count("*"), *agg_exprs).first()
        scaling = [
            (name, *(round(x or 0.0, DECIMALS) for x in stats))
            for name, stats in zip(_RFM_FEATURES, feature_stats)
        ]
        centroids = []
        if count:
            # K-means initialization samples by partition and row order, so make both deterministic for the same data.
            features_df = (
                rfm_df.repartition(max(8, count // _BUYERS_PER_TASK), "customer_id")
                .sortWithinPartitions("customer_id")
                .select(
                    array_to_vector(array(*_scaled_features(scaling))).alias("features")
                )
            )
            with kept(features_df):
                centroids = (
                    KMeans(k=num_segments, seed=seed, maxIter=200, tol=3e-3)
                    .fit(features_df)
                    .clusterCenters()
                )
        centroid_rows = enumerate(
            sorted(
                (centroid.round(DECIMALS).tolist() for centroid in centroids),
                key=lambda c: c[::-1],
            )
        )
        return cls(
            small_frame(
                rfm_df.sparkSession,
                scaling,
                "measure string, mean double, deviation double",
            ),
            small_frame(
                rfm_df.sparkSession, centroid_rows, "segment int, centre array<double>"
            ),
        )

    def predict(self, rfm_df: DataFrame) -> DataFrame:
        """Add the ``segment`` of the nearest centroid, including for customers not seen in training."""
        features = _scaled_features(self.scaling.collect())
        distances = [
            struct(
                sum((x - c) ** 2 for x, c in zip(features, centroid)).alias("distance"),
                lit(segment).alias("segment"),
            )
            for segment, centroid in self.centres.collect()
        ]
        return rfm_df.withColumn(
            "segment", array_min(array(*distances))["segment"] if distances else lit(0)
        )


def _safe_log1p(column: str) -> Column:
    return log1p(greatest(column, lit(0)))


def _scaled_features(scaling: Iterable[Sequence]) -> list[Column]:
    scaled = {
        name: (_safe_log1p(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in scaling
    }
    return [scaled[name] for name in _RFM_FEATURES]
