"""Per-language bands of acceptable perplexity, computed from quantiles over trusted reference documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10, percentile, rint

from tillstar.operators.joins import lookup
from tillstar.sources.scratch import materialize

# Round perplexities to about 0.2% so that each task can aggregate any number of documents into a small histogram.
_STEPS_PER_DECADE = 1000


@dataclass(frozen=True)
class QuantileBand:
    """A band from the ``lower_quantile`` (if set) divided by ``margin`` to the ``upper_quantile`` times ``margin``.

    Without a margin, a fixed fraction of even a clean corpus would be rejected. Perplexity is noisy for short texts,
    so a document's total log10 probability may also fall outside the band by up to ``allowance``. A language with
    fewer than ``min_documents`` reference documents falls back to the global band across all languages.
    """

    lower_quantile: float | None = 0.05
    upper_quantile: float = 0.95
    margin: float = 1.5
    allowance: float = 0.0
    min_documents: int = 10


def judge(scored_df: DataFrame, is_reference: Column, band: QuantileBand) -> DataFrame:
    """Add ``min_perplexity``, ``max_perplexity`` and ``in_band`` to rows of ``lang``, ``n_tokens`` and ``perplexity``.

    A null ``lang`` is treated as its own language. Without any reference documents, every document is in band.
    ``scored_df`` is scanned three times, so it should be materialized.
    """
    reference_df = scored_df.filter(is_reference)
    global_bounds = reference_df.agg(*_band_bounds(band)).first()
    lang_bounds_df = materialize(
        reference_df.groupBy("lang")
        .agg(*_band_bounds(band))
        .filter(col("documents") >= band.min_documents),
        "bands",
    )

    tolerance = band.margin * F.pow(10.0, band.allowance / col("n_tokens"))
    limits = {
        "min_perplexity": coalesce("lowest", lit(global_bounds["lowest"])) / tolerance,
        "max_perplexity": coalesce("highest", lit(global_bounds["highest"]))
        * tolerance,
    }
    in_band = coalesce(col("perplexity").between(*limits.values()), lit(True))
    joined_df = lookup(scored_df, lang_bounds_df, ["lang"], "left", match_nulls=True)
    return joined_df.withColumns({**limits, "in_band": in_band}).select(
        *scored_df.columns, *limits, "in_band"
    )


def _band_bounds(band: QuantileBand) -> list[Column]:
    def quantile(q: float) -> Column:
        return F.pow(
            10.0,
            percentile(rint(log10("perplexity") * _STEPS_PER_DECADE), q)
            / _STEPS_PER_DECADE,
        )

    return [
        (
            lit(0.0) if band.lower_quantile is None else quantile(band.lower_quantile)
        ).alias("lowest"),
        quantile(band.upper_quantile).alias("highest"),
        count("*").alias("documents"),
    ]
