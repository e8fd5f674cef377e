"""Commands that read the warehouse: reports, analyses, predictions and exports."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from tillstar.analytics import (
    affinity,
    catalog,
    customers,
    duplicates,
    monitoring,
    sales,
)
from tillstar.cli.common import (
    OUTPUT,
    PROCESSED,
    REPORTS,
    RESULT,
    SEED,
    WAREHOUSE,
    Option,
    command,
    folder,
    open_warehouse,
    show,
)
from tillstar.models.outliers import score_orders
from tillstar.models.rules import suggest_rules
from tillstar.operators.star import row_counts
from tillstar.plans import predicting
from tillstar.plans.exports import export_sample, export_wide_orders
from tillstar.plans.reporting import write_reports
from tillstar.queries.registry import all_queries
from tillstar.schema import DIM_PRODUCTS, FACT_ORDERS
from tillstar.settings import Settings
from tillstar.sources import files
from tillstar.sources.parquet import overwrite_table
from tillstar.sources.processed import read_zone

# Maps each analysis name to its function, followed by the names of its inputs.
ANALYSES = {
    "cube": (
        sales.revenue_cube,
        "fact_orders",
        "dim_date",
        "dim_products",
        "dim_customers",
    ),
    "trend": (sales.daily_revenue_trend, "fact_orders", "dim_date", "dim_products"),
    "order-values": (sales.order_value_quantiles, "fact_orders", "dim_products"),
    "best-sellers": (
        catalog.top_products_per_category,
        "fact_orders",
        "dim_date",
        "dim_products",
    ),
    "abc": (catalog.abc_classes, "fact_orders", "dim_products"),
    "discounts": (
        catalog.price_paid_versus_list,
        "fact_orders",
        "dim_date",
        "dim_products",
    ),
    "elasticity": (catalog.price_elasticity, "fact_orders", "dim_products"),
    "imputation-impact": (
        catalog.imputation_revenue_impact,
        "fact_orders",
        "dim_products",
    ),
    "retention": (
        customers.cohort_retention,
        "fact_orders",
        "dim_date",
        "dim_customers",
    ),
    "rfm": (customers.rfm_scores, "fact_orders", "dim_date", "as_of"),
    "reorders": (customers.reorder_intervals, "fact_orders", "dim_date"),
    "bought-together": (affinity.bought_together, "fact_orders"),
    "similar-products": (affinity.similar_products, "fact_orders"),
    "category-sets": (affinity.frequent_category_sets, "fact_orders", "dim_products"),
    "journeys": (affinity.journey_rank, "fact_orders"),
    "double-orders": (duplicates.suspected_double_orders, "fact_orders"),
    "look-alikes": (duplicates.look_alike_customers, "dim_customers"),
    "identities": (duplicates.identity_clusters, "dim_customers", "fact_orders"),
    "volume-alerts": (monitoring.daily_volume_alerts, "fact_orders", "dim_date"),
    "load-delays": (monitoring.load_delays, "fact_orders", "dim_date"),
    "rules": (suggest_rules, "star"),
    "recommendations": (predicting.recommend_products, "star", "as_of"),
    "demand": (predicting.forecast_category_demand, "star", "as_of"),
}

_MODELS = {
    "quantities": predicting.predict_quantities,
    "repeat-purchases": predicting.predict_repeat_purchases,
    "spend": predicting.predict_spend,
    "segments": predicting.segment_buyers,
}

_AS_OF = Option(
    "--as-of",
    type=date.fromisoformat,
    metavar="DAY",
    help="the day to look from; today by default",
)


@command(*WAREHOUSE, REPORTS)
def report(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Write the four standard reports."""
    for name, df in write_reports(open_warehouse(spark, args), args.reports).items():
        print(name)
        show(df)


@command(
    Option(
        "statement", help="over dim_customers, dim_products, dim_date and fact_orders"
    ),
    *WAREHOUSE,
    RESULT,
)
def sql(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Run an ad hoc Spark SQL query against the warehouse."""
    show(open_warehouse(spark, args).sql(args.statement), args.output)


@command(
    Option("name", choices=ANALYSES, metavar="NAME", help="one of: %(choices)s"),
    *WAREHOUSE,
    _AS_OF,
    RESULT,
)
def analyse(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Run an analysis of sales, products, customers or data quality on the warehouse."""
    star = open_warehouse(spark, args).read()
    inputs = {**star, "star": star, "as_of": args.as_of or date.today()}
    analysis, *input_names = ANALYSES[args.name]
    show(analysis(*(inputs[name] for name in input_names)), args.output)


@command(Option("target", choices=_MODELS), *WAREHOUSE, _AS_OF, OUTPUT)
def predict(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Fit a model on the warehouse, save it in model/ and write its predictions to predictions/."""
    star = open_warehouse(spark, args).read()
    as_of = args.as_of or date.today()
    predictions = _MODELS[args.target](star, as_of, files.join(args.output, "model"))
    show(overwrite_table(predictions, files.join(args.output, "predictions")))


@command(PROCESSED, *WAREHOUSE, OUTPUT)
def screen(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Compare the processed zone with warehouse history to detect drift and outlier orders and suggest categories."""
    existing = open_warehouse(spark, args).read()
    staged = read_zone(spark, args.processed)
    fact_table = FACT_ORDERS.name
    product_table = DIM_PRODUCTS.name
    model_path = files.join(args.output, "category_model")
    results = {
        "drift": monitoring.distribution_drift(
            existing[fact_table], staged[fact_table]
        ),
        "order_scores": score_orders(
            staged[fact_table],
            existing[fact_table],
            existing[product_table],
            thresholds=settings.thresholds,
        ),
        "categories": predicting.suggest_categories(
            existing[product_table], staged[product_table], model_path
        ),
    }
    for name, df in results.items():
        print(name)
        show(overwrite_table(df, files.join(args.output, name)))


@command(*WAREHOUSE, OUTPUT)
def export(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Export all orders to wide_orders/ as a denormalised table for dashboards, partitioned by year and month."""
    show(export_wide_orders(open_warehouse(spark, args).read(), args.output))


@command(
    *WAREHOUSE,
    OUTPUT,
    Option("--fraction", type=float, default=0.1, help="share of the customers"),
    SEED,
)
def sample(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Export a subset of the star schema for development, keeping all orders of each sampled customer."""
    show(
        row_counts(
            export_sample(
                open_warehouse(spark, args).read(),
                args.output,
                args.fraction,
                args.seed,
            )
        )
    )


@command(
    Option("name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"),
    folder("tables", "the folder of input tables", required=True),
    RESULT,
)
def query(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    show(all_queries()[args.name](spark, args.tables), args.output)


COMMANDS = (report, sql, analyse, predict, screen, export, sample, query)
