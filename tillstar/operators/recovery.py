"""Recovery of rejected orders whose values are malformed but unambiguous.

Cleaning is intentionally strict, so recovered orders are never loaded automatically. The result shows their monetary
value and includes the fact columns, so it can be loaded after manual review.
"""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, regexp_replace, trim, when

from tillstar.operators.cleaning import clean_orders, parse_orders
from tillstar.operators.joins import lookup
from tillstar.operators.star import select_order_facts
from tillstar.schema import RAW_COLUMNS
from tillstar.settings import CleaningSettings
from tillstar.sources.scratch import materialize

# Per-column (pattern, replacement) pairs that fix unambiguous formatting errors.
_REPAIR_PATTERNS = {
    "order_date": [(r"[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?\z", "")],
    "quantity": [(r"^([+-]?[0-9]+)\.0*\z", "$1")],
    # A comma followed by three digits could be a thousands separator, so it is left unchanged.
    "unit_price_at_order": [
        (r"^\$([0-9])", "$1"),
        (r"^([0-9]+),([0-9]{1,2})\z", "$1.$2"),
    ],
}


def recover_orders(
    raw_df: DataFrame, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Return the facts rejected only for fixable formatting errors, with the original defect in ``rejected_for``.

    Dates may be padded with spaces, include a time, lack leading zeros or use ``yyyyMMdd``. Quantities may
    end in ``.0``, and prices may have a dollar sign or a decimal comma. Orders with no ID, or with a valid
    duplicate in the input, are not recovered.
    """
    cleaning = replace(cleaning, strict=False)
    rejected_df = parse_orders(raw_df, cleaning).dropna(subset=["order_id", "defect"])
    repaired_df = _repair_formats(
        rejected_df.select(*RAW_COLUMNS["orders"], col("defect").alias("rejected_for"))
    )
    recovered_df = materialize(
        select_order_facts(
            clean_orders(repaired_df, _with_lenient_dates(cleaning)), "rejected_for"
        ),
        "recovered",
    )

    matching_orders = parse_orders(
        lookup(raw_df, recovered_df.select("order_id"), ["order_id"]), cleaning
    )
    validity_df = matching_orders.groupBy("order_id").agg(
        bool_or(col("defect").isNull()).alias("usable")
    )
    return recovered_df.join(validity_df.filter("usable"), "order_id", "left_anti")


def _repair_formats(orders: DataFrame) -> DataFrame:
    repaired_columns = {}
    for name, repairs in _REPAIR_PATTERNS.items():
        text = trim(name)
        for pattern, replacement in repairs:
            text = regexp_replace(text, pattern, replacement)
        # Leave space-only values malformed. An empty string would be treated as missing and imputed.
        repaired_columns[name] = when(text != "", text).otherwise(col(name))
    return orders.withColumns(repaired_columns)


def _with_lenient_dates(cleaning: CleaningSettings) -> CleaningSettings:
    unpadded_formats = [
        re.sub(r"\b([Md])\1\b", r"\1", date_format)
        for date_format in cleaning.date_formats
    ]
    return replace(cleaning, date_formats=(*unpadded_formats, "yyyyMMdd"))
