"""Pricing of order lines: base amount, tax rounded to cents, line total."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_TAX_RATE = Decimal("0.08")


def price_order_lines(lines: DataFrame, tax_rate: Decimal | str | float = DEFAULT_TAX_RATE) -> DataFrame:
    """Per line: base = price x quantity - discount, tax = base x rate (2 dp), total = base + tax.

    The discount is an amount, not a rate.  Any NULL input gives NULL for all
    three; negative quantities give negative amounts.
    """
    rate = F.lit(Decimal(str(tax_rate)))
    base = (F.col("unit_price") * F.col("quantity") - F.col("discount")).cast("decimal(18,2)")
    tax = F.round(base * rate, 2).cast("decimal(18,2)")
    return lines.select(
        "order_item_id",
        "order_id",
        base.alias("base_amount"),
        tax.alias("tax"),
        (base + tax).cast("decimal(18,2)").alias("item_total"),
    )
