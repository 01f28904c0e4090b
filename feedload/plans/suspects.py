"""Prices that are probably typing errors, told by comparing them with the item's usual price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedload.functions.conform import cents, price_unstorable
from feedload.operators.selection import KEY, with_key_text
from feedload.spec import FEED_COLUMNS

#: Prices more than this many times above or below the usual one are suspect.
FACTOR = 5
#: Room for the rounding of binary fractions, so that a price exactly at a limit isn't suspect.
ROUNDING = 1e-12


def typical_prices(rows: DataFrame) -> DataFrame:
    """Per item the median of its positive, finite prices, the lower of the middle two if their number is even.

    Equal prices are counted before they are put in order, so an item's share of that
    work is its different prices, however many premises report it.
    """
    infinite = F.lit(float("inf"))
    counts = rows.where((F.col("price") > 0) & (F.col("price") < infinite)).groupBy("item_code", "price").count()
    item = Window.partitionBy("item_code")
    upto = F.sum("count").over(item.orderBy("price"))
    halves = counts.withColumns({"upto": upto, "total": F.sum("count").over(item)}).where("2 * upto >= total")
    return halves.groupBy("item_code").agg(F.min("price").alias("typical_price"))


def suspect_prices(feed: DataFrame, facts: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Distinct observations with a price that is not positive and finite, or ``factor`` times off the usual one.

    ``stored`` says whether ``facts`` holds the observation with this very price.  Rows that
    lack a date, a code or a price take no part.
    """
    complete = F.lit(True)
    for name in FEED_COLUMNS:
        complete = complete & F.col(name).isNotNull()
    rows = feed.where(complete & ~F.isnan("price")).select(*FEED_COLUMNS).distinct()
    price, typical = F.col("price"), F.col("typical_price")
    high, low = price > factor * typical * (1 + ROUNDING), price * factor * (1 + ROUNDING) < typical
    off = (price <= 0) | (price == float("inf")) | F.coalesce(high | low, F.lit(False))
    found = with_key_text(rows.join(typical_prices(rows), "item_code", "left").where(off))
    kind = feed.schema["price"].dataType
    found = found.withColumn("cents", F.when(~price_unstorable(price, kind), cents(price, kind)))
    held = facts.select("date", F.col("premise_code").alias("premise_key"), F.col("item_code").alias("item_key"), F.col("price").alias("cents"))
    held = held.where("cents is not null").distinct().withColumn("stored", F.lit(True))
    return found.join(held, [*KEY, "cents"], "left").select(*FEED_COLUMNS, "typical_price", F.coalesce("stored", F.lit(False)).alias("stored"))


SUSPECT_PRICES_SQL = """
WITH observed AS (
  SELECT DISTINCT date, premise_code, item_code, price FROM price_feed
  WHERE date IS NOT NULL AND premise_code IS NOT NULL AND item_code IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
typical AS (
  SELECT item_code, quantile_disc(price, 0.5) AS typical_price FROM observed WHERE price > 0 AND NOT isinf(price) GROUP BY item_code)
SELECT o.date, o.premise_code, o.item_code, o.price, typical_price, EXISTS (
    SELECT 1 FROM price_facts f WHERE f.date = o.date AND f.premise_code = CAST(o.premise_code AS VARCHAR)
      AND f.item_code = CAST(o.item_code AS VARCHAR) AND CAST(f.price AS DOUBLE) = round(o.price, 2)) AS stored
FROM observed o LEFT JOIN typical t ON t.item_code = o.item_code
WHERE o.price <= 0 OR isinf(o.price) OR o.price > 5 * typical_price + 1e-9 OR 5 * o.price + 1e-9 < typical_price
"""
