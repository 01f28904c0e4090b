"""A price board that follows the feed as it lands: the latest price of every item at every premise.

The board also keeps the date before the latest, with its price.  Two dates with
the time their prices landed are all that later rows can be compared with, so the
board is its own state, and neither late rows nor the way rows fall into batches
change what it shows.

Each batch writes a whole new board beside the one before and then notes its
number; readers take the last one noted.  A batch that is repeated after a stop
starts from the same board again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload.functions.conform import cents, price_unstorable
from feedload.operators.selection import with_key_text
from feedload.sources.tables import path_exists, remove_own
from feedload.streaming.catch_up import FEED_SCHEMA

PLACE = ("premise_code", "item_code")
BOARD = (*PLACE, "date", "price", "landed_at", "previous_date", "previous_price")
_WHOLE_DIR = "_whole"


def priced_days(rows: DataFrame) -> DataFrame:
    """Landed rows with a positive, storable price: ``date``, ``landed_at`` and ``price`` of each place, codes as text."""
    kind = rows.schema["price"].dataType
    rows = with_key_text(rows.where(~price_unstorable(F.col("price"), kind))).withColumn("cents", cents(F.col("price"), kind))
    rows = rows.where("cents > 0 and date is not null and landed_at is not null and premise_key is not null and item_key is not null")
    return rows.select(F.col("premise_key").alias("premise_code"), F.col("item_key").alias("item_code"), "date", "landed_at", F.col("cents").alias("price"))


def board_of(days: DataFrame) -> DataFrame:
    """The latest two dates of each place; of a date's prices the one that landed last, the lowest if several did."""
    last = F.max(F.struct("landed_at", (-F.col("price")).alias("minus"))).alias("last")
    recent = Window.partitionBy(*PLACE).orderBy(F.desc("date"))
    daily = days.groupBy(*PLACE, "date").agg(last).withColumn("back", F.row_number().over(recent)).where("back <= 2")
    fields = []
    for back, prefix in ((1, ""), (2, "previous_")):
        there = F.col("back") == back
        fields += [
            F.max(F.when(there, F.col("date"))).alias(f"{prefix}date"),
            F.max(F.when(there, F.col("last.landed_at"))).alias(f"{prefix}landed_at"),
            F.max(F.when(there, (-F.col("last.minus")).cast("decimal(10,2)"))).alias(f"{prefix}price"),
        ]
    return daily.groupBy(*PLACE).agg(*fields)


def days_of(board: DataFrame) -> DataFrame:
    """A board's dates as rows again, to be compared with later ones."""
    before = board.where("previous_date is not null").select(*PLACE, *[F.col(f"previous_{c}").alias(c) for c in ("date", "landed_at", "price")])
    return board.select(*PLACE, "date", "landed_at", "price").unionByName(before)


def _last_whole(spark: SparkSession, location: str, before: int | None = None) -> int | None:
    if not path_exists(spark, f"{location}/{_WHOLE_DIR}"):
        return None
    noted = spark.read.schema("batch long").parquet(f"{location}/{_WHOLE_DIR}")
    return noted.where(F.lit(True) if before is None else F.col("batch") < before).agg(F.max("batch")).first()[0]


def read_board(spark: SparkSession, location: str) -> DataFrame | None:
    """The last whole board, or None before the first."""
    batch = _last_whole(spark, location)
    return None if batch is None else spark.read.parquet(f"{location}/board-{batch}").select(*BOARD)


def stream_latest_prices(
    spark: SparkSession, landing: str, location: str, *, schema: T.StructType = FEED_SCHEMA, max_files_per_trigger: int | None = None
) -> None:
    """Bring the board at ``location`` up to date with everything landed so far, then stop (``availableNow``).

    Boards that this call wrote and two later ones have replaced are removed.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    written: list[str] = []

    def update(rows: DataFrame, batch: int) -> None:
        days, before = priced_days(rows), _last_whole(spark, location, before=batch)
        if before is not None:
            days = days.unionByName(days_of(spark.read.parquet(f"{location}/board-{before}")))
        path = f"{location}/board-{batch}"
        board_of(days).write.mode("overwrite").parquet(path)
        spark.createDataFrame([(batch,)], "batch long").coalesce(1).write.mode("append").parquet(f"{location}/{_WHOLE_DIR}")
        written.append(path)
        if len(written) > 2:
            remove_own(spark, written.pop(0))

    query = reader.parquet(landing).writeStream.foreachBatch(update).option("checkpointLocation", f"{location}/_checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()


#: The board once every landed row is processed.
LATEST_PRICES_SQL = """
WITH counted AS (
  SELECT CAST(premise_code AS VARCHAR) AS premise_code, CAST(item_code AS VARCHAR) AS item_code, date, landed_at,
    CAST(round(price, 2) AS DECIMAL(10, 2)) AS price
  FROM price_feed WHERE NOT isnan(price) AND round(price, 2) > 0 AND round(price, 2) < 100000000
    AND date IS NOT NULL AND premise_code IS NOT NULL AND item_code IS NOT NULL),
daily AS (
  SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY premise_code, item_code, date ORDER BY landed_at DESC, price) = 1)
SELECT premise_code, item_code, date, price, landed_at, lead(date) OVER place AS previous_date, lead(price) OVER place AS previous_price
FROM daily WINDOW place AS (PARTITION BY premise_code, item_code ORDER BY date DESC)
QUALIFY row_number() OVER place = 1
"""
