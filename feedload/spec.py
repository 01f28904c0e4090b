"""Table specifications: target schemas, keys and the date column.

A load always writes into one of two kinds of table:

* a **fact table** holding one observation per row, optionally keyed; the
  price table keyed by ``(date, premise_code, item_code)`` is the default;
* a **load log** holding one mutable row per data date.

Both are plain Parquet folders.  Fact tables are partitioned by a month
column derived from the date column and by load, which ``sources.tables``
hides from readers.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

#: Hidden partition column of fact tables: ``yyyy-MM`` of the date column.
MONTH_PARTITION = "data_month"
#: Hidden partition column below it: the name of the load that wrote the rows.
LOAD_PARTITION = "data_load"


@dataclass(frozen=True)
class TableSpec:
    """What a load needs to know about its target.

    ``schema`` is the stored schema, in insert order; ``key`` names the
    columns that identify an observation; ``date_col`` is the data date
    used for partitioning and for the load log; ``enforce_key`` says
    whether the key is a primary key (unique, never null) or only the
    columns the deduplicating loaders compare on.
    """

    schema: T.StructType
    key: tuple[str, ...]
    date_col: str
    enforce_key: bool = True
    partitioned: bool = True

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def code_cols(self) -> tuple[str, ...]:
        """Key columns other than the date column."""
        return tuple(c for c in self.key if c != self.date_col)

    def keyless(self) -> "TableSpec":
        return replace(self, enforce_key=False)

    def keyed(self) -> "TableSpec":
        return replace(self, enforce_key=True)


PRICE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("premise_code", T.StringType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("processed_date", T.DateType()),
        T.StructField("processed_at", T.TimestampNTZType()),
        T.StructField("file_url", T.StringType()),
        T.StructField("records_loaded", T.IntegerType()),
    ]
)

#: The keyed price table.
PRICE = TableSpec(PRICE_SCHEMA, ("date", "premise_code", "item_code"), "date", True)
#: The same table declared without a key.
PRICE_KEYLESS = PRICE.keyless()
#: The load log, keyed by data date.
LOAD_LOG = TableSpec(LOG_SCHEMA, ("processed_date",), "processed_date", True, False)

#: Columns of a monthly feed row as read from a file, plus its lineage.
FEED_COLUMNS = ("date", "premise_code", "item_code", "price")
SOURCE_MONTH = "source_month"

#: The largest absolute value DECIMAL(10,2) can hold is just below this.
PRICE_LIMIT = 100_000_000

#: First data date the loaders consider when nothing else is known.
DEFAULT_START = "2022-01-01"
