"""Idempotent, incremental loading of date-partitioned feeds into keyed tables, on Spark.

A feed publishes one Parquet file per calendar month; the loaders append only
observations whose key is not stored yet and keep a load log per data date.
See ``plans.pipelines`` for the loaders and ``plans.reports`` for the audits.
"""

from feedload.errors import LoadError, LoadRejected
from feedload.spec import LOAD_LOG, PRICE, PRICE_KEYLESS, TableSpec

__all__ = ["LoadError", "LoadRejected", "LOAD_LOG", "PRICE", "PRICE_KEYLESS", "TableSpec"]
