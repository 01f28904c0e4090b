"""Stored tables: create if absent, scan, append and replace.

Tables are plain Parquet folders addressed by location (any Hadoop URI).

* A fact table is partitioned by ``data_month`` (``yyyy-MM`` of its date
  column).  Readers never see that column; callers that know the date range
  they need pass it, and the scan then prunes partitions and row groups.
* Below its month, each load writes to a folder named after it.  A load that is
  written again replaces its own rows there and no others, so an append that
  stopped halfway is simply repeated, with or without a key.
* The load log is one small unpartitioned folder.
* ``ensure_table`` stores the schema of a new, empty table in a ``_schema``
  sub-folder, which Spark's readers skip because its name starts with ``_``.
* ``extend_table`` creates a table on top of another one: scans read both,
  new rows go to the new table only.
* ``leave_out`` takes one load's rows out of all scans by noting its name in a
  ``_left_out`` sub-folder; no file of the table is touched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload.functions.calendar import parse_day, year_month
from feedload.spec import LOAD_PARTITION, MONTH_PARTITION, TableSpec

_SCHEMA_DIR = "_schema"
_BASE_DIR = "_base"
_LEFT_OUT_DIR = "_left_out"


def _missing_path(err: AnalysisException) -> bool:
    condition = None
    for getter in ("getCondition", "getErrorClass"):
        if hasattr(err, getter):
            try:
                condition = getattr(err, getter)()
            except Exception:
                condition = None
            if condition:
                break
    return condition == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether anything exists at ``location``, asked of the cluster's file system.

    One metadata call to the Hadoop file system of the location's scheme, so
    the cost does not grow with the number of files under it.  Without a JVM
    gateway (a remote session) it falls back to resolving a scan of the path,
    which fails fast for a path that does not exist.
    """
    jvm = getattr(spark, "_jvm", None)
    jsc = getattr(spark.sparkContext, "_jsc", None) if jvm is not None else None
    if jvm is not None and jsc is not None:
        path = jvm.org.apache.hadoop.fs.Path(location)
        return bool(path.getFileSystem(jsc.hadoopConfiguration()).exists(path))
    try:
        spark.read.format("binaryFile").option("pathGlobFilter", "_none_").load(location)
        return True
    except AnalysisException as err:
        if _missing_path(err):
            return False
        raise


def _stored_schema(spec: TableSpec) -> T.StructType:
    if not spec.partitioned:
        return spec.schema
    return T.StructType(spec.schema.fields + [T.StructField(c, T.StringType()) for c in (MONTH_PARTITION, LOAD_PARTITION)])


def table_schema(spark: SparkSession, location: str, spec: TableSpec) -> T.StructType:
    """Schema of the table as stored: from its data files, else from its ``_schema``."""
    try:
        schema = spark.read.parquet(location).schema
        return T.StructType([f for f in schema.fields if f.name not in (MONTH_PARTITION, LOAD_PARTITION)])
    except AnalysisException as err:
        if _missing_path(err):
            raise
    try:
        return spark.read.parquet(f"{location}/{_SCHEMA_DIR}").schema
    except AnalysisException:
        return spec.schema


def ensure_table(spark: SparkSession, location: str, spec: TableSpec) -> bool:
    """Create an empty table at ``location`` unless one exists; True if created.

    An existing table keeps its files, rows and schema.
    """
    if path_exists(spark, location):
        return False
    empty = spark.createDataFrame([], spec.schema)
    empty.coalesce(1).write.mode("errorifexists").parquet(f"{location}/{_SCHEMA_DIR}")
    return True


def extend_table(spark: SparkSession, location: str, base: str, spec: TableSpec) -> None:
    """Create a table at ``location`` that starts with the rows of the Parquet table at ``base``.

    Nothing is copied: the new table keeps the address of ``base``, scans read
    both places and writes go to ``location`` alone.
    """
    columns = spark.read.parquet(base).select(*spec.names).schema
    spark.createDataFrame([], columns).coalesce(1).write.parquet(f"{location}/{_SCHEMA_DIR}")
    spark.createDataFrame([(base,)], "location string").coalesce(1).write.parquet(f"{location}/{_BASE_DIR}")


def extends_another(spark: SparkSession, location: str) -> bool:
    """Whether the table at ``location`` starts from the rows of another one."""
    return path_exists(spark, f"{location}/{_BASE_DIR}")


def read_parts(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """A fact table's rows with the month and the load whose folder holds them."""
    return _standing(spark, location, spark.read.schema(_stored_schema(spec)).parquet(location))


def leave_out(spark: SparkSession, location: str, load: str) -> None:
    """Leave a load's rows out of the table from now on."""
    spark.createDataFrame([(load,)], "load string").coalesce(1).write.mode("append").parquet(f"{location}/{_LEFT_OUT_DIR}")


def _standing(spark: SparkSession, location: str, rows: DataFrame) -> DataFrame:
    """Rows of the loads that were not left out; their folders are not even read."""
    if not path_exists(spark, f"{location}/{_LEFT_OUT_DIR}"):
        return rows
    # One name for each load that somebody took back.
    names = [r.load for r in spark.read.parquet(f"{location}/{_LEFT_OUT_DIR}").distinct().collect()]
    return rows.where(~F.col(LOAD_PARTITION).isin(names))


def replace_parts(rows: DataFrame, location: str) -> None:
    """Put rows from ``read_parts`` in place of all rows of the same months and loads."""
    out = rows.hint("rebalance", MONTH_PARTITION, LOAD_PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    out.partitionBy(MONTH_PARTITION, LOAD_PARTITION).parquet(location)


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a working folder; only for one that the calling run made itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _between(df: DataFrame, spec: TableSpec, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """Rows of a date range, by month folder too where the table has them."""
    months = MONTH_PARTITION in df.columns
    if lo is not None:
        df = df.where(F.col(spec.date_col) >= F.lit(lo))
        df = df.where(F.col(MONTH_PARTITION) >= F.lit(lo.strftime("%Y-%m"))) if months else df
    if hi is not None:
        df = df.where(F.col(spec.date_col) <= F.lit(hi))
        df = df.where(F.col(MONTH_PARTITION) <= F.lit(hi.strftime("%Y-%m"))) if months else df
    return df.select(*spec.names)


def _months_between(lo: dt.date, hi: dt.date) -> list[str]:
    out, y, m = [], lo.year, lo.month
    while (y, m) <= (hi.year, hi.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


#: A date range spanning at most this many months is read by listing only
#: its month folders; wider ranges list the table and prune by partition filter.
LIST_MONTHS_LIMIT = 36


def read_table(
    spark: SparkSession,
    location: str,
    spec: TableSpec,
    lo: dt.date | str | None = None,
    hi: dt.date | str | None = None,
    but: str | None = None,
) -> DataFrame:
    """Scan a stored table, optionally only data dates ``lo`` through ``hi`` or without the load ``but``.

    With both bounds on a fact table, only the month folders of the range are
    listed (a catch-up touches a few months of a table holding years), and
    the dates become a pushed-down range filter.  Otherwise the table is
    listed once and the bounds become partition filters.  Raises
    ``AnalysisException`` (``PATH_NOT_FOUND``) if the table does not exist.
    """
    lo = parse_day(lo) if lo is not None else None
    hi = parse_day(hi) if hi is not None else None
    reader = spark.read.schema(_stored_schema(spec))
    months = _months_between(lo, hi) if (spec.partitioned and lo and hi and lo <= hi) else None
    if months is not None and len(months) <= LIST_MONTHS_LIMIT:
        if not path_exists(spark, location):
            df = reader.parquet(location)
        else:
            folders = [f"{location.rstrip('/')}/{MONTH_PARTITION}={m}" for m in months]
            folders = [f for f in folders if path_exists(spark, f)]
            if folders:
                df = reader.option("basePath", location).parquet(*folders)
            else:
                df = spark.createDataFrame([], _stored_schema(spec))
    else:
        df = reader.parquet(location)
    if spec.partitioned:
        df = _standing(spark, location, df)
    if but is not None and spec.partitioned:
        df = df.where(F.col(LOAD_PARTITION) != but)
    rows = _between(df, spec, lo, hi)
    if spec.partitioned and extends_another(spark, location):
        base = spark.read.parquet(f"{location}/{_BASE_DIR}").first().location
        rows = _between(spark.read.parquet(base), spec, lo, hi).unionByName(rows)
    return rows


def read_keys(
    spark: SparkSession,
    location: str,
    spec: TableSpec,
    lo: dt.date | str | None = None,
    hi: dt.date | str | None = None,
    but: str | None = None,
) -> DataFrame:
    """Only the key columns of a stored table, pruned to a date range."""
    return read_table(spark, location, spec, lo, hi, but).select(*spec.key)


def write_load(df: DataFrame, location: str, date_col: str, load: str) -> None:
    """Write a load's rows to its folders below their months, in place of what it wrote there before.

    ``rebalance`` lets adaptive execution cut a large month into files of the
    advisory size and merge tiny ones.
    """
    out = df.withColumns({MONTH_PARTITION: year_month(date_col), LOAD_PARTITION: F.lit(load)}).hint("rebalance", MONTH_PARTITION)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(MONTH_PARTITION, LOAD_PARTITION).parquet(location)


def append_rows(df: DataFrame, location: str, spec: TableSpec, load: str | None = None) -> None:
    """Append rows, already in stored form, to a table, as the load of that name or a new one."""
    out = df.select(*spec.names)
    if spec.partitioned:
        write_load(out, location, spec.date_col, load or uuid.uuid4().hex)
    else:
        out.write.mode("append").parquet(location)


def replace_table(spark: SparkSession, staged_location: str, location: str, spec: TableSpec) -> None:
    """Overwrite a small, unpartitioned table with the rows staged at ``staged_location``.

    The plan reads only the staged copy, never the table it overwrites, so
    a failure part-way can be repaired by running this again.
    """
    staged = spark.read.schema(spec.schema).parquet(staged_location)
    staged.select(*spec.names).coalesce(1).write.mode("overwrite").parquet(location)
