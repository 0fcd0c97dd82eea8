"""Typed reads of the circulation tables.

Every table has a fixed schema; nothing is inferred. A read checks that each
column exists with a type that converts safely, and casts with ANSI rules, so
a missing column, a wrong type or a value that does not fit fails the job
instead of turning into nulls.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanshelf.session import new_work_dir, remove_work_dir, run_concurrently

LONG, INT, STR = T.LongType(), T.IntegerType(), T.StringType()
DATE, NTZ = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "copies": _schema(
        ("itemnumber", LONG), ("biblionumber", LONG), ("barcode", STR), ("homebranch", STR),
        ("holdingbranch", STR), ("itype", STR), ("itemcallnumber", STR), ("itemlost", INT),
        ("damaged", INT), ("notforloan", INT), ("onloan", DATE), ("deleted_on", DATE),
        ("timestamp", NTZ)),
    "biblioitems": _schema(
        ("biblioitemnumber", LONG), ("biblionumber", LONG), ("isbn", STR), ("itemtype", STR),
        ("publicationyear", INT), ("deleted_on", DATE), ("timestamp", NTZ)),
    "reserves": _schema(
        ("reserve_id", LONG), ("borrowernumber", LONG), ("reservedate", DATE),
        ("biblionumber", LONG), ("branchcode", STR), ("itemnumber", LONG), ("found", STR),
        ("priority", INT)),
    "branchtransfers": _schema(
        ("branchtransfer_id", LONG), ("itemnumber", LONG), ("datesent", NTZ),
        ("frombranch", STR), ("tobranch", STR), ("datearrived", NTZ), ("comments", STR)),
    "issues": _schema(
        ("issue_id", LONG), ("borrowernumber", LONG), ("itemnumber", LONG), ("date_due", NTZ),
        ("branchcode", STR), ("issuedate", NTZ), ("renewals", INT)),
    "old_issues": _schema(
        ("issue_id", LONG), ("borrowernumber", LONG), ("itemnumber", LONG), ("date_due", NTZ),
        ("branchcode", STR), ("returndate", NTZ), ("issuedate", NTZ), ("renewals", INT)),
    "stored_records": _schema(("biblionumber", LONG), ("doc", STR)),
    "store_meta": _schema(("meta_key", STR), ("unix_seconds", LONG)),
    "graph_triples": _schema(
        ("subject", STR), ("predicate", STR), ("object", STR), ("datatype", STR), ("lang", STR)),
    "record_requests": _schema(
        ("received_at", NTZ), ("remote_addr", STR), ("method", STR), ("path", STR)),
    "delivery_results": _schema(
        ("delivery_id", LONG), ("cycle", NTZ), ("kind", STR), ("biblionumber", LONG), ("sent_at", NTZ),
        ("http_status", INT), ("error", STR)),
}

# The six tables a refresh cycle reads from the library system.
CIRCULATION_TABLES = ("copies", "biblioitems", "reserves", "branchtransfers", "issues", "old_issues")

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _convertible(found: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(found, type(wanted)):
        return True
    if isinstance(wanted, _INTEGRAL):  # the ANSI cast below fails on any value out of range
        return isinstance(found, _INTEGRAL) or isinstance(found, T.DecimalType) and found.scale == 0
    return False


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the columns of table ``name`` from ``df`` with their fixed types."""
    schema = SCHEMAS[name]
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    wrong = [f"{f.name}: {present[f.name].simpleString()}" for f in schema.fields
             if not _convertible(present[f.name], f.dataType)]
    if wrong:
        raise TypeError(f"table {name} has columns of the wrong type: {wrong}")
    return df.select([
        (F.col(f.name) if present[f.name] == f.dataType else F.col(f.name).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` from Parquet at ``path`` with its fixed schema."""
    return conform(spark.read.parquet(path), name)


@dataclass(frozen=True)
class Circulation:
    """The six source tables of one cycle."""

    copies: DataFrame
    biblioitems: DataFrame
    reserves: DataFrame
    branchtransfers: DataFrame
    issues: DataFrame
    old_issues: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in CIRCULATION_TABLES}


def read_circulation(spark: SparkSession, folder: str) -> Circulation:
    """The six source tables, each ``<folder>/<name>.parquet``."""
    return Circulation(**{name: read_table(spark, table_path(folder, name), name)
                          for name in CIRCULATION_TABLES})


def land_circulation(spark: SparkSession, source_folder: str, landing_folder: str) -> Circulation:
    """Copy the six source tables, typed, into ``landing_folder`` and read them back.

    All later steps of a cycle read only this landed copy, so they see one
    consistent state even if the source keeps changing. Each table is written
    to a new folder; a failed read or write raises before the cycle uses any
    of it, and earlier landed sets are never touched.
    """
    source = read_circulation(spark, source_folder)
    run_concurrently([
        (lambda df=df, name=name: df.write.mode("errorifexists").parquet(table_path(landing_folder, name)))
        for name, df in source.as_dict().items()])
    return read_circulation(spark, landing_folder)


@contextmanager
def landed_circulation(spark: SparkSession, source_folder: str) -> Iterator[Circulation]:
    """The source tables, landed for the length of a ``with`` block and removed after it, also if it fails."""
    landing = new_work_dir(spark, "landed")
    try:
        yield land_circulation(spark, source_folder, landing)
    finally:
        remove_work_dir(spark, landing)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
