"""Typed readers for the coupon logs and the split plan.

Parquet tables are read with a fixed schema so that every job sees the same
types. CSV exports of the same logs (header row, ``'null'`` for missing
values, ``yyyyMMdd`` dates) bind columns by position to the same schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from couponcraft.sources.csv_records import csv_records

OFFLINE_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("merchant_id", LongType()),
        StructField("coupon_id", LongType()),
        StructField("discount_rate", StringType()),
        StructField("distance", IntegerType()),
        StructField("date_received", DateType()),
        StructField("date", DateType()),
    ]
)

TEST_SCHEMA = StructType([f for f in OFFLINE_SCHEMA.fields if f.name != "date"])

ONLINE_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("merchant_id", LongType()),
        StructField("action", IntegerType()),
        StructField("coupon_id", StringType()),
        StructField("discount_rate", StringType()),
        StructField("date_received", DateType()),
        StructField("date", DateType()),
        StructField("logged_at", TimestampNTZType()),
    ]
)

# The online CSV export of the logs carries no arrival time.
ONLINE_CSV_SCHEMA = StructType([f for f in ONLINE_SCHEMA.fields if f.name != "logged_at"])

SPLIT_PLAN_SCHEMA = StructType(
    [
        StructField("split_id", LongType()),
        StructField("feature_from", DateType()),
        StructField("feature_to", DateType()),
        StructField("label_from", DateType()),
        StructField("label_to", DateType()),
        StructField("online_from", DateType()),
        StructField("online_to", DateType()),
        StructField("label_source", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "offline_log": OFFLINE_SCHEMA,
    "test_log": TEST_SCHEMA,
    "online_log": ONLINE_SCHEMA,
    "split_plan": SPLIT_PLAN_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the four project tables from ``data_dir`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Columns bound by position. One large file is read by several tasks."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    options = {"nullValue": "null", "dateFormat": "yyyyMMdd", "escape": '"', "mode": "PERMISSIVE"}
    return csv_records(spark, path).select(F.from_csv("value", columns, options).alias("row")).select("row.*")


def read_offline_csv(spark: SparkSession, path: str) -> DataFrame:
    """Offline log CSV: seven columns bound by position, ``'null'`` as missing."""
    return _read_csv(spark, path, OFFLINE_SCHEMA)


def read_test_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows-to-score CSV: the offline columns without ``date``."""
    return _read_csv(spark, path, TEST_SCHEMA)


def read_online_csv(spark: SparkSession, path: str) -> DataFrame:
    """Online action CSV: seven columns with ``action`` in place of ``distance``."""
    return _read_csv(spark, path, ONLINE_CSV_SCHEMA)


@dataclass(frozen=True)
class Tables:
    """The inputs of every job: three logs and the split plan."""

    offline: DataFrame
    online: DataFrame
    test: DataFrame
    plan: DataFrame


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Lazily bind the four project tables found in ``data_dir``."""
    return Tables(
        offline=read_table(spark, data_dir, "offline_log"),
        online=read_table(spark, data_dir, "online_log"),
        test=read_table(spark, data_dir, "test_log"),
        plan=read_table(spark, data_dir, "split_plan"),
    )


def import_logs(spark: SparkSession, files: dict[str, str], out_dir: str, plan: DataFrame | None = None) -> None:
    """Write CSV exports as the typed tables that every job reads.

    ``files`` maps ``offline_log``, ``test_log`` and ``online_log`` to the path
    of their export, a file or a folder of files. The split plan is written
    beside them if given.
    """
    readers = {"offline_log": read_offline_csv, "test_log": read_test_csv, "online_log": read_online_csv}
    for name, path in files.items():
        readers[name](spark, path).write.mode("overwrite").parquet(table_path(out_dir, name))
    if plan is not None:
        plan.write.mode("overwrite").parquet(table_path(out_dir, "split_plan"))


def all_log_rows(tables: Tables) -> DataFrame:
    """The rows of the three logs in one table, named by ``log``; columns that a log lacks are NULL."""
    logs = {"offline_log": tables.offline, "test_log": tables.test, "online_log": tables.online.drop("logged_at")}
    named = [t.withColumn("coupon_id", F.col("coupon_id").cast("string")).withColumn("log", F.lit(n)) for n, t in logs.items()]
    offline, test, online = named
    return offline.unionByName(test, allowMissingColumns=True).unionByName(online, allowMissingColumns=True).select(
        "log", "user_id", "merchant_id", "action", "coupon_id", "discount_rate", "distance", "date_received", "date"
    )
