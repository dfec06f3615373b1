"""Catalog tables of the warehouse: the raw layer, the detail layer and the marts.

All tables are external Parquet (or headered CSV for a raw layer of files), so they work in
Spark's built-in catalog as well as in a Hive metastore, and their data lives at a chosen
location under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS_DDL = (
    "event_time STRING, event_type STRING, product_id BIGINT, category_id BIGINT, "
    "category_code STRING, brand STRING, price DOUBLE, user_id BIGINT, user_session STRING"
)

DETAIL_COLUMNS_DDL = (
    "event_time TIMESTAMP, event_type STRING, product_id BIGINT, category_id BIGINT, "
    "category_code STRING, brand STRING, price DOUBLE, user_id BIGINT, user_session STRING, "
    "price_is_illegal INT, dt DATE"
)

MART_DDL = {
    "mart_user_rfm": "user_id BIGINT, recency INT, frequency BIGINT, monetary DOUBLE",
    "mart_funnel_stats": (
        "event_type STRING, session_count BIGINT, user_count BIGINT, dimension STRING, dt DATE, brand STRING"
    ),
    "mart_user_retention": (
        "cohort_date DATE, period INT, retention_count BIGINT, cohort_size BIGINT, retention_rate DOUBLE"
    ),
    "mart_user_clusters": "user_id BIGINT, recency INT, frequency BIGINT, monetary DOUBLE, prediction INT",
}


def quoted(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_database(spark: SparkSession, db: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(db)} LOCATION '{location}'")


def create_layer_tables(spark: SparkSession, db: str, location: str, raw_format: str = "parquet") -> None:
    """Declare, if absent, the raw table (partitioned by dt_month), the detail table
    (partitioned by dt) and the four marts, each at <location>/<table>."""
    create_database(spark, db, location)
    raw_opts = "OPTIONS (header 'true')" if raw_format == "csv" else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(db + '.raw_events')} ({RAW_COLUMNS_DDL}, dt_month STRING) "
        f"USING {raw_format} {raw_opts} PARTITIONED BY (dt_month) LOCATION '{location}/raw_events'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(db + '.detail_events')} ({DETAIL_COLUMNS_DDL}) "
        f"USING parquet PARTITIONED BY (dt) LOCATION '{location}/detail_events'"
    )
    for name, cols in MART_DDL.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quoted(db + '.' + name)} ({cols}) "
            f"USING parquet LOCATION '{location}/{name}'"
        )


def recover_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Register every partition folder of a table in the catalog and list the partitions."""
    spark.catalog.recoverPartitions(table)
    return spark.sql(f"SHOW PARTITIONS {quoted(table)}")


def replace_table(df: DataFrame, table: str) -> None:
    """Replace a catalog table's rows, binding columns by position in the table's order."""
    spark = df.sparkSession
    cols = spark.table(table).columns
    df.select(*cols).write.insertInto(table, overwrite=True)


def read_table(spark: SparkSession, name: str, months: list[str] | None = None) -> DataFrame:
    """A catalog table, optionally only some `dt_month` partitions (the filter prunes
    partitions before any file is listed)."""
    from pyspark.sql import functions as F

    df = spark.table(name)
    if months is not None:
        df = df.where(F.col("dt_month").isin(list(months)))
    return df


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Overwrite a database table with a mart through JDBC. Writes run in parallel, one
    connection per partition; coalesce first to limit connections to the database."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})
