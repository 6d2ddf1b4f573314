"""Declared schemas of the project's tables, and batch and stream readers.

Every table is one Parquet dataset named ``<name>.parquet`` under a root
folder.  Reading with a declared schema (instead of inferring one) keeps a job
from silently changing types when a file is rewritten, and lets the streaming
readers start without touching the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "access_log": T.StructType(
        [
            T.StructField("req_id", T.LongType()),
            T.StructField("log_time", T.TimestampType()),
            T.StructField("ip", T.StringType()),
            T.StructField("host", T.StringType()),
            T.StructField("path", T.StringType()),
            T.StructField("user_agent", T.StringType()),
            T.StructField("referer", T.StringType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("bytes", T.LongType()),
        ]
    ),
    "ip_ranges": T.StructType(
        [
            T.StructField("range_id", T.LongType()),
            T.StructField("start_text", T.StringType()),
            T.StructField("end_text", T.StringType()),
            T.StructField("start_ip", T.LongType()),
            T.StructField("end_ip", T.LongType()),
            T.StructField("continent", T.StringType()),
            T.StructField("country", T.StringType()),
            T.StructField("province", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("isp", T.StringType()),
            T.StructField("area_code", T.StringType()),
            T.StructField("country_code", T.StringType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("lat", T.DoubleType()),
        ]
    ),
    "course_visits": T.StructType(
        [
            T.StructField("visited_at", T.TimestampType()),
            T.StructField("url", T.StringType()),
        ]
    ),
    "text_lines": T.StructType(
        [
            T.StructField("line_no", T.LongType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "movies": T.StructType(
        [
            T.StructField("movie_id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("genres", T.StringType()),
        ]
    ),
    "movie_users": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("gender", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("occupation", T.IntegerType()),
            T.StructField("zip_code", T.StringType()),
        ]
    ),
    "movie_ratings": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("movie_id", T.LongType()),
            T.StructField("rating", T.IntegerType()),
            T.StructField("rated_at", T.TimestampType()),
        ]
    ),
    "staff_roster": T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("works", T.IntegerType()),
        ]
    ),
    "employees": T.StructType(
        [
            T.StructField("emp_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("job", T.StringType()),
            T.StructField("hire_date", T.StringType()),
            T.StructField("sale", T.IntegerType()),
            T.StructField("money", T.IntegerType()),
            T.StructField("dept", T.StringType()),
        ]
    ),
    "rating_lines": T.StructType(
        [
            T.StructField("line_no", T.LongType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("props", T.StringType()),
        ]
    ),
    "embeddings": T.StructType(
        [
            T.StructField("vec_id", T.LongType()),
            T.StructField("embedding", T.ArrayType(T.FloatType())),
            T.StructField("label", T.IntegerType()),
        ]
    ),
    "lineitem": T.StructType(
        [
            T.StructField("l_orderkey", T.LongType()),
            T.StructField("l_extendedprice", T.DoubleType()),
            T.StructField("l_discount", T.DoubleType()),
        ]
    ),
    "orders": T.StructType(
        [
            T.StructField("o_orderkey", T.LongType()),
            T.StructField("o_custkey", T.LongType()),
            T.StructField("o_orderdate", T.TimestampType()),
        ]
    ),
    "customer": T.StructType(
        [
            T.StructField("c_custkey", T.LongType()),
            T.StructField("c_nationkey", T.IntegerType()),
        ]
    ),
    "nation": T.StructType(
        [
            T.StructField("n_nationkey", T.IntegerType()),
            T.StructField("n_name", T.StringType()),
            T.StructField("n_regionkey", T.IntegerType()),
        ]
    ),
    "region": T.StructType(
        [
            T.StructField("r_regionkey", T.IntegerType()),
            T.StructField("r_name", T.StringType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of table ``name`` from a landing ``folder``.

    Every new Parquet file in ``folder`` whose name matches ``file_glob``
    (by default any file named after the table) becomes input of a
    micro-batch.  Offsets live in the query's checkpoint, so a restarted query
    neither skips nor repeats a file.
    """
    glob = file_glob or f"{name}*.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
