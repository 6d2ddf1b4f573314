"""Reading corpus tables and cutting lineage in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.session import checkpoint_root
from quarry.sources.tables import table_path


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root``; scans read only the columns used later."""
    return spark.read.parquet(table_path(root, name))


def whole_text(column: str = "text") -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder, which
    every executor reaches, so later steps survive lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def map_frames(df: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` that keeps large integers exact where a column also holds nulls,
    which pandas would otherwise turn into floating-point numbers."""
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in run(batch.to_pandas(integer_object_nulls=True) for batch in batches):
            yield pa.RecordBatch.from_pandas(frame, schema=arrow, preserve_index=False)

    return df.mapInArrow(convert, schema)
