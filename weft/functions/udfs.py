"""The user-function surface: SQL functions, vector columns, and map functions with a shipped side file."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """A temporary SQL function whose body is a SQL expression; it runs inside the JVM like a built-in.

    Example: ``register_sql_function(spark, "to_upper", "s STRING", "STRING", "upper(s)")``.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_python_function(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                             returns: str) -> None:
    """Register a vectorised (Arrow-batched) Python function callable from SQL and DataFrames."""
    from pyspark.sql.functions import pandas_udf

    def run(values):
        return fn(values)

    run.__annotations__ = {"values": pd.Series, "return": pd.Series}
    spark.udf.register(name, pandas_udf(run, returns))


def vector_columns(df: DataFrame, cols: Sequence[str], name: str = "features") -> DataFrame:
    """Assemble numeric columns into an ML vector and expose it as ``array<double>`` and as text."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    assembled = VectorAssembler(inputCols=list(cols), outputCol=f"{name}_vec", handleInvalid="keep").transform(df)
    arr = vector_to_array(F.col(f"{name}_vec"))
    return assembled.withColumn(name, arr).withColumn(
        f"{name}_text", F.concat(F.lit("["), F.array_join(F.transform(arr, lambda x: x.cast("string")), ","), F.lit("]"))
    ).drop(f"{name}_vec")


def map_with_side_file(df: DataFrame, path: str, fn: Callable[[pd.DataFrame, str], pd.DataFrame],
                       schema: str) -> DataFrame:
    """Apply ``fn(batch, local_side_file)`` to Arrow batches; the file is shipped to every executor once.

    For tabular side files prefer a broadcast join; this is for files that
    need custom loading (models, dictionaries).
    """
    import os

    from pyspark import SparkFiles

    spark = df.sparkSession
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local = SparkFiles.get(name)
        for b in batches:
            yield fn(b, local)

    return df.mapInPandas(run, schema)
