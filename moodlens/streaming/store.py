"""Reading what streams have written."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_store(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The store's rows, or None when it doesn't exist yet. Any other failure to read it is raised.

    A store that can't be read must stop the job: taken for empty, it would be overwritten by the next batch.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
