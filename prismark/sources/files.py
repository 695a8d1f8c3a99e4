"""Raw files as tables: CSV with a header, and JSON records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str, missing: Sequence[str] = (), line_breaks: bool = False) -> DataFrame:
    """Read CSV files with a header, quoted commas and doubled quotes; the header says in which order the columns come.

    Empty fields and the texts in ``missing`` (such as ``-1``) become null; all
    other text stays as it is. A value that its declared type can't hold fails
    the read instead of becoming null, as does a file whose columns differ from
    the others'. With ``line_breaks``, quoted text may go over several lines, and
    each file is read by one task.
    """
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    how = {"header": True, "escape": '"', "multiLine": line_breaks}
    order = spark.read.csv(path, **how).columns or declared.names
    if set(order) != set(declared.names):
        raise ValueError(f"{path} has the columns {order}, not {declared.names}")
    texts = StructType([StructField(name, StringType()) for name in order])
    raw = spark.read.csv(path, schema=texts, mode="FAILFAST", enforceSchema=False, **how)
    return raw.select(*[
        F.when(~F.col(f"`{f.name}`").isin("", *missing), F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name)
        for f in declared.fields])


def read_json_records(spark: SparkSession, path: str, schema: StructType | str, lines: bool = True) -> DataFrame:
    """Read JSON records: one in each line, or, without ``lines``, one array a file.

    Files of lines are split between tasks. A file that holds one array is read by a single task.
    """
    return spark.read.json(path, schema=schema, multiLine=not lines, mode="FAILFAST")
