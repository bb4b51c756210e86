"""File-level views of stored tables: inventories, storage statistics and schemas.

All of them are computed from Spark's ``_metadata`` column and Parquet footers,
so they scale with the number of files rather than being listed on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.sources.layout import expand_globs


def file_inventory(spark: SparkSession, root: str, schema: T.StructType | None = None,
                   partition_col: str = "date") -> DataFrame:
    """One row per data file under a partitioned root: partition value, full
    path, modification time and rows."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    rows = reader.parquet(root).groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("rows"))
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(root)
             .select(F.col(partition_col).cast("string").alias(partition_col),
                     F.col("_metadata.file_path").alias("path"), F.col("modificationTime").alias("modified")))
    return files.join(rows, "path", "left").select(
        partition_col, "path", "modified", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def storage_stats(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows, data files and bytes on disk of each named Parquet table."""
    parts = []
    for name, path in paths.items():
        rows = spark.read.parquet(*expand_globs(path)).groupBy(F.col("_metadata.file_path").alias("p")).agg(
            F.count(F.lit(1)).alias("n"))
        files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                 .option("recursiveFileLookup", "true").load(expand_globs(path))
                 .select(F.col("_metadata.file_path").alias("p"), F.col("length").alias("s")))
        parts.append(files.join(rows, "p", "left").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                               F.count(F.lit(1)).alias("files"),
                               F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("bytes"))
                     .select(F.lit(name).alias("table_name"), "rows", "files", "bytes"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nullable(dt: T.DataType) -> T.DataType:
    """The same type with every column, element, value and nested field nullable."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, nullable(f.dataType), True, f.metadata)
                             for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(nullable(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(nullable(dt.keyType), nullable(dt.valueType), True)
    return dt


def infer_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of a Parquet file or folder, all fields made nullable."""
    return nullable(spark.read.parquet(path).schema)


def create_empty_table(spark: SparkSession, schema: T.StructType, dest: str) -> DataFrame:
    """Create an empty Parquet table with ``schema`` and return it as read back."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(dest)
    return spark.read.schema(schema).parquet(dest)


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per top-level column: position (1-based), name, type string, nullable."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(schema.fields, start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def witness_items(df: DataFrame) -> DataFrame:
    """hash, date, whether inputs are present, and the total witness items of the
    inputs (NULL when no input carries a witness list)."""
    with_lists = F.filter(F.coalesce("inputs", F.array()), lambda i: i.getField("txinwitness").isNotNull())
    total = F.aggregate(with_lists, F.lit(0).cast("long"),
                        lambda acc, i: acc + F.size(i.getField("txinwitness")).cast("long"))
    return df.select("hash", F.col("date").cast("string").alias("date"),
                     F.col("inputs").isNotNull().alias("has_inputs"),
                     F.when(F.size(with_lists) > 0, total).alias("witness_items"))
