"""Writers for the jobs' outputs, each with the reader that gets the data back."""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the written table read back.

    Reading back cuts the lineage: later steps start from the stored rows.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


def write_documents(docs: DataFrame, path: str) -> None:
    """Store a nested collection as JSON Lines, replacing any earlier run."""
    docs.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_graph(vertices: DataFrame, edges: DataFrame, path: str) -> None:
    """Store vertices partitioned by label and edges partitioned by relationship."""
    vertices.write.mode("overwrite").partitionBy("label").parquet(f"{path}/vertices")
    edges.write.mode("overwrite").partitionBy("rel").parquet(f"{path}/edges")


def read_graph(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    vertices = spark.read.parquet(f"{path}/vertices").select("id", "label", "name")
    edges = spark.read.parquet(f"{path}/edges").select("src", "dst", "rel")
    return vertices, edges


def write_keyed(df: DataFrame, key: str, path: str, partitions: int | None = None,
                fmt: str = "parquet") -> None:
    """One record per key, hash-clustered and sorted by key inside each file.

    The key is a column: a point lookup reads one hash partition's files, and their
    row-group statistics on the sorted key let the reader skip the rest.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = df.repartition(n, key).sortWithinPartitions(key)
    clustered.write.mode("overwrite").format(fmt).save(path)


def read_keyed(spark: SparkSession, path: str, schema: StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_clustered(df: DataFrame, path: str, partition_by: list[str], sort_by: list[str],
                    table_name: str | None = None) -> str:
    """Lay a table out for filters: partitions on ``partition_by``, rows sorted by ``sort_by``.

    The table is registered in the session catalog at ``path`` and table and column
    statistics are computed, so that the optimizer sees its size and value ranges.
    Returns the table name.
    """
    spark = df.sparkSession
    # Named after its folder, so that writing there again replaces the catalog entry.
    name = table_name or f"clustered_{hashlib.md5(path.encode()).hexdigest()[:12]}"
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain table name: {name}")
    # Range partitions on the layout columns give every task a contiguous slice, so a
    # few large partition values (years) still spread over all tasks.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *partition_by, *sort_by).sortWithinPartitions(*partition_by, *sort_by)
     .write.mode("overwrite").partitionBy(*partition_by).option("path", path)
     .format("parquet").saveAsTable(name))
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return name


def row_count(df: DataFrame, label: str) -> DataFrame:
    """One-row (table_name, rows) report of a DataFrame."""
    return df.select(F.lit(label).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("rows"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def append_new(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose ``keys`` the table at ``path`` lacks; return the whole table."""
    spark = df.sparkSession
    if path_exists(spark, path):
        df = df.join(spark.read.schema(df.schema).parquet(path).select(*keys), keys, "left_anti").select(*df.columns)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_version(spark: SparkSession, out: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write tables that belong together, each run to a folder of its own, and publish it last.

    ``read_version`` gives the last published run: one that fails half way changes nothing.
    """
    version = uuid.uuid4().hex
    for name, df in tables.items():
        df.write.parquet(f"{out}/versions/{version}/{name}")
    runs = f"{out}/published"
    last = (spark.read.parquet(runs).agg(F.max("run")).first()[0] or 0) if path_exists(spark, runs) else 0
    (spark.createDataFrame([(last + 1, version)], "run bigint, version string").coalesce(1)
     .write.mode("append").parquet(runs))
    return {name: spark.read.parquet(f"{out}/versions/{version}/{name}") for name in tables}


def read_version(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A table of the run that was published last under ``out``."""
    version = spark.read.parquet(f"{out}/published").agg(F.max_by("version", "run")).first()[0]
    return spark.read.parquet(f"{out}/versions/{version}/{table}")
