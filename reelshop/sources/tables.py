"""Reading the shop tables: Parquet files with declared schemas, and JDBC sources."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshop.sources.schemas import SHOP_TABLES, schema_of


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one shop table with its declared schema (no footer inference pass)."""
    return spark.read.schema(schema_of(table)).parquet(table_path(data_dir, table))


class ShopTables:
    """Lazy accessor: ``ShopTables(spark, dir).orders`` reads ``shoporders`` on first use."""

    _aliases = {"orders": "shoporders"}

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        table = self._aliases.get(name, name)
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.data_dir, table)
        return self._cache[table]


FORMATS = ("parquet", "csv", "json")


def shop_file(data_dir: str, table: str, fmt: str = "parquet") -> str:
    """Where a raw shop file lives: ``<table>.parquet``, ``<table>.csv[.gz]`` or ``<table>.json[.gz]``."""
    return table_path(data_dir, table) if fmt == "parquet" else f"{data_dir.rstrip('/')}/{table}.{fmt}*"


def read_shop_file(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw file with its declared schema; unreadable values fail the read."""
    reader = spark.read.schema(schema_of(table))
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
    elif fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    elif fmt != "parquet":
        raise ValueError(f"unsupported format {fmt}; use one of {FORMATS}")
    return reader.format(fmt).load(path)


def check_file_schema(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> None:
    """Fail when a file lacks a declared column or (for Parquet) stores it as another type.

    CSV headers are checked against the declared names when the file is read. JSON field
    names are gathered from the whole file, so a field may be rare; one that is absent from
    every line counts as missing, so a column of NULLs must be written as ``null``. Every
    part file of a Parquet table is checked, several footers at a time.
    """
    if fmt == "csv":
        return
    if fmt == "json":
        schemas = [{f.name: None for f in spark.read.json(path).schema.fields}]
    else:
        files = spark.read.schema(schema_of(table)).parquet(path).inputFiles() or [path]
        with ThreadPoolExecutor(16) as pool:
            schemas = list(pool.map(
                lambda file: {f.name: f.dataType for f in spark.read.parquet(file).schema.fields}, files))
    problems = {}  # each once, in order
    for found in schemas:
        for field in schema_of(table).fields:
            if field.name not in found:
                problems[f"missing column {field.name}"] = None
            elif found[field.name] is not None and found[field.name] != field.dataType:
                problems[f"column {field.name} is {found[field.name].simpleString()}, "
                         f"declared {field.dataType.simpleString()}"] = None
    if problems:
        raise ValueError(f"{table}: " + "; ".join(problems))


def load_shop_tables(spark: SparkSession, data_dir: str, out_dir: str,
                     tables=SHOP_TABLES, fmt: str = "parquet") -> DataFrame:
    """Check each raw file against its schema, write it unchanged as a table, count rows.

    ``fmt`` is ``parquet``, ``csv`` (with a header; gzip allowed) or ``json`` (JSON Lines;
    gzip allowed). Every row is kept as read. A file that does not match fails the load:
    Parquet and JSON files are checked before anything is written, and a CSV header or a
    value that cannot be read as its declared type fails while its table is read.
    Counts are taken from the written copy.
    """
    for table in tables:
        check_file_schema(spark, shop_file(data_dir, table, fmt), table, fmt)
    counts = []
    for table in tables:
        target = f"{out_dir}/{table}"
        read_shop_file(spark, shop_file(data_dir, table, fmt), table, fmt).write.mode("overwrite").parquet(target)
        counts.append(spark.read.schema(schema_of(table)).parquet(target)
                      .select(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def read_source_table(spark: SparkSession, url: str, table_or_query: str,
                      split_by: str | None = None, lower: int | None = None,
                      upper: int | None = None, partitions: int = 8,
                      properties: dict | None = None) -> DataFrame:
    """Read a table or a parenthesised query from a relational database over JDBC.

    The schema comes from the source. With ``split_by`` (a numeric key) and bounds the
    read runs as ``partitions`` parallel key ranges; filters and projections applied to
    the result are pushed into the generated SQL by Spark's JDBC source.
    """
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("dbtable", f"({table_or_query.rstrip().rstrip(';')}) q")
    else:
        reader = reader.option("dbtable", table_or_query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split_by is not None:
        if lower is None or upper is None:
            raise ValueError("a split column needs lower and upper bounds")
        reader = (reader.option("partitionColumn", split_by).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()
