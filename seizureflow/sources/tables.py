"""Reading the nine input tables with declared schemas.

Every reader applies the declared schema, casts on load and turns NaN
weights and shares into NULL, so later stages never see NaN (which Spark
orders above every number and would count as positive).
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seizureflow import schemas

TABLE_NAMES = tuple(schemas.INPUTS)
CHANGES_FILE = "seizure_changes.parquet"


@dataclass(frozen=True)
class SeizureTables:
    """The input tables of one report run, as lazy DataFrames."""

    seizures: DataFrame
    weight_model: DataFrame
    countries: DataFrame
    general_origins: DataFrame
    raw_origins: DataFrame
    worked_origins: DataFrame
    exports: DataFrame
    transits: DataFrame
    transit_exemptions: DataFrame

    def replace(self, **frames: DataFrame) -> "SeizureTables":
        return replace(self, **frames)

    def items(self):
        for f in fields(self):
            yield f.name, getattr(self, f.name)


def normalize(name: str, df: DataFrame) -> DataFrame:
    """Cast to the declared schema and read NaN weights and shares as NULL."""
    schema = schemas.INPUTS[name][1]
    nan_cols = schemas.NAN_AS_NULL.get(name, ())
    cols = []
    for field in schema.fields:
        col = F.col(field.name).cast(field.dataType)
        if field.name in nan_cols:
            col = F.when(~F.isnan(col), col)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
               suffix: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Read one input table from ``<location>/<stem><suffix>`` with its declared schema."""
    stem, schema, _ = schemas.INPUTS[name]
    if suffix is None:
        suffix = ".parquet" if fmt == "parquet" else ""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("nullValue", "")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return normalize(name, reader.load(f"{location.rstrip('/')}/{stem}{suffix}"))


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet",
                suffix: str | None = None) -> SeizureTables:
    """Read all nine input tables from one folder."""
    return SeizureTables(**{name: read_table(spark, location, name, fmt, suffix)
                            for name in TABLE_NAMES})


def read_changes(spark: SparkSession, location: str) -> DataFrame:
    """Later changes to seizure records, with NaN weights read as NULL."""
    return normalize_changes(spark.read.schema(schemas.CHANGES).parquet(f"{location.rstrip('/')}/{CHANGES_FILE}"))


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Changes with NaN weights read as NULL."""
    return changes.replace(float("nan"), None, ["raw_weight", "worked_weight"])


def read_exemption_proposals(spark: SparkSession, location: str) -> DataFrame:
    """Seizures put forward for the exemption list but not decided yet."""
    return spark.read.schema(schemas.EXEMPTIONS).parquet(f"{location.rstrip('/')}/exemption_proposals.parquet")


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int = 1,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read one input table from a database, split into ranges of a numeric key.

    Large tables should pass ``partition_column`` (the seizure id) and its
    bounds, so that the read is spread over ``num_partitions`` tasks.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return normalize(name, reader.load())


def tables_from_rows(spark: SparkSession, rows: dict[str, list]) -> SeizureTables:
    """Build tables from Python rows in declared column order (missing tables are empty)."""
    frames = {}
    for name in TABLE_NAMES:
        schema = schemas.INPUTS[name][1]
        data = rows.get(name, [])
        width = len(schema.fields)
        padded = [tuple(r) + (None,) * (width - len(r)) for r in data]
        frames[name] = normalize(name, spark.createDataFrame(padded, schema))
    return SeizureTables(**frames)
