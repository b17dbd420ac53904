"""Landing job: read the input tables, reject rows without their key, store typed tables.

Each table is read with its declared schema and normalised (NaN weights
and shares become NULL). A row is rejected when a column its own key
needs is NULL, which also catches values that could not be read as their
type in text formats. Good rows are written unchanged, repeats included;
rejected rows go to a quarantine dataset as they were read, one partition
per table, as JSON text so that tables of different shapes share one
dataset. Every output is written in overwrite mode, so a rerun after a stop replaces
rather than appends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seizureflow import schemas
from seizureflow.sources.tables import normalize

COUNT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
])


def _read_untyped(spark: SparkSession, location: str, name: str, fmt: str) -> DataFrame:
    """Read a table as stored; text formats come in as strings and are cast later."""
    stem, schema, _ = schemas.INPUTS[name]
    base = location.rstrip("/")
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(f"{base}/{stem}.parquet")
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    return (spark.read.format(fmt).schema(text_schema).option("header", "true")
            .load(f"{base}/{stem}.{fmt}"))


def _typed_column(df: DataFrame, field: T.StructField) -> Column:
    """A column cast to its declared type; a text that does not parse becomes NULL."""
    if isinstance(df.schema[field.name].dataType, T.StringType) and not isinstance(field.dataType, T.StringType):
        return F.expr(f"try_cast(`{field.name}` AS {field.dataType.simpleString()})").alias(field.name)
    return F.col(field.name)


def land_table(spark: SparkSession, location: str, name: str, target: str,
               fmt: str = "parquet") -> tuple[int, int, int]:
    """Land one table under its file name; returns (rows_read, rows_written, rows_rejected)."""
    stem, schema, key_cols = schemas.INPUTS[name]
    df = _read_untyped(spark, location, name, fmt)
    bad = F.lit(False)
    for col in key_cols:
        bad = bad | _typed_column(df, schema[col]).isNull()
    base = target.rstrip("/")
    good_path, bad_path = f"{base}/{stem}", f"{base}/quarantine/table={stem}"
    good = df.filter(~bad).select(*(_typed_column(df, field) for field in schema.fields))
    normalize(name, good).write.mode("overwrite").parquet(good_path)
    (df.filter(bad).select(F.to_json(F.struct(*df.columns)).alias("row"))
     .write.mode("overwrite").parquet(bad_path))
    read = df.count()
    written = spark.read.parquet(good_path).count()
    rejected = spark.read.parquet(bad_path).count()
    return read, written, rejected


def load_seizure_tables(spark: SparkSession, location: str, target: str,
                        fmt: str = "parquet") -> DataFrame:
    """Land all nine tables under ``target`` and report row counts per table."""
    rows = [(schemas.INPUTS[name][0], *land_table(spark, location, name, target, fmt))
            for name in schemas.INPUTS]
    return spark.createDataFrame(rows, COUNT_SCHEMA)
