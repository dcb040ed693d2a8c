"""Typed readers of the raw extracts.

An extract is read with its declared schema, never an inferred one.  For a
self-describing format (Parquet, ORC) the schema of every file is checked against
the declaration first: a missing column or a column of another type fails the
job instead of silently turning into nulls.  Text formats are read with the
declared schema in FAILFAST mode, so an unparsable value fails as well.  In JSON
an absent field is how a null is written, so it is read as one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelake import schemas

# Parquet footers read at the same time.
FOOTER_READERS = 32


class SchemaMismatchError(ValueError):
    """The source does not hold the declared columns with the declared types."""


def _check(actual: T.StructType, declared: T.StructType, source: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{source}: " + "; ".join(problems))


def _one_file_per_layout(spark: SparkSession, files: list[str], fmt: str) -> list[str]:
    """Files that together show every column layout found in `files`.

    Only the footers of Parquet files are read, many at a time; files with the same
    footer schema need one check. Files of another format are all returned.
    """
    if fmt != "parquet":
        return files
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def layout(file: str) -> str:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        return list(dict(zip(pool.map(layout, files), files)).values())


def _check_each(spark: SparkSession, files: list[str], declared: T.StructType, fmt: str) -> None:
    """Check every file by itself; columns that its folders name are not inside it."""
    for file in _one_file_per_layout(spark, files, fmt):
        inside = T.StructType([f for f in declared.fields if f"/{f.name}=" not in file])
        _check(spark.read.format(fmt).load(unquote(file)).schema, inside, file)


def read_typed(spark: SparkSession, path: str, declared: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read `path` as `declared`: declared columns in declared order, types checked."""
    if fmt in ("csv", "json"):
        reader = spark.read.schema(declared).option("mode", "FAILFAST")
        if fmt == "csv":
            reader = reader.option("header", True).option("enforceSchema", False)
        return reader.format(fmt).load(path)
    df = spark.read.format(fmt).load(path)
    _check(df.schema, declared, path)
    files = df.inputFiles()
    if len(files) > 1:
        _check_each(spark, files, declared, fmt)
    return df.select(*[f.name for f in declared.fields])


def ingest_patients(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw EHR patient extract, rows unchanged."""
    return read_typed(spark, path, schemas.PATIENTS_RAW, fmt)


def ingest_claims(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw payer claims feed, rows unchanged."""
    return read_typed(spark, path, schemas.CLAIMS_RAW, fmt)


def ingest_encounters(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw hospital encounter extract, rows unchanged."""
    return read_typed(spark, path, schemas.ENCOUNTERS_RAW, fmt)


def ingest_claim_stays(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The billing system's links between claims and hospital stays, rows unchanged."""
    return read_typed(spark, path, schemas.CLAIM_STAYS_RAW, fmt)
