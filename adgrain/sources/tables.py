"""Table scans and input schema validation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adgrain import schemas


def path_is_missing(exc: Exception) -> bool:
    """Whether Spark refused a read because the path itself does not exist."""
    return isinstance(exc, AnalysisException) and exc.getCondition() == "PATH_NOT_FOUND"


def require_columns(found: StructType, expected: StructType, name: str) -> None:
    """Stop if ``found`` lacks an expected column or holds it in another type; more columns are fine."""
    kinds = {f.name.lower(): f.dataType.simpleString() for f in found.fields}
    wanted = {f.name: f.dataType.simpleString() for f in expected.fields}
    bad = [f"{name}.{c}: {kinds.get(c.lower())} != {kind}" for c, kind in wanted.items() if kinds.get(c.lower()) != kind]
    if bad:
        raise ValueError(f"input schema mismatch: {', '.join(bad)}")


class Tables:
    """The input tables of both jobs, stored as Parquet under one folder.

    Each table ``name`` lives at ``{root}/{name}{suffix}``. Tables are read with
    their declared schema, so a scan reads only the columns a plan uses and
    the types are known before any data is touched.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        schema = schema or schemas.input_schema(name)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def found_schemas(self, name: str) -> list[StructType]:
        """The different schemas that the table's files have; none if the table is missing."""
        path = self.path(name)
        try:
            files = self.spark.read.schema(schemas.input_schema(name)).parquet(path).inputFiles()
            if len(files) < 2:
                return [self.spark.read.parquet(path).schema]
        except Exception as exc:
            if path_is_missing(exc):
                return []
            raise
        return [self.spark.read.option("basePath", path).parquet(file).schema for file in files_by_footer(self.spark, files)]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUT_DDL:
            return self.read(name)
        raise AttributeError(name)


def files_by_footer(spark: SparkSession, files: list[str]) -> list[str]:
    """One file for each different schema in the footers of Parquet ``files``."""
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    parquet, new_path = jvm.org.apache.parquet.hadoop, jvm.org.apache.hadoop.fs.Path

    def columns(file: str) -> str:
        reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(new_path(file), conf))
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(16) as pool:
        return list(dict(zip(pool.map(columns, files), files, strict=True)).values())


def validate_input_schemas(tables: Tables, names: list[str] | None = None) -> DataFrame:
    """One row per (table, expected column) with the type found in the files.

    ``found_type`` is matched by column name ignoring case and is NULL when the
    column is missing in some file, or the table is; ``ok`` is true when it
    equals the expected type in every file. Only the file footers are read.
    """
    rows = []
    for table in names or schemas.INPUT_TABLES:
        found = [{f.name.lower(): f.dataType.simpleString() for f in schema.fields} for schema in tables.found_schemas(table)]
        for column, expected in schemas.columns_of(schemas.INPUT_DDL[table]):
            types = [by_name.get(column.lower()) for by_name in found] or [None]
            found_type = next((kind for kind in types if kind != expected), expected)
            rows.append((table, column, expected, found_type, found_type == expected))
    schema = "table_name string, column_name string, expected_type string, found_type string, ok boolean"
    return tables.spark.createDataFrame(rows, schema)


def require_valid_inputs(tables: Tables, names: list[str]) -> None:
    """Stop before any work or write if an input column is missing or mistyped."""
    bad = validate_input_schemas(tables, names).where(~F.col("ok")).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name}: {r.found_type} != {r.expected_type}" for r in bad)
        raise ValueError(f"input schema mismatch: {detail}")
