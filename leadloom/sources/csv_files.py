"""CSV export and import with lossless round trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from leadloom.sources.files import literal
from leadloom.sources.lasting import VersionedOutput

# Spreadsheet-compatible RFC 4180. Spark's defaults would trim fields, escape quotes with a
# backslash and end a record at a line break inside quotes.
_COMMON_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
WRITE_OPTIONS = {**_COMMON_OPTIONS, "quoteAll": True}
READ_OPTIONS = {**_COMMON_OPTIONS, "multiLine": True}


def write_leads_csv(
    rows: DataFrame,
    path: str,
    n_rows: int | None = None,
    compression: str | None = None,
) -> str | None:
    """Write ``rows`` as CSV with a header and nested fields as JSON, and return the output folder.

    The export becomes the current version under ``path``. If ``rows`` is empty, no CSV is written
    and ``None`` is returned. Passing ``n_rows`` avoids a Spark job for the emptiness check.

    For bulk exports, set ``compression`` (e.g. ``gzip``). Readers infer it from the file extension.
    """
    output = VersionedOutput(rows.sparkSession, path)
    if n_rows == 0 or (n_rows is None and rows.isEmpty()):
        output.withdraw()
        return None
    json_cols = {
        field.name: to_json(field.name) for field in _get_nested_fields(rows.schema)
    }
    with output.publish() as folder:
        rows.withColumns(json_cols).write.options(**WRITE_OPTIONS).csv(
            folder, compression=compression
        )
    return folder


def read_leads_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current export under ``path`` with ``schema``. Empty strings become null."""
    nested_fields = _get_nested_fields(schema)
    csv_fields = [
        StructField(field.name, StringType()) if field in nested_fields else field
        for field in schema
    ]
    folder = VersionedOutput(spark, path).current()
    reader = spark.read.schema(StructType(csv_fields)).options(**READ_OPTIONS)
    parsed_cols = {
        field.name: from_json(field.name, field.dataType) for field in nested_fields
    }
    return reader.csv([literal(folder)] if folder else []).withColumns(parsed_cols)


def _get_nested_fields(schema: StructType) -> list[StructField]:
    nested_types = (ArrayType, MapType, StructType)
    return [field for field in schema if isinstance(field.dataType, nested_types)]
