"""Readers and writers for tables outside the warehouse: columnar files, delimited text, JSON Lines and JDBC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit, replace, split, url_decode
from pyspark.sql.types import StructField, StructType

from tieout.schemas import LONG, REQUIRED, TEXT
from tieout.sources.folders import (
    get_first_input_file,
    escape_glob,
    read_parquet_columns,
    writer_with_success_marker,
)

INBOX_TEXT = StructType([StructField("line_text", TEXT)])

_SELF_DESCRIBING_FORMATS = ("parquet", "orc")

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}

# RFC 4180 CSV. Spark's defaults trim whitespace, escape quotes with a backslash and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to the NUL character, so a NUL before a quote would be dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "lineSep": "\n", "nullValue": "", "emptyValue": '""'},
    "json": _TIMESTAMP_OPTIONS,
}

_READ_OPTIONS = {
    # An unquoted empty field is always null. Setting nullValue to Unicode noncharacters preserves "" as an empty string.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": "\ufdd0\ufdd1",
    },
    "json": {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
}


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return rows.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def _enforce_not_null(rows: DataFrame, schema: StructType) -> DataFrame:
    """Add a separate null check to each required column, so that column pruning still applies."""
    not_null_sql = "coalesce(`{0}`, raise_error('the required column {0} is null or absent')) AS `{0}`"
    return rows.selectExpr(
        *(
            not_null_sql.format(f.name) if f.metadata.get(REQUIRED) else f"`{f.name}`"
            for f in schema
        )
    )


def _require_columns(rows: DataFrame, file_format: str) -> None:
    """Raise if the table's first file is missing a declared column, which Spark would otherwise read as all nulls."""
    spark = rows.sparkSession
    file = get_first_input_file(rows)
    if file is not None:
        file_columns = (
            read_parquet_columns(spark, file)
            if file_format == "parquet"
            else spark.read.orc(escape_glob(file)).columns
        )
        if missing_columns := [
            name
            for name in rows.columns
            if name.lower() not in map(str.lower, file_columns)
        ]:
            raise ValueError(f"{file} lacks the columns {', '.join(missing_columns)}")


def read_source(
    spark: SparkSession,
    location: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table with an explicit schema, failing on records that do not conform.

    A missing column also fails the read. A null in a required column raises when that column is evaluated.
    For ``jdbc``, ``location`` is the database URL. Specify the table with ``dbtable``, and partition large reads with
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``.
    """
    reader = spark.read.format(file_format).options(
        **{**_READ_OPTIONS.get(file_format, {}), **options}
    )
    if file_format == "jdbc":
        jdbc_df = reader.options(url=location, preferTimestampNTZ="true").load()
        return _enforce_not_null(jdbc_df.select(*schema.names).to(schema), schema)
    df = reader.schema(schema).load(location)
    if file_format in _SELF_DESCRIBING_FORMATS:
        _require_columns(df, file_format)
    return _enforce_not_null(df, schema)


def stream_source(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read ``folder`` as a streaming file source with an explicit schema."""
    df = spark.readStream.load(
        folder, file_format, schema, **{**_READ_OPTIONS.get(file_format, {}), **options}
    )
    return _enforce_not_null(df, schema)


def write_copy(
    rows: DataFrame, location: str, file_format: str = "parquet", **options: str
) -> None:
    """Write ``rows`` to a new location so that they round-trip through ``read_source`` unchanged."""
    writer = (
        writer_with_success_marker(rows)
        .format(file_format)
        .options(**{**_WRITE_OPTIONS.get(file_format, {}), **options})
    )
    writer.option("url" if file_format == "jdbc" else "path", location).save()


def parse_inbox_lines(text_df: DataFrame) -> DataFrame:
    """Extract each line's feed and file name from its ``<inbox>/<feed>/<file name>`` path. ``line_id`` is null."""
    path = col("_metadata.file_path")
    # The path is a URI, so escape plus signs to stop url_decode from converting them to spaces.
    parts = split(url_decode(replace(path, lit("+"), lit("%2B"))), "/")
    return text_df.select(
        lit(None).cast(LONG).alias("line_id"),
        element_at(parts, -2).alias("feed"),
        element_at(parts, -1).alias("file_name"),
        "line_text",
    )
