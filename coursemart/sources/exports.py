"""Read bulk exports as string columns with Spark's built-in CSV and JSON readers.

These readers handle exports of any size whose files all have the same columns. To validate many
files, each against its own header, see `coursemart.sources.delivered`.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
    xxhash64,
)

from coursemart.functions.csv_text import is_well_formed
from coursemart.functions.text import null_if_missing
from coursemart.schemas import STRING, build_schema

OK = "ok"
UNREADABLE = "unreadable"

SALES_ENCODING = "ISO-8859-1"
SALES_SEPARATOR = ";"
# Quotes in a quoted field are escaped by doubling. The defaults treat backslash and NUL as special.
DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def with_file_position(scan_df: DataFrame) -> DataFrame:
    """Add ``seq``, which orders records by file path and position in the file, and ``delivery_id``.

    Each file is one delivery. This must be applied directly to a file scan, before any shuffle.
    """
    position = struct(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("record"),
    )
    return scan_df.select(
        position.alias("seq"), xxhash64("_metadata.file_path").alias("delivery_id"), "*"
    )


def _with_compact_file_position(scan_df: DataFrame) -> DataFrame:
    """Apply `with_file_position`, replacing each path with an order-preserving file index.

    A path can be longer than the record itself, and ``seq`` goes through every sort and shuffle.
    """
    paths = sorted(_list_input_paths(scan_df))
    index_columns = {
        "_path": pa.array(paths, pa.string()),
        "_file": pa.array(range(len(paths)), "int32"),
    }
    file_index_df = broadcast(
        scan_df.sparkSession.createDataFrame(pa.table(index_columns))
    )
    path = col("seq.path")
    file_index = coalesce(
        "_file", raise_error(concat(lit("File was not listed: "), path))
    )
    return (
        with_file_position(scan_df)
        .join(file_index_df, path == col("_path"), "left")
        .withColumn("seq", struct(file_index.alias("file"), "seq.block", "seq.record"))
        .drop(*index_columns)
    )


def read_sales_export(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read Latin-1, semicolon-delimited sales as strings, converting missing-value tokens to null.

    Pass ``multiline=False`` if no field contains a line break, so Spark can split large files.
    Spark parses malformed records permissively, so use only files that pass
    `validate_sales_export`.
    """
    scan_df = _sales_reader(spark, multiline).csv(path, enforceSchema=False)
    return _with_compact_file_position(scan_df).withColumns(
        {name: null_if_missing(col(f"`{name}`")) for name in scan_df.columns}
    )


def validate_sales_export(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Validate each file in the export and return its `FILE_STATUSES` row.

    A file is unreadable if it has an unclosed quote, an extra field or zero bytes. Records with
    too few fields are allowed and padded with nulls.
    """
    num_columns = len(_sales_reader(spark, multiline).csv(path).columns)
    # Spark exposes a record's raw text only if it does not match the schema. Adding one column
    # forces a mismatch for every record except those with exactly one extra field.
    fields = [f"field_{i}" for i in range(num_columns + 1)]
    schema = build_schema(**dict.fromkeys([*fields, "record"], STRING))
    scan_df = _sales_reader(spark, multiline).csv(
        path, schema, columnNameOfCorruptRecord="record"
    )
    record = coalesce(
        "record", concat_ws("", lit(SALES_SEPARATOR * num_columns), *fields)
    )
    file_path = col("_metadata.file_path").alias("path")
    malformed_df = (
        scan_df.where(~is_well_formed(record, lit(num_columns)))
        .select(file_path)
        .distinct()
    )
    valid_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(file_path)
        .join(malformed_df, "path", "anti")
    )
    return (
        list_input_files(scan_df)
        .join(valid_df.withColumn("verdict", lit(OK)), "path", "left")
        .select(
            lit("transactions").alias("feed"),
            xxhash64("path").alias("file_id"),
            col("path").alias("file_name"),
            coalesce("verdict", lit(UNREADABLE)).alias("verdict"),
            when(col("verdict") == OK, "").alias("missing_columns"),
        )
    )


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of ``scan_df``, in ``_metadata.file_path`` format."""
    paths = _list_input_paths(scan_df)
    return scan_df.sparkSession.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    )


def _list_input_paths(scan_df: DataFrame) -> list[str]:
    return [uri.replace(":///", ":/", 1) for uri in scan_df.inputFiles()]


def _sales_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    csv_options = {"sep": SALES_SEPARATOR, "encoding": SALES_ENCODING, "header": True}
    return spark.read.options(**csv_options, **DOUBLED_QUOTES, multiLine=multiline)


def read_engagement_export(
    spark: SparkSession, path: str, json_lines: bool = False
) -> DataFrame:
    """Read engagement records as strings from UTF-8 JSON arrays or splittable JSON Lines.

    The schema is inferred rather than declared, so that missing keys can be reported. An export
    with no records yields an empty feed.
    """
    reader = spark.read.options(
        multiLine=not json_lines, primitivesAsString=True, mode="FAILFAST"
    )
    scan_df = reader.json(path)
    if not scan_df.columns and scan_df.isEmpty():
        scan_df = reader.schema(
            build_schema(cpf_aluno=STRING, mes_referencia=STRING)
        ).json(path)
    return _with_compact_file_position(scan_df)
