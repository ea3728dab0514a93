"""Validate and parse delivered files, each using its own CSV header or JSON keys.

Spark's CSV reader applies one header to all files and cannot reject a single file, so files are
loaded as rows of ``file_id`` and ``file_bytes`` and parsed with column expressions. A single task
validates each file and splits it into records; the records of large files are then repartitioned.
For files too large for a single task's memory, see `coursemart.sources.exports`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    decode,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from coursemart.functions.csv_text import (
    FIRST_RECORD,
    RECORD,
    split_fields,
    is_well_formed,
    unquote_field,
)
from coursemart.functions.text import null_if_missing
from coursemart.operators import engagement, sales
from coursemart.operators.columns import with_columns_no_pushdown
from coursemart.schemas import FILE_STATUSES, METRICS
from coursemart.sources.exports import OK, SALES_ENCODING, UNREADABLE, list_input_files
from coursemart.sources.json_documents import decode_record_list

ARRIVAL_ORDER = ("received_at", "file_name")

SALES_FIELDS = (
    "id_transacao",
    "cpf_aluno",
    "nome_aluno",
    "data_transacao",
    "valor",
    "curso",
    "cep_cobranca",
)
ENGAGEMENT_FIELDS = (*engagement.REQUIRED, *METRICS)

_LONG_FILE_RECORDS = 1_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def list_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the files at ``path`` as ``file_id``, ``file_name``, ``received_at`` and ``file_bytes``.

    Spark lists zero-byte files but never scans them, so they are added here with a null timestamp.
    """
    scan_df = spark.read.format("binaryFile").load(path)
    return _to_delivered_files(scan_df).union(_find_unscanned_files(scan_df))


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the zero-byte subset of `list_delivered_files` without opening any other file."""
    return _find_unscanned_files(spark.read.format("binaryFile").load(path))


def stream_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream the files at ``path`` with the same columns as `list_delivered_files`.

    Each path is processed only once, so file names must be unique.
    """
    return _to_delivered_files(
        spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(path)
    )


def parse_sales_files(files_df: DataFrame) -> DataFrame:
    """Parse the bytes of each sales CSV into its ``verdict``, ``missing_columns`` and content."""
    text, header = col("text"), col("header")
    first_record = nullif(regexp_extract(text, FIRST_RECORD, 1), lit(""))
    column_names = transform(split_fields(first_record), _column_name)
    decoded_df = files_df.withColumn("text", decode("file_bytes", SALES_ENCODING)).drop(
        "file_bytes"
    )
    is_readable = is_well_formed(text, size(header))
    validated_df = _validate_files(
        decoded_df.withColumn("header", column_names),
        when(is_readable, header),
        sales.REQUIRED,
    )
    lines = array_remove(regexp_extract_all(text, lit(RECORD)), "")
    records = F.filter(lines, lambda _, i: i > 0)
    return validated_df.withColumn("records", when(col("verdict") == OK, records)).drop(
        "text"
    )


def parse_engagement_files(files_df: DataFrame) -> DataFrame:
    """Parse the bytes of each JSON file into its ``verdict``, ``missing_columns`` and content."""
    document = decode_record_list(col("file_bytes"), ENGAGEMENT_FIELDS)
    decoded_df = with_columns_no_pushdown(files_df, {"document": document}).withColumn(
        "records", col("document.records")
    )
    validated_df = _validate_files(
        decoded_df, col("document.keys"), engagement.REQUIRED
    )
    return validated_df.drop("file_bytes", "document")


def get_file_statuses(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return the `FILE_STATUSES` columns for each parsed file, labeled with ``feed``."""
    return parsed_df.withColumn("feed", lit(feed)).select(*FILE_STATUSES.names)


def skipped_files(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return the `get_file_statuses` rows for files that failed validation."""
    return get_file_statuses(parsed_df, feed).where(col("verdict") != OK)


def extract_sales_records(parsed_df: DataFrame) -> DataFrame:
    """Explode valid files from `parse_sales_files` into string fields and a ``record_no``."""
    positions = {
        f"_place_{name}": array_position("header", name) - 1 for name in SALES_FIELDS
    }
    values = {
        name: get("fields", col(f"_place_{name}").cast("int")) for name in SALES_FIELDS
    }
    return (
        _explode_records(parsed_df.withColumns(positions).drop("header"))
        .withColumn("fields", split_fields(col("record")))
        .withColumns(values)
        .withColumns({name: unquote_field(col(name)) for name in SALES_FIELDS})
        .withColumns({name: null_if_missing(col(name)) for name in SALES_FIELDS})
        .drop("record", "fields", *positions)
    )


def extract_engagement_records(parsed_df: DataFrame) -> DataFrame:
    """Explode valid files from `parse_engagement_files` into string fields and a ``record_no``."""
    values = {name: col("record")[i] for i, name in enumerate(ENGAGEMENT_FIELDS)}
    return _explode_records(parsed_df).withColumns(values).drop("record")


def as_sales_feed(parsed_df: DataFrame, file_order: Sequence[str]) -> DataFrame:
    """Extract sales records with a ``seq`` based on ``file_order``; each file is one delivery."""
    seq = struct(*file_order, "record_no").alias("seq")
    return extract_sales_records(parsed_df).select(
        seq, col("file_id").alias("delivery_id"), *SALES_FIELDS
    )


def as_engagement_feed(parsed_df: DataFrame, file_order: Sequence[str]) -> DataFrame:
    """Extract engagement records with a ``seq`` based on ``file_order``."""
    seq = struct(*file_order, "record_no").alias("seq")
    return extract_engagement_records(parsed_df).select(seq, *ENGAGEMENT_FIELDS)


def _find_unscanned_files(scan_df: DataFrame) -> DataFrame:
    scanned_paths_df = scan_df.select(col("_metadata.file_path").alias("path"))
    defaults = {"modificationTime": lit(None).cast("timestamp"), "content": lit(b"")}
    return _to_delivered_files(
        list_input_files(scan_df)
        .join(scanned_paths_df, "path", "left_anti")
        .withColumns(defaults)
    )


def _to_delivered_files(binary_files_df: DataFrame) -> DataFrame:
    return binary_files_df.select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_name"),
        col("modificationTime").alias("received_at"),
        col("content").alias("file_bytes"),
    )


def _column_name(field: Column) -> Column:
    name = unquote_field(field)
    alias_matches = (
        when(name == alias, canonical) for alias, canonical in sales.ALIASES.items()
    )
    return coalesce(*alias_matches, name)


def _validate_files(
    files_df: DataFrame, columns: Column, required_columns: Sequence[str]
) -> DataFrame:
    """Add each file's validation status based on ``columns``, which is null if it is unreadable."""
    column_names = col("_columns")
    missing_columns = array_except(lit(sorted(required_columns)), column_names)
    status = (
        when(column_names.isNull(), UNREADABLE)
        .when(size(array_distinct(column_names)) < size(column_names), "alias_clash")
        .when(size(missing_columns) > 0, "missing_columns")
        .otherwise(OK)
    )
    status_columns = {
        "verdict": status,
        "missing_columns": array_join(missing_columns, ","),
    }
    return with_columns_no_pushdown(
        files_df.withColumn("_columns", columns), status_columns
    ).drop("_columns")


def _explode_records(parsed_df: DataFrame) -> DataFrame:
    valid_df = parsed_df.where(col("verdict") == OK).drop("verdict", "missing_columns")
    exploded_records = posexplode("records").alias("record_no", "record")
    is_large_file = size("records") > _LONG_FILE_RECORDS
    small_file_records_df, large_file_records_df = (
        valid_df.where(condition).select(
            *valid_df.drop("records").columns, exploded_records
        )
        for condition in (~is_large_file, is_large_file)
    )
    records_df = small_file_records_df.union(
        large_file_records_df.repartition("file_id", "record_no")
    )
    return records_df.withColumn("record_no", col("record_no").cast("long") + 1)
