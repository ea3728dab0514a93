"""Reports as comma-separated UTF-8 CSV that round-trips losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    left,
    length,
    monotonically_increasing_id,
    regexp_extract,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from coursemart.operators.joins import broadcast_if_small
from coursemart.schemas import FACT, STRING, build_schema
from coursemart.session import checkpoint
from coursemart.sources.exports import DOUBLED_QUOTES, with_file_position
from coursemart.sources.published import Part, PublishedTable

# Spark's defaults would trim whitespace and truncate microseconds.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    **DOUBLED_QUOTES,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}
_READ_OPTIONS = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
# Fields may contain newlines, so files are not splittable. Cap their size to bound each read task.
_RECORDS_PER_FILE = 2_000_000


class CsvExport(PublishedTable):
    """A published table of CSV files. Sort order is preserved across files ordered by name."""

    def read_numbered(self) -> DataFrame:
        """Read the export with a 1-based row number, ``row_no``, as the first column.

        One task reads a whole file and assigns consecutive ids, so each file only needs an offset.
        The records are not shuffled; only the file list goes through a single-partition window.
        """
        file_name = col("_metadata.file_name")
        file_indices = (
            regexp_extract(file_name, pattern, 1)
            for pattern in (r"^part-(\d+)", r"-c(\d+)\.csv$")
        )
        position_columns = {
            "_file": array(*file_indices).cast("array<int>"),
            "_id": monotonically_increasing_id(),
        }
        df = checkpoint(self.read().withColumns(position_columns))
        file_stats_df = df.groupBy("_file").agg(
            count("*").alias("rows"), F.max("_id").alias("last")
        )
        offset = F.sum("rows").over(Window.orderBy("_file")) - col("last")
        offsets_df = checkpoint(file_stats_df.select("_file", offset.alias("_shift")))
        return df.join(
            broadcast_if_small(offsets_df, offsets_df.count()), "_file"
        ).select((col("_id") + col("_shift")).alias("row_no"), *self.schema.names)

    def _save(self, df: DataFrame, location: str) -> None:
        writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE)
        writer.csv(location, lineSep="\n", emptyValue="")

    def _load(self, schema: StructType, parts: Sequence[Part]) -> DataFrame:
        reader = self.spark.read.schema(schema).options(**_CSV_OPTIONS, **_READ_OPTIONS)
        return reader.csv(self._locations(parts), lineSep="\n")


def read_report_files(
    spark: SparkSession, path: str, by_folder: bool = False
) -> DataFrame:
    """Read report CSVs as string columns, adding ``seq`` and ``report_id``.

    Each file is one report. With ``by_folder``, each folder is one report, as in a `CsvExport`. The
    read fails if a file's header does not match the fact table's 14 columns in order.
    """
    string_schema = build_schema(**dict.fromkeys(FACT.names, STRING))
    raw_df = (
        spark.read.schema(string_schema)
        .options(**_CSV_OPTIONS, **_READ_OPTIONS)
        .csv(path)
    )
    reports_df = with_file_position(raw_df).withColumnRenamed(
        "delivery_id", "report_id"
    )
    if not by_folder:
        return reports_df
    file_path = col("seq.path")
    folder = left(
        file_path, length(file_path) - length(substring_index(file_path, "/", -1))
    )
    return reports_df.withColumn("report_id", xxhash64(folder))
