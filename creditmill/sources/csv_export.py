"""Read and write the lender's wide CSV export: header row, comma-delimited, doubled quotes, usually gzipped."""

from pyspark.sql import DataFrame, SparkSession

from creditmill.sources.filesystem import Folder

_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Spark applies the first file's header to all files by position. With enforceSchema off, a file with
# a different header fails the job instead of loading values into the wrong columns.
READ_OPTIONS = _DIALECT | {"mode": "PERMISSIVE", "enforceSchema": False}

# The fastest gzip level cuts write time by about 25% and makes files about 25% larger.
_WRITE_OPTIONS = _DIALECT | {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Cap the file size because gzip is not splittable: each file is read by a single task.
ROWS_PER_FILE = 1_000_000


def read_export(
    spark: SparkSession, path: str, multi_line: bool = True, infer_types: bool = False
) -> DataFrame:
    """Read a file, folder or glob of files that share the same header. Empty fields are read as null.

    `multi_line` preserves line breaks in quoted fields. Disable it if the export has none, so that
    Spark can prune unused columns while parsing and split large uncompressed files across tasks.
    Columns are strings unless `infer_types` is set, which requires an extra pass over the files.
    """
    return spark.read.options(**READ_OPTIONS).csv(
        path, multiLine=multi_line, inferSchema=infer_types
    )


def is_evenly_split(spark: SparkSession, path: str) -> bool:
    """Return whether every export file is smaller than twice the average bytes per core. Runs no Spark job."""
    sizes = Folder(spark, path).file_sizes()
    cores = spark.sparkContext.defaultParallelism
    return max(sizes, default=0) * cores < sum(sizes) * 2


def write_export(
    df: DataFrame, path: str, append: bool = False, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write gzipped CSV files in the export's dialect, preserving leading and trailing whitespace."""
    df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        path,
        mode="append" if append else "errorifexists",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
