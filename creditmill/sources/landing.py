"""Readers for a landing folder of CSV deliveries with varying headers.

A delivery is a plain or compressed file, or a folder of part files that each start with the header. It takes
the name of that file or folder; a Hive-style partition folder `file_name=x` is named `x`.
Deliveries must appear atomically: upload them under a name that starts with `_` or `.`, then rename them.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmill.functions.csv_text import field_values, header_positions, is_blank
from creditmill.operators.joins import join_lookup
from creditmill.operators.ordering import with_running_total
from creditmill.sources.filesystem import Folder, escape_glob
from creditmill.workspace import checkpointed

_NAME_PREFIX = "file_name="
_SCHEME = "^[^/]*/+"


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _relative_path(landing: Folder, file_uri: str) -> Column:
    depth = len([part for part in re.sub(_SCHEME, "", landing.path).split("/") if part])
    return _percent_decode(
        F.regexp_replace(file_uri, f"{_SCHEME}(?:[^/]+/){{{depth}}}", "")
    )


def _delivery_name(landing: Folder, file_uri: str) -> Column:
    entry = F.substring_index(_relative_path(landing, file_uri), "/", 1)
    unescaped = _percent_decode(F.substr(entry, F.lit(len(_NAME_PREFIX) + 1)))
    return F.when(entry.startswith(_NAME_PREFIX), unescaped).otherwise(entry)


def _scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each `line` with its `file`. Large files are split across tasks, and each `block` is read in order."""
    return spark.read.text(
        [escape_glob(path) for path in paths], lineSep="\n", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.expr(
            "if(endswith(value, '\\r'), left(value, length(value) - 1), value)"
        ).alias("line"),
    )


def _with_read_order(lines: DataFrame) -> DataFrame:
    return lines.withColumn("read_order", F.monotonically_increasing_id())


def list_deliveries(spark: SparkSession, landing: Folder) -> DataFrame:
    """Return the `name` of each non-empty entry in the landing folder, without opening any files."""
    if not landing.exists:
        return spark.range(0).select(F.lit("").alias("name"))
    files = spark.read.load(
        escape_glob(landing.path), "binaryFile", recursiveFileLookup=True
    )
    return files.select(
        F.substring_index(_relative_path(landing, "_metadata.file_path"), "/", 1).alias(
            "name"
        )
    ).distinct()


def read_deliveries(
    spark: SparkSession, landing: Folder, entries: Sequence[str], columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Parse non-blank lines into string `columns` plus `file_name`, and return them with the header row count.

    Spark's CSV reader would apply one header to all files, so they are read as text and each line is joined
    to the column positions of its own file. Identifying a file's first line would require a shuffle, so
    header rows remain in the output, with the column names as their values.
    """
    lines = _scan(spark, [f"{landing.path}/{entry}" for entry in entries])
    first_blocks = _with_read_order(lines.filter("block = 0"))
    headers = checkpointed(
        first_blocks.groupBy("file").agg(F.min_by("line", "read_order").alias("header"))
    )
    layouts = headers.select(
        "file",
        _delivery_name(landing, "file").alias("file_name"),
        header_positions("header", columns).alias("positions"),
    )
    # Unquoting each column in a separate expression would generate a method too large for the JVM to compile.
    parsed_df = (
        join_lookup(
            lines.select("file", "line").filter(~is_blank("line")),
            layouts,
            ["file"],
            spread_by="line",
        )
        .withColumn("values", field_values("line", "positions"))
        .select(
            *[F.col("values")[index].alias(name) for index, name in enumerate(columns)],
            "file_name",
        )
    )
    return parsed_df, headers.filter(~is_blank("header")).count()


def read_lines(spark: SparkSession, landing: Folder) -> DataFrame:
    """Read every line in the landing folder as an `export_lines` table for the delivery audits."""
    lines = _with_read_order(_scan(spark, [landing.path]))
    numbered_lines = with_running_total(
        lines, "line_no", F.lit(1), ["file"], ["block", "read_order"]
    )
    return numbered_lines.select(
        _relative_path(landing, "file").alias("file_name"),
        "line_no",
        F.col("line").alias("line_text"),
        "delivered_at",
    )
