"""Audits of delivered CSV files, from a table with one row per `file_name` and `line_no`.

The first line of each file is its header. No step requires a single task to process an entire file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.csv_text import (
    field_value,
    has_odd_quotes,
    header_positions,
    is_blank,
    split_line,
    split_record,
)
from creditmill.functions.parsing import ID_OUTCOMES, id_outcome
from creditmill.operators.joins import join_lookup
from creditmill.operators.ordering import with_previous
from creditmill.schemas import DECLARED_SCHEMA
from creditmill.workspace import checkpointed

RECOVERED_COLUMNS = ("id", "loan_desc", "issue_d", "loan_status")
BLOCK_LINES = 10_000


def _extract_headers(lines: DataFrame) -> DataFrame:
    header = F.struct(
        F.col("line_no").alias("header_no"),
        F.col("line_text").alias("header"),
        "delivered_at",
    )
    return (
        lines.groupBy("file_name")
        .agg(F.min_by(header, "line_no").alias("first"))
        .select("file_name", "first.*")
    )


def _with_header_layout(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the file's `header_no`, header `width` and the `positions` of `columns` to each line."""
    layouts = _extract_headers(lines).select(
        "file_name",
        "header_no",
        F.size(split_line("header")).alias("width"),
        header_positions("header", columns).alias("positions"),
    )
    return join_lookup(lines, layouts, ["file_name"], spread_by="line_no")


def reject_audit(lines: DataFrame) -> DataFrame:
    """Count, per file, line-by-line ingestion outcomes and records whose field count differs from the header's."""
    is_body = F.col("line_no") > F.col("header_no")
    is_record = F.col("is_record")
    field_count_diff = F.size("fields") - F.col("width")
    return (
        _with_header_layout(lines, ["id"])
        .withColumns(
            {
                "is_record": is_body & ~is_blank("line_text"),
                "fields": split_line("line_text"),
            }
        )
        .withColumn("id", field_value(F.get("fields", F.col("positions")[0])))
        .withColumn("outcome", id_outcome("id"))
        .groupBy("file_name")
        .agg(
            F.count_if(is_body & ~is_record).alias("blank_lines"),
            F.count_if(is_record).alias("records"),
            *[
                F.count_if(is_record & (F.col("outcome") == outcome)).alias(outcome)
                for outcome in ID_OUTCOMES
            ],
            F.count_if(is_record & (field_count_diff < 0)).alias("short_records"),
            F.count_if(is_record & (field_count_diff > 0)).alias("long_records"),
        )
    )


def header_drift(
    lines: DataFrame, declared_columns: Sequence[str] = tuple(DECLARED_SCHEMA)
) -> DataFrame:
    """Report each file's missing declared columns and header changes since the previous delivery."""

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(names), ",")

    headers = _extract_headers(lines).select(
        "file_name", "delivered_at", F.split("header", ",").alias("names")
    )
    return with_previous(
        headers, "earlier", "names", group=[], order=["delivered_at", "file_name"]
    ).select(
        "file_name",
        F.size("names").alias("column_count"),
        format_names(F.array_except(F.lit(list(declared_columns)), "names")).alias(
            "missing_declared"
        ),
        format_names(F.array_except("names", "earlier")).alias("added_columns"),
        format_names(F.array_except("earlier", "names")).alias("removed_columns"),
        (
            F.array_intersect("names", "earlier")
            != F.array_intersect("earlier", "names")
        ).alias("reordered"),
    )


def _lines_in_open_quotes(body: DataFrame) -> DataFrame:
    """Return the lines that start or end inside a quoted field, with their record's `first_line_no`.

    Each line with an odd number of quotes toggles the quote state. Counting toggles per block identifies
    the blocks that start inside a quoted field, so each block can then be processed independently.
    """
    block_keys = ["file_name", "block"]
    flagged = body.withColumn(
        "toggle", F.when(has_odd_quotes("line_text"), F.col("line_no"))
    )
    preceding_blocks = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_in_quotes = F.sum("toggles").over(preceding_blocks) % 2 == 1
    block_states = (
        flagged.groupBy(*block_keys)
        .agg(F.count("toggle").alias("toggles"), F.max("toggle").alias("last_toggle"))
        .select(
            *block_keys,
            F.when(starts_in_quotes, F.max("last_toggle").over(preceding_blocks)).alias(
                "open_since"
            ),
        )
    )
    preceding_lines = (
        Window.partitionBy(*block_keys)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (F.count("toggle").over(preceding_lines) % 2 == 1) != F.isnotnull(
        "open_since"
    )
    first_line_no = F.when(
        is_continuation, F.coalesce(F.max("toggle").over(preceding_lines), "open_since")
    ).otherwise(F.col("toggle"))
    return (
        flagged.join(block_states, block_keys)
        .withColumn("first_line_no", first_line_no)
        .filter(F.isnotnull("first_line_no"))
    )


def _parse_record_fragments(record_lines: DataFrame) -> DataFrame:
    """Parse the raw `fields` per record and block. A field that crosses a block boundary has a part in each block."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    # A continuation fragment starts inside quotes, so prepend an opening quote for the split and strip it afterwards.
    continuation_fields = F.transform(
        split_record(F.concat(F.lit('"\n'), "text")),
        lambda field, position: F.when(
            position == 0, F.substr(field, F.lit(2))
        ).otherwise(field),
    )
    return (
        record_lines.groupBy("file_name", "block", "first_line_no", "positions")
        .agg(
            F.count("*").alias("lines"),
            (F.min("line_no") > F.col("first_line_no")).alias("is_resumed"),
            F.array_join(sorted_lines, "\n").alias("text"),
        )
        .withColumn(
            "fields",
            F.when(F.col("is_resumed"), continuation_fields).otherwise(
                split_record("text")
            ),
        )
        .drop("text", "is_resumed")
    )


def multiline_records(
    lines: DataFrame,
    columns: Sequence[str] = RECOVERED_COLUMNS,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Reassemble records with multiline quoted fields, which line-by-line ingestion truncates.

    A record ends once its quote count is even, or at the end of the file. One unmatched quote can therefore
    extend a record over the rest of the file, so only the parts of the requested fields are collected.
    """
    record_keys = ["file_name", "first_line_no"]
    body = (
        _with_header_layout(lines, columns)
        .filter(F.col("line_no") > F.col("header_no"))
        .withColumn("block", F.floor(F.col("line_no") / block_lines))
    )
    fragments = checkpointed(_parse_record_fragments(_lines_in_open_quotes(body)))
    preceding_fragments = (
        Window.partitionBy(*record_keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = fragments.select(
        *record_keys,
        "block",
        F.zeroifnull(F.sum(F.size("fields") - 1).over(preceding_fragments)).alias(
            "offset"
        ),
    )
    field_parts = F.transform(
        "positions",
        lambda pos: F.get("fields", (pos - F.col("offset")).try_cast("int")),
    )

    def reassemble_field(index: int) -> Column:
        return field_value(
            F.array_join(
                F.transform("pieces", lambda fragment: fragment["parts"][index]), ""
            )
        )

    return (
        fragments.join(offsets, [*record_keys, "block"])
        .groupBy(*record_keys)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sort_array(
                F.collect_list(F.struct("block", field_parts.alias("parts")))
            ).alias("pieces"),
        )
        .filter(F.col("line_count") > 1)
        .select(
            *record_keys,
            "line_count",
            *[
                reassemble_field(index).alias(name)
                for index, name in enumerate(columns)
            ],
        )
    )
