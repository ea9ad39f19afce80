"""Reconstruct conversation threads from a message archive by matching quotes, and strip the quoted text.

Lines are grouped by quote level (the number of `>` markers) and split into sentences, which are normalised and hashed
so that quotes still match after rewrapping or trimming. Each quoted sentence is joined to the latest earlier message
that contains it unquoted. The parent links form a forest, and a depth-first traversal gives the conversation order.
Only DataFrame functions are used, and no task has to collect a whole thread or all occurrences of a sentence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmill.llm.rows import (
    evaluate_once,
    checkpoint_and_cleanup,
    text_or_empty,
    materialize,
)

# Matches the attribution line that mail clients put before a quote, in English, German, French and Spanish.
ATTRIBUTION = r"(?iU)\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b.{0,120}:\s*$"

_QUOTE_PREFIX = r"^[ \t>]*"
_MESSAGE_KEY = ["header_hash", "text_hash"]

# `monotonically_increasing_id` stores the partition id above this many low-order bits.
_PARTITION_SHIFT = 33


def _parse_quote_levels(text: Column) -> Column:
    """Split text into lines with a quote `level` and `body`, dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, _QUOTE_PREFIX, 0), F.lit(">"))
        return F.struct(level.alias("level"), line.alias("body"))

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, idx: Column) -> Column:
            next_line = F.get(
                lines,
                idx
                + F.when(F.get(lines, idx + 1).body.rlike(r"[^\s>]"), 1).otherwise(2),
            )
            return F.coalesce(
                next_line.level > line.level, F.lit(False)
            ) & line.body.rlike(ATTRIBUTION)

        return F.filter(lines, lambda line, idx: ~is_attribution(line, idx))

    return evaluate_once(
        F.transform(F.split(text, "\r?\n"), parse_line), drop_attributions
    )


def _strip_quoted_text(lines: Column) -> Column:
    unquoted = F.array_join(F.filter(lines, lambda line: line.level == 0).body, "\n")
    return F.btrim(F.regexp_replace(unquoted, "\n{3,}", "\n\n"), F.lit("\n"))


def _group_paragraphs(lines: Column) -> Column:
    """Merge consecutive non-blank lines with the same quote level into strings of the form "<level> <text>"."""

    def format_line(line: Column, idx: Column) -> Column:
        is_continuation = (F.get(lines, idx - 1).level == line.level) & line.body.rlike(
            r"[^\s>]"
        )
        separator = F.when(is_continuation, " ").otherwise(
            F.concat(F.lit("\n"), line.level.cast("string"), F.lit(" "))
        )
        return F.concat(separator, F.regexp_replace(line.body, _QUOTE_PREFIX, ""))

    return F.array_remove(
        F.split(F.concat_ws("", F.transform(lines, format_line)), "\n"), ""
    )


def _passages(lines: Column) -> Column:
    """Return each sentence's quote `level`, and the hash (`passage`) and count (`chars`) of its letters and digits."""

    def split_sentences(paragraph: Column) -> Column:
        delimited = F.regexp_replace(
            F.split(paragraph, " ", 2)[1], r"[.!?]\s|[。！？]", "\n"
        )
        normalised = F.lower(
            F.regexp_replace(F.replace(delimited, F.lit(" ")), r"[^\p{L}\p{N}\n]+", "")
        )

        def build_passage(sentence: Column) -> Column:
            level = F.substring_index(paragraph, " ", 1).cast("int")
            return F.struct(
                level.alias("level"),
                F.xxhash64(sentence).alias("passage"),
                F.length(sentence).alias("chars"),
            )

        return F.transform(F.array_remove(F.split(normalised, "\n"), ""), build_passage)

    return F.flatten(F.transform(_group_paragraphs(lines), split_sentences))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Return each message with its key, unquoted `text` and `passages`. Raw quoted text is not passed downstream."""

    def parse_body(lines: Column) -> Column:
        return F.struct(
            _strip_quoted_text(lines).alias("text"), _passages(lines).alias("passages")
        )

    header_cols = ("sent_at", "message_id", "role")
    text = text_or_empty()
    key_cols = F.xxhash64(F.to_json(F.struct(*header_cols))).alias(
        "header_hash"
    ), F.xxhash64(text).alias("text_hash")
    return messages.select(
        *header_cols,
        *key_cols,
        F.inline(F.transform(F.array(_parse_quote_levels(text)), parse_body))
    )


def _with_preceding_max(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Add `earlier`: the maximum `value` over rows with the same key and a smaller `position`.

    Each key's rows are sorted only within a time slice, and one maximum per slice is carried forward to later slices.
    """
    df = df.withColumn("slice", F.shiftright("position", _PARTITION_SHIFT))
    frame = (Window.unboundedPreceding, -1)
    slice_maxima = df.groupBy(key, "slice").agg(F.max(value).alias("carried"))
    slice_maxima = slice_maxima.withColumn(
        "carried",
        F.max("carried").over(
            Window.partitionBy(key).orderBy("slice").rowsBetween(*frame)
        ),
    )
    running_max = F.max(value).over(
        Window.partitionBy(key, "slice").orderBy("position").rangeBetween(*frame)
    )
    joined = df.join(
        slice_maxima.filter(F.col("carried").isNotNull()), [key, "slice"], "left"
    )
    return joined.withColumn("earlier", F.coalesce(running_max, F.col("carried"))).drop(
        "slice", "carried"
    )


def _find_parent_messages(passages: DataFrame, min_chars: int) -> DataFrame:
    """Find each reply's parent message and return its position (`parent`), `parent_id` and `quote_level`."""
    source_message = F.when(F.col("level") == 0, F.struct("position", "message_id"))
    quotes = _with_preceding_max(passages, "passage", source_message).filter(
        F.col("level") > 0
    )
    matches = quotes.groupBy("position", "level", "earlier").agg(
        F.sum("chars").alias("chars")
    )
    matches = matches.withColumn(
        "quoted", F.sum("chars").over(Window.partitionBy("position", "level"))
    )
    matches = matches.filter(
        F.col("earlier").isNotNull()
        & (F.col("chars") >= F.least(F.lit(min_chars), F.col("quoted") / 2))
    )
    best = matches.groupBy("position").agg(
        F.max(F.struct(-F.col("level"), "chars", "earlier", "level")).alias("best")
    )
    return best.selectExpr(
        "position",
        "best.earlier.position parent",
        "best.earlier.message_id parent_id",
        "best.level quote_level",
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build each tree's Euler tour as a linked list: an entry and an exit `step` per message, linked by `before`."""
    position = F.col("position")
    replies = nodes.filter(F.col("parent").isNotNull()).select("position", "parent")
    prev_siblings = _with_preceding_max(replies, "parent", position).select(
        "position", F.col("earlier").alias("elder")
    )
    last_children = replies.groupBy(F.col("parent").alias("position")).agg(
        F.max("position").alias("youngest")
    )

    def build_step(
        step_id: Column, prev_id: Column, turn_delta: int, depth_delta: int
    ) -> Column:
        deltas = F.lit(turn_delta).cast("long").alias("entered"), F.lit(
            depth_delta
        ).cast("long").alias("descent")
        return F.struct(
            step_id.alias("step"),
            prev_id.alias("before"),
            *deltas,
            F.col("message_id").alias("first_id")
        )

    entry_step = build_step(
        2 * position, F.coalesce(2 * F.col("elder") + 1, 2 * F.col("parent")), 1, 1
    )
    exit_step = build_step(
        2 * position + 1, F.coalesce(2 * F.col("youngest") + 1, 2 * position), 0, -1
    )
    return (
        nodes.join(prev_siblings, "position", "left")
        .join(last_children, "position", "left")
        .select(F.inline(F.array(entry_step, exit_step)))
    )


def _compute_thread_order(nodes: DataFrame) -> DataFrame:
    """Compute each message's `thread_id`, `turn` and `depth` from prefix sums over the Euler tour.

    Pointer jumping doubles the summed range in each iteration. No two steps share a predecessor, so no join is skewed.
    """
    steps = materialize(_build_euler_tour(nodes))
    is_entry = F.col("step") % 2 == 0
    has_prev = F.col("before").isNotNull()
    while steps.filter(is_entry & has_prev).count():
        joined = (
            steps.filter(has_prev)
            .alias("near")
            .join(steps.alias("far"), F.col("near.before") == F.col("far.step"))
        )
        sum_exprs = "near.entered + far.entered", "near.descent + far.descent"
        steps = materialize(
            steps.filter(~has_prev).union(
                joined.selectExpr("near.step", "far.before", *sum_exprs, "far.first_id")
            )
        )
    return steps.filter(is_entry).selectExpr(
        "step div 2 position",
        "first_id thread_id",
        "entered - 1 turn",
        "descent - 1 depth",
    )


def reconstruct_threads(messages: DataFrame, min_chars: int = 40) -> DataFrame:
    """Reconstruct conversations, one row per turn, from messages with `message_id`, `sent_at`, `role` and `text`.

    Output columns: `thread_id` (the root message's id), zero-based `turn` and `depth`, `message_id`, `parent_id`, the
    `quote_level` at which the parent matched, `role`, and `text` with quotes removed. Turns are numbered depth-first,
    with replies to the same message ordered by send time.

    The parent is the message quoted at the lowest level, so nested quotes act as a fallback when a message is missing.
    It must match at least `min_chars` letters and digits, or half of the text quoted at that level. Ties are broken by
    the amount of text quoted, then by recency. A message with no parent starts a new thread.

    Messages are ordered by `sent_at` (nulls first), then by id. Null text is treated as empty, other nulls are
    preserved, identical messages are deduplicated, and other columns are not read.
    """
    parsed = checkpoint_and_cleanup(_parse_messages(messages))
    headers = parsed.select("sent_at", "message_id", *_MESSAGE_KEY).distinct()
    sorted_headers = checkpoint_and_cleanup(
        headers.orderBy(*headers.columns).withColumn(
            "position", F.monotonically_increasing_id()
        )
    )
    contents = parsed.drop("sent_at", "message_id").dropDuplicates(_MESSAGE_KEY)
    passages = checkpoint_and_cleanup(
        contents.join(sorted_headers, _MESSAGE_KEY).select(
            "position", "message_id", F.inline("passages")
        )
    )
    nodes = checkpoint_and_cleanup(
        sorted_headers.join(
            _find_parent_messages(passages, min_chars), "position", "left"
        )
    )
    threads = nodes.join(_compute_thread_order(nodes), "position").join(
        contents, _MESSAGE_KEY
    )
    return threads.select(
        "thread_id",
        "turn",
        "depth",
        "message_id",
        "parent_id",
        "quote_level",
        "role",
        "text",
    )
