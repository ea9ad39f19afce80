"""Detect personal data (PII) by bootstrapping from validated entities.

Addresses, numbers and keys that pass strict format validation are the seeds. Each seed's context words and token
shape become patterns. Patterns and identifier-like strings form a bipartite graph that is scored iteratively:
patterns by the strings they match, and strings by the patterns that match them (Agichtein and Gravano, "Snowball",
2000). High-confidence patterns find identifiers that no format rule covers, which in turn yield more patterns.
Only DataFrame functions are used. The texts are scanned once; the graph holds only the mentions.
"""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmill.llm.rows import (
    ROW_KEY,
    annotate,
    select_keyed_texts,
    evaluate_once,
    checkpoint_and_cleanup,
)
from creditmill.operators.joins import join_lookup

BASE_KINDS = ("email", "ip", "card", "phone")
CANDIDATE = "candidate"

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows without changing the matches.
ENTITY_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # A cloud access key, or a long quoted value assigned to a credential name.
    "secret": r"\bAKIA[A-Z0-9]{16}\b|"
    r"""(?<=["'])(?<=(?i:key|password|secret|token) ?[=:] ?["'])[\w+/=-]{16,}+(?=["'])""",
    # Any potential identifier: a run of address characters containing a digit or an at sign.
    CANDIDATE: r"(?<![\p{L}\p{N}._@/+-])(?=[A-Za-z._/+-]*+[0-9@])[A-Za-z0-9._@/+-]{5,}[A-Za-z0-9]",
}
CONTEXT_CHARS = 48

# An unlabelled match counts against a pattern with weight UNKNOWN_WEIGHT; a match of another kind counts in full.
# PRIOR_DOUBT is a smoothing pseudocount that prevents a few chance matches from producing high confidence.
UNKNOWN_WEIGHT, PRIOR_DOUBT = 0.2, 1.5


def _passes_luhn(digits: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_value),
            F.lit(0),
            operator.add,
        )
        % 10
        == 0
    )


def _is_valid_entity(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    in_byte_range = F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )
    return (
        F.when(kind == "ip", in_byte_range)
        .when(
            kind == "card",
            F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(
                False
            ),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _extract_matches(kind: str) -> Column:
    """Extract the regex matches for `kind`, each with its offset from the previous match and surrounding context."""
    text = F.col("text")
    pattern = ENTITY_PATTERNS[kind]

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
                F.substring(gaps[index], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[index + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        return evaluate_once(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: build_match_structs(values, gaps),
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_context)


def _token_shape(value: Column) -> Column:
    """Map long hexadecimal runs to `#`, other mixed alphanumeric runs to `*`, letter runs to `a` and digits to `9`."""
    mixed_run = r"(?<![a-z0-9])(?=[a-z]*+[0-9])(?=[0-9]*+[a-z])"
    shape = F.regexp_replace(
        F.lower(value), mixed_run + r"[a-f0-9]{16,}+(?![a-z])", "#"
    )
    shape = F.regexp_replace(shape, mixed_run + r"[a-z0-9]++", "*")
    shape = F.regexp_replace(F.regexp_replace(shape, "[a-z]+", "a"), "[0-9]", "9")
    return evaluate_once(
        shape,
        lambda s: F.when(
            s == "*", F.concat(s, F.length(value).cast("string"))
        ).otherwise(s),
    )


def _lexical_patterns() -> Column:
    """Build a mention's patterns: one and two preceding words, the next word, one word on each side, and its shape."""

    def extract_context(side: str, pattern: str) -> Column:
        words = F.regexp_extract(
            F.regexp_replace(F.lower(side), r"[\s0-9]+", " "), pattern, 0
        )
        return F.nullif(words, F.lit(""))

    left = extract_context("before", r"\p{L}+\P{L}{0,5}\z")
    right = extract_context("after", r"^\P{L}{0,5}\p{L}+")
    slot = F.lit("<>")
    left_bigram = extract_context("before", r"\p{L}+\P{L}{1,5}\p{L}+\P{L}{0,5}\z")
    shape = F.concat(F.lit("<"), _token_shape(F.col("value")), F.lit(">"))
    contexts = [
        F.concat(left, slot),
        F.concat(left_bigram, slot),
        F.concat(slot, right),
        F.concat(left, slot, right),
    ]
    return F.array_compact(F.array(*contexts, shape))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return the validated entities in each distinct row, plus the candidates that do not overlap them.

    Columns: the row key, `kind`, `start`, `end` (code points, end exclusive), `instance` (a hash of the matched
    string) and `patterns`. A match that fails validation is dropped without trying a shorter match.
    """
    texts = select_keyed_texts(docs).filter(
        F.col("text").rlike("[0-9@\"']") | F.col("text").contains("AKIA")
    )
    matches = texts.select(
        *ROW_KEY, F.inline(F.concat(*map(_extract_matches, ENTITY_PATTERNS)))
    ).distinct()
    doc_window = Window.partitionBy(*ROW_KEY)
    valid_matches = (
        matches.repartition(*ROW_KEY)
        .withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy(*ROW_KEY, "kind").orderBy("number")
            ),
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .filter(_is_valid_entity(F.col("kind"), F.col("value")))
    )
    is_entity = F.col("kind") != CANDIDATE
    overlaps_prev = F.max(F.when(is_entity, F.col("end"))).over(
        doc_window.orderBy("start")
    ) > F.col("start")
    overlaps_next = F.min(F.when(is_entity, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    ) < F.col("end")
    mentions = valid_matches.withColumn(
        "overlaps", F.coalesce(overlaps_prev | overlaps_next, F.lit(False))
    ).filter(is_entity | ~F.col("overlaps"))
    instance = F.xxhash64(F.lower("value")).alias("instance")
    return mentions.select(
        *ROW_KEY,
        "kind",
        "start",
        "end",
        instance,
        _lexical_patterns().alias("patterns")
    )


def score_patterns(edges: DataFrame, instance_scores: DataFrame) -> DataFrame:
    """Return `confidence` per `pattern` and `kind`: that kind's weighted share of the pattern's distinct matches."""
    support = edges.join(instance_scores, "instance", "left").groupBy("pattern", "kind")
    support = support.agg(
        F.sum(F.coalesce("belief", F.lit(UNKNOWN_WEIGHT))).alias("weight")
    )
    confidence = F.col("weight") / (
        F.sum("weight").over(Window.partitionBy("pattern")) + PRIOR_DOUBT
    )
    return support.select("pattern", "kind", confidence.alias("confidence")).filter(
        F.col("kind").isNotNull()
    )


def _score_instances(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each instance's most likely `kind` and its `belief`, the noisy-OR of its pattern confidences."""
    scores = join_lookup(
        edges, patterns, ["pattern"], spread_by="instance", how="inner"
    ).groupBy("instance", "kind")
    scores = scores.agg(
        F.round(1 - F.product(1 - F.col("confidence")), 9).alias("belief")
    )
    return (
        scores.groupBy("instance")
        .agg(F.max(F.struct("belief", "kind")).alias("best"))
        .select("instance", "best.*")
    )


def bootstrap_entities(
    mentions: DataFrame,
    known_entities: DataFrame | None,
    iterations: int,
    min_confidence: float,
) -> DataFrame:
    """Return `instance`, `kind` and `belief` for the seeds and all strings discovered by high-confidence patterns."""
    seeds = mentions.filter(F.col("kind") != CANDIDATE).select("instance", "kind")
    if known_entities is not None:
        extra_seeds = known_entities.select("value", "kind").dropna()
        seeds = seeds.unionByName(
            extra_seeds.select(F.xxhash64(F.lower("value")).alias("instance"), "kind")
        )
    seeds = checkpoint_and_cleanup(
        seeds.groupBy("instance").agg(
            F.min("kind").alias("kind"), F.lit(1.0).alias("belief")
        )
    )
    edges = checkpoint_and_cleanup(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )
    instance_scores, n_learned = seeds, 0
    for _ in range(iterations):
        patterns = score_patterns(edges, instance_scores).filter(
            F.col("confidence") >= min_confidence
        )
        learned = checkpoint_and_cleanup(
            _score_instances(edges, patterns).join(seeds, "instance", "left_anti")
        )
        instance_scores = seeds.unionByName(learned)
        n_previous = n_learned
        n_learned = learned.count()
        if n_learned == n_previous:
            break
    return instance_scores


def find_personal_data(
    docs: DataFrame,
    known_entities: DataFrame | None = None,
    iterations: int = 3,
    min_confidence: float = 0.75,
) -> DataFrame:
    """Add `spans` to `docs`: an array of (`start`, `end`, `kind`, `confidence`), ordered by start and then kind.

    Validated entities use the kinds in `ENTITY_PATTERNS` and may overlap. Discovered entities use their seeds' kind
    prefixed with `learned_`; ties go to the alphabetically last kind. `known_entities` (`value`, `kind`) supplies
    optional extra seeds. A null text has no spans. All rows and other columns are preserved; an existing `spans`
    column is overwritten.
    """
    mentions = checkpoint_and_cleanup(find_mentions(docs))
    instance_scores = bootstrap_entities(
        mentions, known_entities, iterations, min_confidence
    )
    is_candidate = F.col("kind") == CANDIDATE
    span_cols = [*ROW_KEY, "start", "end"]
    candidates = mentions.filter(is_candidate).select(*span_cols, "instance")
    learned = join_lookup(
        candidates, instance_scores, ["instance"], spread_by="doc_id", how="inner"
    )
    spans = mentions.filter(~is_candidate).select(
        *span_cols, "kind", F.lit(1.0).alias("confidence")
    )
    spans = spans.union(
        learned.select(*span_cols, F.concat(F.lit("learned_"), "kind"), "belief")
    )
    rank = F.array_position(F.lit(list(ENTITY_PATTERNS)), F.col("kind")).alias("rank")
    span = F.struct("start", "end", "kind", "confidence").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", rank, span)))["span"]
    annotated = annotate(docs, spans.groupBy(*ROW_KEY).agg(sorted_spans.alias("spans")))
    return annotated.withColumn("spans", F.coalesce("spans", F.array()))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with a placeholder for the first span's kind, such as `[EMAIL]`."""

    def apply_masks(chars: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.concat_ws(
                "", F.slice(chars, (start + 1).cast("int"), (end - start).cast("int"))
            )

        # With starts and ends sorted independently, a span starts a new group exactly when previous end <= start.
        def mask_span(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(ends, index - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                prev_end <= span["start"],
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, mask_span),
            slice_text(F.array_max(ends), F.size(chars)),
        )

    code_points = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    masked_text = evaluate_once(
        code_points,
        lambda chars: evaluate_once(
            F.sort_array(spans["end"]), lambda ends: apply_masks(chars, ends)
        ),
    )
    return F.when(F.size(spans) > 0, masked_text).otherwise(text)


def redact_personal_data(
    docs: DataFrame, known_entities: DataFrame | None = None
) -> DataFrame:
    """Mask all detected personal data in `text` and recompute `n_chars`, if present, for the redacted rows.

    Rows with no detections, including null texts, are returned unchanged, as are all other columns.
    """
    annotated = find_personal_data(
        docs.select("doc_id", "text", F.struct("*").alias("row")), known_entities
    )
    annotated = annotated.withColumn("text", mask_spans(F.col("text"), F.col("spans")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.size("spans") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return annotated.select(row.alias("row")).select("row.*")
