"""An exact Jaccard self-join with adaptive prefixes (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).

Under any global ordering, two sets with an overlap of o share at least m of their first size - o + m shingles.
Candidates come from joining the shortest prefixes (m = 1). Each set then extends its prefix to the m chosen by
estimated cost (`shingle_sets`), and a pair is verified only if its prefix overlap reaches the smaller m of the two.

A large near-duplicate cluster has quadratically many edges, almost all redundant for connectivity. Each set is
therefore first compared with a single anchor, which connects such a cluster in linear time. Sets that do not match
their anchor probe a growing share of the cluster until they find a match. The full prefix join then runs only between
sets that are still in different components. This final join alone guarantees an exact result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.llm.components import connected_components
from creditmill.llm.rows import ROW_KEY, row_key, checkpoint_and_cleanup, join_aggregate
from creditmill.llm.shingle_sets import Shingling
from creditmill.operators.versions import deduplicate_by_key

# Target postings per slice. Salting the join by slice spreads a frequent shingle over many tasks.
SLICE_HOLDERS = 256
_PROBE_GROWTH = 4


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + divisor - 1, F.lit(divisor))


def _min_overlap(size: Column, other_size: Column, percent: int) -> Column:
    return _ceil_div((size + other_size) * percent, 100 + percent)


def _prefix_shingles(min_matches: Column, percent: int) -> Column:
    """Return the prefix of shared shingles in which any similar set must have at least `min_matches` matches."""
    return F.slice(
        "shared",
        1,
        (F.size("shared") - _ceil_div(F.col("size") * percent, 100) + min_matches).cast(
            "int"
        ),
    )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build one posting per shingle of each shortest prefix. `reach` is the maximum overlap from that position on."""
    shingles = F.posexplode(_prefix_shingles(F.lit(1), percent)).alias("at", "shingle")
    postings = sets.select(
        "node", "size", "centrality", F.size("shared").alias("reach"), shingles
    )
    return postings.withColumn("reach", F.col("reach") - F.col("at")).drop("at")


def _passes_positional_filter(percent: int) -> Column:
    """Check whether postings `one` and `other` could meet the threshold if this were their first shared shingle."""
    return F.least("one.reach", "other.reach") >= _min_overlap(
        F.col("one.size"), F.col("other.size"), percent
    )


def _join_pair_sets(
    pairs: DataFrame, sets: DataFrame, *columns: Column | str
) -> DataFrame:
    set_structs = sets.select("node", F.struct(*columns))
    return (
        pairs.select("node", "partner")
        .join(set_structs.toDF("partner", "other"), "partner")
        .join(set_structs.toDF("node", "one"), "node")
    )


def _verify_candidates(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return pairs that meet the Jaccard threshold. Full sets are joined only to pairs that pass the prefix filter."""
    overlap = F.size(F.array_intersect("one.shared", "other.shared"))
    prefix_pairs = _join_pair_sets(
        pairs,
        sets,
        "required",
        _prefix_shingles(F.col("required"), percent).alias("shared"),
    )
    candidates = prefix_pairs.filter(
        overlap >= F.least("one.required", "other.required")
    )
    sizes = F.col("one.size"), F.col("other.size")
    verified_pairs = _join_pair_sets(
        candidates, sets, "doc_id", "size", "shared"
    ).filter(overlap >= _min_overlap(*sizes, percent))
    ids = F.sort_array(F.array("one.doc_id", "other.doc_id"))
    jaccard = overlap / (sum(sizes) - overlap)
    return verified_pairs.select(
        "node", "partner", ids.alias("ids"), jaccard.alias("jaccard")
    )


def _anchor_pairs(prefix_index: DataFrame, percent: int) -> DataFrame:
    """Pair each set with the highest-centrality anchor that passes the positional filter.

    A shingle's anchor is the set in its posting list whose shingles are most frequent overall. Among edited copies,
    this is the one closest to the original.
    """
    posting = F.struct("centrality", "node", "size", "reach")
    anchors = prefix_index.groupBy("shingle").agg(
        F.max(posting).alias("other"), F.count("*").alias("holders")
    )
    candidates = join_aggregate(
        prefix_index.select("shingle", posting.alias("one")),
        anchors.filter("holders > 1"),
        "shingle",
    )
    candidates = candidates.filter(
        (F.col("one.node") != F.col("other.node")) & _passes_positional_filter(percent)
    )
    return candidates.groupBy(F.col("one.node").alias("node")).agg(
        F.max("other")["node"].alias("partner")
    )


def _cross_component_postings(
    prefix_index: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Return postings for shingles that span multiple components, flagging those `outside` the shingle's largest one.

    Postings that cannot reach the required overlap even with the shingle's smallest set are pruned.
    """
    assigned = prefix_index.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    cross_component_shingles = (
        assigned.groupBy("shingle", "component")
        .agg(F.count("*").alias("holders"), F.min("size").alias("smallest"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct("holders", "component"))["component"].alias("largest"),
            F.min("smallest").alias("smallest"),
            _ceil_div(F.sum("holders"), SLICE_HOLDERS).alias("slices"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    can_match = F.col("reach") >= _min_overlap(
        F.col("size"), F.col("smallest"), percent
    )
    postings = join_aggregate(assigned, cross_component_shingles, "shingle").filter(
        can_match
    )
    return checkpoint_and_cleanup(
        postings.selectExpr(
            "shingle",
            "slices",
            "size",
            "node",
            "reach",
            "component",
            "component != largest AS outside",
        )
    )


def _crossing_pairs(holders: DataFrame, n_slices: Column, percent: int) -> DataFrame:
    """Generate cross-component candidate pairs that share a prefix shingle and pass the positional filter.

    The result is exhaustive if all `slices` are searched. Postings in a shingle's largest component are never joined
    to each other. The smaller set of a pair needs a larger fraction of its shingles to match, so its prefix is shorter.
    """
    is_outside = F.col("outside")
    in_short_prefix = F.col("reach") >= _min_overlap(
        F.col("size"), F.col("size"), percent
    )
    hash_slice = F.pmod(F.xxhash64("node"), F.col("slices"))
    exploded_slices = F.explode(F.sequence(F.lit(0).cast("long"), n_slices - 1))

    def build_join_side(alias: str, condition: Column, slice_id: Column) -> DataFrame:
        posting = F.struct("size", "node", "reach", "component")
        return holders.filter(condition).select(
            "shingle", slice_id.alias("slice"), posting.alias(alias)
        )

    join_keys = ["shingle", "slice"]
    outside_pairs = build_join_side(
        "one", in_short_prefix & is_outside, exploded_slices
    ).join(build_join_side("other", F.lit(True), hash_slice), join_keys)
    inside_pairs = build_join_side(
        "one", in_short_prefix & ~is_outside, hash_slice
    ).join(build_join_side("other", is_outside, exploded_slices), join_keys)
    candidates = outside_pairs.union(inside_pairs).filter(
        "one < other AND one.component != other.component"
    )
    return (
        candidates.filter(_passes_positional_filter(percent))
        .selectExpr("one.node", "other.node AS partner")
        .distinct()
    )


def _find_components(sets: DataFrame, percent: int) -> DataFrame:
    """Find the similarity graph's components, probing a subset of slices while that is far cheaper than a full pass."""

    def verify_edges(pairs: DataFrame) -> DataFrame:
        return _verify_candidates(pairs, sets, percent).select("node", "partner")

    prefix_index = _build_prefix_index(sets, percent)
    probe_limit = 1
    components = connected_components(
        verify_edges(_anchor_pairs(prefix_index, percent))
    )
    while True:
        postings = _cross_component_postings(prefix_index, components, percent)
        total_slices = F.col("slices")
        probe_slices = F.least("slices", F.lit(probe_limit))
        is_final_pass = (
            not postings.filter("outside")
            .agg(F.sum(total_slices) > _PROBE_GROWTH * F.sum(probe_slices))
            .first()[0]
        )
        new_edges = verify_edges(
            _crossing_pairs(
                postings, total_slices if is_final_pass else probe_slices, percent
            )
        )
        components = connected_components(components.union(new_edges))
        probe_limit = probe_limit * _PROBE_GROWTH
        if is_final_pass:
            return components


def _build_shingle_sets(
    docs: DataFrame, shingling: Shingling
) -> tuple[DataFrame, DataFrame]:
    """Return all shingled rows and the distinct sets that may have a match, each with a `node` and minimum `doc_id`."""
    if (
        not 0 < shingling.min_percent <= 100
        or min(shingling.words, shingling.max_required) < 1
    ):
        raise ValueError(
            f"{shingling} needs positive values and a similarity of at most 100 percent."
        )
    rows = checkpoint_and_cleanup(shingling.sets(docs))
    grouped_by_set = rows.filter(F.col("set_key").isNotNull()).groupBy("set_key")
    set_attributes = [
        F.first(name).alias(name)
        for name in ("size", "required", "centrality", "shared")
    ]
    sets = grouped_by_set.agg(
        *set_attributes,
        F.min("doc_id").alias("doc_id"),
        F.sum("copies").alias("copies"),
    )
    return rows, checkpoint_and_cleanup(
        sets.withColumn("node", F.monotonically_increasing_id())
    )


def find_similar_pairs(
    docs: DataFrame, shingling: Shingling = Shingling()
) -> DataFrame:
    """Return `doc_id`, `other_id` and `jaccard` for all similar pairs of distinct sets, using each set's minimum id.

    The output is quadratic in the size of a near-duplicate cluster, unlike that of `near_duplicate_components`.
    """
    _, sets = _build_shingle_sets(docs, shingling)
    singleton_components = sets.selectExpr("node", "node AS component")
    percent = shingling.min_percent
    postings = _cross_component_postings(
        _build_prefix_index(sets, percent), singleton_components, percent
    )
    verified_pairs = _verify_candidates(
        _crossing_pairs(postings, F.col("slices"), percent), sets, percent
    )
    return verified_pairs.select(
        F.col("ids")[0].alias("doc_id"), F.col("ids")[1].alias("other_id"), "jaccard"
    )


def near_duplicate_components(
    docs: DataFrame, shingling: Shingling = Shingling()
) -> DataFrame:
    """Return the row key, `n_shingles`, `component_id` and `component_size` (in rows) for every input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields a single shingle;
    a null or blank text yields none and never matches. `component_id` is the minimum id in the component, and is
    null only if all its ids are null. Repeated rows are treated like any other duplicates, while rows that share
    an id are duplicates only if their texts match. Other columns are not read.
    """
    rows, sets = _build_shingle_sets(docs, shingling)
    assigned = sets.drop("shared").join(
        _find_components(sets, shingling.min_percent), "node", "left"
    )
    assigned = assigned.withColumn("component", F.coalesce("component", "node"))
    component_stats = assigned.groupBy("component").agg(
        F.min("doc_id").alias("smallest"), F.sum("copies").alias("members")
    )
    membership = join_aggregate(assigned, component_stats, "component").select(
        "set_key", "smallest", "members"
    )
    clustered_rows = rows.drop("shared").join(membership, "set_key")
    isolated_rows = rows.drop("shared").filter(F.col("set_key").isNull())
    isolated_rows = isolated_rows.withColumns(
        {
            "smallest": F.col("doc_id"),
            "members": F.when(F.col("size") > 0, F.col("copies")).otherwise(1),
        }
    )
    all_rows = clustered_rows.unionByName(isolated_rows).withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    )
    column_renames = {
        "size": "n_shingles",
        "smallest": "component_id",
        "members": "component_size",
    }
    return all_rows.select(*ROW_KEY, *column_renames).withColumnsRenamed(column_renames)


def drop_near_duplicates(
    docs: DataFrame, shingling: Shingling = Shingling()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated; different texts tied for the minimum id are all kept. Null and
    blank texts belong to no cluster, so they never cause a row with another id to be dropped.
    """
    representatives = near_duplicate_components(docs, shingling).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    retained_keys = checkpoint_and_cleanup(
        representatives.select(F.concat_ws(":", *ROW_KEY).alias("key"))
    ).distinct()
    keyed_docs = docs.select(
        F.concat_ws(":", *row_key()).alias("key"), F.struct("*").alias("row")
    )
    return (
        deduplicate_by_key(keyed_docs, "key")
        .join(retained_keys.hint("merge"), "key")
        .select("row.*")
    )
