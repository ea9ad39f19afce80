"""Test the adaptive prefix join against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from creditmill.llm import jaccard_join
from creditmill.llm.components import connected_components
from creditmill.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_components,
    find_similar_pairs,
)
from creditmill.llm.rows import join_aggregate
from creditmill.llm.shingle_sets import Shingling, choose_required_matches
from tests.llm.corpora import TextGenerator, make_documents, with_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_sorted_tuples


def shingles(text: str | None, length: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {
            tuple(words[pos : pos + length])
            for pos in range(max(len(words) - length + 1, 1))
        }
        if words
        else set()
    )


def brute_force_jaccard_clusters(
    texts: list[str | None], shingling: Shingling
) -> list[tuple]:
    shingle_sets, component_ids = [
        shingles(text, shingling.words) for text in texts
    ], list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and component_ids[left_id] != component_ids[right_id]
            and 100 * len(left & right) >= shingling.min_percent * len(left | right)
        ):
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in range(len(texts))
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Build shuffled texts: near-threshold clusters, sliding windows, prefixes, a shared passage and edge cases."""
    generator = TextGenerator(3)
    texts = [
        None,
        "",
        " \n",
        " ",
        "One two",
        "oNE\ttwo ",
        "two one",
        "É",
        "é",
        *[generator.text(20_000)] * 2,
    ]
    for size in [*range(8, 130, 4)]:
        original = generator.text(size)
        texts += [
            generator.edited(original, generator.random.randint(0, 1 + size // 25))
            for _ in range(8)
        ]
    chain_words = generator.words(400)
    passage = generator.text(60)
    texts += [" ".join(chain_words[pos : pos + 74]) for pos in range(0, 300, 10)]
    texts += [" ".join(passage.split()[:size]) for size in (5, 6, 7, 8, 13, 16)]
    texts += [f"{passage} {generator.text(size)}" for size in range(4, 40)]
    generator.random.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "shingling, anchored", [(Shingling(), True), (Shingling(2, 50, 3), False)]
)
def test_components_match_brute_force(spark, monkeypatch, shingling, anchored):
    monkeypatch.setattr("creditmill.llm.shingle_sets.BLOCK_BYTES", 30_000)
    monkeypatch.setattr("creditmill.llm.corpus_counts.BUCKET_KEYS", 5000)
    monkeypatch.setattr("creditmill.llm.jaccard_join.SLICE_HOLDERS", 5)
    if not anchored:
        empty_pairs_df = make_df(spark, {"node": "bigint", "partner": "bigint"}, [])
        monkeypatch.setattr(
            "creditmill.llm.jaccard_join._anchor_pairs", lambda *_: empty_pairs_df
        )
    texts = make_near_duplicate_texts()
    components_df = near_duplicate_components(
        make_documents(spark, enumerate(texts)), shingling
    )
    assert sorted(
        components_df.select("doc_id", "n_shingles", "component_id").collect()
    ) == brute_force_jaccard_clusters(texts, shingling)


def test_large_cluster_without_original_is_merged_in_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SLICE_HOLDERS", 12)
    monkeypatch.setattr(
        jaccard_join,
        "_crossing_pairs",
        crossing_pairs_spy := Mock(wraps=jaccard_join._crossing_pairs),
    )
    generator = TextGenerator(15)
    original, texts = generator.words(74), []
    for doc_id in range(300):
        typo_positions = generator.random.sample(range(5, 69, 5), 1 + doc_id % 2)
        texts.append(
            " ".join(
                f"typo{doc_id}" if pos in typo_positions else word
                for pos, word in enumerate(original)
            )
        )
    components_df = near_duplicate_components(make_documents(spark, enumerate(texts)))
    assert sorted(
        components_df.select("doc_id", "n_shingles", "component_id").collect()
    ) == brute_force_jaccard_clusters(texts, Shingling())
    assert crossing_pairs_spy.call_count > 1


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts()
    first_ids = {
        frozenset(shingles(text, 5)): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    pairs = [
        (*sorted((first_ids[a], first_ids[b])), len(a & b) / len(a | b))
        for a, b in combinations(first_ids, 2)
    ]
    assert sorted(
        find_similar_pairs(make_documents(spark, enumerate(texts))).collect()
    ) == sorted(p for p in pairs if p[2] >= 0.75)


def test_join_aggregate_uses_skew_join_for_hot_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    for config_key in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        configure(f"spark.sql.adaptive.{config_key}", "10k")
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 9 = 0, id, 0) AS key", "id"
    )
    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_prefix_extends_until_next_shingle_is_too_frequent():
    assert choose_required_matches(np.array([2] * 100), overlap=75, limit=8) == 8
    assert (
        choose_required_matches(np.array([2] * 28 + [9000] * 72), overlap=75, limit=8)
        == 3
    )
    assert choose_required_matches(np.array([5]), overlap=1, limit=8) == 1


def test_permuted_path_graph_is_one_component(spark):
    path = [node * 37 % 101 for node in range(101)]
    edges_df = make_df(
        spark,
        {"a": "bigint", "b": "bigint"},
        [*zip(path, path[1:]), (300, 200), (7, 7)],
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 101), 0
    ) | {300: 200}


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = [
        *[(5, "same text")] * 40,
        (6, "Same  text"),
        (None, "same text"),
        (5, "other"),
        (None, "own"),
        (7, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert get_physical_plan(deduplicated_df).count("hashpartitioning") == 2
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "own"),
        (5, "other"),
        (5, "same text"),
        (7, None),
        (8, ""),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_corpus_without_words_has_no_near_duplicates(spark, rows):
    assert collect_sorted_tuples(
        near_duplicate_components(make_documents(spark, rows)), "doc_id", "component_id"
    ) == [(1, 1)] * len(rows)
