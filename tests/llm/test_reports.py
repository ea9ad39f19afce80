"""Test reports and CLI commands on the sample data against reference implementations and ground-truth labels."""

import hashlib
import html
import re
import zlib

import pytest

from creditmill.cli import run_command
from creditmill.llm import queries
from creditmill.llm.__main__ import PARSER
from creditmill.llm.shingle_sets import Shingling
from tests.llm.test_jaccard_join import brute_force_jaccard_clusters
from tests.llm.test_personal_data import plain_search
from tests.llm.test_quality_rules import compute_expected_metrics
from tests.llm.test_repeated_spans import brute_force_repeated_spans
from tests.support import run_sql


def column(data_dir: str, key_column: str, value_column: str, table: str) -> dict:
    return dict(
        zip(
            *run_sql(
                f"SELECT {key_column}, {value_column} FROM {table} ORDER BY {key_column}",
                data_dir,
            )
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return column(sample_dir, "doc_id", "text", "documents")


def test_personal_data_spans(spark, sample_dir, texts):
    def compute_expected(text: str) -> tuple:
        spans = plain_search(text)
        counts = [
            sum(span[2] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        return (
            *counts,
            hashlib.sha256(
                ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans).encode()
            ).hexdigest(),
        )

    actual = {
        row.doc_id: row[1:6]
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    assert actual == {doc_id: compute_expected(text) for doc_id, text in texts.items()}


def test_page_main_text(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?p>|</h1>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    actual = dict(
        queries.page_main_text(spark, sample_dir).select("page_id", "text").collect()
    )
    assert actual == {
        page_id: extract_article_text(page)
        for page_id, page in column(sample_dir, "page_id", "html", "pages").items()
    }


def test_near_duplicate_groups(spark, sample_dir, texts):
    actual = sorted(
        row[:3] for row in queries.near_duplicate_groups(spark, sample_dir).collect()
    )
    assert actual == brute_force_jaccard_clusters(list(texts.values()), Shingling())


def test_benchmark_leaks(spark, sample_dir, texts):
    items = [
        " ".join(re.findall(r"\w+", item.lower()))
        for item in column(sample_dir, "item_id", "text", "benchmark").values()
    ]
    normalized_texts = {
        doc_id: " ".join(re.findall(r"\w+", text.lower()))
        for doc_id, text in texts.items()
    }
    actual = dict(
        queries.benchmark_leaks(spark, sample_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert actual == {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized_texts.items()
    }


def test_toxicity_scores(spark, large_sample_dir):
    scores = queries.toxicity_scores(spark, large_sample_dir).collect()
    ground_truth = column(large_sample_dir, "doc_id", "toxic", "labels")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    prediction_label_pairs = [
        (row.predicted, ground_truth[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in ground_truth
    ]
    assert (
        2 * prediction_label_pairs.count((1, 1)) / sum(map(sum, prediction_label_pairs))
        > 0.93
    )


def test_mixture_rates(spark, sample_dir):
    tokens_df = (
        queries.mixture_rates(spark, sample_dir)
        .selectExpr("domain", "rate * n_tokens")
        .groupBy("domain")
        .sum()
    )
    totals = dict(tokens_df.collect())
    shares = {domain: total / sum(totals.values()) for domain, total in totals.items()}
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.005)


def test_repeated_span_removal(spark, sample_dir, texts):
    actual = {
        row.doc_id: row[1:]
        for row in queries.repeated_span_removal(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: (
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, spans, retained_bytes in brute_force_repeated_spans(
            list(texts.items()), 50
        )
    }


def test_quality_rule_verdicts(spark, sample_dir, texts):
    results = queries.quality_rule_verdicts(spark, sample_dir).collect()
    assert {row.doc_id: row[1:7] for row in results} == {
        doc_id: compute_expected_metrics(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in results)


def test_keep_good_command_agrees_with_held_out_labels(spark, sample_dir, tmp_path):
    spark.read.parquet(f"{sample_dir}/labels.parquet").filter(
        "doc_id % 2 = 0"
    ).write.parquet(f"{tmp_path}/labels")
    run_command(
        spark,
        PARSER.parse_args(
            [
                "keep-good",
                f"{sample_dir}/documents.parquet",
                f"{tmp_path}/labels",
                "--output",
                f"{tmp_path}/kept",
            ]
        ),
    )
    retained_ids = {
        row.doc_id for row in spark.read.parquet(f"{tmp_path}/kept").collect()
    }
    held_out_labels = column(
        sample_dir, "doc_id", "quality", "labels WHERE doc_id % 2 = 1"
    )
    assert sum(
        (doc_id in retained_ids) == quality
        for doc_id, quality in held_out_labels.items()
    ) > 0.96 * len(held_out_labels)
