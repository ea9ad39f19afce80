"""End-to-end tests that the final mixture reflects every pipeline stage. The email address is fictitious."""

from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import DOCUMENT_SCHEMA, TextGenerator
from tests.support import make_arrow_table


def write_folder(
    directory: Path,
    documents: list[tuple],
    labels: list[tuple],
    benchmark_items: list[str],
) -> str:
    for name, schema, rows in (
        ("documents", DOCUMENT_SCHEMA | {"row": "string"}, documents),
        ("labels", {"doc_id": "bigint", "quality": "int"}, labels),
        (
            "benchmark",
            {"item_id": "bigint", "text": "string"},
            enumerate(benchmark_items),
        ),
    ):
        pq.write_table(
            make_arrow_table(schema, [dict(zip(schema, row)) for row in rows]),
            directory / f"{name}.parquet",
        )
    return str(directory)


def test_pipeline_cleans_and_mixes_corpus(spark, tmp_path):
    english = TextGenerator(13, n_words=300)
    german = TextGenerator(14, "äbcekstwz", 300)
    benchmark_item = german.text(30)
    rows = [(n, english.text(80), "en") for n in range(400)] + [
        (n, german.text(80), "de") for n in range(400, 500)
    ]
    rows += [(n, "### ".join(german.words(60)), "de") for n in range(500, 560)]
    rows += [
        (600, rows[400][1], "de"),
        (601, rows[401][1] + " zk", "de"),
        (602, f"{german.text(50)} {benchmark_item}", "de"),
    ]
    rows += [
        (603, f"{german.text(80)} jo@example.com", "de"),
        rows[402],
        (None, None, None),
        (604, "", None),
    ]
    labels = [(n, int(n < 500)) for n in range(0, 560, 2)]
    mixture_df = corpus_pipeline.run(
        spark, write_folder(tmp_path, rows, labels, [benchmark_item])
    )
    assert mixture_df.columns == [*DOCUMENT_SCHEMA, "row", "copy"]
    output_rows = mixture_df.collect()
    german_rows = [row for row in output_rows if row.lang == "de"]
    assert sorted(row.doc_id for row in german_rows if row.copy == 1) == [
        *range(400, 500),
        603,
    ]
    assert all(
        row.text.endswith(" [EMAIL]") for row in output_rows if row.doc_id == 603
    )
    assert 1.7 < sum(row.lang == "en" for row in output_rows) / len(german_rows) < 2.3


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path, [], [], [])).isEmpty()
