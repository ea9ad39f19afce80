"""Tests for stored tables, the CSV dialect and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from creditmill.errors import JobError, NotATableError
from creditmill.plans.compaction import compact
from creditmill.session import with_defaults
from creditmill.sources.csv_export import read_export, write_export
from creditmill.sources.filesystem import Folder
from creditmill.sources.stored import StoredTable, cluster_for_write, read_table
from creditmill.sources.upserts import row_location, replace_rows
from creditmill.workspace import checkpointed, get_shared_folder
from tests.support import make_df, collect_sorted_tuples, write_csv

SCHEMA = {"id": "string", "year": "string"}


@pytest.fixture
def table(spark, tmp_path):
    loans_table = StoredTable(spark, f"{tmp_path}/loans", partition_by="year")
    loans_table.replace(
        make_df(spark, SCHEMA, [("1", "2015"), ("2", "2016"), ("3", "2016")]),
        source="first",
    )
    return loans_table


def get_partition_files(table: StoredTable, year: str) -> set[str]:
    return set(table.read([year]).inputFiles())


def test_arbitrary_string_partition_values_round_trip(spark, table):
    rows = [
        (str(n), year)
        for n, year in enumerate(
            ["0018", "18.0", "a/b%", "%2F ", "    ", "*[x]", "a=b+", "\0é\n?"]
        )
    ]
    table.replace(make_df(spark, SCHEMA, rows))
    assert collect_sorted_tuples(read_table(spark, table.path)) == rows
    assert collect_sorted_tuples(table.read([year for _, year in rows[1:]])) == rows[1:]
    table.append(table.read())
    assert collect_sorted_tuples(
        compact(spark, table.path), "files_before", "files_after"
    ) == [(2, 1)] * len(rows)
    assert collect_sorted_tuples(table.read()) == sorted(rows * 2)


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            table.read().withColumn("id", F.raise_error("broken row").cast("string"))
        )
    reopened = StoredTable(spark, table.path)
    assert (reopened.read().count(), reopened.notes) == (3, {"source": "first"})


def test_external_readers_see_only_current_rows(spark, table):
    table.replace(make_df(spark, SCHEMA, [("4", "2016"), ("5", "2017")]))
    table.append(make_df(spark, SCHEMA, [("6", "2016")]))
    for recursive in (False, True):
        assert collect_sorted_tuples(
            spark.read.parquet(table.path, recursiveFileLookup=recursive), "id"
        ) == list(zip("456"))
    table.replace(make_df(spark, SCHEMA, []))
    assert (table.read().count(), table.read().columns) == (0, ["id", "year"])


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_supports_externally_written_table(
    spark, tmp_path, stop_publishing, table_format
):
    path = f"{tmp_path}/plain"
    make_df(spark, SCHEMA, [("1", "0018"), ("2", "2016")]).write.save(
        path, table_format, partitionBy="year"
    )
    with stop_publishing("plain"):
        StoredTable(spark, path).replace(make_df(spark, SCHEMA, [("9", "2016")]))
    assert spark.read.load(path, table_format).count() == 2
    StoredTable(spark, path).append(make_df(spark, SCHEMA, [("3", "2016")]))
    assert collect_sorted_tuples(read_table(spark, path)) == [
        ("1", "0018"),
        ("2", "2016"),
        ("3", "2016"),
    ]
    assert spark.read.load(path, table_format).count() == 3


def test_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "another_table.parquet").write_text(
        "Stands for a file that is no part of a table here."
    )
    with pytest.raises(NotATableError):
        StoredTable(spark, str(tmp_path))


@pytest.mark.parametrize("completed_moves", range(7))
def test_interrupted_commit_is_completed_on_open(
    spark, table, monkeypatch, completed_moves
):
    original_move = Folder.move_once
    allowed_moves = iter(range(completed_moves))

    def move_or_interrupt(*args) -> None:
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patches, pytest.raises(InterruptedError):
        patches.setattr(Folder, "move_once", move_or_interrupt)
        table.replace(make_df(spark, SCHEMA, [("4", "2016")]), source="second")
    reopened = StoredTable(spark, table.path)
    assert (collect_sorted_tuples(reopened.read()), reopened.notes) == (
        [("4", "2016")],
        {"source": "second"},
    )


def test_replace_entries_detects_concurrent_write_conflict(spark, table):
    stale_entries = [
        table.entry_of(file_uri) for file_uri in get_partition_files(table, "2015")
    ]
    StoredTable(spark, table.path).replace_partitions(
        make_df(spark, SCHEMA, [("4", "2015")]), ["2015"]
    )
    with pytest.raises(JobError, match="another job"):
        table.replace_entries(make_df(spark, SCHEMA, [("5", "2015")]), stale_entries)
    assert collect_sorted_tuples(table.read(["2015"])) == [("4", "2015")]


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="do not fit"):
        table.append(make_df(spark, {"id": "int", "year": "string"}, [(4, "2017")]))


def test_replaced_files_are_retained_and_listed_as_unused(spark, table):
    table.replace_partitions(make_df(spark, SCHEMA, [("9", "2017")]), ["2015"])
    retained_files = [
        file
        for folder in table.unused_folders()
        for file in Path(folder.removeprefix("file:")).rglob("*.parquet")
    ]
    assert [file.parent.name for file in retained_files] == ["year=2015"]


@pytest.mark.parametrize("large", [False, True])
def test_replace_rows_rewrites_only_files_with_removed_rows(
    request, spark, table, large
):
    if large:
        request.getfixturevalue("as_if_large")
    original_files = set(table.read().inputFiles())
    table.append(
        make_df(spark, SCHEMA, [("4", "2016"), (None, "2016"), ("6", "2016")]).coalesce(
            1
        )
    )
    deletes_df = checkpointed(
        table.read().select("id", row_location()).filter("id = '4' OR id IS NULL")
    )
    replace_rows(table, deletes_df, make_df(spark, SCHEMA, [("4", "2015")]), ["id"])
    assert collect_sorted_tuples(table.read()) == [
        ("1", "2015"),
        ("2", "2016"),
        ("3", "2016"),
        ("4", "2015"),
        ("6", "2016"),
    ]
    assert original_files < set(table.read().inputFiles())


def test_duplicate_rows_are_distributed_across_write_tasks(spark, as_if_large):
    duplicates_df = spark.range(0, 3200, numPartitions=32).selectExpr(
        "'1' AS id", "'2018' AS year"
    )
    partition_counts = (
        cluster_for_write(duplicates_df, "year", ["id"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] <= 1200


def test_write_partitioning_is_deterministic_after_shuffle_output_loss(
    spark, as_if_large
):
    loans = (
        spark.range(0, 2000, numPartitions=4)
        .selectExpr("string(id) AS id", "'2018' AS year")
        .distinct()
    )
    partition_assignments = cluster_for_write(loans, "year", ["id"]).select(
        "id", F.spark_partition_id()
    )
    first_attempt = dict(partition_assignments.collect())
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnExecutor(
        spark.conf.get("spark.executor.id")
    )
    assert dict(partition_assignments.collect()) == first_attempt


def test_compaction_preserves_rows_and_meets_target_size(spark, table):
    for _ in range(2):
        table.append(
            spark.range(0, 6000, numPartitions=4).selectExpr(
                "md5(string(id % 4000)) AS id", "'2018' AS year"
            )
        )
    expected_rows = collect_sorted_tuples(table.read())
    single_file = get_partition_files(table, "2015")
    partition_bytes = (
        table.files().filter("year = '2018'").agg(F.sum("length")).first()[0]
    )
    report = compact(spark, table.path, target_bytes=partition_bytes // 3 + 1)
    assert collect_sorted_tuples(report.filter("year != '2016'")) == [
        ("2015", 1, 1),
        ("2018", 8, 3),
    ]
    compacted_table = StoredTable(spark, table.path)
    assert collect_sorted_tuples(compacted_table.read()) == expected_rows
    assert get_partition_files(compacted_table, "2015") == single_file
    assert compacted_table.notes == {"source": "first"}


def test_compaction_skips_target_sized_files_and_is_idempotent(spark, table):
    table.replace(
        spark.range(0, 5000, numPartitions=1).selectExpr(
            "md5(string(id)) AS id", "'2018' AS year"
        )
    )
    target_sized_files = get_partition_files(table, "2018")
    file_bytes = table.files().first().length
    for loan_id in "ab":
        table.append(make_df(spark, SCHEMA, [(loan_id, "2018")]))
    assert collect_sorted_tuples(
        compact(spark, table.path, target_bytes=file_bytes)
    ) == [("2018", 3, 2)]
    compacted_files = get_partition_files(table, "2018")
    compact(spark, table.path, target_bytes=file_bytes)
    assert target_sized_files < compacted_files == get_partition_files(table, "2018")


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, table, stop_publishing
):
    table.append(table.read())
    with stop_publishing("loans"):
        compact(spark, table.path)
    assert read_table(spark, table.path).count() == 6
    assert collect_sorted_tuples(compact(spark, table.path), "files_after") == [
        (1,),
        (1,),
    ]
    assert read_table(spark, table.path).count() == 6


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    values = [
        " 36 months ",
        " ",
        '"',
        '""',
        'a "b", c',
        "\\",
        '\\"',
        "#",
        "a\nb\n",
        "a\r\nb",
        "\r",
        "null",
    ]
    values += ["𝒳" * 50_000, None]
    df = make_df(
        spark,
        {"first": "string", "last.one": "string"},
        [(value, value) for value in values],
    )
    write_export(df, f"{tmp_path}/export")
    assert collect_sorted_tuples(
        read_export(spark, f"{tmp_path}/export")
    ) == collect_sorted_tuples(df)


def test_read_export_supports_schema_inference(spark, tmp_path):
    path = write_csv(
        tmp_path / "a.csv",
        [{"n": 1, "rate": 2, "t": 1}, {"rate": 1.5, "t": "x"}],
        ["n", "rate", "t"],
    )
    assert read_export(spark, path, infer_types=True).dtypes == [
        ("n", "int"),
        ("rate", "double"),
        ("t", "string"),
    ]


def test_read_export_fails_on_mismatched_column_order(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [{"id": 1, "grade": "A"}], ["id", "grade"])
    write_csv(tmp_path / "b.csv", [{"id": 2, "grade": "B"}], ["grade", "id"])
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_export(spark, str(tmp_path)).collect()


def test_with_defaults_respects_user_settings_and_restores_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with with_defaults(spark, {configured_key: "3", unset_key: "1k"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "1k",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def session_stub(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_stub("yarn", {}))
    assert Path(get_shared_folder(session_stub("local[2]", {}))).is_dir()


def test_checkpoints_are_written_to_shared_folder(spark):
    get_shared_folder(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    entries_before = set(checkpoint_dir.iterdir())
    df = checkpointed(spark.range(3))
    assert set(checkpoint_dir.iterdir()) - entries_before
    assert df.count() == 3
