"""Plain Parquet or ORC tables updated through a staged write and a short rename-based commit.

Spark's overwrite mode deletes the old files first, so a job that fails midway leaves a partial table. Here, new
files are written to a staging folder that readers ignore, and are renamed into place once all are complete:

    loans/issue_year=2016/part-....parquet     data files, readable by any tool
    loans/_table.json                          table schema and job metadata (notes)
    loans/_staged/, loans/_replaced/           uncommitted files and superseded files

The renames are journaled first, so an interrupted commit is completed the next time the table is opened. Replaced
files are retained and listed by `StoredTable.unused_folders`. Concurrent writers are not supported.
"""

import hashlib
import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import suppress
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from creditmill.errors import JobError, NotATableError
from creditmill.functions.columns import quoted
from creditmill.session import with_defaults
from creditmill.sources.filesystem import Folder, escape_glob

_ABOUT = "_table.json"
_SWITCH = "_switch.json"
_STAGED = "_staged"
_REPLACED = "_replaced"
_LOADED = "_loaded"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILE_FORMATS = ("parquet", "orc")

# Spark escapes every character that is invalid in a folder name, except NUL.
_NUL, _NUL_IN_PATHS = "\0", "<NUL>"

# Number of salt values per partition before a write. Malformed dates produce many short, non-numeric partition
# values; these are not salted, since each would then be written as several tiny files.
_WRITE_SALTS = 16
_REGULAR_PARTITION_PATTERN = "^([0-9]+|.{5,})$"

_REWRITE_SETTINGS = {
    # Rewriting a megabyte takes far longer than opening a file. With Spark's default open cost of 4 MB, tasks
    # would get about the same number of files regardless of file size, causing skew.
    "spark.sql.files.openCostInBytes": "128k",
    # Avoid a second shuffle when rows already partitioned by file are joined on file and id.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

# Tables have only a few dozen partitions, so listing them on the driver is faster than launching a job.
_LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "128"}


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("=")[2]).replace(_NUL_IN_PATHS, _NUL)


class StoredTable:
    """A Parquet or ORC table at `path`. It may have been written by another tool, or may not exist yet.

    `partition_by` names a non-null string column. The partition column and format of an existing table are detected
    automatically; an explicit `table_format` sets the format used to overwrite it. Extra keyword arguments to the
    write methods are stored as `notes` and committed together with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        table_format: str | None = None,
    ):
        if table_format not in (None, *FILE_FORMATS):
            raise ValueError(
                f"This job takes a table in {' or '.join(FILE_FORMATS)}, not in {table_format}."
            )
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path
        if self._root.has(_SWITCH):
            self._switch(json.loads(self._root.read_text(_SWITCH)))
        self._about = (
            json.loads(self._root.read_text(_ABOUT))
            if self._root.has(_ABOUT)
            else self._adopt()
        )
        self.partition_by = self._about.get("partition_by", partition_by)
        self.table_format = table_format or self._about.get("format", "parquet")
        if partition_by not in (None, self.partition_by):
            raise ValueError(
                f"The table at {self.path} is not partitioned by {partition_by}."
            )

    @property
    def exists(self) -> bool:
        """Whether the table exists, even if it is empty."""
        return bool(self._about)

    @property
    def notes(self) -> dict:
        """Custom metadata recorded by jobs since the table was last overwritten."""
        return self._about.get("notes", {})

    def partitions(self) -> set[str]:
        """Return a partitioned table's partition values, parsed from its folder names."""
        return set(map(_parse_partition_value, self._root.names()))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, only their files are listed and read."""
        return self.read_entries(
            [""] if partitions is None else self._entries(partitions)
        )

    def read_entries(self, entries: Collection[str]) -> DataFrame:
        """Read files or partition folders, given as paths relative to the table root."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        schema = StructType.fromJson(self._about["schema"])
        return self._scan(schema, entries, self._about["format"]).selectExpr(
            *map(quoted, schema.names)
        )

    def entry_of(self, file_uri: str) -> str:
        """The path within the table of the file with this `_metadata.file_path`."""
        return "/".join(
            map(unquote, file_uri.split("/")[-2 if self.partition_by else -1 :])
        )

    def files(self) -> DataFrame:
        """List each data file's URI (`address`), `length` and partition value, without opening any files."""
        files = self._scan(
            f"{_BINARY_FILE_SCHEMA}, {self.partition_by} string",
            self._root.names(),
            "binaryFile",
        )
        return files.select(
            F.col("_metadata.file_path").alias("address"), "length", self.partition_by
        )

    def fingerprint(self) -> str:
        """Return a hash of the data file paths, which changes when any job or tool adds or removes a file."""
        files = self.spark._jvm.org.apache.hadoop.util.StringUtils.arrayToString(
            self.read()._jdf.inputFiles()
        )
        return hashlib.sha256(",".join(sorted(files.split(","))).encode()).hexdigest()

    def loaded_sources(self) -> DataFrame:
        """Return the `name` of every source passed to `append` since the table was last overwritten."""
        folders = (
            [escape_glob(f"{self.path}/{_LOADED}") + "/*"]
            if self._root.has(_LOADED)
            else []
        )
        return self.spark.read.schema("name string").parquet(*folders)

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists, so that it can be read before the first rows arrive."""
        if not self.exists:
            self.publish(uuid.uuid4().hex, schema, {})

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the table with `rows`."""
        self.publish(self.stage(rows), rows.schema, notes)

    def append(
        self, rows: DataFrame, sources: DataFrame | None = None, **notes
    ) -> None:
        """Append `rows`, creating the table if needed, and record their `sources` in the same commit."""
        self._check_fit(rows)
        change_id = self.stage(rows)
        if sources is not None:
            sources.write.parquet(f"{self.staging_path(change_id)}/{_LOADED}")
        self.publish(change_id, rows.schema, self.notes | notes, outgoing=())

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], **notes
    ) -> None:
        """Drop the given partitions and add `rows`, which may belong to any partition."""
        self.replace_entries(rows, self._entries(partitions), **notes)

    def replace_entries(
        self, rows: DataFrame, entries: Collection[str], **notes
    ) -> None:
        """Drop the given files or partition folders and add `rows`."""
        self._check_fit(rows)
        self.publish(self.stage(rows), rows.schema, self.notes | notes, entries)

    def annotate(self, **notes) -> None:
        """Update `notes` in a metadata-only commit."""
        if self.notes | notes != self.notes:
            self.publish(
                uuid.uuid4().hex,
                StructType.fromJson(self._about["schema"]),
                self.notes | notes,
                outgoing=(),
            )

    def staging_path(self, change_id: str) -> str:
        """Return the staging folder for a change."""
        return f"{self.path}/{_STAGED}/{change_id}"

    def stage(self, rows: DataFrame) -> str:
        """Write `rows` to a staging folder hidden from readers, and return the change ID."""
        change_id, writer = uuid.uuid4().hex, rows.write
        if self.partition_by:
            writer = self._respell(rows, _NUL, _NUL_IN_PATHS).write.partitionBy(
                self.partition_by
            )
        with with_defaults(rows.sparkSession, _REWRITE_SETTINGS):
            writer.save(self.staging_path(change_id), self.table_format)
        return change_id

    def publish(
        self,
        change_id: str,
        schema: StructType,
        notes: dict,
        outgoing: Collection[str] | None = None,
    ) -> None:
        """Commit a staged change, replacing the `outgoing` files and folders (by default, the whole table)."""
        staging_dir = f"{_STAGED}/{change_id}"
        replaced_dir = f"{_REPLACED}/{change_id}"
        if outgoing is None:
            outgoing = [*self._root.names(), *filter(self._root.has, [_LOADED])]
        elif not all(map(self._root.has, outgoing)):
            raise JobError(
                f"{self.path} was changed by another job. Nothing was published; run this one again."
            )
        metadata = {
            "format": self.table_format,
            "partition_by": self.partition_by,
            "schema": schema.jsonValue(),
            "notes": notes,
        }
        self._root.create_text(f"{staging_dir}/{_ABOUT}", json.dumps(metadata))
        replaced_entries = (*outgoing, *filter(self._root.has, [_ABOUT]))
        moves = [
            (entry, f"{replaced_dir}/{entry.replace('/', '-')}")
            for entry in replaced_entries
        ]
        moves += [
            (f"{staging_dir}/{entry}", entry)
            for entry in (*self._incoming(staging_dir, outgoing), _ABOUT)
        ]
        moves += [
            (staging_dir, f"{replaced_dir}/{_STAGED}"),
            (_SWITCH, f"{replaced_dir}/{_SWITCH}"),
        ]
        self._root.create_text(_SWITCH, json.dumps(moves))
        self._switch(moves)
        self._about = metadata

    def unused_folders(self) -> list[str]:
        """List folders of replaced data and aborted writes for a retention job. Unsafe while a writer is running."""
        return [
            f"{self.path}/{parent}/{name}"
            for parent in (_REPLACED, _STAGED)
            for name in self._root.names(parent)
        ]

    def _incoming(self, staging_dir: str, outgoing: Collection[str]) -> Iterator[str]:
        """Yield the staged entries to move. A folder moves file by file if the table retains one of the same name."""
        retained_entries = {*self._root.names(), _LOADED} - set(outgoing)
        for name in [
            *self._root.names(staging_dir),
            *[_LOADED] * self._root.has(f"{staging_dir}/{_LOADED}"),
        ]:
            if name in retained_entries:
                yield from (
                    f"{name}/{file}"
                    for file in self._root.names(f"{staging_dir}/{name}")
                )
            else:
                yield name

    def _switch(self, moves: Sequence[Sequence[str]]) -> None:
        for source, destination in moves:
            self._root.move_once(source, destination)

    def _adopt(self) -> dict:
        """Infer metadata for a table written by another tool. Raise `NotATableError` for unsupported contents."""
        names = self._root.names()
        if not names:
            return {}
        partition_col = names[0].partition("=")[0] if "=" in names[0] else None
        files = (
            (f"{name}/{file}" for name in names for file in self._root.names(name))
            if partition_col
            else iter(names)
        )
        sample_file = next(files, "")
        file_format = sample_file.rpartition(".")[2]
        has_valid_layout = all(
            name.startswith(f"{partition_col}=" if partition_col else "part-")
            for name in names
        )
        if (
            not has_valid_layout
            or file_format not in FILE_FORMATS
            or self._root.has("_delta_log")
        ):
            raise NotATableError(
                f"{self.path} holds something other than one plain Parquet or ORC table."
            )
        schema = self.spark.read.load(
            escape_glob(f"{self.path}/{sample_file}"), file_format
        ).schema
        schema = schema.add(partition_col, StringType()) if partition_col else schema
        return {
            "format": file_format,
            "partition_by": partition_col,
            "schema": schema.jsonValue(),
        }

    def _entries(self, partitions: Collection[str]) -> list[str]:
        return [
            name
            for name in self._root.names()
            if _parse_partition_value(name) in partitions
        ]

    def _scan(
        self, schema: StructType | str, entries: Collection[str], file_format: str
    ) -> DataFrame:
        paths = [escape_glob(f"{self.path}/{entry}") for entry in entries]
        reader = self.spark.read.schema(schema)
        with with_defaults(self.spark, _LISTING_SETTINGS):
            rows = (
                reader.load(paths, file_format, basePath=self.path)
                if paths
                else reader.parquet()
            )
        return self._respell(rows, _NUL_IN_PATHS, _NUL) if self.partition_by else rows

    def _respell(self, rows: DataFrame, old: str, new: str) -> DataFrame:
        return rows.withColumn(
            self.partition_by, F.replace(self.partition_by, F.lit(old), F.lit(new))
        )

    def _check_fit(self, rows: DataFrame) -> None:
        if self.exists:
            dtypes = {
                (field.name, field.dataType.simpleString())
                for field in StructType.fromJson(self._about["schema"])
            }
            if mismatches := dtypes ^ set(rows.dtypes) or {self._about["format"]} ^ {
                self.table_format
            }:
                raise ValueError(
                    f"The rows do not fit the table at {self.path}: {sorted(mismatches)}"
                )


def cluster_for_write(
    rows: DataFrame, partition_by: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Rebalance rows before a partitioned write, so that tasks do not each write a small file to every partition.

    Adaptive query execution coalesces small partitions and splits large ones. The salt also hashes the Spark
    partition ID, which distributes even exact duplicates and, unlike a random salt, is stable across retries.
    """
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *salt_cols), F.lit(_WRITE_SALTS))
    salted_df = rows.withColumn(
        "_salt", F.when(F.col(partition_by).rlike(_REGULAR_PARTITION_PATTERN), salt)
    )
    return salted_df.hint("rebalance", partition_by, "_salt").drop("_salt")


def overwrite_and_read(
    rows: DataFrame, path: str, table_format: str | None = None
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    table = StoredTable(rows.sparkSession, path, table_format=table_format)
    table.replace(rows)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet, ORC or Delta table at `path`, falling back to the Parquet files that `path` matches."""
    folder = Folder(spark, path)
    if folder.has("_delta_log"):
        return spark.read.load(path, "delta")
    if folder.exists:
        with suppress(NotATableError):
            return StoredTable(spark, path).read()
    return spark.read.parquet(path)
