"""File-based tables with atomic writes.

Spark cannot overwrite files that it is reading, and a failed overwrite loses the old rows. Each write therefore goes to
a new numbered folder under the table path, and is committed only once Spark has written its success marker:

    students/000001-replace/           all rows
    students/000002-append-monday/     rows appended by the batch "monday"

A table supports a single writer and any number of concurrent readers. A process deletes only the superseded folders
that it wrote itself; `superseded` lists those left by earlier processes.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from rollbook import filesystem
from rollbook.operators.columns import conform_to_schema, create_local_dataframe
from rollbook.operators.keys import last_per_key
from rollbook.sources.csv_files import read_export, write_csv
from rollbook.sources.outputs import rebalance_partitions, create_overwrite_writer

# Idempotency key for a write: a batch name or a streaming micro-batch ID.
BatchId = str | int

_BATCH_NAME_PATTERN = r"[\w.-]+"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(\d+)-(truncate|reload|replace|append|merge|fold)(?:-({_BATCH_NAME_PATTERN}))?"
)


def validate_batch_name(batch: BatchId) -> str:
    """Check that the batch ID is safe to use in a folder name and return it as a string."""
    if not re.fullmatch(_BATCH_NAME_PATTERN, str(batch)):
        raise ValueError(
            f"a batch name takes letters, digits, '.', '-' and '_', not {batch!r}"
        )
    return str(batch)


class _Commit(NamedTuple):
    number: int
    kind: str
    batch: str | None
    folder: str

    @property
    def starts_version(self) -> bool:
        return self.kind in ("truncate", "reload", "replace")


class StoredTable:
    """A typed Parquet, JSON Lines or CSV table with atomic appends and overwrites.

    Columns are matched to the schema by name, ignoring case and order. Writes that specify a `batch` are idempotent.
    `initial` supplies the table's base rows until it is first replaced, which lets an edit start from existing data
    without copying it. `compression` applies to new writes; readers do not need to specify it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        file_format: str = "parquet",
        initial: DataFrame | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self.compression = compression
        self._initial = initial
        self._made_here: dict[int, tuple[filesystem.NewFolder, BatchId | None]] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self._finished())

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes do not affect the returned DataFrame."""
        return self._whole_rows(self._current())

    def count(self) -> int:
        """Return the current row count. JSON documents are counted as lines, without being parsed."""
        folders = [commit.folder for commit in self._current()]
        can_count_lines = (
            self.file_format == "json" and folders and self._initial is None
        )
        return (
            self.spark.read.text(folders) if can_count_lines else self.read()
        ).count()

    def replace(
        self,
        rows: DataFrame,
        *,
        batch: BatchId | None = None,
        notes: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite all rows and return them as stored. `notes` columns are written but not added to the schema."""
        schema = StructType([*self.schema, *(rows.schema[name] for name in notes)])
        stored_df = self._write(conform_to_schema(rows, schema), "replace", batch)
        self.release_old_versions()
        return stored_df

    def reload(self, rows: DataFrame) -> None:
        """Truncate and append atomically, so a failure leaves the previous rows rather than an empty table."""
        self._write(conform_to_schema(rows, self.schema), "reload", None)
        self.release_old_versions()

    def append(self, rows: DataFrame, *, batch: BatchId | None = None) -> DataFrame:
        """Append rows without rewriting existing data, and return the appended rows as stored."""
        return self._write(conform_to_schema(rows, self.schema), "append", batch)

    def truncate(self) -> None:
        """Empty the table, creating it if necessary. Earlier batches can then be written again."""
        filesystem.mark_complete(self.spark, self._new_folder("truncate", None))

    def writes_since_replace(self) -> int:
        """Return the number of appends and merges a reader must combine with the last full version."""
        return sum(not commit.starts_version for commit in self._current())

    def release_old_versions(self) -> None:
        """Delete old data written by this instance, retaining the previous version for active readers.

        A named batch leaves an empty folder behind so that it stays idempotent. A numbered batch is removed entirely,
        since a stream replays only its last batch and would otherwise accumulate folders indefinitely.
        """
        for commit_number in self._made_here.keys() - {
            commit.number for commit in self._current(versions=2)
        }:
            folder, batch = self._made_here.pop(commit_number)
            keep_marker = isinstance(batch, str) and filesystem.is_complete(
                self.spark, folder.path
            )
            folder.remove()
            if keep_marker:
                filesystem.mark_complete(self.spark, folder.path)

    def superseded(self) -> list[str]:
        """List the folders that new readers no longer need. Deleting one lets its batch be written again."""
        active_folders = {
            commit.folder.rpartition("/")[2] for commit in self._current()
        }
        return [
            f"{self.path}/{name}"
            for name in self.filled_folders()
            if name not in active_folders
        ]

    def filled_folders(self) -> list[str]:
        """List the names of committed folders, across all versions, that still contain data files."""
        folders = [commit.folder for commit in self._finished()]
        return [
            folder.rpartition("/")[2]
            for folder in folders
            if filesystem.has_data_files(self.spark, folder)
        ]

    def sole_folder(self) -> str | None:
        """Return the name of the single folder that contains exactly the current rows, if there is one."""
        commits = self._current()
        data_commits = [commit for commit in commits if commit.kind != "truncate"]
        if len(data_commits) != 1 or data_commits[0].kind == "merge":
            return None
        return (
            data_commits[0].folder.rpartition("/")[2]
            if self._initial is None or commits[0].starts_version
            else None
        )

    def write_folder(
        self, rows: DataFrame, folder: str, compression: str | None = None
    ) -> None:
        """Write rows to a folder in the table's file format."""
        if self.file_format == "csv":
            write_csv(rows, folder, compression=compression)
        else:
            create_overwrite_writer(rows, folder, compression).save(
                folder, self.file_format
            )

    def _write(self, rows: DataFrame, kind: str, batch: BatchId | None) -> DataFrame:
        folder = None if batch is None else self._folder_of(validate_batch_name(batch))
        if folder is None:
            folder = self._new_folder(kind, batch)
            self.write_folder(rows, folder, self.compression)
        return self._load([folder], rows.schema)

    def _folder_of(self, batch: str) -> str | None:
        """Return the batch's folder if it was committed since the last truncate or reload."""
        for commit in reversed(self._finished()):
            if commit.kind in ("truncate", "reload"):
                break
            if commit.batch == batch:
                return commit.folder
        return None

    def _new_folder(self, kind: str, batch: BatchId | None) -> str:
        number = self._next_number()
        name = (
            f"{number:06d}-{kind}"
            if batch is None
            else f"{number:06d}-{kind}-{validate_batch_name(batch)}"
        )
        folder = filesystem.NewFolder(self.spark, f"{self.path}/{name}")
        self._made_here[number] = folder, batch
        return folder.path

    def _next_number(self) -> int:
        """Return the next sequence number, taking uncommitted writes into account."""
        started_writes = _parse_commits(filesystem.glob(self.spark, f"{self.path}/*"))
        return started_writes[-1].number + 1 if started_writes else 1

    def _finished(self) -> list[_Commit]:
        markers = filesystem.glob(
            self.spark, f"{self.path}/*/{filesystem.SUCCESS_MARKER}"
        )
        return _parse_commits([marker.rpartition("/")[0] for marker in markers])

    def _current(self, versions: int = 1) -> list[_Commit]:
        """Return the commits that make up the latest versions, oldest first."""
        commits = self._finished()
        version_starts = [
            index for index, commit in enumerate(commits) if commit.starts_version
        ]
        return (
            commits[version_starts[-versions] :]
            if len(version_starts) >= versions
            else commits
        )

    def _whole_rows(self, commits: list[_Commit]) -> DataFrame:
        return self._with_initial(
            self._load([commit.folder for commit in commits], self.schema), commits
        )

    def _with_initial(self, stored_df: DataFrame, commits: list[_Commit]) -> DataFrame:
        if self._initial is None or (commits and commits[0].starts_version):
            return stored_df
        return conform_to_schema(self._initial, self.schema).unionByName(stored_df)

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        if self.file_format == "csv":
            return read_export(self.spark, folders, schema)
        return self.spark.read.load(folders, self.file_format, schema, mode="FAILFAST")


class AppendOnlyTable(StoredTable):
    """An append-only streaming sink that compacts every `appends_per_fold` batches into one folder.

    Each compaction (a "fold" commit) covers only the appends since the previous one, so a row is rewritten only once.
    """

    appends_per_fold = 32

    def append(self, rows: DataFrame, *, batch: BatchId | None = None) -> DataFrame:
        """Append a batch. Compaction runs first so the latest batch, which a restart may replay, keeps its folder."""
        uncompacted = [commit for commit in self._current() if commit.kind == "append"]
        if len(uncompacted) >= self.appends_per_fold and uncompacted[-1].batch != str(
            batch
        ):
            self.release_old_versions()
            self._write(
                rebalance_partitions(
                    self._load([commit.folder for commit in uncompacted], self.schema)
                ),
                "fold",
                None,
            )
        return super().append(rows, batch=batch)

    def _current(self, versions: int = 1) -> list[_Commit]:
        commits = super()._current(versions)
        last_compaction = max(
            (commit.number for commit in commits if commit.kind == "fold"), default=0
        )
        return [
            commit
            for commit in commits
            if commit.kind != "append" or commit.number > last_compaction
        ]


class KeyedTable(StoredTable):
    """A merge-on-read table with a non-null unique key, designed for small upserts and deletes.

    A merge writes only the changed rows, which readers apply to the last full version. Every `merges_per_version`
    merges are compacted into a new full version, so reads stay cheap without each merge rewriting the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        *,
        merges_per_version: int = 16,
        initial: DataFrame | None = None,
        compression: str | None = None,
    ):
        super().__init__(spark, path, schema, initial=initial, compression=compression)
        self.key = list(key)
        self.merges_per_version = merges_per_version
        self._merge_schema = StructType(
            [
                *schema,
                StructField("_merge_no", LongType()),
                StructField("_deleted", BooleanType()),
            ]
        )

    def read(self) -> DataFrame:
        """Return the last full version with the latest upsert or delete applied for each key."""
        commits = self._current()
        base_df = self._whole_rows(
            [commit for commit in commits if commit.kind != "merge"]
        )
        merge_folders = [commit.folder for commit in commits if commit.kind == "merge"]
        if not merge_folders:
            return base_df
        changes_df = self._load(merge_folders, self._merge_schema)
        latest_df = (
            last_per_key(changes_df, self.key, ["_merge_no"])
            if len(merge_folders) > 1
            else changes_df
        )
        unchanged_df = base_df.join(changes_df, self.key, "left_anti").select(
            *self.schema.names
        )
        return unchanged_df.unionByName(
            latest_df.where(~F.col("_deleted")).select(*self.schema.names)
        )

    def append(self, rows: DataFrame, *, batch: BatchId | None = None) -> DataFrame:
        """Append rows whose keys the caller knows are new. Upsert instead if an earlier merge could mask them."""
        if any(commit.kind == "merge" for commit in self._current()):
            return self.merge(conform_to_schema(rows, self.schema), batch=batch)
        return super().append(rows, batch=batch)

    def merge(
        self,
        rows: DataFrame,
        *,
        deleted: Column | None = None,
        batch: BatchId | None = None,
    ) -> DataFrame:
        """Upsert rows, which must be unique by key, and delete the keys for which `deleted` is true.

        Returns the input rows as stored.
        """
        meta_cols = [
            F.lit(self._next_number()).alias("_merge_no"),
            F.lit(deleted).eqNullSafe(True).alias("_deleted"),
        ]
        stored_df = self._write(
            conform_to_schema(
                rows.select(*self.schema.names, *meta_cols), self._merge_schema
            ),
            "merge",
            batch,
        )
        if self.writes_since_replace() >= self.merges_per_version:
            self.replace(self.read())
        return stored_df.select(*self.schema.names)


def _parse_commits(folders: Sequence[str]) -> list[_Commit]:
    """Parse folder names into commits, oldest first, skipping names that do not match."""
    matches = {
        folder: _FOLDER_NAME_PATTERN.fullmatch(folder.rpartition("/")[2])
        for folder in folders
    }
    return sorted(
        _Commit(int(match[1]), match[2], match[3], folder)
        for folder, match in matches.items()
        if match
    )
