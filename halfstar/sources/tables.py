"""Output tables with atomic writes that are safe against interrupted jobs and reruns.

A write stages new files in a hidden directory, then publishes them atomically by adding a commit
that lists every file in the new version. A read resolves its files from a single commit and has no
side effects, so it needs no write access and can run concurrently with a writer. A table supports
one writer at a time; if two conflict, the later one fails.

There are two table types. A `VersionedTable` never moves its files, so a reader's snapshot stays
valid across writes. A `Table` also exposes its current files in a plain directory. Models are
always versioned; other tables are versioned if the session sets `spark.halfstar.keepVersions`.
"""

import posixpath
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.concurrency import run_concurrently
from halfstar.sources import files
from halfstar.sources.commits import Commit, CommitLog, DataFile, WriteConflict
from halfstar.sources.key_ranges import (
    RangePartitioned,
    partition_by_key_range,
    measure,
)
from halfstar.sources.scratch import new_scratch_path

KEEP_VERSIONS = "spark.halfstar.keepVersions"

# Once this many appends have produced small files, the next append compacts them.
MAX_SMALL_WRITES = 16
_SMALL_BYTES = 8 << 20

_CSV = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# Empty CSV fields always read as null; a different nullValue keeps a quoted "" as an empty string.
_READ_OPTIONS = {"csv": {**_CSV, "multiLine": True, "nullValue": "\0"}}
_WITHOUT_MARKER_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
_HISTORY_SCHEMA = "version bigint, tag string, n_files int, n_bytes bigint, n_added int, n_retired int"

Schema = StructType | str | None
Batches = Mapping[str, int] | None


@dataclass(frozen=True)
class BaseTable(ABC):
    """Base class with the read and write operations shared by both table types."""

    spark: SparkSession
    path: str
    format: str = "parquet"
    _own_writes: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )
    _own_commits: list[int] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def read(self, schema: Schema = None, version: int | None = None) -> DataFrame:
        """Read the current version, or an earlier one whose files are all still in place.

        If `schema` is given, a table that has never been written returns an empty DataFrame.
        """
        commit = self._log.read(version)
        return self._scan(commit, commit.files, schema)

    def read_files(
        self, file_names: Collection[str], schema: Schema = None
    ) -> DataFrame:
        """Read the named data files from the current version."""
        commit = self.last_commit()
        return self._scan(commit, self._named(commit, file_names), schema)

    def data_files(self) -> dict[str, DataFile]:
        """Return the current version's data files, keyed by name."""
        return {file.name: file for file in self.last_commit().files}

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._log.numbers())

    def last_commit(self) -> Commit:
        """Return the commit for the current version."""
        return self._log.read()

    def replace(
        self,
        frame: DataFrame,
        tag: str | None = None,
        batches: Batches = None,
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with `frame` and return a DataFrame that reads the new version.

        With `cluster_by`, files are range-partitioned by those keys so that merges can skip files.
        """
        content = (
            (None, partition_by_key_range(frame, cluster_by))
            if cluster_by
            else (frame, None)
        )
        commit = self._write(*content, self.data_files(), tag, batches)
        return self._scan(commit, commit.files, None)

    def append(self, frame: DataFrame, batches: Batches = None) -> None:
        """Append `frame`, periodically compacting small files from earlier appends."""
        small_files = [
            f for f in self.resume().files if f.low is None and f.n_bytes < _SMALL_BYTES
        ]
        names_to_compact = []
        if len({file.write for file in small_files}) >= MAX_SMALL_WRITES:
            names_to_compact = [file.name for file in small_files]
            frame = frame.unionByName(
                self.read_files(names_to_compact, frame.schema)
            ).hint("rebalance")
        self.rewrite(names_to_compact, frame, batches=batches)

    def rewrite(
        self,
        file_names: Collection[str],
        frame: DataFrame | None = None,
        clustered: RangePartitioned | None = None,
        batches: Batches = None,
    ) -> None:
        """Replace the named data files with new rows, leaving all other files unchanged."""
        self._write(frame, clustered, file_names, None, batches)

    def read_or_create(
        self, build_initial_df: Callable[[], DataFrame], cluster_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table, first creating it from `build_initial_df()` if it doesn't exist."""
        if self.resume().number:
            return self.read()
        return self.replace(build_initial_df(), cluster_by=cluster_by)

    def resume(self) -> Commit:
        """Return the latest commit for a writer, first completing any interrupted publish."""
        return self.last_commit()

    @property
    @abstractmethod
    def _home(self) -> str:
        """The directory containing the commit log and newly written data files."""

    @abstractmethod
    def _locate(self, commit: Commit, data_files: Sequence[DataFile]) -> list[str]:
        """Resolve the current paths of the given `data_files` from `commit`."""

    @abstractmethod
    def _publish(self, commit: Commit, prev_commit: Commit, write_dir: str) -> Commit:
        """Publish `commit`, whose new files are in `write_dir`, as the version after `prev_commit`."""

    def _record(self, commit: Commit, write_dir: str) -> None:
        self._log.add(commit)
        self._own_writes.add(write_dir)
        self._own_commits.append(commit.number)

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, files.join(self._home, "_log"))

    def _write(
        self,
        frame: DataFrame | None,
        clustered: RangePartitioned | None,
        replaced_names: Collection[str],
        tag: str | None,
        batches: Batches,
    ) -> Commit:
        prev_commit = self.resume()
        replaced_files = set(self._named(prev_commit, replaced_names))
        retained_files = [
            file
            for file in prev_commit.files
            if file not in replaced_files and file.n_rows != 0
        ]
        write_dir, added_files = (
            f"_data/{prev_commit.number + 1:06d}-{uuid.uuid4().hex[:12]}",
            [],
        )
        schema = (clustered.rows if clustered else frame).schema
        keys = prev_commit.clustered_by
        if clustered:
            keys = clustered.keys
            written_files = self._save(clustered.rows, write_dir)
            added_files = measure(
                self._load([files.join(self._home, write_dir)], schema),
                keys,
                written_files,
            )
            if not prev_commit.ranged_files(keys):
                retained_files = [
                    file._replace(low=None, high=None) for file in retained_files
                ]
        if frame is not None:
            clustered_names = {file.name for file in added_files}
            added_files += [
                file
                for file in self._save(frame, write_dir)
                if file.name not in clustered_names
            ]
        batches = {**prev_commit.batches, **(batches or {})}
        commit = Commit(
            prev_commit.number + 1,
            tag,
            batches,
            retained_files + added_files,
            schema.jsonValue(),
            keys,
        )
        try:
            self._log.require_last(prev_commit)
            return self._publish(commit, prev_commit, write_dir)
        except WriteConflict:
            files.remove(self.spark, files.join(self._home, write_dir))
            raise

    def _save(self, frame: DataFrame, write_dir: str) -> list[DataFile]:
        """Append `frame` to `write_dir` and return all data files now in that directory."""
        folder = files.join(self._home, write_dir)
        writer = frame.write.format(self.format).options(
            **_WRITE_OPTIONS.get(self.format, {})
        )
        writer.options(**_WITHOUT_MARKER_FILE).mode("append").save(folder)
        sizes = sorted(files.list_sizes(self.spark, folder).items())
        return [
            DataFile(name, write_dir, size)
            for name, size in sizes
            if name.startswith("part-")
        ]

    def _named(self, commit: Commit, file_names: Collection[str]) -> list[DataFile]:
        files_by_name = {file.name: file for file in commit.files}
        if not files_by_name.keys() >= set(file_names):
            raise WriteConflict(f"Another writer has replaced files of {self.path}")
        return [files_by_name[name] for name in file_names]

    def _scan(
        self, commit: Commit, data_files: Sequence[DataFile], schema: Schema
    ) -> DataFrame:
        if schema is None and commit.schema is None:
            raise FileNotFoundError(f"No table has been written in {self.path}")
        paths = self._locate(commit, data_files)
        return self._load(paths, schema or StructType.fromJson(commit.schema))

    def _load(self, paths: list[str], schema: Schema) -> DataFrame:
        reader = self.spark.read.options(**_READ_OPTIONS.get(self.format, {}))
        return reader.load([files.literal(path) for path in paths], self.format, schema)


@dataclass(frozen=True)
class VersionedTable(BaseTable):
    """A table at `path` whose files never move. Use it for tables that are read during writes.

    A DataFrame read from it stays valid across later commits. Only the commit file is renamed,
    which also suits object stores. Reading the directory directly finds no rows.

    If `keep` is set, a run expires its own versions once at least `keep` newer ones exist, which
    bounds storage for long-running streams. Otherwise nothing is ever deleted.
    """

    keep: int | None = None

    def __post_init__(self):
        if self.keep is not None and self.keep < 1:
            raise ValueError("At least the current version must be kept")

    def versions(self) -> list[int]:
        """Return all version numbers in ascending order."""
        return self._log.numbers()

    def history(self) -> DataFrame:
        """Return one row per `version` with its tag, size, and added and retired file counts."""
        entries, prev_names = [], set()
        for commit in map(self._log.read, self.versions()):
            current_names = {file.name for file in commit.files}
            size_stats = len(current_names), sum(file.n_bytes for file in commit.files)
            entries.append(
                (
                    commit.number,
                    commit.tag,
                    *size_stats,
                    len(current_names - prev_names),
                    len(prev_names - current_names),
                )
            )
            prev_names = current_names
        return self.spark.createDataFrame(entries, _HISTORY_SCHEMA)

    def read_difference(
        self, since: int, until: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the (removed, added) files between versions `since` and `until`.

        Version 0 is the empty table, and `until` defaults to the current version. Both DataFrames
        use the schema of `until`.
        """
        old_files = self._log.read(since).files if since else ()
        new_commit = self._log.read(until)
        shared_names = {file.name for file in old_files} & {
            file.name for file in new_commit.files
        }
        removed_files, added_files = (
            [f for f in snapshot if f.name not in shared_names]
            for snapshot in (old_files, new_commit.files)
        )
        return self._scan(new_commit, removed_files, None), self._scan(
            new_commit, added_files, None
        )

    def restore(self, version: int) -> None:
        """Restore an earlier `version` as a new commit without copying any files."""
        latest_commit = self.last_commit()
        target_commit = self._log.read(version)
        self._log.add(
            target_commit._replace(
                number=latest_commit.number + 1, batches=latest_commit.batches
            )
        )

    @property
    def _home(self) -> str:
        return self.path

    def _locate(self, commit: Commit, data_files: Sequence[DataFile]) -> list[str]:
        return [files.join(self.path, file.write, file.name) for file in data_files]

    def _publish(self, commit: Commit, prev_commit: Commit, write_dir: str) -> Commit:
        self._record(commit, write_dir)
        if self.keep and len(self._own_commits) >= 2 * self.keep:
            self._expire(self._own_commits[: self.keep])
            del self._own_commits[: self.keep]
        return commit

    def _expire(self, numbers: Sequence[int]) -> None:
        """Delete the given commits, then this run's data files that no other version references."""
        retained_versions = (
            n for n in self._log.numbers() if n > numbers[0] and n not in numbers
        )
        referenced_files = {
            (f.write, f.name)
            for n in retained_versions
            for f in self._log.read(n).files
        }
        expired_files = {
            (f.write, f.name) for n in numbers for f in self._log.read(n).files
        } - referenced_files
        for number in numbers:
            files.remove(self.spark, self._log.path(number))
        referenced_dirs = {write_dir for write_dir, _ in referenced_files}
        deletable_files = (
            (write_dir, name)
            for write_dir, name in expired_files
            if write_dir in self._own_writes
        )
        for path in {
            f"{write_dir}/{name}" if write_dir in referenced_dirs else write_dir
            for write_dir, name in deletable_files
        }:
            files.remove(self.spark, files.join(self.path, path))


@dataclass(frozen=True)
class Table(BaseTable):
    """A table that exposes its current files to any reader in the plain directory `path`.

    A write either swaps the whole directory or moves it to staging while replacing individual
    files, so external readers get a complete version or an error, never partial data. `read` works
    even after an interrupted publish; its result is valid until a write replaces its files.

    Everything else is stored next to the directory, in `_tables/<name>`. Replaced files are deleted
    if the same run wrote them. Files from earlier runs are always kept there, under `_superseded`.
    """

    _own_folders: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def resume(self) -> Commit:
        commit = self.last_commit()
        if not self._is_shown(commit):
            self._show(commit)
        return commit

    @cached_property
    def _home(self) -> str:
        return files.join(self._parent, "_tables", self._name)

    @cached_property
    def _parent(self) -> str:
        return posixpath.dirname(files.get_absolute_path(self.spark, self.path))

    @cached_property
    def _name(self) -> str:
        return posixpath.basename(files.get_absolute_path(self.spark, self.path))

    def _locate(self, commit: Commit, data_files: Sequence[DataFile]) -> list[str]:
        if self._is_shown(commit):
            return [files.join(self.path, file.name) for file in data_files]
        staging_dirs = {_staging_path(commit), *(file.write for file in data_files)}
        search_dirs = [
            self.path,
            *(files.join(self._home, folder) for folder in staging_dirs),
        ]
        dir_by_file = {
            name: directory
            for directory in search_dirs
            for name in files.list_names(self.spark, directory)
        }
        return [
            files.join(dir_by_file.get(file.name, self.path), file.name)
            for file in data_files
        ]

    def _publish(self, commit: Commit, prev_commit: Commit, write_dir: str) -> Commit:
        current_names = {file.name for file in commit.files}
        retired_files = [
            file for file in prev_commit.files if file.name not in current_names
        ]
        if len(retired_files) == len(prev_commit.files):
            moves = self._swap_folder(prev_commit, write_dir)
            created_dirs = (
                {self._name, _retired_files_path(prev_commit)}
                if self._name in self._own_folders
                else {self._name}
            )
        else:
            moves = self._exchange_files(commit, prev_commit, write_dir, retired_files)
            created_dirs = {_retired_files_path(prev_commit)}
        commit = commit._replace(moves=moves)
        self._record(commit, write_dir)
        self._show(commit)
        self._own_folders.update(created_dirs)
        self._tidy(prev_commit, write_dir, retired_files)
        return commit

    def _swap_folder(
        self, prev_commit: Commit, write_dir: str
    ) -> list[tuple[str, str]]:
        """Plan a directory swap: two renames for all data files, plus one per untracked hidden file."""
        tracked_names = {file.name for file in prev_commit.files}
        untracked_names = sorted(
            set(files.list_names(self.spark, self.path)) - tracked_names
        )
        if any(not name.startswith(("_", ".")) for name in untracked_names):
            raise FileExistsError(
                f"{self.path} holds files that don't belong to the table"
            )
        retired_dir = self._at_home(_retired_files_path(prev_commit))
        new_dir = self._at_home(write_dir)
        retire_moves = (
            [(self._name, retired_dir)] if files.exists(self.spark, self.path) else []
        )
        untracked_moves = [
            (f"{retired_dir}/{name}", f"{new_dir}/{name}") for name in untracked_names
        ]
        return [*retire_moves, *untracked_moves, (new_dir, self._name)]

    def _exchange_files(
        self,
        commit: Commit,
        prev_commit: Commit,
        write_dir: str,
        retired_files: Sequence[DataFile],
    ) -> list[tuple[str, str]]:
        """Plan one rename per added or retired file, applied while the directory is in staging."""
        staging_dir, retired_dir, new_dir = map(
            self._at_home,
            (_staging_path(commit), _retired_files_path(prev_commit), write_dir),
        )
        retire_moves = [
            (f"{staging_dir}/{f.name}", f"{retired_dir}/{f.name}")
            for f in retired_files
        ]
        added_names = [file.name for file in commit.files if file.write == write_dir]
        add_moves = [
            (f"{new_dir}/{name}", f"{staging_dir}/{name}") for name in added_names
        ]
        return [
            (self._name, staging_dir),
            *retire_moves,
            *add_moves,
            (staging_dir, self._name),
        ]

    def _show(self, commit: Commit) -> None:
        files.move_within(self.spark, self._parent, commit.moves)
        files.write_text(self.spark, self._marker(commit.number), "")

    def _is_shown(self, commit: Commit) -> bool:
        return not commit.moves or files.exists(self.spark, self._marker(commit.number))

    def _tidy(
        self, prev_commit: Commit, write_dir: str, retired_files: Sequence[DataFile]
    ) -> None:
        """Delete this run's obsolete files and commits to bound storage for long-running streams."""
        retired_dir = files.join(self._home, _retired_files_path(prev_commit))
        obsolete_paths = [
            files.join(retired_dir, file.name)
            for file in retired_files
            if file.write in self._own_writes
        ]
        for path in [files.join(self._home, write_dir), *obsolete_paths]:
            files.remove(self.spark, path)
        if _retired_files_path(
            prev_commit
        ) in self._own_folders and not files.list_names(self.spark, retired_dir):
            files.remove(self.spark, retired_dir)
        self._own_folders.discard(_retired_files_path(prev_commit))
        # Keep the previous commit, since a concurrent reader may have just listed it.
        if len(self._own_commits) > 2:
            number = self._own_commits.pop(0)
            files.remove(self.spark, self._log.path(number))
            files.remove(self.spark, self._marker(number))

    def _at_home(self, name: str) -> str:
        return f"_tables/{self._name}/{name}"

    def _marker(self, number: int) -> str:
        return f"{self._log.path(number)}.shown"


class Outputs:
    """Manage a run's output tables in `folder`, which defaults to a new scratch directory.

    Every write records `tag`, so a rerun with the same tag can detect completed outputs.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, tag: str | None = None
    ):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")
        self.tag = tag
        self._tables: dict[tuple[str, str], BaseTable] = {}

    def table(self, name: str, format: str = "parquet") -> BaseTable:
        """Return the named table, using its existing table type or else the session's default."""
        if (name, format) not in self._tables:
            path = files.join(self.folder, name)
            keep_versions = self.spark.conf.get(KEEP_VERSIONS, None)
            plain = Table(self.spark, path, format)
            versioned = VersionedTable(
                self.spark, path, format, int(keep_versions) if keep_versions else None
            )
            preferred, alternate = (
                (versioned, plain) if keep_versions else (plain, versioned)
            )
            self._tables.setdefault(
                (name, format), alternate if alternate.exists() else preferred
            )
        return self._tables[name, format]

    def versioned(self, name: str) -> VersionedTable:
        """Return the named `VersionedTable` with unlimited retention. It need not exist yet."""
        return VersionedTable(self.spark, files.join(self.folder, name))

    def write(self, name: str, frame: DataFrame, format: str = "parquet") -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the new version."""
        return self.table(name, format).replace(frame, self.tag)

    def write_all(self, frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return DataFrames that read the new versions."""
        write_tasks = [
            partial(self.write, name, frame) for name, frame in frames.items()
        ]
        return dict(zip(frames, run_concurrently(self.spark, *write_tasks)))

    def finished(self, *names: str) -> bool:
        """Return whether the latest commit of every named table has this run's tag."""
        return self.tag is not None and all(
            self.table(name).resume().tag == self.tag for name in names
        )


def _staging_path(commit: Commit) -> str:
    """Return the path where the table directory is staged while `commit`'s file moves are applied."""
    return f"_changing/{commit.number:06d}"


def _retired_files_path(commit: Commit) -> str:
    """Return the directory for files in `commit` that the next commit replaces."""
    return f"_superseded/{commit.number:06d}"
