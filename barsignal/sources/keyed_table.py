"""A partitioned, merge-on-read Parquet table with one row per key, supporting upserts and deletes.

The table is a folder of numbered commits, each a plain Parquet folder partitioned by ``PARTITION_COLUMN``.
A commit holds a full ``snapshot``, incremental ``changes``, or partitions ``compacted`` to their current rows.
A merge therefore writes only its changes, and reads or compacts only the affected partitions. A commit becomes
visible once Spark marks it complete. Writes are idempotent per commit number, so a job interrupted at any point
can safely be rerun.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructField, StructType

from barsignal.folders import children, new_path_with_cleanup, write
from barsignal.functions.calendar import month_index
from barsignal.functions.sql import with_columns, project, quoted
from barsignal.operators.lookups import Lookup
from barsignal.operators.versions import get_latest_versions
from barsignal.session import overriding
from barsignal.small_tables import create_small_df

#: Optional boolean tombstone column that marks a key for deletion in a change set.
DELETED = "is_deleted"

#: Name of the column that holds a row's integer partition value.
PARTITION_COLUMN = "part"

# The cost of small writes to many partitions is dominated by file count, so AQE must not coalesce them into one task.
_MIN_PARTITION_SIZE_CONF = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "16KB",
)

_COMMIT_NAME_PATTERN = re.compile(r"(\d{12})-(changes|compacted|snapshot)-[0-9a-f]+")


class Partitioning(NamedTuple):
    """A key column and the SQL expression that derives a row's integer partition value from it."""

    column: str
    formula: str


#: Partitions bars by calendar month.
BY_MONTH = Partitioning("bar_time", month_index("bar_time"))


class _Commit(NamedTuple):
    number: int
    kind: str
    path: str


class KeyedTable:
    """A persisted table that supports upserts by key.

    Args:
        spark: The session used for reads and writes.
        path: The table's folder, which need not exist yet. Concurrent writers are not supported.
        schema: The table schema, as a ``StructType`` or a DDL string.
        keys: The primary key columns. They must not be null.
        version: Optional version column. The row with the highest version wins, regardless of commit order.
            Without it, the latest commit wins. Only tables without a version column support deletes.
        partitioning: Optional partitioning scheme. It must not change over the table's lifetime.
        max_change_sets: Number of change sets at which a partition is compacted, to keep reads fast.
        keep_commits: Number of previous commits retained for time travel. Folders needed only by older states
            are deleted if this instance wrote them; see ``unused_folders`` for the rest.
        combine: For a versioned table, a function that deduplicates to the latest row per key. If set, a commit
            may contain duplicate keys. They are deduplicated on read or compaction, avoiding a shuffle on write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: str | None = None,
        partitioning: Partitioning | None = None,
        max_change_sets: int = 32,
        keep_commits: int = 8,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        if combine and not version:
            raise ValueError(
                "only a table with a version column can combine repeated keys"
            )
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.version = version
        self.partitioning = partitioning
        self.max_change_sets = max_change_sets
        self.keep_commits = max(keep_commits, 1)
        self.combine = combine
        self._parts: dict[str, list[int]] = {}
        self._removers: dict[str, Callable[..., None]] = {}
        # Committed folders are immutable, so the steps of a batch can share a cached file listing.
        self._listed = lru_cache(maxsize=8)(self._list)

    def last_commit(self, as_of: int | None = None) -> int | None:
        """Return the number of the latest complete commit (up to ``as_of``), or ``None`` if there is none."""
        commits = self._complete_commits(as_of)
        return commits[-1].number if commits else None

    def write_snapshot(self, commit_number: int, rows: DataFrame) -> None:
        """Commit ``rows`` as a full snapshot. This is a no-op if ``commit_number`` is already committed."""
        if self._is_new(commit_number):
            self._write(
                commit_number,
                "snapshot",
                self._with_part(project(rows, *self.schema.names)),
            )
            self._expire()

    def write_changes(self, commit_number: int, rows: DataFrame) -> None:
        """Commit a change set. This is a no-op if ``commit_number`` is already committed.

        Keys must be unique unless ``combine`` is set.
        """
        if self.version and DELETED in rows.columns:
            raise ValueError("a table with a version column takes no deletes")
        if not self._is_new(commit_number):
            return
        deleted_expr = DELETED if DELETED in rows.columns else "false"
        rows = project(rows, *self.schema.names, **{DELETED: deleted_expr})
        written_partitions = self._write(
            commit_number, "changes", self._with_part(rows)
        )
        partition_folders = self._layers()
        if partitions_to_compact := [
            part
            for part in written_partitions
            if len(partition_folders[part]) > self.max_change_sets
        ]:
            compacted_df = self._with_part(
                self._merged(
                    [partition_folders[part] for part in partitions_to_compact]
                )
            )
            # A partition that is now empty still needs a folder to supersede its older ones.
            tombstones = create_small_df(
                self.spark,
                [(part, True) for part in partitions_to_compact],
                f"{PARTITION_COLUMN} bigint, {DELETED} boolean",
            )
            self._write(
                commit_number,
                "compacted",
                compacted_df.unionByName(tombstones, allowMissingColumns=True),
            )
        self._expire()

    def read(
        self, as_of: int | None = None, within: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state just after commit ``as_of``.

        ``within`` filters the result by a subset of the key columns, optionally with ``PARTITION_COLUMN``.
        If those columns determine the partition, all other partitions are pruned.
        """
        self._refuse_expired(as_of)
        partition_folders = self._layers(as_of)
        if within is None or not partition_folders:
            return self._merged(partition_folders.values())
        key_filter = Lookup(within.distinct(), within.columns)
        if self.partitioning and {PARTITION_COLUMN, self.partitioning.column} & {
            *within.columns
        }:
            partitions_df = project(
                (
                    key_filter.table
                    if PARTITION_COLUMN in within.columns
                    else self._with_part(key_filter.table)
                ),
                PARTITION_COLUMN,
            )
            partition_folders = {
                part: partition_folders[part]
                for (part,) in partitions_df.distinct().collect()
                if part in partition_folders
            }
        return self._merged(partition_folders.values(), key_filter)

    def written_by(self, commit_number: int) -> DataFrame:
        """Return the rows written by a complete commit, excluding tombstones."""
        self._refuse_expired(commit_number)
        for commit in self._complete_commits():
            if commit.number == commit_number:
                return self._visible(self._scan(self._folders(commit).values()))
        raise LookupError(f"{self.path} has no commit {commit_number}")

    def unused_folders(self) -> list[str]:
        """List superseded and partially written folders that none of the last ``keep_commits`` states needs.

        The table never deletes folders from earlier runs; that is left to the owner's retention policy.
        """
        if not (readable_commits := self._readable_commits()):
            return []
        oldest = readable_commits[0]
        latest = readable_commits[-1]
        referenced, unused = set(chain.from_iterable(self._layers(oldest).values())), []
        for commit in self._all_commits(latest):
            folders = self._folders(commit)
            if (
                folders is None
                or commit.number < oldest
                and referenced.isdisjoint(folders.values())
            ):
                unused.append(commit.path)
            elif commit.number < oldest:
                unused += [
                    folder for folder in folders.values() if folder not in referenced
                ]
        # Retain the latest snapshot as of the oldest readable commit even if empty, as it supersedes all earlier data.
        snapshots = [
            commit.path
            for commit in self._complete_commits(oldest)
            if commit.kind == "snapshot"
        ]
        return [folder for folder in unused if folder not in snapshots[-1:]]

    def _readable_commits(self) -> list[int]:
        return sorted({commit.number for commit in self._complete_commits()})[
            -self.keep_commits - 1 :
        ]

    def _refuse_expired(self, commit_number: int | None) -> None:
        readable_commits = [] if commit_number is None else self._readable_commits()
        if (
            len(readable_commits) > self.keep_commits
            and commit_number < readable_commits[0]
        ):
            raise LookupError(
                f"{self.path} can only be read as of commit {readable_commits[0]} or later, not {commit_number}"
            )

    def _is_new(self, commit_number: int) -> bool:
        latest = self.last_commit()
        if latest is None or commit_number > latest:
            return True
        if self.last_commit(as_of=commit_number) != commit_number:
            raise ValueError(
                f"commit {commit_number} comes too late: {self.path} is at {latest} already"
            )
        return False

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return with_columns(
            rows,
            {
                PARTITION_COLUMN: f"bigint({self.partitioning.formula if self.partitioning else 0})"
            },
        )

    def _write(self, commit_number: int, kind: str, rows: DataFrame) -> list[int]:
        """Write a commit and return the partitions it contains."""
        path, cleanup = new_path_with_cleanup(
            self.spark, self.path, f"{commit_number:012d}-{kind}"
        )
        with overriding(rows.sparkSession, *_MIN_PARTITION_SIZE_CONF):
            write(
                rows.hint("rebalance", PARTITION_COLUMN) if self.partitioning else rows,
                path,
                partition_by=[PARTITION_COLUMN],
            )
        self._removers[path] = cleanup
        return list(self._folders(_Commit(commit_number, kind, path)))

    def _expire(self) -> None:
        for folder in self.unused_folders():
            parent_path, _, name = folder.rpartition("/")
            if folder in self._removers:
                self._removers.pop(folder)()
                del self._parts[folder]
            elif parent_path in self._removers:
                self._removers[parent_path](name)
                self._parts[parent_path].remove(int(name.partition("=")[2]))

    def _merged(
        self, partitions: Collection[list[str]], key_filter: Lookup | None = None
    ) -> DataFrame:
        """Merge each partition's list of folders and return the current rows.

        Single-folder partitions are scanned without merging, unless a commit may contain duplicate keys.
        """

        def scan(folders: Iterable[str]) -> DataFrame:
            rows = self._scan(folders)
            return (
                project(key_filter.attach(self._with_part(rows)), *rows.columns)
                if key_filter
                else rows
            )

        if self.combine:
            return self.combine(self._visible(scan(chain.from_iterable(partitions))))
        partitions_to_merge = [folders for folders in partitions if len(folders) > 1]
        dfs = [scan(folders[0] for folders in partitions if len(folders) == 1)]
        if partitions_to_merge:
            # Only changed keys need deduplication; the other base rows pass through unchanged.
            base_df = scan(folders[0] for folders in partitions_to_merge)
            changes_df = scan(
                chain.from_iterable(folders[1:] for folders in partitions_to_merge)
            )
            changed_keys = project(changes_df, *self.keys)
            if self.version:
                changes_df = changes_df.unionByName(
                    base_df.join(changed_keys, self.keys, "semi")
                )
            if self.version or any(len(folders) > 2 for folders in partitions_to_merge):
                changes_df = get_latest_versions(changes_df, self.keys, "_rank")
            dfs += [base_df.join(changed_keys, self.keys, "anti"), changes_df]
        return reduce(DataFrame.union, map(self._visible, dfs))

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        """Read partition folders, adding the ``_rank`` column used to deduplicate rows by key."""
        return self._listed(*sorted(folders))

    def _list(self, *folders: str) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(DELETED, BooleanType())])
        rows = self.spark.read.schema(schema).parquet(*folders)
        commit_number_expr = "bigint(substring_index(substring_index(_metadata.file_path, '/', -3), '-', 1))"
        return with_columns(
            rows,
            {"_rank": quoted(self.version) if self.version else commit_number_expr},
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return project(df.where(f"{DELETED} IS NOT TRUE"), *self.schema.names)

    def _all_commits(self, as_of: int | None = None) -> list[_Commit]:
        """List complete and incomplete commits, oldest first. A compaction follows the changes with the same number."""
        matches = filter(
            None, map(_COMMIT_NAME_PATTERN.fullmatch, children(self.spark, self.path))
        )
        commits = (
            _Commit(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        )
        return [commit for commit in commits if as_of is None or commit.number <= as_of]

    def _complete_commits(self, as_of: int | None = None) -> list[_Commit]:
        return [
            commit
            for commit in self._all_commits(as_of)
            if self._folders(commit) is not None
        ]

    def _folders(self, commit: _Commit) -> dict[int, str] | None:
        """Return a commit's folders by partition, or ``None`` if it is incomplete. Complete listings are cached."""
        if commit.path not in self._parts:
            names = children(self.spark, commit.path)
            if "_SUCCESS" not in names:
                return None
            self._parts[commit.path] = [
                int(name.partition("=")[2])
                for name in names
                if name.startswith(f"{PARTITION_COLUMN}=")
            ]
        return {
            part: f"{commit.path}/{PARTITION_COLUMN}={part}"
            for part in self._parts[commit.path]
        }

    def _layers(self, as_of: int | None = None) -> dict[int, list[str]]:
        """Map each partition to the folders that make up its state, oldest first."""
        partition_folders = defaultdict(list)
        for commit in self._complete_commits(as_of):
            if commit.kind == "snapshot":
                partition_folders.clear()
            for part, folder in self._folders(commit).items():
                partition_folders[part] = (
                    [*partition_folders[part], folder]
                    if commit.kind == "changes"
                    else [folder]
                )
        return dict(partition_folders)
