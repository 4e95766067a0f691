"""A versioned Parquet table that supports atomically replacing rows by key.

Overwriting partitions in place loses data if a job fails midway, and cannot empty a partition.
Commits to this table are append-only instead::

    rows/version=N/         the new rows
    index/N/                the keys covered by the commit and their new row counts
    commits/PAGE/N.BASE.TAG commit marker, written last; makes the commit visible to readers

A key's current rows come from the latest version that covers it. ``BASE`` is the version of the
latest full snapshot. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from oxywarn.operators.skew import attach
from oxywarn.runtime import PARQUET_OPTIONS, materialize
from oxywarn.sources import filesystem
from oxywarn.sources.sinks import write_parquet

# Every 8th version compacts the live rows of the previous 7, every 64th of the previous 63, etc.
# After a million commits, at most 50 versions are active and a row was rewritten at most 6 times.
FAN_IN = 8


class _Commit(NamedTuple):
    version: int
    base: int
    tag: str

    @property
    def versions(self) -> list[int]:
        """The active versions as of this commit, latest first."""
        active_versions = []
        offset = self.version - self.base
        stride = 1
        while offset:
            while offset % (stride * FAN_IN) == 0:
                stride *= FAN_IN
            active_versions.append(self.base + offset)
            offset -= stride
        return [*active_versions, self.base]


class KeyedTable:
    """A table at ``path`` in which rows with the same ``keys`` are replaced as a group.

    Several methods take a ``scope``: a DataFrame with a subset of the key columns, which selects
    all groups matching any of its rows. Data skipping works best when rows are sorted by key.

    Versions written by this instance are deleted ``FAN_IN`` commits after they become inactive,
    giving in-flight reads time to finish. Versions from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._known: list[_Commit] = []
        self._own_versions: set[int] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open the existing table at ``path``, inferring its key columns from the index."""
        unkeyed_table = cls(spark, path, [])
        entries = unkeyed_table._entries(unkeyed_table._versions()[:1])
        return cls(spark, path, entries.drop("version", "n_rows", "moved").columns)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._recent())

    def has(self, tag: str) -> bool:
        """Return whether any of the last ``FAN_IN`` commits has ``tag``."""
        return any(commit.tag == tag for commit in self._recent())

    def replace(
        self, df: DataFrame, scope: DataFrame | None = None, tag: str | None = None
    ) -> None:
        """Upsert the groups in ``df`` and delete all other groups within ``scope``.

        The write is skipped if a recent commit has the same ``tag``, making retries idempotent.
        """
        if tag and self.has(tag):
            return
        groups_to_clear = (
            self.index(scope) if scope is not None and self.exists() else None
        )
        self._commit(df, groups_to_clear, tag or "change", is_whole=not self.exists())

    def overwrite(self, df: DataFrame) -> None:
        """Replace the entire table."""
        self._commit(df, None, "snapshot", is_whole=True)

    def compact(self) -> None:
        """Compact all versions into one snapshot so that a full read is a plain scan."""
        self.overwrite(self.read())

    def read(self, scope: DataFrame | None = None) -> DataFrame:
        """Read the current rows, skipping versions that contain none of the requested groups."""
        versions = self._versions()
        if scope is None and len(versions) == 1:
            return self._scan(versions).drop("version")
        return self._rows_of(self.index(scope))

    def index(self, scope: DataFrame | None = None) -> DataFrame:
        """Return the keys, current ``version`` and ``n_rows`` of each non-empty group."""
        versions = self._versions()
        entries = self._entries(versions).drop("moved")
        if scope is not None:
            (key_ranges,) = scope.agg(_key_ranges(scope.columns)).first()
            entries = entries.filter(_key_range_filter(key_ranges)).join(
                scope, scope.columns, "left_semi"
            )
        latest = entries if len(versions) == 1 else self._latest(entries)
        return latest.filter(F.col("n_rows") > 0)

    def changed_by(self, tag: str) -> DataFrame:
        """Return the keys of the groups changed by the recent commit with ``tag``."""
        version_by_tag = {commit.tag: commit.version for commit in self._recent()}
        return (
            self._entries([version_by_tag[tag]])
            .filter(~F.col("moved"))
            .select(self.keys)
        )

    def _commit(
        self, df: DataFrame, groups_to_clear: DataFrame | None, tag: str, is_whole: bool
    ) -> None:
        recent_commits = self._recent()
        version = recent_commits[-1].version + 1 if recent_commits else 0
        commit = _Commit(version, version if is_whole else recent_commits[-1].base, tag)
        written_df = write_parquet(df, self._at("rows"), f"version={version}")
        entries = written_df.select(*self.keys, F.lit(1).alias("n_rows"))
        if groups_to_clear is not None:
            entries = entries.unionByName(
                groups_to_clear.select(*self.keys, F.lit(0).alias("n_rows"))
            )
        index = entries.groupBy(*self.keys).agg(
            F.sum("n_rows").alias("n_rows"), F.lit(False).alias("moved")
        )
        if not is_whole and (
            versions_to_compact := set(recent_commits[-1].versions)
            - set(commit.versions)
        ):
            index = index.unionByName(
                self._take_over(sorted(versions_to_compact), index, version)
            )
        write_parquet(
            index.withColumn("version", F.lit(version)), self._at("index"), str(version)
        )
        page = str(version // FAN_IN)
        filesystem.touch(
            self.spark, self._at("commits", page, ".".join(map(str, commit)))
        )
        self._own_versions.add(version)
        self._remove_own_dead_versions()

    def _take_over(
        self, source_versions: Sequence[int], changed_entries: DataFrame, version: int
    ) -> DataFrame:
        """Compact the unchanged groups of ``source_versions`` into ``version``.

        Return the index entries of those groups.
        """
        unchanged_entries = self._latest(self._entries(source_versions)).join(
            changed_entries, self.keys, "left_anti"
        )
        entries_to_move = materialize(unchanged_entries, "index")
        df = (
            self._rows_of(entries_to_move)
            .hint("rebalance", *self.keys)
            .sortWithinPartitions(self.keys)
        )
        writer = df.write.mode("append").options(**PARQUET_OPTIONS)
        writer.parquet(self._at("rows", f"version={version}"))
        return entries_to_move.drop("version").withColumn("moved", F.lit(True))

    def _remove_own_dead_versions(self) -> None:
        retained_versions = {
            version for commit in self._recent() for version in commit.versions
        }
        for version in self._own_versions - retained_versions:
            filesystem.delete(self.spark, self._at("rows", f"version={version}"))
            filesystem.delete(self.spark, self._at("index", str(version)))
        self._own_versions &= retained_versions

    def _rows_of(self, entries: DataFrame) -> DataFrame:
        key_versions = materialize(entries.select(*self.keys, "version"), "index")
        versions, key_ranges = key_versions.agg(
            F.collect_set("version"), _key_ranges(self.keys)
        ).first()
        df = self._scan(versions or self._versions()[:1]).filter(
            _key_range_filter(key_ranges)
        )
        matched_df = attach(df, key_versions, [*self.keys, "version"], "left_semi")
        return matched_df.select(df.drop("version").columns)

    def _latest(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy(*self.keys).agg(
            F.max("version").alias("version"),
            F.max_by("n_rows", "version").alias("n_rows"),
        )

    def _recent(self) -> list[_Commit]:
        """Return the last ``FAN_IN`` commits, listing only markers that are not yet cached."""
        commits = self._known or self._markers(self._last_page() - 1, "[0-9]*")
        next_version = commits[-1].version + 1 if commits else 0
        while new_commits := self._markers(next_version // FAN_IN, f"{next_version}.*"):
            commits = [*commits, *new_commits][-FAN_IN:]
            next_version = next_version + 1
        self._known = commits
        return commits

    def _last_page(self) -> int:
        """Find the last page of commit markers using exponential search."""
        page, stride = 0, 1
        while stride:
            if filesystem.exists(
                self.spark, self._at("commits", str(page + stride), "[0-9]*")
            ):
                page, stride = page + stride, 2 * stride
            else:
                stride //= 2
        return page

    def _markers(self, page: int, pattern: str) -> list[_Commit]:
        paths = filesystem.glob(self.spark, self._at("commits", str(page), pattern))
        name_parts = [path.rsplit("/", 1)[1].split(".", 2) for path in paths]
        return sorted(
            _Commit(int(version), int(base), tag) for version, base, tag in name_parts
        )

    def _versions(self) -> list[int]:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._known[-1].versions

    def _entries(self, versions: Sequence[int]) -> DataFrame:
        return self.spark.read.parquet(
            *[self._at("index", str(version)) for version in versions]
        )

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        folders = [self._at("rows", f"version={version}") for version in versions]
        return self.spark.read.option("basePath", self._at("rows")).parquet(*folders)

    def _at(self, *names: str) -> str:
        return filesystem.join(self.path, *names)


def _key_ranges(keys: Sequence[str]) -> Column:
    """Build an aggregate expression for the minimum and maximum of each key column."""
    return F.struct(*[F.array(F.min(key), F.max(key)).alias(key) for key in keys])


def _key_range_filter(key_ranges: Row) -> Column:
    """Build a key range predicate that enables Parquet row group skipping."""
    predicate = F.lit(True)
    for key, (min_value, max_value) in key_ranges.asDict().items():
        predicate &= F.col(key).between(F.lit(min_value), F.lit(max_value))
    return predicate
