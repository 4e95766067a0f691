"""Skew detection and skew-aware joins for heavy groups (those too large for a single task)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from oxywarn.runtime import materialize, get_setting

# Maximum number of heavy groups for a broadcast join. Above this, a salted join is used.
MAX_BROADCAST_GROUPS = 10_000

# A salted join spreads each group over this many tasks; adaptive execution splits them further.
_NUM_SALTS = 64


@dataclass(frozen=True)
class HeavyGroups:
    """The keys, group count and total row count of a table's heavy groups."""

    members: DataFrame
    n_groups: int
    n_rows: int

    def select(self, rows: DataFrame) -> DataFrame:
        """Return the rows that belong to a heavy group."""
        return self.join(rows, self.members, "left_semi").select(rows["*"])

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a heavy group."""
        return self.join(rows, self.members, "left_anti").select(rows["*"])

    def join(
        self, rows: DataFrame, facts: DataFrame, how: str = "inner", *extra_keys: str
    ) -> DataFrame:
        """Join ``facts`` (about one row per heavy group), broadcasting or salting to avoid skew."""
        keys = [*self.members.columns, *extra_keys]
        if self.n_groups <= MAX_BROADCAST_GROUPS:
            return rows.join(F.broadcast(facts), keys, how)
        # Hash the row contents so the salt is deterministic across task retries.
        salt = F.pmod(F.hash(F.to_json(F.struct("*"))), F.lit(_NUM_SALTS))
        salted_facts = facts.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        return (
            rows.withColumn("_salt", salt)
            .join(salted_facts, [*keys, "_salt"], how)
            .drop("_salt")
        )


def find_heavy_groups(rows: DataFrame, keys: Sequence[str]) -> HeavyGroups | None:
    """All groups above ``spark.oxywarn.heavyGroupRows``, from a scan of the key columns."""
    spark = rows.sparkSession
    heavy_counts = (
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > get_setting(spark, "heavyGroupRows"))
    )
    collected = heavy_counts.limit(MAX_BROADCAST_GROUPS + 1).toArrow()
    if collected.num_rows == 0:
        return None
    if collected.num_rows <= MAX_BROADCAST_GROUPS:
        heavy_keys = spark.createDataFrame(collected.select(list(keys)))
        return HeavyGroups(
            heavy_keys, collected.num_rows, sum(collected["count"].to_pylist())
        )
    materialized = materialize(heavy_counts, "heavy-groups")
    return HeavyGroups(
        materialized.select(*keys),
        *materialized.agg(F.count("*"), F.sum("count")).first(),
    )


def fits_broadcast(facts: DataFrame) -> bool:
    """Whether a stored table of short values has at most ``spark.oxywarn.broadcastValues``."""
    return facts.count() * _count_leaf_fields(facts.schema) <= get_setting(
        facts.sparkSession, "broadcastValues"
    )


def attach(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-group lookup table, such as fold thresholds, onto ``rows``.

    ``facts`` has one row of small values per key and is read more than once, so materialize it
    first. It is broadcast if its value count is within the limit. Otherwise regular groups use a
    shuffle join, and heavy groups are joined separately to avoid skewed partitions.

    Args:
        how: ``"inner"``, ``"left"``, ``"left_semi"`` or ``"left_anti"``.
    """
    keys = list(keys)
    if fits_broadcast(facts):
        return rows.join(F.broadcast(facts), keys, how)
    heavy_groups = find_heavy_groups(rows, keys)
    if heavy_groups is None:
        return rows.join(facts, keys, how)
    heavy_joined = heavy_groups.join(
        heavy_groups.select(rows), heavy_groups.select(facts), how
    )
    return heavy_groups.exclude(rows).join(facts, keys, how).unionByName(heavy_joined)


def _count_leaf_fields(kind: DataType) -> int:
    return (
        sum(_count_leaf_fields(field.dataType) for field in kind)
        if isinstance(kind, StructType)
        else 1
    )
