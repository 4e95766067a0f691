"""Near-duplicate detection using min-max hashing, verified by exact Jaccard similarity.

Documents with identical shingle sets are collapsed into one *node*. Nodes that share a signature
band fall into the same LSH *bucket*. A bucket may hold a third of the corpus, so its pairs are
never enumerated up front:

1. Each member is compared with a few representative members, or *probes*. Verified edges merge
   nodes into connected components, which resolves a bucket of near duplicates in one round.
2. A member can match another component only through shingles that also occur in other components.
   Members with too few of those are pruned, which resolves a bucket that only shares a passage.
3. In unresolved buckets, members outside the largest component are compared with many more probes
   in the next round, and eventually with all other members. No edge that would merge two groups is
   missed.

Pairs are prefiltered using small bitmaps of their sets (Sandes, Teodoro and Melo 2020), which prune
most pairs below the threshold and none above it. Full sets are compared only for the rest.

Hot keys (buckets, shingles and components) only go through aggregations with map-side combining
and through plain joins, whose skewed partitions are split by adaptive query execution (AQE).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oxywarn.functions.reshape import union_all
from oxywarn.llm.batches import apply_text_udf, build_struct_array
from oxywarn.llm.components import connected_components, map_to_components
from oxywarn.llm.corpus import filter_by_keys, row_key, exclude_by_keys
from oxywarn.llm.shingles import SHINGLE_WORDS, MinMaxHash, compute_shingle_sets
from oxywarn.operators.skew import fits_broadcast
from oxywarn.runtime import materialize

_LONG_ARRAY_TYPE = pa.list_(pa.int64())
_SKETCH_TYPE = pa.struct(
    [("size", pa.int64()), ("digest", pa.binary()), ("bands", _LONG_ARRAY_TYPE)]
)
_SHINGLE_SET_TYPE = pa.struct(
    [("shingles", _LONG_ARRAY_TYPE), ("bitmap", _LONG_ARRAY_TYPE)]
)

# Factor by which the number of probes grows each round.
_PROBE_GROWTH = 32

# A bucket with at most this many members per probe is fully resolved in the current round.
_MEMBERS_PER_PROBE = 4

# Number of 64-bit words in a set's bitmap. Each shingle flips one bit.
_BITMAP_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingles is at least ``min_percent``."""

    min_percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    hashing: MinMaxHash = MinMaxHash()

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "min_percent must be from 1 to 100, and shingle_words positive"
            )

    def links(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Return whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        percent = self.min_percent
        return (100 + percent) * overlap.cast("long") >= percent * (size_a + size_b)


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``kept`` is
    true when that is the row's own id. Texts are never truncated. Null texts and texts without
    words have no shingles and match nothing. Rows that share an id are each evaluated on their own
    text, and duplicate rows are preserved. ``component_id`` is null only if every id in the group
    is null. Empty input produces an empty result, and other columns are ignored.
    """
    return _with_group_representative(docs, rule).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with ties broken by row content. Rows without words are
    always kept.
    """
    non_empty_df = _with_group_representative(docs, rule).filter(F.col("size") > 0)
    key_counts = non_empty_df.groupBy(
        "key", (F.col("key") == F.col("first")).alias("is_first")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1)), "surplus"
    )
    tied_keys = duplicate_keys.filter("is_first")
    if tied_keys.isEmpty():
        return exclude_by_keys(docs, duplicate_keys)
    first_row = F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("row")
    deduplicated_df = (
        filter_by_keys(docs, tied_keys)
        .groupBy(row_key())
        .agg(first_row)
        .select("row.*")
    )
    return exclude_by_keys(docs, duplicate_keys).union(deduplicated_df)


def select_with_cluster(
    docs: DataFrame,
    columns: Sequence[Column | str],
    rule: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Select ``columns``, which should hold small values, plus a near-duplicate ``cluster`` column.

    The cluster is the ``component_id`` from ``find_near_duplicate_groups`` as a string. A group
    with only null ids uses the hash of one of its texts. Texts without words get a null cluster.
    """
    grouped_df = _with_group_representative(docs, rule, selected=F.struct(*columns))
    fallback_id = F.concat(F.lit("text:"), F.col("first.text_hash").cast("string"))
    cluster_id = F.coalesce(F.col("first.doc_id").cast("string"), fallback_id)
    return grouped_df.select(
        "selected.*", F.when(F.col("size") > 0, cluster_id).alias("cluster")
    )


def _with_group_representative(
    docs: DataFrame, rule: SimilarityConfig, **extra_cols: Column
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and group representative's key (``first``).

    Any ``extra_cols`` are computed in the same scan of the texts as the signatures.
    """
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    sketched_df = docs.select(
        row_key().alias("key"), _compute_sketch(rule).alias("sketch"), *aliased_cols
    )
    sketches = materialize(
        sketched_df.select("key", "sketch.*", *extra_cols), "sketches"
    )
    by_digest = sketches.filter(F.col("size") > 0).groupBy("digest", "size", "bands")
    distinct_sets = by_digest.agg(F.min("key").alias("key"))
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    node_buckets = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    collisions = node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    shared_buckets = materialize(collisions.select("bucket"), "buckets")
    shared_buckets = (
        F.broadcast(shared_buckets)
        if fits_broadcast(shared_buckets)
        else shared_buckets
    )
    members = materialize(
        node_buckets.join(shared_buckets, "bucket", "left_semi"), "members"
    )
    candidates = nodes.select("node", "key", "size").join(members, "node", "left_semi")
    components = _merge_components(
        members, _build_shingle_sets(docs, materialize(candidates, "nodes"), rule), rule
    )

    singletons = nodes.select("digest", "key", F.col("node").alias("component"))
    grouped_df = map_to_components(singletons, "component", components)
    representatives = materialize(
        grouped_df.groupBy("component").agg(F.min("key").alias("first")), "firsts"
    )
    representative_by_digest = grouped_df.join(representatives, "component").select(
        "digest", "first"
    )
    result_df = sketches.join(representative_by_digest, "digest", "left")
    return result_df.select(
        "key", "size", F.coalesce("first", "key").alias("first"), *extra_cols
    )


def _compute_sketch(rule: SimilarityConfig) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(texts, rule.shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return build_struct_array(
            _SKETCH_TYPE, list(map(len, sets)), digests, list(rule.hashing.bands(sets))
        )

    return apply_text_udf("text", sketch_batch, _SKETCH_TYPE)


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Materialize ``shingles`` and ``bitmap`` for ``nodes`` only, as sets are larger than texts."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        sets = [
            shingles.view(np.int64)
            for shingles in compute_shingle_sets(texts, rule.shingle_words)
        ]
        n_bits = 64 * _BITMAP_WORDS
        flip_counts = (
            np.bincount(shingles % n_bits, minlength=n_bits) for shingles in sets
        )
        return build_struct_array(
            _SHINGLE_SET_TYPE,
            sets,
            [np.packbits(n % 2).view(np.int64) for n in flip_counts],
        )

    texts_df = (
        filter_by_keys(docs, nodes).select(row_key().alias("key"), "text").distinct()
    )
    sets_df = texts_df.join(nodes, "key").withColumn(
        "set", apply_text_udf("text", shingle_batch, _SHINGLE_SET_TYPE)
    )
    return materialize(sets_df.select("node", "size", "set.*"), "sets")


def _merge_components(
    members: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the connected components formed by the verified edges within all buckets.

    A member's ``reach`` is an upper bound on the number of shingles it shares with another
    component. Bitmaps are omitted in the first round because there are too many members.
    """
    null_bitmap = F.lit(None).cast("array<bigint>")
    initial_cols = {
        "component": F.col("node"),
        "reach": F.col("size"),
        "bitmap": null_bitmap,
    }
    members = _filter_merge_candidates(members.withColumns(initial_cols), rule)
    edges = []
    n_probes = 1
    while True:
        edges.append(
            materialize(
                _confirmed(
                    _generate_candidate_pairs(members, n_probes, rule), sets, rule
                ),
                "links",
            )
        )
        components = connected_components(union_all(edges))
        unresolved = members.filter(~_is_final_round(n_probes)).select("bucket", "node")
        if unresolved.isEmpty():
            return components
        unresolved_sets = sets.join(unresolved, "node", "left_semi").withColumn(
            "component", F.col("node")
        )
        sets = materialize(
            map_to_components(unresolved_sets, "component", components), "sets"
        )
        candidates = materialize(
            unresolved.join(_filter_by_overlap_bound(sets, rule), "node"), "members"
        )
        members = _filter_merge_candidates(candidates, rule)
        if members.filter("is_guest").isEmpty():
            return components
        n_probes *= _PROBE_GROWTH


def _is_final_round(n_probes: int) -> Column:
    return F.col("n_members") <= _MEMBERS_PER_PROBE * n_probes


def _filter_merge_candidates(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Keep the members that could match another component in their bucket.

    Adds the bucket size, ``n_members``, and ``is_guest``, which is true for members outside the
    bucket's largest component.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.min("size").alias("size")
    )
    sort_key = F.struct(-F.col("n"), "size", "component")
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.count("*").alias("n_parties"),
        F.sum("n").alias("n_members"),
        F.min("size").alias("smallest"),
        F.min_by("component", sort_key).alias("host"),
    )
    unresolved_buckets = materialize(
        bucket_stats.filter(F.col("n_parties") > 1), "buckets"
    )
    can_match = rule.links(
        F.col("reach"), F.col("size"), F.greatest("smallest", "reach")
    )
    is_outside_largest = (F.col("component") != F.col("host")).alias("is_guest")
    candidates = members.join(unresolved_buckets, "bucket").filter(can_match)
    return materialize(
        candidates.select(*members.columns, "n_members", is_outside_largest), "members"
    )


def _generate_candidate_pairs(
    members: DataFrame, n_probes: int, rule: SimilarityConfig
) -> DataFrame:
    """Return distinct node pairs (``a``, ``b``) of ``is_guest`` members and probes they may match.

    Probes are the members with the fewest unshared shingles, since those match the most others.
    """
    n_unshared = (F.col("size") - F.col("reach")).alias("own")
    member = F.struct(n_unshared, "size", "node", "component", "reach", "bitmap")
    hash_slot = F.pmod(F.xxhash64("node"), F.lit(n_probes))
    probe_slot = F.when(_is_final_round(n_probes), F.col("node")).otherwise(hash_slot)
    probes = members.groupBy("bucket", probe_slot).agg(F.min(member).alias("probe"))
    candidates = members.filter("is_guest").select("bucket", member.alias("guest"))

    candidate, probe = F.col("guest"), F.col("probe")
    max_overlap = F.least(
        candidate.reach, probe.reach, _overlap_upper_bound(candidate, probe)
    )
    can_match = rule.links(max_overlap, candidate["size"], probe["size"])
    pairs = candidates.join(probes, "bucket").filter(
        (candidate.component != probe.component) & can_match
    )
    greater = F.greatest(candidate, probe)
    lesser = F.least(candidate, probe)
    return pairs.select(greater.node.alias("a"), lesser.node.alias("b")).distinct()


def _overlap_upper_bound(a: Column, b: Column) -> Column:
    """Bound the intersection size: each differing bitmap bit implies a shingle in only one set."""
    hamming_distance = sum(
        F.bit_count(a.bitmap[i].bitwiseXOR(b.bitmap[i])) for i in range(_BITMAP_WORDS)
    )
    return F.shiftright(a["size"] + b["size"] - hamming_distance, 1)


def _confirmed(pairs: DataFrame, sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold."""

    def select_side(name: str, *columns: str) -> DataFrame:
        return sets.select("node", F.struct("size", *columns)).toDF(name, f"of_{name}")

    a, b = F.col("of_a"), F.col("of_b")
    with_bitmaps = pairs.join(select_side("b", "bitmap"), "b").join(
        select_side("a", "bitmap", "shingles"), "a"
    )
    candidates = with_bitmaps.filter(
        rule.links(_overlap_upper_bound(a, b), a["size"], b["size"])
    )
    # Join the probe side last: its many rows are wide by then, so AQE detects and splits the skew.
    with_shingles = candidates.drop("of_b").join(select_side("b", "shingles"), "b")
    overlap = F.size(F.array_intersect(a.shingles, b.shingles))
    return with_shingles.filter(rule.links(overlap, a["size"], b["size"])).select(
        "a", "b"
    )


def _filter_by_overlap_bound(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Keep the nodes whose overlap bound (``reach``) allows a match, dropping their shingles."""
    exploded_df = sets.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    shared_shingles = materialize(
        exploded_df.groupBy("shingle").agg(is_shared).filter("is_shared"), "shared"
    )
    by_node = exploded_df.join(shared_shingles, "shingle", "left_semi").groupBy("node")
    bounds_df = sets.drop("shingles").join(
        by_node.agg(F.count("*").alias("reach")), "node"
    )
    return bounds_df.filter(rule.links(F.col("reach"), F.col("size"), F.col("reach")))
