"""SpotSigs document fingerprinting (Theobald, Siddharth and Paepcke 2008) in pure Spark SQL.

Stop words such as "the" are frequent in prose and rare in menus and ads. Each one *anchors* a
signature made of the stop word and a short chain of the content words after it. A text's
fingerprint is its set of signatures, and texts are compared by the Jaccard similarity of these sets.

Sets of very different sizes cannot be similar. Sets are therefore partitioned by length so that
similar sets fall in the same or adjacent partitions, and no other pairs are compared.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oxywarn.llm.batches import sanitize_text
from oxywarn.llm.expressions import bind_once, index_array
from oxywarn.runtime import materialize

# The most common articles, conjunctions, prepositions and forms of "to be" in each language.
STOP_WORDS = {
    "de": "das dem den der des die ein eine ist mit und von",
    "en": "a an and are be is of that the this to was",
    "es": "de del el es la las los que un una y",
    "fr": "de des du est et la le les que un une",
}

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SIGNATURE_BITS = 48


class Matches(NamedTuple):
    """Near-duplicate matches, with identical fingerprints grouped into classes instead of paired.

    Attributes:
        members: Each row's ``doc_id`` and ``class_id``, the minimum id with the same fingerprint.
        pairs: All pairs of similar classes ``a`` < ``b``, with their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class SpotSigs:
    """Configurable text fingerprinter that ignores case and punctuation.

    Attributes:
        chain_length: Content words per signature. Chains are truncated at the end of the text.
        distance: Stride between content words in a chain: 1 takes every word, 2 every second one.
        spare_anchors: Also use one in this many other words as anchors, sampled by hash, so that
            lists and other languages still get signatures. ``None`` uses only ``anchors``.
    """

    anchors: Sequence[str] = tuple(sorted(set(" ".join(STOP_WORDS.values()).split())))
    chain_length: int = 3
    distance: int = 1
    spare_anchors: int | None = 32

    def __post_init__(self) -> None:
        if min(self.chain_length, self.distance) < 1:
            raise ValueError("chain_length and distance must be positive")

    def signatures(self, text: Column | str = "text") -> Column:
        """Return the sorted, distinct signatures of each text, without truncating long texts.

        The start of a text always anchors one signature, so no set is empty. Null, empty and other
        texts without words all have only that signature.
        """
        words = F.regexp_extract_all(
            F.lower(sanitize_text(text)), F.lit(_WORD_PATTERN), 0
        )
        signatures = bind_once(
            F.transform(words, lambda word: F.xxhash64(word)), self._spots
        )
        return F.sort_array(F.array_distinct(signatures))

    def compare(
        self, df: DataFrame, text_col: str, comparisons: Mapping[str, str], floor: float
    ) -> DataFrame:
        """Replace the given text columns with their fingerprints and add similarity columns.

        Rows are processed independently, so duplicates are preserved and empty input gives empty
        output. Other columns pass through unless a result column of the same name overwrites them.

        Args:
            comparisons: Maps each column to compare with ``text_col`` to the name of the output
                column for their ``jaccard_similarity``.
        """
        signature_sets = df.withColumns(
            {name: self.signatures(name) for name in (text_col, *comparisons)}
        )
        scores = {
            alias: jaccard_similarity(F.col(text_col), F.col(name), floor)
            for name, alias in comparisons.items()
        }
        fingerprints = {
            name: fingerprint(F.col(name)) for name in (text_col, *comparisons)
        }
        return signature_sets.withColumns(scores).withColumns(fingerprints)

    def match(self, docs: DataFrame, threshold: float = 0.44) -> Matches:
        """Find all documents whose fingerprints have a similarity of at least ``threshold``.

        Each set probes the index with only its rarest signatures, and only in its own and the next
        lower length partition. Rows with a null ``doc_id`` cannot be identified and are dropped;
        rows with a duplicate ``doc_id`` are matched independently. Other columns are ignored.
        """
        doc_signatures = docs.dropna(subset="doc_id").select(
            "doc_id", self.signatures().alias("set")
        )
        digest = F.md5(F.col("set").cast("string"))
        fingerprints = materialize(
            doc_signatures.withColumn("digest", digest), "fingerprints"
        )
        representatives = fingerprints.groupBy("digest", "set").agg(
            F.min("doc_id").alias("class_id")
        )
        classes = materialize(representatives, "classes")
        members = fingerprints.select("doc_id", "digest").join(classes, "digest")

        candidates = _generate_candidate_pairs(classes, threshold)
        for side in ("short", "long"):
            candidates = candidates.join(
                classes.toDF(side, f"{side}_set", f"{side}_id"), side
            )
        scored_pairs = candidates.select(
            F.least("short_id", "long_id").alias("a"),
            F.greatest("short_id", "long_id").alias("b"),
            jaccard_similarity(F.col("short_set"), F.col("long_set"), threshold).alias(
                "similarity"
            ),
        )
        similar_pairs = scored_pairs.filter(
            (F.col("similarity") >= threshold) & (F.col("a") < F.col("b"))
        )
        return Matches(members.select("doc_id", "class_id"), similar_pairs)

    def _spots(self, word_hashes: Column) -> Column:
        """Compute a signature for each anchor in ``word_hashes`` and for the start of the text."""
        anchor_positions = F.filter(
            index_array(F.size(word_hashes)), lambda i: self._is_anchor(word_hashes[i])
        )

        def build_signatures(content_words: Column) -> Column:
            def hash_chain(anchor: Column, start: Column) -> Column:
                offsets = range(0, self.chain_length * self.distance, self.distance)
                chain = [F.get(content_words, start + offset) for offset in offsets]
                return F.shiftrightunsigned(
                    F.xxhash64(anchor, *chain), 64 - _SIGNATURE_BITS
                )

            # Anchor ``i`` is preceded by ``i`` anchors, and therefore by ``pos - i`` content words.
            signatures = F.transform(
                anchor_positions, lambda pos, i: hash_chain(word_hashes[pos], pos - i)
            )
            return F.concat(signatures, F.array(hash_chain(F.lit(0), F.lit(0))))

        return bind_once(
            F.filter(word_hashes, lambda word_hash: ~self._is_anchor(word_hash)),
            build_signatures,
        )

    def _is_anchor(self, word_hash: Column) -> Column:
        is_stop_word = word_hash.isin(
            [F.xxhash64(F.lit(anchor.lower())) for anchor in self.anchors]
        )
        return (
            is_stop_word | (word_hash % self.spare_anchors == 0)
            if self.spare_anchors
            else is_stop_word
        )


def fingerprint(signatures: Column) -> Column:
    """Encode a signature set as a string of twelve hexadecimal digits per signature."""
    hex_strings = F.transform(
        signatures, lambda x: F.lpad(F.hex(x), _SIGNATURE_BITS // 4, "0")
    )
    return F.array_join(hex_strings, "")


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket sets by ``size`` so that pairs meeting ``threshold`` are at most one partition apart."""
    if not 0 < threshold <= 1:
        raise ValueError("a similarity threshold must be above 0 and at most 1")
    # Widen the partitions slightly so that rounding errors cannot separate a matching pair.
    return F.floor(F.log(size) / (0.001 - math.log(threshold)))


def jaccard_similarity(a: Column, b: Column, floor: float) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if their size ratio is below ``floor``."""
    size_a, size_b = F.size(a), F.size(b)
    within_one_partition = (
        F.abs(length_partition(size_a, floor) - length_partition(size_b, floor)) <= 1
    )
    is_candidate = within_one_partition & (
        F.least(size_a, size_b) / F.greatest(size_a, size_b) >= floor
    )
    jaccard = bind_once(
        F.size(F.array_intersect(a, b)),
        lambda overlap: overlap / (size_a + size_b - overlap),
    )
    return F.when(is_candidate, jaccard).otherwise(0.0)


def _generate_candidate_pairs(classes: DataFrame, threshold: float) -> DataFrame:
    """Return the ``short`` and ``long`` digests of pairs that pass prefix and positional filtering.

    Signatures are sorted by ascending frequency. The overlap of two sets cannot exceed the number
    of signatures remaining in either one, counting from the first signature they share.
    """
    postings = classes.select("digest", F.explode("set").alias("signature"))
    shared_counts = materialize(
        postings.groupBy("signature").count().filter(F.col("count") > 1), "shared"
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "signature")))[
        "signature"
    ]
    sorted_sets = (
        postings.join(shared_counts, "signature")
        .groupBy("digest")
        .agg(by_frequency.alias("shared"))
    )
    with_sizes = sorted_sets.join(
        classes.select("digest", F.size("set").alias("size")), "digest"
    )
    ranked = with_sizes.select(
        "digest",
        "size",
        F.size("shared").alias("n_shared"),
        F.posexplode("shared").alias("rank", "signature"),
    )
    n_remaining = F.col("n_shared") - F.col("rank")
    entry = F.struct("size", "digest", n_remaining.alias("left")).alias("entry")
    partition = length_partition(F.col("size"), threshold).alias("partition")
    prefixes = ranked.filter(n_remaining / F.col("size") >= threshold).select(
        "signature", partition, entry
    )
    index = materialize(prefixes, "signature-index")

    probe_partitions = F.explode(F.array("partition", F.col("partition") - 1))
    probes = index.withColumn("partition", probe_partitions).withColumnRenamed(
        "entry", "long"
    )
    joined = index.withColumnRenamed("entry", "short").join(
        probes, ["signature", "partition"]
    )
    short, long = F.col("short"), F.col("long")
    max_overlap = F.least(short["left"], long["left"])
    max_similarity = max_overlap / (short["size"] + long["size"] - max_overlap)
    candidates = joined.filter((short < long) & (max_similarity >= threshold))
    return candidates.select(
        short.digest.alias("short"), long.digest.alias("long")
    ).distinct()
