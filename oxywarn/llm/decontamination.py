"""Benchmark contamination detection using a prefix-filtered set join in pure Spark SQL.

A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
Each benchmark item is split into overlapping *windows*, and each window is a set of word shingles.

Any document span that contains enough of a window's shingles must contain at least one of its
rarest few, called its *prefix*. Only prefixes are therefore joined with the corpus, so common
phrases generate no candidates. A candidate window must fit within the document bounds, and is then
verified word by word against the document span of the same length.
"""

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oxywarn.llm.batches import sanitize_text
from oxywarn.llm.corpus import filter_by_keys, row_key, exclude_by_keys
from oxywarn.llm.expressions import bind_once, index_array
from oxywarn.operators.skew import attach
from oxywarn.runtime import materialize

# Java regexes match enumerated characters with a single table lookup, but check ranges sequentially.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Maximum number of 64-bit cells in the broadcast Bloom filter of benchmark shingles. The false
# positive rate is about 1% at ten million shingles; false positives do not affect correctness.
_FILTER_CELLS = 2**21


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching parameters and thresholds for flagging a document as contaminated.

    Attributes:
        window_words: Window length in words. A shorter, non-empty item forms a single window.
        min_containment_percent: Percentage of a window's shingles that must match at their expected
            offsets. 100 requires an exact match; lower values allow some word substitutions.
        min_hit_percent: Percentage of a document's words that matching windows must cover.
    """

    window_words: int = 13
    shingle_words: int = 5
    min_containment_percent: int = 100
    min_hit_percent: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.window_words:
            raise ValueError("shingle_words must be from 1 to window_words")
        if not 0 < self.min_containment_percent <= 100:
            raise ValueError("min_containment_percent must be from 1 to 100")

    def width(self, window: Column) -> Column:
        """Return the number of words per shingle for ``window``."""
        return F.least(F.size(window), F.lit(self.shingle_words))

    def n_shingles(self, window: Column) -> Column:
        return F.size(window) - self.width(window) + 1

    def n_needed(self, window: Column) -> Column:
        return F.ceil(self.n_shingles(window) * self.min_containment_percent / 100)


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Compute the overlap of each row of ``docs`` with ``benchmark`` (``item_id``, ``text``).

    Texts are never truncated, and a null text in either table has zero words. Rows with duplicate
    or null ids are each evaluated on their own text, and duplicate rows are preserved in the output.
    Benchmark items are deduplicated; an item with a null id counts towards ``n_hit`` but is omitted
    from ``items``. An empty benchmark yields no hits, and empty ``docs`` yields no rows. Other
    columns are ignored.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching window), ``spans``
        (contiguous ranges of those words, as zero-based ``start`` and exclusive ``end``), ``items``
        (ids of the items with matching windows, as sorted strings) and ``contaminated``.
    """
    n_words = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long")
    word_counts = docs.select(row_key().alias("key"), n_words.alias("n_words"))
    return word_counts.join(
        _find_matching_documents(docs, benchmark, rule), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("items", F.array()).alias("items"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows that ``compute_benchmark_overlap`` flags as contaminated, keeping all columns."""
    contaminated_keys = (
        _find_matching_documents(docs, benchmark, rule)
        .filter("contaminated")
        .select("key")
    )
    return exclude_by_keys(docs, materialize(contaminated_keys, "contaminated"))


def _find_matching_documents(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Return one row of overlap metrics per document ``key`` with at least one matching window."""
    windows = materialize(_build_benchmark_windows(benchmark, rule), "windows")
    shingles = materialize(
        _explode_window_shingles(windows.select("window").distinct(), rule), "shingles"
    )
    occurrences = materialize(
        _find_shingle_occurrences(docs, shingles, rule), "sightings"
    )
    prefixes = materialize(
        _select_prefix_shingles(shingles, occurrences, rule), "prefixes"
    )
    candidates = materialize(
        _find_candidate_windows(occurrences, prefixes), "candidates"
    )
    matches = materialize(_verify_candidates(docs, candidates, rule), "occurrences")

    matched_windows = matches.select(
        "key", F.explode(F.array_distinct("places.window")).alias("window")
    )
    items_by_doc = matched_windows.join(windows, "window").groupBy("key")
    items = items_by_doc.agg(F.sort_array(F.collect_set("item")).alias("items"))

    hit_positions = F.transform(
        "places", lambda x: F.sequence(x.start, x.start + F.size(x.window) - 1)
    )
    hits = matches.withColumn(
        "hit", F.sort_array(F.array_distinct(F.flatten(hit_positions)))
    )
    n_hit = F.size("hit").cast("long")
    is_contaminated = 100 * n_hit >= rule.min_hit_percent * F.col("n_words").cast(
        "long"
    )
    spans = bind_once(F.col("hit"), _group_consecutive_positions).alias("spans")
    metrics = hits.select(
        "key", n_hit.alias("n_hit"), spans, is_contaminated.alias("contaminated")
    )
    return metrics.join(items, "key", "left")


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Return distinct (``item``, ``window``) pairs, where each window is an array of words."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), _extract_words().alias("words")
    )
    length = F.least(F.size("words"), F.lit(rule.window_words))

    def slice_window(start: Column) -> Column:
        return F.transform(
            index_array(length), lambda offset: F.get("words", start + offset)
        )

    windows = F.transform(index_array(F.size("words") - length + 1), slice_window)
    return (
        items.filter(length > 0)
        .select("item", F.explode(windows).alias("window"))
        .distinct()
    )


def _explode_window_shingles(
    windows: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Explode each ``window`` into one row per ``shingle``, with its ``width`` and ``offset``."""
    window = F.col("window")
    shingles_by_width = [
        F.when(rule.width(window) == width, _hash_shingles(_hash_words(window), width))
        for width in range(1, rule.shingle_words + 1)
    ]
    exploded_shingles = F.posexplode(F.coalesce(*shingles_by_width)).alias(
        "offset", "shingle"
    )
    return windows.select(window, rule.width(window).alias("width"), exploded_shingles)


def _find_shingle_occurrences(
    docs: DataFrame, shingles: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Find each document ``position`` of a benchmark ``shingle``; may include false positives."""
    widths = [row.width for row in shingles.select("width").distinct().collect()]
    hashed_docs = docs.select(
        row_key().alias("key"), _hash_words(_extract_words()).alias("hashes")
    )
    shingles_by_width = F.array(
        *[_hash_shingles(F.col("hashes"), n) for n in widths or [rule.shingle_words]]
    )
    shingle_arrays = hashed_docs.select(
        "key", F.size("hashes").alias("n_words"), F.explode_outer(shingles_by_width)
    )
    doc_shingles = shingle_arrays.select(
        "key", "n_words", F.posexplode_outer("col").alias("position", "shingle")
    )

    cell = F.pmod("shingle", F.lit(_FILTER_CELLS))
    bits = [
        F.expr(f"shiftleft(1L, int(shiftright(shingle, {n}) & 63))")
        for n in (32, 38, 44, 50)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = shingles.groupBy(cell.alias("cell")).agg(
        F.bit_or(mask).alias("bits")
    )
    may_match = (cell == F.col("cell")) & (F.col("bits").bitwiseAND(mask) == mask)
    return doc_shingles.join(F.broadcast(bloom_filter), may_match, "left_semi")


def _select_prefix_shingles(
    shingles: DataFrame, occurrences: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Select each window's k + 1 rarest shingles in the corpus, where k mismatches are allowed."""
    frequencies = shingles.join(
        materialize(occurrences.groupBy("shingle").count(), "rarity"), "shingle", "left"
    )
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    ranked = frequencies.withColumn("rank", F.row_number().over(by_frequency))
    prefix_length = (
        rule.n_shingles(F.col("window")) - rule.n_needed(F.col("window")) + 1
    )
    prefixes = ranked.filter(
        (F.col("rank") <= prefix_length) & F.col("count").isNotNull()
    )
    return prefixes.select("shingle", "offset", "window")


def _find_candidate_windows(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect each document's candidate window positions (``places``) from its prefix matches."""
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    is_long_enough = F.col("n_words") >= length
    is_in_bounds = start.between(0, F.col("n_words") - length)
    prefix_matches = attach(
        occurrences, prefixes.select("shingle"), ["shingle"], "left_semi"
    )
    joined = prefix_matches.join(prefixes, "shingle").filter(
        is_long_enough & is_in_bounds
    )
    candidate = F.struct(start.alias("start"), "window")
    return joined.groupBy("key", "n_words").agg(
        F.collect_set(candidate).alias("places")
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Filter ``places`` to verified window matches, dropping documents that have none."""

    def window_matches(words: Column, candidate: Column) -> Column:
        def shingle_matches(offset: Column) -> Column:
            indices = F.sequence(offset, offset + rule.width(candidate.window) - 1)
            return F.forall(
                indices,
                lambda i: F.get(words, candidate.start + i) == candidate.window[i],
            )

        matched_offsets = F.filter(
            index_array(rule.n_shingles(candidate.window)), shingle_matches
        )
        return F.size(matched_offsets) >= rule.n_needed(candidate.window)

    texts = (
        filter_by_keys(docs, candidates)
        .select(row_key().alias("key"), "text")
        .distinct()
    )
    matches = bind_once(
        _extract_words(),
        lambda words: F.filter("places", lambda x: window_matches(words, x)),
    )
    non_empty_matches = F.explode(
        F.filter(F.array(matches), lambda arr: F.size(arr) > 0)
    )
    return texts.join(candidates, "key").select(
        "key", "n_words", non_empty_matches.alias("places")
    )


def _extract_words() -> Column:
    lowercased = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _hash_shingles(hashes: Column, width: int) -> Column:
    """Hash each shingle of ``width`` consecutive words, preserving order."""

    def hash_ngrams(words: Column) -> Column:
        starts = index_array(F.size(words) - width + 1)
        return F.transform(
            starts, lambda start: F.xxhash64(*[words[start + i] for i in range(width)])
        )

    return bind_once(hashes, hash_ngrams)


def _group_consecutive_positions(hit: Column) -> Column:
    """Merge sorted positions into contiguous ``[start, end)`` spans."""
    starts = F.filter(hit, lambda pos, i: ~F.get(hit, i - 1).eqNullSafe(pos - 1))
    ends = F.filter(hit, lambda pos, i: ~F.get(hit, i + 1).eqNullSafe(pos + 1))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
