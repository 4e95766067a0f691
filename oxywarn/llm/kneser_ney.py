"""Per-language character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman 1998).

Text is normalised to lowercase letters and marks, with each run of other characters collapsed to a
single space. N-grams are counted and smoothed in Spark, without pruning. A model is a table of
additive *terms*: a character's cost in bits is ``UNIFORM_BITS`` plus one term for each known n-gram
ending in it and one for each known context preceding it.

Common terms are shipped with the tasks as sorted hash arrays and looked up by binary search. If
there are too many to ship, the rare terms stay in a DataFrame and are joined with the texts that
contain them. Because terms are additive, the result does not depend on the common/rare cutoff.
"""

import unicodedata
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oxywarn.functions.reshape import union_all
from oxywarn.llm.batches import (
    limit_batch_size,
    apply_text_udf,
    iter_text_slices,
    sanitize_text,
)
from oxywarn.operators.skew import attach
from oxywarn.runtime import materialize

# Cost in bits of a character under the uniform base distribution.
UNIFORM_BITS = 16.0

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# There are no letters above this code point.
_MAX_LETTER_CODE_POINT = 0x3FFFF


@dataclass(frozen=True)
class Ngrams:
    """Dictionary-encoded n-grams for a batch of texts.

    Attributes:
        distinct: One row of code points per distinct n-gram.
        numbers: Row index into ``distinct`` for each character of the texts, in order.
        lengths: Character count of each normalised text; 0 if the text has no letters.
    """

    distinct: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray

    def tally(self, group_ids: np.ndarray) -> pa.Table:
        """Return the ``count`` of each ``gram`` per group (``owner``), given each text's group id."""
        n_groups = np.int64(group_ids.max() + 1)
        order = self.distinct.shape[1]
        composite_keys = self.numbers * n_groups + np.repeat(group_ids, self.lengths)
        unique_keys, counts = pc.value_counts(composite_keys).flatten()
        gram_ids, groups = np.divmod(unique_keys.to_numpy(), n_groups)
        grams = pa.array(self.distinct.view(f"<U{order}").ravel(), pa.string())
        return pa.table(
            {"owner": groups, "gram": grams.take(gram_ids), "count": counts}
        )


@dataclass(frozen=True)
class NgramExtractor:
    """Extracts n-grams of ``order`` characters from texts, left-padding each text with spaces.

    Attributes:
        symbols: Lookup table from code point to normalised code point.
        is_letter: Lookup table indicating whether each code point is a letter.
    """

    order: int
    symbols: np.ndarray
    is_letter: np.ndarray

    def read(self, texts: pa.Array) -> Ngrams:
        padding = " " * (self.order - 1)
        padded = [f"{padding}{text} " for text in texts.to_pylist()]
        starts = np.cumsum([0, *map(len, padded)])[:-1]
        code_points = _to_code_points("".join(padded))
        symbols = self.symbols.take(code_points, mode="clip")
        has_letter = np.logical_or.reduceat(
            self.is_letter.take(code_points, mode="clip"), starts
        )
        for row in np.flatnonzero(~has_letter):
            symbols[starts[row] : starts[row] + len(padded[row])] = _SPACE

        in_word = symbols != _SPACE
        is_target = in_word | np.append(False, in_word[:-1])
        keep_mask = is_target.copy()
        keep_mask[starts[:, None] + np.arange(self.order - 1)] = True
        windows = np.lib.stride_tricks.sliding_window_view(
            np.append(symbols[keep_mask], np.uint32(_SPACE)), self.order
        )[:-1]
        positions = np.flatnonzero(is_target[keep_mask][self.order - 1 :])

        encoded = pc.dictionary_encode(pa.array(_hash_ngrams(windows)[positions]))
        gram_ids = encoded.indices.to_numpy()
        distinct_positions = np.zeros(len(encoded.dictionary), int)
        distinct_positions[gram_ids] = positions
        return Ngrams(
            windows[distinct_positions],
            gram_ids,
            np.add.reduceat(is_target, starts, dtype=int),
        )


@dataclass(frozen=True)
class HashArray:
    """A lookup table from sorted 64-bit keys to numeric values."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if len(self.keys) == 0:
            return np.full(len(keys), default)
        indices = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """One language's terms: bit savings for n-grams of all orders, and backoff costs for contexts."""

    grams: HashArray
    contexts: HashArray

    @classmethod
    def of(cls, terms: pa.Table, order: int) -> "CharacterModel":
        """Build a model from a table with ``gram``, ``bits`` and ``is_context`` columns."""

        def build_lookup(table: pa.Table) -> HashArray:
            code_points = _to_code_points(
                "".join(pc.utf8_lpad(table["gram"], order, "\0").to_pylist())
            )
            keys = _hash_ngrams(code_points.reshape(-1, order))
            return HashArray(np.sort(keys), table["bits"].to_numpy()[np.argsort(keys)])

        is_context = terms["is_context"].to_numpy()
        return cls(
            build_lookup(terms.filter(~is_context)),
            build_lookup(terms.filter(is_context)),
        )


@dataclass(frozen=True)
class LanguageModels:
    """Character models for all languages.

    Attributes:
        common: Terms shipped with the tasks, keyed by language and sorted by language name.
        rare: Materialized table of the remaining terms, if any. Each n-gram or context is either
            common in all languages or rare in all of them.
    """

    reader: NgramExtractor
    common: Mapping[str, CharacterModel]
    rare: DataFrame | None

    def measure(
        self,
        df: DataFrame,
        name: str,
        score_fn: Callable[[np.ndarray, np.ndarray], pa.Array],
        result_type: pa.DataType,
    ) -> DataFrame:
        """Add column ``name`` by applying ``score_fn`` to each ``text``'s cross-entropies and length."""
        extractor = self.reader
        models = list(self.common.values())

        def score_batch(texts: pa.Array, *rare_bits: pa.Array) -> pa.Array:
            ngrams = extractor.read(texts)
            entropies = compute_cross_entropies(models, ngrams)
            for model_index, bits in enumerate(rare_bits):
                entropies[:, model_index] += bits.to_numpy() / np.maximum(
                    ngrams.lengths, 1
                )
            return score_fn(entropies, ngrams.lengths)

        if self.rare is None:
            return df.withColumn(name, apply_text_udf("text", score_batch, result_type))
        digest = F.unhex(F.md5(sanitize_text()))
        rare_bits_df = self._rare_bits(
            df.select(digest.alias("key"), sanitize_text().alias("text"))
        )
        join_key, *bits_cols = (f"own_{uuid.uuid4().hex}" for _ in rare_bits_df.columns)
        joined = attach(
            df.withColumn(join_key, digest),
            rare_bits_df.toDF(join_key, *bits_cols),
            [join_key],
            "left",
        )
        result = apply_text_udf(
            "text", score_batch, result_type, *map(F.zeroifnull, bits_cols)
        )
        return joined.withColumn(name, result).drop(join_key, *bits_cols)

    def _rare_bits(self, texts: DataFrame) -> DataFrame:
        """Sum rare-term bits per language for each text ``key`` that has rare terms."""
        term_counts = _count_uncommon_terms(
            texts, self.reader, list(self.common.values())
        ).distinct()
        matched_terms = term_counts.join(self.rare, ["gram", "is_context"])
        bits = F.col("count") * F.col("bits")
        sums = [
            F.sum(F.when(F.col("lang") == language, bits)) for language in self.common
        ]
        agg_exprs = [total.alias(f"bits_{i}") for i, total in enumerate(sums)]
        return materialize(matched_terms.groupBy("key").agg(*agg_exprs), "rare-bits")


@cache
def ngram_reader(order: int) -> NgramExtractor:
    """Build an n-gram extractor that covers all of Unicode."""
    if order < 2:
        raise ValueError("order must be at least 2")
    code_points = range(_MAX_LETTER_CODE_POINT + 2)
    categories = np.fromiter(
        (unicodedata.category(chr(cp))[0] for cp in code_points), "U1"
    )
    lowercase = np.fromiter((ord(chr(cp).lower()[0]) for cp in code_points), np.uint32)
    symbols = np.where(np.isin(categories, ["L", "M"]), lowercase, np.uint32(_SPACE))
    return NgramExtractor(order, symbols, categories == "L")


def compute_cross_entropies(
    models: Sequence[CharacterModel], ngrams: Ngrams
) -> np.ndarray:
    """Compute bits per character for each text (row) and model (column); 0 if a text has no letters."""
    grams = ngrams.distinct
    hashes_by_order = [
        [
            np.unique(_hash_ngrams(terms), return_inverse=True)
            for terms in (grams[:, n:], grams[:, n:-1])
        ]
        for n in reversed(range(grams.shape[1]))
    ]
    has_letters = ngrams.lengths > 0
    starts = (np.cumsum(ngrams.lengths) - ngrams.lengths)[has_letters]
    entropies = np.zeros((len(ngrams.lengths), len(models)))
    for model_index, model in enumerate(models):
        costs = np.full(len(grams), UNIFORM_BITS)
        for (gram_keys, gram_indices), (
            context_keys,
            context_indices,
        ) in hashes_by_order:
            costs += model.contexts.get(context_keys, 0.0)[context_indices]
            costs += model.grams.get(gram_keys, 0.0)[gram_indices]
        bits = np.add.reduceat(costs.take(ngrams.numbers), starts)
        entropies[has_letters, model_index] = bits / ngrams.lengths[has_letters]
    return entropies


def count_ngrams(texts: DataFrame, extractor: NgramExtractor) -> DataFrame:
    """Return the ``count`` of each ``gram`` per ``part`` (a string). ``text`` must be non-null."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span] for batch in batches for span in iter_text_slices(batch["text"])
        ):
            encoded_parts = pc.dictionary_encode(chunk["part"])
            counts = extractor.read(chunk["text"]).tally(
                encoded_parts.indices.to_numpy()
            )
            part_counts = counts.set_column(
                0, "part", encoded_parts.dictionary.take(counts["owner"])
            )
            yield from part_counts.to_batches()

    limit_batch_size(texts.sparkSession)
    partial_counts = texts.select("part", "text").mapInArrow(
        count_partition, "part string, gram string, count long"
    )
    return partial_counts.groupBy("part", "gram").agg(F.sum("count").alias("count"))


def estimate(
    counts: DataFrame, order: int, discount: float, max_common: int
) -> LanguageModels:
    """Fit smoothed models from the ``count`` of each ``lang`` and ``gram`` of ``order`` characters.

    At most ``max_common`` terms, the shortest and most frequent, are collected to the driver and
    shipped with the tasks.
    """
    if not 0 < discount <= 1:
        raise ValueError("discount must be above 0 and at most 1")
    frequency = F.sum("count").over(Window.partitionBy("gram", "is_context"))
    tier = 1000 * (F.length("gram") + 1) - F.floor(4 * F.log2(frequency))
    terms = materialize(
        _compute_model_terms(counts, order, discount).withColumn("tier", tier), "terms"
    )

    tiers = terms.groupBy("tier").count().toArrow().sort_by("tier")
    common_tiers = tiers["tier"].to_numpy()[
        np.cumsum(tiers["count"].to_numpy()) <= max_common
    ]
    is_common = F.col("tier") <= int(common_tiers.max(initial=0))
    common_terms = terms.filter(is_common).drop("tier", "count").toArrow()
    languages = sorted(row.lang for row in terms.filter(F.col("gram") == "").collect())
    # Filter by mask: an expression filter would start a thread pool whose threads each retain memory.
    tables = (
        common_terms.filter(pc.equal(common_terms["lang"], lang)) for lang in languages
    )
    common_models = {
        lang: CharacterModel.of(table, order) for lang, table in zip(languages, tables)
    }
    rare_terms = (
        terms.filter(~is_common).drop("tier", "count")
        if len(common_tiers) < len(tiers)
        else None
    )
    return LanguageModels(ngram_reader(order), common_models, rare_terms)


def _compute_model_terms(counts: DataFrame, order: int, discount: float) -> DataFrame:
    """Compute ``bits`` and ``count`` for each (``lang``, ``gram``, ``is_context``) term."""
    suffixes = F.array(*[F.right("gram", F.lit(n)) for n in range(2, order + 1)])
    distinct_grams = counts.select("lang", F.explode(suffixes).alias("gram")).distinct()
    length = F.length("gram")
    suffix = F.substr("gram", F.lit(2))
    # Lower-order n-grams use continuation counts: the number of distinct preceding characters.
    continuation_counts = distinct_grams.groupBy("lang", suffix.alias("gram")).count()

    # A context has at most one n-gram per character, so the windows below have no hot partitions.
    context = F.left("gram", length - 1)
    by_context = Window.partitionBy("lang", context)
    total = F.sum("count").over(by_context)
    weights = {
        "share": (F.col("count") - discount) / total,
        "leftover": discount * F.count("*").over(by_context) / total,
    }
    smoothed = materialize(
        counts.unionByName(continuation_counts).withColumns(weights), "n-grams"
    )

    backoff_prob = F.col("leftover") * F.col("lower")
    probability = F.col("share") + backoff_prob
    # Look up suffix probabilities with a window; a join would broadcast small orders via the driver.
    interpolated = smoothed.filter(length == 1).withColumn(
        "lower", F.lit(2**-UNIFORM_BITS)
    )
    for n in range(2, order + 1):
        by_suffix = Window.partitionBy("lang", F.right("gram", F.lit(n - 1)))
        suffix_prob = F.max(probability).over(by_suffix)
        interpolated = union_all([interpolated, smoothed.filter(length == n)])
        interpolated = interpolated.withColumn(
            "lower", F.coalesce("lower", suffix_prob)
        )

    grams = interpolated.select(
        "lang", "gram", "count", F.log2(backoff_prob / probability).alias("bits")
    )
    backoff_cost = -F.log2(F.max("leftover"))
    contexts = (
        smoothed.groupBy("lang", context)
        .agg(F.sum("count"), backoff_cost)
        .toDF(*grams.columns)
    )
    term_dfs = {False: grams, True: contexts}
    return union_all(
        df.withColumn("is_context", F.lit(is_context))
        for is_context, df in term_dfs.items()
    )


def _count_uncommon_terms(
    texts: DataFrame, extractor: NgramExtractor, models: Sequence[CharacterModel]
) -> DataFrame:
    """Count the n-grams and contexts that are absent from all ``models``, per text ``key``."""

    def union_keys(arrays: Iterable[HashArray]) -> HashArray:
        keys = np.unique(np.concatenate([array.keys for array in arrays]))
        return HashArray(keys, np.ones(len(keys), bool))

    common_keys = {
        False: union_keys(x.grams for x in models),
        True: union_keys(x.contexts for x in models),
    }

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span] for batch in batches for span in iter_text_slices(batch["text"])
        ):
            counts = extractor.read(chunk["text"]).tally(np.arange(len(chunk)))
            encoded = pc.dictionary_encode(counts["gram"].combine_chunks())
            code_points = _to_code_points(
                "".join(encoded.dictionary.to_pylist())
            ).reshape(-1, extractor.order)
            for start, is_context in product(range(extractor.order), common_keys):
                stop = extractor.order - is_context
                is_common = common_keys[is_context].get(
                    _hash_ngrams(code_points[:, start:stop]), False
                )
                uncommon = counts.filter(~is_common[encoded.indices.to_numpy()])
                terms = uncommon.set_column(
                    1, "gram", pc.utf8_slice_codeunits(uncommon["gram"], start, stop)
                )
                term_counts = terms.group_by(["owner", "gram"], False).aggregate(
                    [("count", "sum")]
                )
                columns = {
                    "key": chunk["key"].take(term_counts["owner"]),
                    "gram": term_counts["gram"],
                    "is_context": np.full(len(term_counts), is_context),
                    "count": term_counts["count_sum"],
                }
                yield from pa.table(columns).to_batches()

    limit_batch_size(texts.sparkSession)
    return texts.mapInArrow(
        count_partition, "key binary, gram string, is_context boolean, count long"
    )


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros do not affect the hash."""
    keys = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        keys += column
        keys *= _HASH_MULTIPLIER
    return keys


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
