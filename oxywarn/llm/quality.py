"""A compression-based quality classifier.

Separate zstandard dictionaries are trained on text labelled good and text labelled bad. A document
that resembles the good text compresses better with the good dictionary than with the bad one. The
size difference per byte of text is calibrated, on held-out labelled documents, into the
probability that the document is good.

A dictionary helps only near the start of a frame; after that, matches come from the text itself.
The difference is therefore summed over short consecutive chunks, so that every part of a long
document has equal weight.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oxywarn.llm.batches import as_bytes, apply_text_udf
from oxywarn.llm.calibration import Calibration
from oxywarn.llm.corpus import (
    resolve_labels,
    collect_sample,
    sampling_hash,
    sample_texts,
)

# Smoothing term added to every length, so that very short texts count as weak evidence.
_PRIOR_BYTES = 64

# The dictionary trainer weights examples equally, so its input is split into chunks of this size.
_EXAMPLE_BYTES = 2048

# Maximum size of the chunks on which the dictionaries are compared.
_PIECE_BYTES = 2048


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings for the classifier.

    Attributes:
        dictionary_bytes: Dictionary sizes; one pair is trained per size. A small pair captures only
            what is typical of each class, while a large one also covers rarer kinds of text.
        sample_rows: Maximum number of labelled documents used. Half are held out for calibration.
        class_bytes: Maximum bytes of text per class, from the other half, to train dictionaries on.
    """

    dictionary_bytes: Sequence[int] = (4096, 65_536)
    level: int = 3
    sample_rows: int = 20_000
    class_bytes: int = 8 * 2**20


@dataclass(frozen=True)
class Compressors:
    """Pairs of compression dictionaries, each trained on (bad, good) text."""

    pairs: Sequence[tuple[bytes, bytes]]
    level: int

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return features per text: bytes saved by each good dictionary, then the minimum size.

        All features are normalized by text length. The minimum compressed size detects highly
        repetitive text, which uses neither dictionary and so has differences near zero. It is
        measured on the text as a single frame, since a repeated passage may be longer than a chunk.
        """
        encoded_texts = as_bytes(texts)
        sizes = np.array(
            [
                [self._sizes(encoded_texts, dictionary) for dictionary in pair]
                for pair in self.pairs
            ]
        )
        full_sizes = sizes[:, :, 0]
        chunked_sizes = sizes[:, :, 1]
        lengths = np.array([len(text) for text in encoded_texts]) + _PRIOR_BYTES
        min_sizes = full_sizes.min(axis=(0, 1)) + _PRIOR_BYTES / 2
        return (
            np.vstack([chunked_sizes[:, 0] - chunked_sizes[:, 1], min_sizes]) / lengths
        ).T

    def _sizes(
        self, texts: list[bytes], dictionary: bytes
    ) -> tuple[list[int], list[int]]:
        """Return each text's compressed size as a single frame and summed over its chunks."""
        header_options = {"write_dict_id": False, "write_content_size": False}
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(self.level, zstd_dict, **header_options)
        full_sizes = [len(compressor.compress(text)) for text in texts]
        chunked_sizes = [
            (
                sum(map(len, map(compressor.compress, _pieces(text))))
                if len(text) > _PIECE_BYTES
                else size
            )
            for text, size in zip(texts, full_sizes)
        ]
        return full_sizes, chunked_sizes


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends on its dictionaries, not on the training set size."""

    compressors: Compressors
    calibration: Calibration

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each text, scored in full, is good. Null counts as empty."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration.probability(self.compressors.measure(texts))
            )

        return apply_text_udf(text, predict_batch, pa.float64())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit on the ``text`` of ``docs`` and the 0/1 ``quality`` of ``labels``, joined on ``doc_id``.

    Null ids, null labels and conflicting labels are ignored, and duplicate rows count once. With
    no labelled documents, every score is 0.5. Other columns of both tables are ignored.
    """
    sample_df = sample_texts(
        docs, resolve_labels(labels, ["quality"]), config.sample_rows
    )
    is_holdout = sampling_hash("calibration") < 0
    class_samples = [
        collect_sample(
            sample_df.filter(~is_holdout & (F.col("quality") == label)),
            config.class_bytes,
        )
        for label in (0, 1)
    ]
    bad_text, good_text = (
        b"\n".join(as_bytes(table["text"])) for table in class_samples
    )
    pairs = [
        (
            _train_dictionary(bad_text, size, config.level),
            _train_dictionary(good_text, size, config.level),
        )
        for size in config.dictionary_bytes
    ]
    compressors = Compressors(pairs, config.level)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(compressors.measure(texts).tolist(), pa.list_(pa.float64()))

    features_col = apply_text_udf(
        "text", extract_features, pa.list_(pa.float64())
    ).alias("measured")
    holdout_df = sample_df.filter(is_holdout).select("doc_id", "quality", features_col)
    table = holdout_df.toArrow().sort_by("doc_id")
    features = np.array(table["measured"].to_pylist()).reshape(-1, len(pairs) + 1)
    return QualityModel(
        compressors, Calibration.fit(features, table["quality"].to_numpy())
    )


def _pieces(text: bytes) -> list[bytes]:
    """Split a non-empty ``text`` evenly into the fewest chunks of at most ``_PIECE_BYTES``."""
    n_chunks = math.ceil(len(text) / _PIECE_BYTES)
    boundaries = [len(text) * i // n_chunks for i in range(n_chunks + 1)]
    return [text[start:end] for start, end in pairwise(boundaries)]


def _train_dictionary(text: bytes, size: int, level: int) -> bytes:
    """Train a dictionary of up to ``size`` bytes, using raw ``text`` if it is too short to train on."""
    if len(text) <= max(size, 8 * _EXAMPLE_BYTES):
        return text[-size:]
    samples = [
        text[start : start + _EXAMPLE_BYTES]
        for start in range(0, len(text), _EXAMPLE_BYTES)
    ]
    return zstandard.train_dictionary(size, samples, k=128, d=6, level=level).as_bytes()
