"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from oxywarn.llm.batches import apply_text_udf

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_MAX_CACHE_BYTES = 32 * 2**20
_PIECES_PER_CALL = 64

# Letters with an optional leading space, which the pre-tokenizer never splits. Its Unicode version
# may differ from Arrow's, so only stable blocks are matched: Latin, Greek and Cyrillic.
_SINGLE_WORD_PATTERN = r"^ ?[^\P{L}\x{0528}-\x{10FFFF}]+$"


class TextEncoder:
    """Encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across word boundaries, so texts are split into pieces at those
    boundaries and each piece's ids are cached the first time a task sees it. This is several times
    faster. Other vocabularies fall back to encoding one text at a time.

    Args:
        path: The vocabulary file. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
            It is read eagerly and serialized with the tasks.
    """

    def __init__(self, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self.definition = Path(path).read_text(encoding="utf-8")
        self._kind = (
            _PiecewiseEncoder
            if _is_plain_byte_level_bpe(json.loads(self.definition))
            else _ByText
        )
        self._started: _ByText | None = None

    def __getstate__(self) -> dict:
        return vars(self) | {"_started": None}

    @property
    def vocabulary_size(self) -> int:
        """The number of token ids. Nothing else loads a tokenizer into driver memory."""
        return Tokenizer.from_str(self.definition).get_vocab_size()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        return self._start().encode(texts.cast(pa.large_string()))

    def count(self, text: Column | str = "text") -> Column:
        """Count the tokens in each full text, returning 0 for null or empty texts."""
        # A Python worker retains its copy of a broadcast variable while its tasks use it, which
        # lets later tasks reuse the encoder and its piece cache.
        encoder_cache = SparkSession.active().sparkContext.broadcast([])

        def count_tokens(texts: pa.Array) -> pa.Int64Array:
            if not encoder_cache.value:
                encoder_cache.value.append(self._start())
            return encoder_cache.value[0].count(texts.cast(pa.large_string()))

        return apply_text_udf(text, count_tokens, pa.int64())

    def _start(self) -> "_ByText":
        if self._started is None:
            # Spark allocates one core per task, so disable the tokenizer's own parallelism.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._started = self._kind(Tokenizer.from_str(self.definition))
        return self._started


class _ByText:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        return pa.array(map(self._ids, texts.to_pylist()), _TOKEN_IDS_TYPE)

    def count(self, texts: pa.LargeStringArray) -> pa.Int64Array:
        return self.encode(texts).value_lengths()

    def _ids(self, text: str | list[str]) -> list[int]:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids


class _PiecewiseEncoder(_ByText):
    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._markers = [token.content for token in added_tokens.values()]
        # In a byte-level vocabulary, each character of a token represents one byte.
        is_printable = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xA1:0xAD, 0xAE:0x100])
        self._alphabet = np.where(
            is_printable, np.arange(256), 255 + np.cumsum(~is_printable)
        ).astype("<u2")
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self._token_bytes = np.zeros(
            max([*vocabulary.values(), *added_tokens]) + 1, int
        )
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(token.encode()) for token in self._markers
        ]
        self._forget()

    def encode(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        pieces, text_offsets = self._cut(texts)
        dict_encoded = pc.dictionary_encode(pieces)
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def count(self, texts: pa.LargeStringArray) -> pa.Int64Array:
        pieces, text_offsets = self._cut(texts)
        dict_encoded = pc.dictionary_encode(pieces)
        lengths = (
            self._recall(dict_encoded.dictionary)
            .value_lengths()
            .take(dict_encoded.indices)
        )
        return pa.array(np.diff(np.append(0, np.cumsum(lengths))[text_offsets]))

    def _cut(
        self, texts: pa.LargeStringArray
    ) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Split texts and return all pieces in order, with the index of each text's first piece."""
        _, offsets_buffer, data_buffer = texts.buffers()
        starts = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer or b"", np.uint8)[starts[0] : starts[-1]]
        starts = starts - starts[0]
        is_letter = (data | 0x20) - ord("a") < 26
        is_printable = data - ord("!") < 94
        is_space = (data == ord(" ")) | (data == ord("\n"))

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            is_letter[:-1] & is_printable[1:] & ~is_letter[1:]
            | is_printable[:-1] & is_space[1:]
        )
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_printable[1:]
        for special_token in self._markers:
            # A special token may span words, so do not split texts that contain one.
            for row in np.flatnonzero(pc.match_substring(texts, special_token)):
                is_boundary[starts[row] : starts[row + 1]] = False
        is_boundary[starts] = True

        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        return pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ), boundaries.searchsorted(starts)

    def _recall(self, pieces: pa.LargeStringArray) -> pa.LargeListArray:
        """Look up the token ids of distinct pieces, encoding and caching any cache misses."""
        if self._pieces.nbytes + self._piece_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        hit_indices = pc.index_in(self._pieces, pieces)
        slots = np.full(len(pieces), -1)
        slots[hit_indices.drop_null()] = np.flatnonzero(hit_indices.is_valid())
        miss_indices = np.flatnonzero(slots < 0)
        uncached = pieces.take(miss_indices)
        is_word = np.array(pc.match_substring_regex(uncached, _SINGLE_WORD_PATTERN))
        for special_token in self._markers:
            is_word &= ~np.array(pc.match_substring(uncached, special_token))
        words = uncached.filter(is_word)
        other_pieces = uncached.filter(~is_word)
        slots[np.r_[miss_indices[is_word], miss_indices[~is_word]]] = len(
            self._pieces
        ) + np.arange(len(uncached))
        self._pieces = pa.concat_arrays([self._pieces, words, other_pieces])
        ids = [
            self._piece_ids,
            self._encode_words(words),
            self._encode_pieces(other_pieces),
        ]
        self._piece_ids = pa.concat_arrays(ids)
        return self._piece_ids.take(slots)

    def _forget(self) -> None:
        self._pieces, self._piece_ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode words directly with the BPE model, as pre-tokenizing costs more than merging."""
        ends = np.cumsum(pc.binary_length(words))
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[: ends.max(initial=0)]
        byte_level_text = (
            np.insert(self._alphabet[data], ends, ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        tokens = chain.from_iterable(
            map(self._tokenizer.model.tokenize, byte_level_text.split())
        )
        return self._by_piece([token.id for token in tokens], words)

    def _encode_pieces(self, pieces: pa.LargeStringArray) -> pa.LargeListArray:
        piece_list = pieces.to_numpy(zero_copy_only=False).tolist()
        flat_ids = []
        for start in range(0, len(piece_list), _PIECES_PER_CALL):
            flat_ids += self._ids(piece_list[start : start + _PIECES_PER_CALL])
        return self._by_piece(flat_ids, pieces)

    def _by_piece(
        self, flat_ids: list[int], pieces: pa.LargeStringArray
    ) -> pa.LargeListArray:
        ids = np.array(flat_ids, np.uint32)
        token_starts = np.append(0, np.cumsum(self._token_bytes[ids]))
        piece_starts = np.append(0, np.cumsum(pc.binary_length(pieces)))
        return pa.LargeListArray.from_arrays(
            token_starts.searchsorted(piece_starts), ids
        )


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE that can encode pieces independently."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = [
        *(definition.get(name) for name in ("normalizer", "truncation", "padding")),
        *(
            model.get(x)
            for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token["lstrip"] or token["rstrip"]
            for token in definition.get("added_tokens", [])
        ),
        pre_tokenizer.get("add_prefix_space"),
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return is_byte_level and model.get("type") == "BPE" and not any(unsupported_options)
