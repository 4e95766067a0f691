"""Fuzzy matching of short licence notices in text.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. The edits cannot affect every seed,
so each occurrence contains at least one exact seed match. A single pass finds all seeds, and only a
small window around each hit is verified with the ``regex`` library's fuzzy matcher.

Texts and notices are normalized before matching: A-Z is lowercased and words are separated by a
single space. A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from oxywarn.llm.batches import as_bytes, apply_text_udf


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies the licence ``label``, within an edit distance of ``max_edits``."""

    label: str
    phrase: str
    max_edits: int = 0


# Standard phrases for common licences. Edits are allowed only where they cannot make the phrase
# match ordinary prose or the name of another licence.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc0", "cc0 1 0"),
    LicenseNotice("gfdl", "free documentation license", 2),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license"),
    LicenseNotice("mit", "under the mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "into the public domain", 2),
    LicenseNotice("reserved", "all rights reserved", 2),
)

_MATCH_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("phrase", pa.string()),
        *((name, pa.int64()) for name in ("edits", "word", "start", "end")),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("matches", pa.list_(_MATCH_TYPE))]
)

# Translation table for UTF-8 bytes: lowercases A-Z and maps non-alphanumeric ASCII to a space.
_NORMALIZATION_TABLE = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower())


class _Span(NamedTuple):
    """The offsets and edit count of a match in normalized text."""

    start: int
    end: int
    edits: int


def scan_notices(
    text: Column | str = "text", notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> Column:
    """Scan each text in full for notices and return a struct of ``n_words`` and ``matches``.

    Matches align with word boundaries. Each has the notice's ``label`` and ``phrase``, the number
    of ``edits``, the index of its first ``word``, and its ``start`` and ``end`` code point offsets
    in the text. All positions are zero-based. Exact matches are always reported; a fuzzy match is
    dropped if it overlaps a better match of the same notice. Null or empty texts have no words and
    no matches. Each text is scanned independently of other rows and columns.
    """
    return apply_text_udf(text, NoticeScanner(notices).scan, _SCAN_RESULT_TYPE)


class NoticeScanner:
    """Matches notices using exact seed lookup followed by fuzzy regex verification."""

    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        if not notices:
            raise ValueError("there is no notice to look for")
        self._patterns = {}
        self._lengths = {}
        seed_index = defaultdict(list)
        for notice in notices:
            phrase, max_edits = (
                _normalize_words(notice.phrase.encode()).strip(" "),
                notice.max_edits,
            )
            if not 0 <= max_edits < len(phrase):
                raise ValueError(f"{notice} needs more characters than edits")
            self._lengths[notice] = len(phrase)
            self._patterns[notice] = regex.compile(
                f"(?b)(?:{regex.escape(phrase)}){{e<={max_edits}}}"
            )
            for start, end in pairwise(
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                seed_index[phrase[start:end]].append((notice, end))
        self._places = dict(seed_index)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        automaton = ahocorasick.Automaton()
        for seed, notice_offsets in self._places.items():
            automaton.add_word(seed, notice_offsets)
        automaton.make_automaton()
        return pa.array(
            [self._scan_text(text, automaton) for text in as_bytes(texts)],
            _SCAN_RESULT_TYPE,
        )

    def _scan_text(
        self, text: bytes, automaton: ahocorasick.Automaton
    ) -> tuple[int, list[tuple]]:
        normalized = _normalize_words(text)
        candidates = defaultdict(set)
        for end_idx, notice_offsets in automaton.iter(normalized):
            for notice, seed_end in notice_offsets:
                candidates[notice].add(end_idx + 1 - seed_end)
        matches = []
        for notice, starts in candidates.items():
            spans = {
                span
                for start in starts
                for span in self._verify(normalized, notice, start)
            }
            matches += [
                (span, notice.label, notice.phrase)
                for span in _select_best_spans(spans)
            ]
        return normalized.count(" ") - 1, (
            _locate_matches(sorted(matches), normalized, text) if matches else []
        )

    def _verify(
        self, normalized: str, notice: LicenseNotice, start: int
    ) -> Iterator[_Span]:
        """Yield the word-aligned spans matching ``notice`` near the candidate offset ``start``."""
        max_edits = notice.max_edits
        end = start + self._lengths[notice]
        for left in _find_space_positions(
            normalized, start - 1 - max_edits, start + max_edits
        ):
            for right in _find_space_positions(
                normalized, max(left + 1, end - max_edits), end + max_edits + 1
            ):
                if match := self._patterns[notice].fullmatch(
                    normalized[left + 1 : right]
                ):
                    yield _Span(left + 1, right, sum(match.fuzzy_counts))


def _normalize_words(text: bytes) -> str:
    """Return the normalized words joined by single spaces, with a leading and trailing space."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""]).decode()


def _find_space_positions(text: str, start: int, end: int) -> list[int]:
    return [i for i in range(max(start, 0), min(end, len(text))) if text[i] == " "]


def _select_best_spans(spans: set[_Span]) -> list[_Span]:
    """Keep all exact spans and resolve overlapping fuzzy spans by fewest edits, then position."""
    selected, covered = [], set()
    for span in sorted(spans, key=lambda span: (span.edits, span)):
        if span.edits == 0 or covered.isdisjoint(range(span.start, span.end)):
            selected.append(span)
            covered.update(range(span.start, span.end))
    return selected


def _locate_matches(
    matches: list[tuple[_Span, str, str]], normalized: str, text: bytes
) -> list[tuple]:
    """Convert spans in ``normalized`` to ``_MATCH_TYPE`` rows with offsets into ``text``."""
    word_starts, word_ends = _find_word_bounds(normalized)
    text_starts, text_ends = _find_word_bounds(
        text.translate(_NORMALIZATION_TABLE).decode()
    )
    rows = []
    for span, label, phrase in matches:
        first_word = word_starts.searchsorted(span.start)
        last_word = word_ends.searchsorted(span.end)
        rows.append(
            (
                label,
                phrase,
                span.edits,
                first_word,
                text_starts[first_word],
                text_ends[last_word],
            )
        )
    return rows


def _find_word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer(text.encode("utf-32-le"), "<u4") != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]
