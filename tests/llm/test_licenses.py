"""Test the seeded license notice search against brute force. The misspellings are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oxywarn.llm.licenses import (
    LICENSE_NOTICES,
    LicenseNotice,
    NoticeScanner,
    scan_notices,
)
from tests.llm.corpora import make_documents, sorted_rows, edge_case_rows


def scan(text: str, notices=LICENSE_NOTICES) -> list[dict]:
    return NoticeScanner(notices).scan(pa.array([text]))[0].as_py()["matches"]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.text("abc", min_size=1, max_size=4), max_size=9), st.integers(0, 2))
def test_spans_within_max_edits_are_reported_or_overlap_equal_or_better_match(
    words, max_edits
):
    text, phrase = " ".join(words), "ab ca ab"
    starts = [n for n in range(len(text)) if n == 0 or text[n - 1] == " "]
    ends = [n + 1 for n in range(len(text)) if text[n + 1 : n + 2] in ("", " ")]
    distances = {
        (i, j): edit_distance(text[i:j], phrase) for i in starts for j in ends if i < j
    }
    matches = scan(text, [LicenseNotice("x", phrase, max_edits)])
    actual = {(match["start"], match["end"]): match["edits"] for match in matches}
    assert actual.items() <= distances.items()
    for (start, end), edits in distances.items():
        overlapping_edits = [n for (i, j), n in actual.items() if i < end and start < j]
        assert edits > max_edits or min(overlapping_edits) <= edits
        assert edits > 0 or (start, end) in actual


def test_match_offsets_refer_to_original_text():
    text = "Née 🙂 2024 -- ALL  rigths\nReserved. See CC-BY-NC, not cc byte or the bit license."
    actual = [
        (x["label"], x["edits"], x["word"], text[x["start"] : x["end"]])
        for x in scan(text)
    ]
    assert actual == [
        ("reserved", 2, 3, "ALL  rigths\nReserved"),
        ("cc-by", 0, 7, "CC-BY"),
        ("cc-by-nc", 0, 7, "CC-BY-NC"),
    ]


def test_each_notice_matches_its_own_phrase():
    for notice in LICENSE_NOTICES:
        exact_labels = {
            match["label"]
            for match in scan(notice.phrase.title())
            if not match["edits"]
        }
        assert notice.label in exact_labels


def test_rejects_notice_too_short_for_max_edits():
    with pytest.raises(ValueError, match="more characters"):
        NoticeScanner([LicenseNotice("x", "a!", 1)])


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (1, "cc by " * 20_000)]
    scans_df = make_documents(spark, rows).select(
        "doc_id", scan_notices().alias("scan")
    )
    actual = sorted_rows(
        scans_df.selectExpr("doc_id", "scan.n_words", "size(scan.matches)")
    )
    assert len(actual) == len(rows) and actual.count((9007, 40, 0)) == 2
    assert set(actual) >= {
        (1, 40_000, 20_000),
        (9001, 0, 0),
        (9003, 0, 0),
        (9006, 60_000, 0),
    }
    assert make_documents(spark, []).select(scan_notices()).isEmpty()


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT concat(cast(X'FF' AS STRING), ' cc by') AS text")
    assert invalid_df.select(scan_notices()).first()[0].matches[0].word == 1
