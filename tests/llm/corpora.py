"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "th er on an re he in ed nd ha".split(),
    "south": "ción os as ue ra do ñ ll que mi".split(),
    "east": "да не по ко ст ль жи ше ую ть".split(),
}

# Column names the operators use internally, added to inputs to catch name collisions.
CLASHING_NAMES = (
    "key size digest bands node component count score text_hash block frame n_tokens cluster pool "
    "window shingle position start set fold quality toxic draw part first row"
).split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def random_words(rng: random.Random, n_words: int, lang: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def random_prose(rng: random.Random, n_words: int, lang: str = "north") -> str:
    """Generate random text in which about a quarter of the words are stopwords."""
    stopwords = ["the", "of", "and"] if lang == "north" else SYLLABLES[lang][:3]
    words = random_words(rng, n_words, lang)
    return " ".join(
        rng.choice(stopwords) if rng.random() < 0.25 else word for word in words
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new tokens."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, ties, duplicates and unusual Unicode."""
    rng = random.Random(0)
    text = random_prose(rng, 40)
    return [
        (9001, None, None, None),
        (9002, "", "north", "a"),
        (9003, " \t\n ", "north", "a"),
        (9004, "12 + 34 = ?!", None, "a"),
        (9005, "x", "north", None),
        (9006, random_prose(rng, 60_000), "north", "a"),
        (9007, text, "north", "a"),
        (9007, text, "north", "a"),
        (9008, random_prose(rng, 30), "north", "b"),
        (9008, random_prose(rng, 20), "north", "b"),
        (None, random_prose(rng, 25), "north", "b"),
        (None, text, "north", "b"),
        (-(2**62), "İstanbul ΣΊΣΥΦΟΣ 🙂\x00 漢字 é Straße\r\n", None, "b"),
    ]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows.

    Adds a placeholder column for each of ``CLASHING_NAMES``.
    """
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    extra_columns = dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)
