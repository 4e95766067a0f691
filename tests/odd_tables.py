"""Small edge-case input tables. All patients, readings and corrupt lines are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from oxywarn.sources.tables import SCHEMAS

HEADER = "RelativeTimeMilliseconds,HR,SpO2"
BIG_ID = 2**40 + 3
START = datetime(2025, 3, 10, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_FAULT_VALUES = (None, math.nan, math.inf, -math.inf, 0.0, 300.0)


def as_arrow(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Convert ``rows`` to an Arrow table using the schema of input table ``table_name``."""
    fields = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(folder: Path, table_name: str, rows: Iterable[tuple]) -> None:
    pq.write_table(as_arrow(table_name, rows), folder / f"{table_name}.parquet")


def write_all(folder: Path) -> None:
    builders = (
        case_list,
        trend_lines,
        vital_samples,
        sample_revisions,
        monitor_feed,
        fold_scores,
    )
    for builder in builders:
        rows = builder()
        random.Random(0).shuffle(rows)
        write(folder, builder.__name__, rows)


def write_cohort(folder: Path) -> None:
    """Write five training cases plus no-desaturation, short, frozen-clock and malformed cases."""
    cases = {
        case: make_recording(case, regular_timestamps(5000, 700 + 30 * case), 0.002)
        for case in range(1, 6)
    }
    cases[6] = [
        (*row[:4], 99.0) for row in make_recording(6, regular_timestamps(5000, 210))
    ]
    cases[7] = make_recording(7, regular_timestamps(5000, 199))
    cases[8] = make_recording(8, [0] * 220)
    lines = [
        line
        for case, samples in cases.items()
        for line in make_file_lines(case, samples)
    ]
    lines += _number_lines(
        "case09/case09_trenddata.csv", ["RelativeTimeMilliseconds,HR", "0,70"]
    )
    write(
        folder, "vital_samples", [row for samples in cases.values() for row in samples]
    )
    write(folder, "trend_lines", lines)
    write(
        folder,
        "monitor_feed",
        make_on_time_messages(make_recording(41, regular_timestamps(5000, 500))),
    )
    write(folder, "case_list", [(41, "live", 5000)])


def write_files(folder: Path, lines: Iterable[tuple], line_ending: str = "\n") -> None:
    """Write ``(path, line number, text)`` rows as text files under ``folder``."""
    for path, rows in groupby(sorted(lines), key=itemgetter(0)):
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            "".join(text + line_ending for _, _, text in rows).encode()
        )


def make_recording(
    case_id: int, times_ms: Sequence[float], fault_rate: float = 0.0
) -> list[tuple]:
    """Generate samples that desaturate every 15 minutes, after 5 minutes of elevated heart rate."""
    rng = random.Random(case_id)
    offset_s = rng.uniform(0, 900)
    rows = []
    for seq, t_ms in enumerate(times_ms):
        phase_s = (offset_s + t_ms / 1000) % 900
        hr = 70 + 15 * (500 < phase_s < 860) + rng.randint(-12, 12)
        spo2 = rng.randint(89, 97) if 800 < phase_s < 860 else rng.randint(98, 100)
        signals = [
            rng.choice(_FAULT_VALUES) if rng.random() < fault_rate else x
            for x in (hr, spo2)
        ]
        rows.append((case_id, seq, float(t_ms), *signals))
    return rows


def regular_timestamps(period_ms: float, n: int, start_ms: float = 0) -> list[float]:
    return [start_ms + period_ms * i for i in range(n)]


def vital_samples() -> list[tuple]:
    rng = random.Random(1)
    times_by_case = {
        1: regular_timestamps(5000, 420),
        2: [
            t + rng.randint(-400, 400) / 8
            for t in regular_timestamps(250, 600, -20_000)
        ],
        3: regular_timestamps(500, 140),
        4: [t + rng.uniform(-9, 9) for t in regular_timestamps(1024, 330)],
        5: rng.sample(
            regular_timestamps(10_000, 110) + regular_timestamps(10_000, 30, 200_000),
            140,
        ),
        6: [7.0] * 170,
        7: [3.0],
        8: regular_timestamps(50, 13, 2000),
        9: regular_timestamps(400_000, 30),
        10: [2000 * (i // 2) + 999 + i % 2 for i in range(160)],
        11: regular_timestamps(8000, 20)
        + [160_000] * 160
        + regular_timestamps(8000, 60, 168_000),
        12: regular_timestamps(300, 140),
        -13: regular_timestamps(15_000, 100, -600_000),
        BIG_ID: regular_timestamps(20_000, 60) + regular_timestamps(20_000, 60, 2**36),
    }
    rows = [
        row
        for case, times in times_by_case.items()
        for row in make_recording(case, times, 0.006)
    ]
    rows += [
        (1, 1000 + i, t_ms, 70.0, 90.0) for i, t_ms in enumerate(_FAULT_VALUES[:4])
    ]
    rows += [(20, i, None, 70.0, 99.0) for i in range(5)]
    rows += [(21, i, 10_000.0 * i, 70.0 + i, None) for i in range(30)]
    rows += [(22, 3 * i - 9, 9000.0 * i, 71.3, 98.1) for i in range(40)]
    rows += [(23, i, 9000.0 * i, 20.0 + 200 * (i % 2), 50.0) for i in range(40)]
    return rows


def sample_revisions() -> list[tuple]:
    one_hour_later = START + timedelta(hours=1)
    rows = [
        (9, 1, 50, 250_000.0, 80.0, 91.0, START),
        (2, 1, 50, 250_000.0, 81.0, 92.0, one_hour_later),
        (3, 1, 50, 250_000.0, 82.0, math.nan, one_hour_later),
        (3, 1, 50, 250_000.0, 82.0, math.nan, one_hour_later),
        (4, 1, 200_000, -5000.0, 60.0, 99.0, START),
        (5, 7, 1, 4003.0, None, 99.0, START),
    ]
    rows += [(100 + i, 22, 3 * i - 9, None, 70.0, 99.0, START) for i in range(40)]
    return rows + [
        (200 + row[1], *row, one_hour_later)
        for row in make_recording(30, regular_timestamps(12_000, 90))
    ]


def make_file_lines(case_id: int, samples: Iterable[tuple]) -> list[tuple]:
    """Return the ``trend_lines`` rows for a well-formed CSV export of ``samples``."""
    lines = [HEADER, *(f"{t_ms},{hr},{spo2}" for _, _, t_ms, hr, spo2 in samples)]
    return _number_lines(f"case{case_id:02d}/case{case_id:02d}_trenddata.csv", lines)


def trend_lines() -> list[tuple]:
    # Synthetic test data, deliberately malformed.
    invalid_numbers = [
        "--",
        "NaN",
        "inf",
        "72d",
        "0x48",
        "1e999",
        "1_000",
        '"72,5"',
        "７２",
        ".",
        "-",
        "1e",
        "",
    ]
    valid_numbers = ["+72", " 72\t", '" 72 "', "72.", ".5", "-0", "7.2E+1", "007"]
    irregular_lines = [
        '\ufeff"Remark",SpO2,"HR",RelativeTimeMilliseconds,HR',
        *(
            f"ok,99,{text},{1000 * i},1"
            for i, text in enumerate(invalid_numbers + valid_numbers)
        ),
        '"probe off, refitted",98,70,30000',
        '"turned, ""left"" side",98,"7""0",31000,1,extra',
        '5" strap,97,71,32000,1,',
        '"never closed,97,71,33000',
        f'"{"müde, " * 4000}",96,72,34000',
        'x,"9"5,"",35000',
        'x,95,72,"36000',
        ",,,,,,",
        "short",
        "",
        " \t ",
        "Remark,SpO2,HR,RelativeTimeMilliseconds,HR",
    ]
    files = {
        "case01/case01_trenddata.csv": irregular_lines,
        "case02/case02_trenddata.csv": [
            "RelativeTimeMilliseconds, HR,SPO2",
            "0,70,99,1",
        ],
        "case03/case03_trenddata.csv": [HEADER],
        "case04/case04_trenddata.csv": [HEADER, *["5,70,99"] * 12],
        "case05/case05_trenddata.csv": ["", HEADER, "0,70,99"],
        "case06/case06_trenddata.csv.bak": [HEADER, "0,70,99"],
        "case007/case007_trenddata.csv": [HEADER, "0,70,99"],
        "case08/case09_trenddata.csv": [HEADER, "0,70,99"],
        f"case{'9' * 25}/case{'9' * 25}_trenddata.csv": [HEADER, "0,70,99"],
        "notes.txt": ["call the ward"],
    }
    rows = [row for path, lines in files.items() for row in _number_lines(path, lines)]
    times_by_case = {
        0: regular_timestamps(6000, 300),
        100: regular_timestamps(200, 450),
        BIG_ID: regular_timestamps(9000, 99),
    }
    for case, times in times_by_case.items():
        rows += make_file_lines(case, make_recording(case, times, 0.006))
    return rows


def make_on_time_messages(samples: Iterable[tuple]) -> list[tuple]:
    """Convert ``samples`` to monitor messages whose arrival time equals their event time."""
    return [
        (case, seq, *[START + timedelta(milliseconds=t_ms)] * 2, hr, spo2)
        for case, seq, t_ms, hr, spo2 in samples
    ]


def monitor_feed() -> list[tuple]:
    rng = random.Random(2)
    times_by_case = {
        41: regular_timestamps(5000, 260) + regular_timestamps(5000, 70, 86_400_000),
        42: regular_timestamps(20_000, 70) + [60_000] * 3,
        43: regular_timestamps(250.5, 30),
        44: regular_timestamps(400_000, 14),
        45: regular_timestamps(1000, 5),
    }
    rows = []
    for case, times in times_by_case.items():
        for _, seq, t_ms, hr, spo2 in make_recording(case, times, 0.01):
            measured_at = START + timedelta(milliseconds=t_ms)
            delay_ms = rng.choice([300] * 40 + [-2000, 120_000, 120_001, 7_200_000])
            received_at = measured_at + timedelta(milliseconds=delay_ms)
            message = (
                case,
                seq,
                None if rng.random() < 0.01 else measured_at,
                received_at,
                hr,
                spo2,
            )
            rows += [message] * rng.choice([1] * 8 + [2, 3])
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_500, timezone.utc)
    rows.append((45, 98, pre_epoch, pre_epoch, 70.0, 99.0))
    return rows + [(45, 99, START + timedelta(days=900), START, 70.0, 99.0)]


def fold_scores() -> list[tuple]:
    rng = random.Random(3)

    def make_scores(
        fold_key: tuple, split: str, case: int, n: int, label=None, score2_rate=0.95
    ) -> list[tuple]:
        rows = []
        for seq in range(n):
            y = int(seq % 45 > 25) if label is None else label
            spo2 = 95.0 if y and seq % 45 in (0, 38, 39, 42) else 98.0
            score = min(1.0, max(0.0, rng.gauss(0.3 + 0.35 * y, 0.2)))
            score = rng.choice([round(score, 1), round(score, 3), score, 0.15])
            score2 = (
                rng.betavariate(2 + 2 * y, 3) if rng.random() < score2_rate else None
            )
            t_ms = 15_000.0 * (seq - rng.choice([0] * 8 + [1, 3]))
            rows.append((*fold_key, split, case, seq, t_ms, spo2, y, score, score2))
        return rows

    return [
        *make_scores((1, 0), "train", 1, 300),
        *make_scores((1, 0), "train", 2, 120),
        *make_scores((1, 0), "test", 3, 260),
        *make_scores((1, 0), "test", 4, 5, label=1),
        *make_scores((1, 1), "train", 3, 90),
        *make_scores((1, 1), "test", 1, 100),
        *make_scores((1, 1), "test", 2, 50, label=0),
        *make_scores((2, 0), "test", 5, 60),
        *make_scores((2, 1), "train", 5, 20, label=0),
        *make_scores((2, 1), "test", 6, 60),
        *make_scores((2, 2), "train", 6, 1, label=1),
        *make_scores((BIG_ID, 0), "train", 7, 60, score2_rate=0),
        *make_scores((BIG_ID, 0), "test", 8, 9, label=0, score2_rate=0),
    ]


def case_list() -> list[tuple]:
    rows = [(case, "store", None) for case in (2, 4, 5, 6, 8, 21, 22, 77)]
    rows += [(case, "file", None) for case in (0, 1, 3, 78)]
    periods = {41: 5000, 42: 20_000, 43: None, 44: 400_000, 45: 0, 79: 1000}
    return rows + [(case, "live", period) for case, period in periods.items()]


def _number_lines(path: str, lines: Sequence[str]) -> list[tuple]:
    return [(path, line_number, line) for line_number, line in enumerate(lines, 1)]
