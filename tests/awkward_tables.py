"""A small test dataset of edge cases. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsignal.sources.tables import SCHEMAS
from tests.support import INF, NAN

HEADER = "Date,Open,High,Low,Close,Adj_Close,Volume"
MAX_BIGINT = 2**63 - 1

# Daily series starting here cross midnight on 4 November 2018, a DST gap in the test session's time zone.
START = datetime(2018, 1, 1)

DAILY_BARS = {
    "A": 430,
    "a": 260,
    "A ": 207,
    "Ø/%+_1": 300,
    "": 230,
    "edge": 206,
    "full": 201,
    "short": 200,
    "one": 1,
}

MALFORMED_CSV_LINES = [
    "",
    " \t\r",
    f"\ufeff{HEADER}\r",
    f" {HEADER} ",
    HEADER.lower(),
    ",,,,,,",
    '"","","","","","",""',
    ' 2030-1-2 , 1.5 ,"2", +3e0 ,-.5,NaN, "7" \r',
    "2030-01-03,1.,1E+2,1e999,0,-0,-9223372036854775808",
    "2030-1-4,1,1,1,1,1,9223372036854775808",
    "2030-1-5,1,1,1,1,1,+0003000000000",
    "2030-2-30,1,1,1,1,1,1",
    "2030-13-1,1,1,1,1,1,1",
    "0000-1-1,1,1,1,1,1,1",
    "1500-3-1,1,1,1,1,1,1",
    "2030-1-6T00:00,1,1,1,1,1,1",
    "6/1/2030,1,1,1,1,1,1",
    "\ufeff2030-1-7,1,1,1,1,1,1",
    "2030-1-8,1,1,1,1,1",
    "2030-1-9,1,1,1,1,1,1,",
    '2030-1-10,1,1,1,1,1,"1,000"',
    "2030-1-11,1,1,1,1,1,1.0",
    "2030-1-12,1.5d,1,1,1,1,1",
    "2030-1-13,nan,1,1,1,1,1",
    "2030-1-14,Infinity,1,1,1,1,1",
    "2030-1-15,null,1,1,1,1,1",
    "2030-1-16,\u0661,1,1,1,1,1",
    '2030-1-17," 1",1,1,1,1,1',
    '2030-1-18,",1,1,1,1,1',
    "2030-1-19,0x10,1,1,1,1,1",
    "2030-1-20,1\r2,1,1,1,1,1",
    "<html>" + "no, answer " * 3000,
]


def record(epoch, cost="0.5", weights="0.1 -0.2"):
    """Format the training log line for one epoch."""
    return f"Epoch {epoch}: w=[{weights}], b=-1.5e-03, Cost={cost}, LearningRate=5e-05"


LOG_TEXTS = [
    None,
    "",
    "\n",
    "\r\n\r\r\n\n x \xa0\t\n\ufeffy z\x0b\r",
    record(0),
    "\n".join(
        [
            "lambda=x; lambda=0.1; lambda=2;",
            record(0, "0.7"),
            *[record(1, "0.6")] * 2,
            record(0, "0.60"),
            "",
        ]
    ),
    "\r".join(
        [
            record(0),
            "Epoch 1: w=[0.1",
            record(2, "nan", "nan  inf -inf"),
            "  Cost stabilized, exit training. ",
        ]
    ),
    "\r\n".join(
        [
            record(5, "1.", " 1.e-06 -2.0e-06\r\n\t -3. "),
            record(6, "-inf", ""),
            record(7, "inf", " "),
        ]
    ),
    "\n".join(
        [
            record(1, weights="0.1\nWARN slow\n 0.2"),
            f"x {record(2)}",
            f"{record(3)} x",
            f"\t{record(4)}\xa0",
        ]
    ),
    "\n".join(
        [
            *map(record, [1234567890, 123456789, "007", -1]),
            record(1, "NaN"),
            record(2, weights="1-2"),
        ]
    ),
    "\n".join(
        [
            record(0),
            record(1, weights=" ".join(["0.25"] * 20_000)),
            "Cost stabilized, exit training. soon",
        ]
    ),
    "\n".join(
        [
            "initial_learningRate=1e-4; bold_drive=False bold_drive=True",
            *["Precision = 0.1", "Recall = 0.2", "F1 score: 0.3"],
            *[" Precision = 0\r", "Recall = 1.0 ", "F1 score: 5e-1"],
            *["Precision = 0.4", "Recall = 0.5", "F1 Score = 0.6"],
            *["Precision = 0.7", "", "Recall = 0.8", "F1 Score = 0.9"],
            *["Precision = nan", "Recall = 0.8", "F1 score: 0.9"],
        ]
    ),
    "Precision = 1\rRecall = 1\rF1 Score = 1",
]

SAVED_MODELS = [
    (1, "zeros", [0.0] * 5, 0.0, 0.5),
    (2, "plain", [1.1, 0.2, -0.4, 0.3, -0.1], -0.13, None),
    (-3, "eager", [-0.7, 0.3, -0.1, -0.5, 0.6], 0.8, 0.3),
    (4, "steep", [613.0, -437.0, 179.0, 91.0, -113.0], -69.0, NAN),
    (MAX_BIGINT, "never", [0.5, -0.7, 0.2, 0.4, -0.1], 0.1, INF),
    (6, "no weights", None, 0.0, 0.5),
    (7, "too few", [1.0] * 4, 0.0, 0.5),
    (8, "a hole", [1.0, None, 1.0, 1.0, 1.0], 0.0, 0.5),
    (9, "diverged", [1.0, 1.0, INF, 1.0, 1.0], 0.0, 0.5),
    (10, "no bias", [1.0] * 5, None, 0.5),
]


def build_edge_case_tables():
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(7)
    bars = _make_price_bars(rng)
    examples = _make_examples(rng)
    return {
        "price_bars": bars,
        "bar_updates": _make_bar_updates(rng, bars),
        "bar_csv_lines": _make_csv_lines(rng),
        "labeled_examples": examples,
        "issued_signals": _build_signal_rows(rng, examples),
        "training_logs": [
            (i - 2, f"run_{i}.txt", datetime(2018, 11, 3 + i % 3, i), text)
            for i, text in enumerate(LOG_TEXTS)
        ],
        "saved_models": SAVED_MODELS,
    }


def add_file(data_dir, table_name, rows):
    """Append a Parquet part file to a table in ``data_dir``. Requires an active Spark session."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def shuffle_and_split(rows, n_parts):
    """Shuffle the rows with a fixed seed and split them round-robin into ``n_parts`` lists."""
    rows = random.Random(11).sample(rows, len(rows))
    return [rows[i::n_parts] for i in range(n_parts)]


def _make_bar_values(rng, price, corruption_rate=0.03):
    values = [price, price + 1, price - 1, price, price, rng.randrange(1, 400) * 100]
    if rng.random() < corruption_rate:
        values[rng.choice([0, 1, 2, 3, 4, 4, 4])] = rng.choice(
            [None, NAN, INF, -INF, 0.0, -price, 100 * price]
        )
    if rng.random() < corruption_rate / 2:
        values[5] = rng.choice([None, 0, -1, 5_000_000_000])
    return values


def _make_prices(rng, n_prices):
    """Yield a random walk with one constant segment and one non-decreasing segment."""
    price = 50.0
    for i in range(n_prices):
        delta = (
            0
            if 240 <= i < 258
            else rng.uniform(0, 1) if 280 <= i < 298 else rng.uniform(-1, 1)
        )
        price = round(price + delta, 2)
        yield price


def _make_price_bars(rng):
    bars = [
        (
            symbol,
            START + timedelta(days=i),
            *_make_bar_values(rng, price, 0.03 if n_bars > 210 else 0),
        )
        for symbol, n_bars in DAILY_BARS.items()
        for i, price in enumerate(_make_prices(rng, n_bars))
    ]
    bars += [
        (
            "intraday",
            datetime(2018, 10, 1) + timedelta(hours=5 * i),
            *_make_bar_values(rng, price),
        )
        for i, price in enumerate(_make_prices(rng, 600))
    ]
    bars += [
        (symbol, None, *_make_bar_values(rng, 5.0))
        for symbol in ("timeless", "timeless", "A")
    ]
    bars += [
        (
            "old",
            datetime(1500, 3, 1 + i),
            *_make_bar_values(rng, 1e15 if i == 1 else 2.0 + i, 0),
        )
        for i in range(30)
    ]
    volumes = [MAX_BIGINT, MAX_BIGINT - 1, -MAX_BIGINT, 5, MAX_BIGINT, MAX_BIGINT]
    bars += [
        ("vast", START + timedelta(hours=6 * i), *[1.0] * 5, volume)
        for i, volume in enumerate(volumes)
    ]
    bars += [
        (symbol, time, *_make_bar_values(rng, 49.0, 0.2))
        for symbol, time, *_ in rng.sample(bars[:690], 25)
    ]
    return _make_delivered_rows(rng, bars)


def _make_bar_updates(rng, bars):
    def make_daily_bars(symbol, day_offsets):
        return [
            (
                symbol,
                START + timedelta(days=i),
                *_make_bar_values(rng, round(rng.uniform(45, 55), 2), 0),
            )
            for i in day_offsets
        ]

    updates = make_daily_bars("A", [*range(430, 450), 300.5, 445, 445])
    updates += make_daily_bars("short", range(200, 215)) + make_daily_bars(
        "new", range(220)
    )
    updates += (
        make_daily_bars("a", [-3, 20.5])
        + make_daily_bars("edge", [205])
        + [("A", None, *_make_bar_values(rng, 1.0))]
    )
    updates += [("full", START + timedelta(days=201), *[1.0] * 4, NAN, 5)]
    updates += [("new", START + timedelta(days=9), *[None] * 6)]
    recent_bars = [
        bar for bar in bars if bar[1] == "intraday" and bar[2] > datetime(2019, 1, 1)
    ]
    updates += [
        (symbol, time, *_make_bar_values(rng, 48.0, 0.3))
        for _, symbol, time, *_ in rng.sample(recent_bars, 20)
    ]
    return _make_delivered_rows(rng, updates)


def _make_delivered_rows(rng, bars):
    rows = [
        (
            2**40 + i,
            symbol,
            time,
            *values,
            (time or START) + timedelta(hours=rng.choice([1, 24, 25])),
        )
        for i, (symbol, time, *values) in enumerate(bars)
    ]
    return _with_duplicates(rng, rows)


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 20) + rows[:1] * 50


def _make_csv_lines(rng):
    def make_data_lines(day_offsets):
        dates = [START + timedelta(days=i) for i in day_offsets]
        return [
            f"{date.year}-{date.month}-{date.day},"
            + ",".join(map(str, _make_bar_values(rng, price, 0)))
            for date, price in zip(dates, _make_prices(rng, len(dates)))
        ]

    files = [
        ("x1.csv", "X", [HEADER, *make_data_lines(range(330)), *MALFORMED_CSV_LINES]),
        ("x2.csv", "X", [HEADER, *make_data_lines(range(320, 350))]),
        ("odd.csv", "_Ø /%41+_1", [HEADER, *make_data_lines(range(235))]),
        ("dot.csv", ".x", [HEADER, *make_data_lines(range(3))]),
        ("bare.csv", "", ["\ufeff2030-1-7,1,1,1,1,1,1", *make_data_lines(range(2))]),
        (
            "types.csv",
            "x",
            [
                HEADER,
                "2030-1-1,1,2147483648,1,,2030-1-1,-2147483648",
                "2030-1-2,2,1,1e3,,5,9",
            ],
        ),
        ("header.csv", "H", [HEADER]),
        ("長" * 300, "長" * 300, [HEADER, "2030-1-1,1,1,1,1,1,1"]),
        (
            "own.csv",
            "O",
            [
                '\ufeffVolume, "N",Date,Volume',
                "1.5,a,2030-1-1,2",
                " ",
                "Volume,N,Date,Volume",
                'x,,"",3',
            ],
        ),
    ]
    ids = count(2**15 - 340)
    return [
        (next(ids), file_name, symbol, line_number, text)
        for file_name, symbol, lines in files
        for line_number, text in enumerate(lines, 1)
    ]


def _make_examples(rng):
    rows = []
    for symbol, n_examples in {
        "A": 300,
        "a": 100,
        "ten": 10,
        "five": 5,
        "two": 2,
        "one": 1,
    }.items():
        for _ in range(n_examples):
            features = [round(rng.gauss(0, 1), 3) for _ in range(5)]
            label = int(features[0] - 0.5 * features[1] + 0.4 + rng.gauss(0, 1.5) > 0)
            rows.append(
                (
                    symbol,
                    START + timedelta(days=rng.randrange(0, 1400, 3) + 1),
                    label,
                    features,
                )
            )
    edge_case_features = [None, [], [1.0], [1.0] * 4, [0.5, -1.0] * 7, [0.11] * 5]
    edge_case_features += [
        [1.0, 2.0, invalid_value, 4.0, 5.0] for invalid_value in (None, NAN, INF)
    ]
    rows += [
        ("A", START + timedelta(days=i), 1, features)
        for i, features in enumerate(edge_case_features)
    ]
    rows += [
        (symbol, time, label, x)
        for label in (None, -1)
        for symbol, time, _, x in rng.sample(rows, 8)
    ]
    rows += [("a", START, 0, [40.0, -35.0, 3.0, 0.0, -0.0])]
    return _with_duplicates(rng, [(2**41 + i, *row) for i, row in enumerate(rows)])


def _build_signal_rows(rng, examples):
    predictors = {
        "coin": lambda: rng.choice([0, 1, 0, 1, 1, None, -1]),
        "Coin": lambda: rng.choice([0, 1]),
        "bull": lambda: 1,
        "bear ": lambda: 0,
        "\U0001f402": lambda: 1,
        "\uff41": lambda: rng.choice([0, 1]),
    }
    probabilities = [
        None,
        NAN,
        -0.1,
        1.5,
        0.0,
        1.0,
        0.35,
        0.55,
        *(i / 37 for i in range(38)),
    ]
    rows = [
        (
            model,
            symbol,
            time + timedelta(hours=rng.random() < 0.05),
            rng.choice(probabilities),
            predict(),
            time,
        )
        for model, predict in predictors.items()
        for _, symbol, time, *_ in rng.choices(
            examples, k=350 if model == "coin" else 120
        )
    ]
    return _with_duplicates(rng, [(2**42 + i, *row) for i, row in enumerate(rows)])
