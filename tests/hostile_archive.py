"""Generate a small archive of edge-case test data. All log lines, addresses, payloads and messages are synthetic."""

import datetime
import json
import math
import random
import urllib.parse
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq

from logwarden.sources.archive import SCHEMAS, table_path
from tests.support import START, at, log_line

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

HOSTS = ["hot", "hot", "hot", "web b/2=%", "wéb-3"]
IPS = ["10.0.0.1", "10.0.0.1", "10.0.0.10", "10.0.0.2", "::1", "2001:db8::é", "-"]
SYMBOLS = [
    "eth",
    "eth",
    "eth",
    "ETH",
    "Eth",
    "btc",
    "BTC",
    "sol",
    "eth-2&x=1",
    "",
    "nosuch",
    "a+b",
    "9",
]
ATTACKS = {
    "xss": [
        "<script>alert(1)</script>",
        '<img src=x onerror="alert(2)">',
        "<svg\r\nonload=alert(3)>",
        "<b>ПРИВЕТ 世界</b>",
    ],
    "sql_injection": [
        "' or 1=1 --",
        "x' union select name from users HTTP/1.1 --",
        "'; drop table users\t#",
    ],
    "sql_injection_attempt": [
        "select select select price from items",
        "select " + "name, " * 400 + "1 from users",
    ],
}
RAW_PAYLOADS = [
    *["5%", "%zz%41", "%2527", "%FF%fe", "%ED%A0%80", "%E2%82"],
    *["%F0%9F%AA%99", "%c3%a9", "%00", "%+1", "%3Cscript%3E%250A"],
    *[
        "'",
        "/**/",
        "a b",
        "a b c",
        'a HTTP/1.1" 404',
        "x&symbol=eth",
        "a\u2028b\u0085c",
        "select\\Efrom",
    ],
]
EDGE_CASE_LINES = [
    "",
    " ",
    "symbol=",
    " HTTP/1.1 symbol=eth",
    "symbol= HTTP/1.1",
    "symbol=<script>alert(9)</script> HTTP/1.1",
    "GET /api/cryptos?symbol=",
    "GET /api/cryptos?symbol=- GET /api/cryptos?symbol=second",
    "worker 12 reopened the log file",
    "a b c d e f g h i +42",
    "a b c d e f g h i \t-7\t j",
    "a b c d e f g h i 2147483648",
    "a b c d e f g h i 4.0",
    log_line() + " ",
    log_line()[:-1],
    log_line()[:40],
    log_line() + log_line("btc"),
    log_line().replace("Jan", "jan"),
    log_line().replace("05/Jan", "31/Nov"),
    log_line().replace("05/Jan/2025", "29/Feb/2024"),
    log_line().replace("05/Jan/2025", "29/Feb/2025"),
    log_line().replace("2025", "1969"),
    log_line().replace("2025", "0000"),
    log_line("%3Cscript%3E").replace("2025", "9999"),
    log_line("%3Cscript%3E").replace("2025", "1500"),
    log_line().replace("00:00:00", "24:00:00"),
    log_line().replace("00:00:00", "00:00:60"),
    log_line().replace("/api/cryptos?symbol=eth ", ""),
    log_line().replace("/api/cryptos?symbol=eth", ""),
    log_line().replace("/api/cryptos?symbol=eth", "/a b?c"),
    log_line().replace("/api/cryptos?symbol=eth", "/é??c"),
    log_line("%3Cscript%3E").replace("symbol=", "%73ymbol%3D"),
    log_line().replace(" 200", " 007"),
    log_line().replace("10.0.0.1", "10.0\t0.1"),
]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "[1,]",
    "[NaN]",
    "[1] x",
    "[1]]",
    "[1],5",
    "<html>",
    "[[",
    '"[1]"',
]
CPU_TEXTS = ["2.9", "3", "3.0", "20.5", "50", "50.01", "071.50", "71.5"]
ONLINE_TEXTS = ["0", "12", "29", "30", "031", "64"]
TIME_STEPS_S = [0, 0, 1, 3, 59, 60, 61, 299, 300, 301, 1799, 1800, 1801, 3600]


def _generate_event_times(
    rng: random.Random, count: int, steps: Sequence[int] = TIME_STEPS_S
) -> list[int]:
    """Generate mostly increasing event times in seconds, with boundary-value gaps and some late-arriving events."""
    offset_s, event_times = 0, []
    for _ in range(count):
        offset_s += rng.choice(steps)
        event_times.append(
            rng.choice(event_times) + rng.choice([0, 1, 150])
            if event_times and rng.random() < 0.1
            else offset_s
        )
    return event_times


def _generate_log_lines(rng: random.Random, count: int, encode: bool) -> list[tuple]:
    attacks = [text for texts in ATTACKS.values() for text in texts]
    lines = list(EDGE_CASE_LINES)
    for offset_s in _generate_event_times(rng, count):
        attack = rng.choice(attacks)
        attack_payload = (
            urllib.parse.quote(attack) if encode else " ".join(attack.splitlines())
        )
        payload = rng.choices(
            [rng.choice(SYMBOLS), attack_payload, rng.choice(RAW_PAYLOADS)], [6, 3, 1]
        )[0]
        line = log_line(
            payload, offset_s, rng.choice(IPS), rng.choices(["GET", "POST"], [9, 1])[0]
        )
        lines.extend([line] * rng.choices([1, 3], [9, 1])[0])
    if not encode:
        chain = [
            log_line(f"link{i + side}", 7 * i, f"10.9.0.{(i * 7) % 40}")
            for i in range(40)
            for side in (0, 1)
        ]
        lines.extend([*chain, log_line("alone", 5, "10.8.0.1")])
    return [(rng.choice(HOSTS), line) for line in lines]


def _generate_requests(rng: random.Random) -> list[tuple]:
    queries = [
        None,
        "",
        "symbol=",
        "symbol=eth&symbol=",
        "x=1&symbol=ETH",
        "asymbol=eth",
        "symbol=%45th",
        "symbol=a+b",
    ]
    queries += [
        "symbol=eth ",
        "symbol=btc&symbol=sol",
        "symbol=%FF",
        "symbol=%C3%89",
        "symbol=a%2Bb",
        "symbol=btc",
    ]
    endpoints = [
        ("GET", "/api/cryptos"),
        ("POST", "/api/cryptos"),
        ("DELETE", "/api/logs"),
        ("delete", "/api/logs"),
    ]
    endpoints += [("GET", "/api/logs"), ("GET", "/api/cryptos/")]
    records = []
    for i, offset_s in enumerate(_generate_event_times(rng, 500)):
        start_s = offset_s + rng.choice([0, 0, 0.000001, 0.5, 0.999999])
        latency = rng.choice(
            [
                None,
                0,
                -0.005,
                -1.5,
                2.675,
                0.004999,
                0.125,
                rng.randrange(10**6) / 10**6,
            ]
        )
        method, path = rng.choices(endpoints, [30, 3, 1, 1, 2, 1])[0]
        ended_at = None if latency is None else at(start_s + latency)
        record = (
            3 * i,
            rng.choice(HOSTS),
            rng.choice([*IPS, None]),
            method,
            path,
            rng.choice(queries),
        )
        records.append((*record, at(start_s), ended_at))
    return records + rng.sample(records, 60)


def _generate_corpus(rng: random.Random) -> list[tuple]:
    examples = [(symbol, "normal_request") for symbol in SYMBOLS * 3]
    examples += [
        (text, label) for label, texts in ATTACKS.items() for text in texts * 3
    ]
    examples += [
        (None, "xss"),
        ("orphan term", None),
        ("'--", "sql_injection"),
        ("eth", "xss"),
        ("lonely_one", "Rare"),
    ]
    examples += [("tie", "tie_a"), ("tie", "tie_b"), ("ÀÉ ٣٤ 𝐀𝐁 ﬁﬁ", "xss")]
    rng.shuffle(examples)
    return [(2 * i, text, label) for i, (text, label) in enumerate(examples)]


def _generate_metric_lines(
    rng: random.Random, header: str, values: Sequence[str]
) -> list[tuple]:
    def format_line(time: str, value: str, separator: str = ", ") -> str:
        return separator.join(
            [time, value] if header.startswith("time") else [value, time]
        )

    bad_lines = [
        "",
        "  ",
        "\t",
        header,
        header + " ",
        ",",
        format_line("10:00", ""),
        format_line("", "1"),
        format_line("10:00", "n/a"),
    ]
    bad_lines += [
        format_line(time, "1") for time in ("24:00", "10:60", "10:00:60", "9:00")
    ]
    bad_lines += [
        format_line(time, "1")
        for time in ("2025-02-30 10:00:00", "2025-01-05 10:00", "0000-01-01 10:00:00")
    ]
    bad_lines += [
        format_line("10:00", value)
        for value in ("-1", "1.", ".5", "1e2", '"1"', "1,2", "\t1", "1234567890", "٣")
    ]
    steps = [0, 1, 60, 60, 60, 120, 301, -30, 20_000, -43_200, -43_201]
    seconds_by_file = {file_id: rng.randrange(80_000, 86_400) for file_id in range(5)}
    rows = []
    for _ in range(900):
        file_id = rng.choice([0, 0, 0, 1, 2, 3, 4])
        seconds_by_file[file_id] += rng.choices(
            steps, [9, 9, 20, 20, 20, 9, 3, 3, 2, 1, 1]
        )[0]
        time = at(seconds_by_file[file_id]).strftime(
            rng.choices(["%H:%M:%S", "%H:%M", "%Y-%m-%d %H:%M:%S"], [8, 1, 1])[0]
        )
        sample = rng.choice(["{}", " {}  "]).format(
            format_line(time, rng.choice(values), rng.choice([", ", ",", "  ,  "]))
        )
        text = rng.choice(bad_lines) if rng.random() < 0.12 else sample
        rows.extend(
            [(file_id, HOSTS[file_id], START.date(), text)]
            * rng.choices([1, 2], [9, 1])[0]
        )
    return [
        *rows,
        (5, "single", datetime.date(2024, 12, 31), format_line("23:59", "7")),
    ]


def _generate_cpu_samples(rng: random.Random) -> list[tuple]:
    edge_case_values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        3.0,
        50.0,
        100.0,
        2.95,
        50.05,
        -0.25,
        0.15,
    ]
    samples, baseline = [], 20
    for offset_s in _generate_event_times(rng, 1_500, [*TIME_STEPS_S, *[1, 3] * 10]):
        baseline = rng.choice([1, 20, 70]) if rng.random() < 0.1 else baseline
        value = (
            rng.choice(edge_case_values)
            if rng.random() < 0.1
            else round(baseline + rng.uniform(-1, 4), 1)
        )
        ts = (
            None
            if rng.random() < 0.02
            else at(offset_s + rng.choice([0, 0, 0.5, 0.999999]))
        )
        samples.extend(
            [(rng.choice(HOSTS), ts, value)] * rng.choices([1, 2], [9, 1])[0]
        )
    return samples + rng.sample(samples, 40)


def _generate_online_samples(rng: random.Random) -> list[tuple]:
    samples = []
    for offset_s in _generate_event_times(rng, 1_500, [*TIME_STEPS_S, *[60] * 30]):
        ts = None if rng.random() < 0.02 else at(offset_s + rng.choice([0, 0, 0.75]))
        n_users = (
            None
            if rng.random() < 0.03
            else round(30 + 20 * math.sin(offset_s / 9_000) + rng.uniform(-9, 9))
        )
        samples.append((rng.choice(HOSTS), ts, n_users))
    around_midnight = [at(86_400 - 900 + 60 * minute) for minute in range(30)]
    samples += [("stuck", ts, 30) for ts in around_midnight]
    samples += [("huge", ts, 999_000 + rng.randrange(500)) for ts in around_midnight]
    return [
        *samples,
        ("single", at(5), 1),
        ("pair", at(5), -4),
        ("pair", at(305), 9),
        ("blank", at(5), None),
    ]


def _generate_anomaly_posts(
    rng: random.Random, samples: Sequence[tuple]
) -> list[tuple]:
    edge_case_elements = [
        *[
            "null",
            "3",
            "[1]",
            '"{\\"Cpu_data\\": 1}"',
            '{"time": "10:00:00", "Cpu_data": "71.5"}',
        ],
        '{"time": "2025-02-30 10:00:00", "Cpu_data": 7e1, "x": {"a": 1, "a": 2}}',
        '{"time": "2025-01-05 10:00:00", "time": 5, "Cpu_data": "x", "Cpu_data": 71}',
        '{"Time": "2025-01-05 10:00:00", "cpu_data": 1, "Cpu_data": true}',
        '{"time": "2025-01-05 10:00:00 ", "Cpu_data": 123456789012345678901234567890}',
    ]
    posts = [("hot", at(1), body) for body in EDGE_CASE_BODIES]
    for host, ts, value in rng.sample(
        [row for row in samples if row[1] and math.isfinite(row[2] or math.nan)], 200
    ):
        element = json.dumps(
            {"time": f"{ts:%Y-%m-%d %H:%M:%S}", "Cpu_data": value},
            indent=rng.choice([None, 1]),
        )
        body = f"[{', '.join([*rng.sample(edge_case_elements, rng.randrange(2)), element])}]"
        posts.append(
            (
                rng.choice([host, host, "hot"]),
                ts,
                rng.choices([body, body[:-1], f" {body}\n"], [8, 1, 1])[0],
            )
        )
    return posts


def _generate_prediction_posts(rng: random.Random) -> list[tuple]:
    bodies = [
        *EDGE_CASE_BODIES,
        *['{"prediction": "low"}', '{"prediction": "high"}'] * 12,
    ]
    bodies += [
        '{"prediction": ""}',
        '{"prediction": " H\\u00f6ch"}',
        '{"prediction": 1}',
        '{"prediction": null}',
    ]
    bodies += [
        '{"prediction": 1, "prediction": "low"}',
        '{"prediction": "low", "prediction": {}}',
    ]
    bodies += [
        '{"Prediction": "low"}',
        "{'prediction': 'low'}",
        '[{"prediction": "low"}]',
    ]
    bodies += ['{"prediction": "low"} x', '{"prediction": "low"}{}']
    return [
        (rng.choice([*HOSTS, "mute"]), at(offset_s + 0.9), rng.choice(bodies))
        for offset_s in _generate_event_times(rng, 400)
    ]


def _generate_market_snapshots(rng: random.Random) -> list[tuple]:
    values_by_field = {
        "asset_id": [
            "1",
            "2",
            "3",
            "4",
            "99",
            "-5",
            "9223372036854775807",
            "9223372036854775808",
            "1.0",
            "1e0",
            '"1"',
        ],
        "symbol": ['"eth"', '"ETH"', '"btc"', '"\\u0073ol"', '" eth"', "9", "null"],
        "name": ['"R\\u00e9seau, \\"one\\""', '""', "{}"],
        "price_usd": ["2.5", "3", "1e-7", "0.1", '"n/a"', "null"],
        "market_cap": ["900", "900", "5", "9.0", "null"],
    }

    def generate_quote_json() -> str:
        members = [
            f'"{name}": {rng.choice(values)}'
            for name, values in values_by_field.items()
            if rng.random() < 0.95
        ]
        return rng.choices([f"{{{', '.join(members)}}}", "null", "7"], [18, 1, 1])[0]

    snapshots = [(at(9), body) for body in EDGE_CASE_BODIES]
    for offset_s in _generate_event_times(rng, 250):
        body = f"[{', '.join(generate_quote_json() for _ in range(rng.randrange(5)))}]"
        snapshots.append((at(3_000 + offset_s + rng.choice([0, 0, 0.25, 0.5])), body))
    return snapshots


def _generate_file_states(rng: random.Random) -> list[tuple]:
    """Generate file states: full and partial line appends, unchanged or unreadable files, and rotations to any size."""
    times = [
        "00:00",
        "00:01:30",
        "05:00",
        "11:59",
        "12:00:01",
        "17:00:00",
        "23:59",
        "2025-01-04 08:00:00",
        "25:00",
    ]
    values = ["1", "7", "90"]
    line_generators = {
        "cpu": lambda: f"{rng.choice(values)}, {rng.choice(times)}",
        "online": lambda: f"{rng.choice(times)}, {rng.choice(values)}",
        "access": lambda: rng.choice([log_line("é😀"), "", "a\rb\r", "\u2028\x00"]),
    }
    states = []
    for file_id in range(-1, 40):
        feed, host, text = rng.choice(["cpu", *line_generators]), rng.choice(HOSTS), ""
        for poll_no in (0, 1, 3, 4):
            new_text = "".join(
                line_generators[feed]() + rng.choice(["\n", "\r\n"])
                for _ in range(rng.randrange(7))
            )
            text = rng.choice(
                [
                    text + new_text,
                    text + new_text,
                    text + new_text[:-3],
                    text,
                    new_text,
                    "",
                    text.replace("7", "1"),
                ]
            )
            modified_at = at(rng.choice([0, 18_000.5, 43_200, 86_399]))
            for content in rng.choice(
                [[text], [text], [text], [None], ["overtaken\n", text, None], []]
            ):
                states.append((file_id, host, poll_no, modified_at, feed, content))
    return states


MARKET_QUOTES = [
    (1, "eth", "Small", 1.0, 10),
    (2, "ETH", "Large, second", 2.0, 900),
    (3, "eth", "Large, third", 3.0, 900),
    (4, "btc", None, None, None),
    (5, None, "Nameless", 5.0, 2_000),
    (6, "a b", "Spaced", 6.0, 10),
    (7, "É", "Accented", 7.0, -1),
    (8, "sol", "Uncapped", 8.0, None),
    (9, "sol", "Capped", 9.0, 0),
    *[(100 + i, f"c{i}", "Filler", 1.0, i % 7) for i in range(25)],
]


def write_archive(archive_dir: str, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write the given rows as a Parquet archive. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        fields = dict(field.split() for field in schema.split(", "))
        records = [dict(zip(fields, row, strict=True)) for row in tables.get(name, [])]
        arrow_schema = pa.schema(
            {field: _ARROW_TYPES[data_type] for field, data_type in fields.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), table_path(archive_dir, name)
        )
    return archive_dir


def write_hostile_archive(archive_dir: str, seed: int = 7) -> str:
    """Write the edge-case archive with shuffled rows and unevenly spaced position values."""
    rng = random.Random(seed)
    access_log = _generate_log_lines(rng, 700, encode=True)
    cpu_samples = _generate_cpu_samples(rng)
    decoded_access_rows = [
        (host, urllib.parse.unquote(line))
        for host, line in access_log[100:200]
        if "%0A" not in line
    ]
    feeds = {
        "access_log": access_log,
        "suspect_log": _generate_log_lines(rng, 400, encode=False)
        + decoded_access_rows,
        "cpu_csv_lines": _generate_metric_lines(rng, "Cpu_data,time", CPU_TEXTS),
        "online_csv_lines": _generate_metric_lines(rng, "time,online", ONLINE_TEXTS),
        "cpu_samples": cpu_samples,
        "online_samples": _generate_online_samples(rng),
        "anomaly_posts": _generate_anomaly_posts(rng, cpu_samples),
        "prediction_posts": _generate_prediction_posts(rng),
        "market_snapshots": _generate_market_snapshots(rng),
        "file_states": _generate_file_states(random.Random(seed)),
    }
    tables = {
        name: [(i**3 - 50, *row) for i, row in enumerate(rows)]
        for name, rows in feeds.items()
    }
    tables |= {
        "api_requests": _generate_requests(rng),
        "payload_corpus": _generate_corpus(rng),
        "market_quotes": list(MARKET_QUOTES),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_archive(archive_dir, tables)
