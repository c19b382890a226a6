"""Small synthetic test datasets that cover edge-case values."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakeload.functions.fields import TRANSACTION_FIELDS

HEADER = ",".join(TRANSACTION_FIELDS)
EXTRA_COLUMNS = "quantity tax_rate is_gift paid_at store_code receipt_no ship_date note processed_date".split()
_STRING_FIELDS = [(name, pa.string()) for name in TRANSACTION_FIELDS]
_TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    "raw_transactions": [
        *_STRING_FIELDS,
        ("file_id", pa.int64()),
        ("landed_at", _TIMESTAMP_TYPE),
    ],
    "raw_files": [
        ("file_id", pa.int64()),
        ("object_key", pa.string()),
        ("sender", pa.string()),
        ("size_bytes", pa.int64()),
        ("last_modified", _TIMESTAMP_TYPE),
    ],
    "stored_transactions": [*_STRING_FIELDS, ("processed_date", pa.date32())],
    "extended_transactions": [
        *_STRING_FIELDS,
        *[(name, pa.string()) for name in EXTRA_COLUMNS],
    ],
    "csv_uploads": [
        ("upload_id", pa.int64()),
        ("object_key", pa.string()),
        ("put_at", _TIMESTAMP_TYPE),
        ("body", pa.string()),
    ],
    "task_attempts": [
        ("attempt_id", pa.int64()),
        ("flow", pa.string()),
        ("run_id", pa.string()),
        ("run_date", pa.date32()),
        ("task_no", pa.int32()),
        ("task_name", pa.string()),
        ("try_number", pa.int32()),
        ("state", pa.string()),
        ("started_at", _TIMESTAMP_TYPE),
        ("ended_at", _TIMESTAMP_TYPE),
        ("error", pa.string()),
    ],
}
SCHEMAS["rerun_attempts"] = SCHEMAS["task_attempts"]

LONG_NAME = "long " + "".join(chr(97 + n * n % 26) for n in range(90))
IDS = [
    *[
        "0",
        "-0",
        "-5",
        "007",
        "7",
        " 7",
        "7.0",
        "7\n",
        "TX-7",
        "NULL",
        "transaction_id",
    ],
    *map(
        str, [2**20 - 1, 2**20, 2**20 + 2, 2**40, 10**18 - 1, 10**18, 2**63 - 1, 2**63]
    ),
]
CUSTOMERS = [
    *["C1", "c1", " C1", "C1 ", "C\t1", "C\u00a01", "NULL", " ", "unknown"],
    *["\u00c71", "C\u03271"],
]
AMOUNTS = [
    *[
        "1.005",
        "-1.005",
        "0.004",
        "-0.004",
        "0",
        "-0.0",
        " 5 ",
        "5.",
        ".5",
        "+.5e1",
        "1E-2",
    ],
    *[
        "2500.00",
        "999999999999.99",
        "1e15",
        "-1e15",
        "1e999",
        "NaN",
        "Infinity",
        "1,5",
        "$5",
    ],
    *[
        "\t5",
        "5\n",
        "1.5d",
        "1_000",
        "0x10",
        "\u0663",
        ".",
        "-",
        "e5",
        "1e",
        " ",
        "true",
    ],
]
PRODUCTS = [
    *[
        "Lamp",
        "lamp",
        "LAMP ",
        "Lam",
        "La",
        "Lamb",
        "Lamps",
        "amp",
        "L",
        " ",
        "\u00a0",
        "NULL",
    ],
    *[
        "Caf\u00e9",
        "Cafe\u0301",
        "Cafe",
        "\U0001f388 box",
        "\U0001f389 box",
        "\uffee box",
    ],
    *["a,b", 'say "hi"', "back\\"],
    *[
        "two\nlines",
        "two\r\nlines",
        "two\rlines",
        "two lines",
        '""',
        "#1",
        "\ufeffLamp",
    ],
    *[
        LONG_NAME,
        LONG_NAME[:31] + LONG_NAME[32:],
        LONG_NAME[:64] + "_" + LONG_NAME[65:],
    ],
    *[LONG_NAME + "s", LONG_NAME[1:], LONG_NAME[:32], LONG_NAME[:33], LONG_NAME[:31]],
]
DATES = [
    *["2024-02-29", "2023-02-29", "2024-02-30", "2024-2-3", "2024-13-01", "0000-01-01"],
    *[
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2024-03-10",
        "2024-03-01 ",
        "2024-03-01\n",
    ],
    *["2024-03-01 10:00:00", "2024-03-01T10:00:00", "01/03/2024", "20240301", "date"],
]
BODIES = [
    "",
    "\ufeff",
    " \n\r\n  ",
    HEADER,
    f"{HEADER}\n",
    f"\ufeff\r\n  \r\n{HEADER}\r\n1,C1,1.00,Lamp,2024-03-01\r\n\r\n2,C2,2.00,Sofa,2024-03-01",
    f"{HEADER}\n,,,,\n1\n1,C1\n1,C1,1,Lamp,2024-03-01,x,\n{HEADER}\n \t\n 1, C1 , 2 , ,NULL\n",
    f'{HEADER}\n"1","",2,"a,b",d\n1,C1,2,"say \\"hi\\", ok",d\n'
    '1,C1,2,12" \\ pipe,d\n1,C1,2,"a\\b",d',
    f'{HEADER}\n1,C1,2, "a,b",d\n1,C1,2,cr\rinside,d\n1,C1,2,x,d\r\r\n1,C1,2,x,d\r',
    f'{HEADER}\n1,C1,2,"{"very, long " * 3000}",2024-03-01\n\ufeff1,C1,2,\U0001f388,2024-03-01\n',
    'Date, PRODUCT ,"amount",Amount,,other\n2024-03-01,Lamp,1,2,3,4\n2024-03-01\n',
    "transaction_id;customer_id;amount;product;date\n1;C1;1,50;a,b;2024-03-01\n",
    "transaction_id|customer_id|amount|product|date|x\n1|C1|1|Lamp|2024-03-01|y\n",
    'date\t"product"\tamount\tcustomer_id\ttransaction_id\n2024-03-01\tLamp\t1\tC1\t1\n',
    "a,b;c\n1,2\n",
    "amount\n5\n\n6,7\n",
    "1,C1,1.00,Lamp,2024-03-01\n2,C2,2.00,Sofa,2024-03-01\n1,C1,1.00,Lamp,2024-03-01\n",
    f"{HEADER},\n1,C1,1.00,Lamp,2024-03-01,\n",
]
KEYS = [
    *[
        "input/a.csv",
        "input/A.csv",
        "input/a.csv.gz",
        "input/sub/b.csv",
        "input",
        "input/",
        "a",
    ],
    *[
        "input/_hidden.csv",
        "input/a b%20*[x].csv",
        "Input/a.csv",
        "input//a.csv",
        "inputs/a.csv",
    ],
    *["../outside.csv", "/absolute.csv", "input/a.csv/below.csv", ""],
    *["input/\u00fc\n.csv", "k" * 400],
]


def write_datasets(folder: Path, **tables: list[tuple]) -> str:
    """Write all standard datasets to ``folder``; any not given in ``tables`` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        write_parquet_file(folder / f"{name}.parquet", fields, tables.get(name, []))
    return str(folder)


def write_parquet_file(path: Path, fields: list[tuple], rows: list[tuple]) -> None:
    schema = pa.schema(fields)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    raw_rows = _generate_raw_transactions(rng)
    processed_dates = [None, dt.date(2024, 6, 3), dt.date(2024, 11, 1)]
    stored_rows = [
        (*row[:5], rng.choice(processed_dates)) for row in rng.choices(raw_rows, k=300)
    ]
    stored_rows += [
        (*_generate_transaction(rng, dt.date(2024, 1, 9)), rng.choice(processed_dates))
        for _ in range(80)
    ]
    senders = ["north", "north", "North", "unknown", "", None]
    files = [
        (
            n,
            f"input/{n}.csv",
            rng.choice(senders),
            n * 40,
            dt.datetime(2025, 1, 1 + n % 28),
        )
        for n in range(3, 60)
    ]
    upload_times = [
        dt.datetime(2024, 3, 10, 2, 30),
        dt.datetime(2024, 3, 10, 2, 30, 0, 1),
    ]
    bodies = [*BODIES, *BODIES, *BODIES]
    keys = [*[f"input/own-{n}.csv" for n in range(len(BODIES))], *KEYS, *KEYS]
    upload_ids = rng.sample(range(-5, 100), len(bodies))
    rng.shuffle(bodies)
    bodies[: len(BODIES)] = BODIES
    return {
        "raw_transactions": raw_rows,
        "raw_files": files,
        "stored_transactions": stored_rows,
        "extended_transactions": _generate_extended_transactions(rng),
        "csv_uploads": [
            (n, key, rng.choice(upload_times), body)
            for n, key, body in zip(upload_ids, keys, bodies)
        ],
        "task_attempts": _generate_task_attempts(rng),
        "rerun_attempts": _generate_rerun_attempts(rng),
    }


def _generate_transaction(rng: random.Random, day: dt.date) -> tuple:
    typical_values = (
        str(rng.randrange(1, 400)),
        f"C{rng.randrange(40)}",
        f"{rng.randrange(100, 3000) / 100:.2f}",
        rng.choice(["Lamp", "Lamp", "Sofa", LONG_NAME]),
        str(day - dt.timedelta(rng.choice([0, 0, 1, 2, 7, 8, -1]))),
    )
    edge_cases_by_field = [IDS, CUSTOMERS, AMOUNTS, PRODUCTS, DATES]
    return tuple(
        rng.choices([value, rng.choice(edge_cases), None, ""], [66, 28, 3, 3])[0]
        for value, edge_cases in zip(typical_values, edge_cases_by_field)
    )


def _generate_raw_transactions(rng: random.Random) -> list[tuple]:
    month_starts = [dt.datetime(2024, month, 1) for month in (11, 12)] + [
        dt.datetime(2025, 1, 1)
    ]
    landing_times = [
        *month_starts,
        *[month_start - dt.timedelta(microseconds=1) for month_start in month_starts],
        *[dt.datetime(2024, 10, 1, 6) + dt.timedelta(hours=97 * n) for n in range(30)],
    ]
    files = {
        n: [
            _generate_transaction(rng, landed_at.date())
            for _ in range(rng.randrange(1, 70))
        ]
        for n, landed_at in enumerate(landing_times)
    }
    valid_row = ("5000", "C1", "5.00", "Lamp", "2024-12-24")
    files |= {
        -1: files[4][::-1],
        40: files[4],
        41: files[4] + files[4][:1],
        42: [valid_row, valid_row, (None,) * 5],
        43: [valid_row, (None,) * 5, (None,) * 5],
        44: [("1", None, "x", "y", "z")],
        45: [("1", "", "x", "y", "z")],
        46: [(None, "1", "x", "y", "z")],
        47: [TRANSACTION_FIELDS],
        48: [TRANSACTION_FIELDS],
        49: [("true", "1e5", "1", "2024-03-01T23:59:59.5", "2024-03-01")],
        50: [("1", "C1", "1.5", "Lamp", "2024-03-01"), ("99999999999999999999",) * 5],
    }
    for i, n in enumerate(rng.sample(range(70, 82), 12)):
        files[n] = [(str(6000 + offset), *valid_row[1:]) for offset in (i, i + 1)]
    return [
        (*row, n, landing_times[n % len(landing_times)])
        for n, rows in files.items()
        for row in rows
    ]


def _generate_extended_transactions(rng: random.Random) -> list[tuple]:
    values_by_column = [
        ["1", "-2", "0"],
        ["0", "1.5", "2e-3"],
        ["true", "FALSE", "True"],
        ["2024-03-10 02:30:00", "2024-03-01T23:59:59.123456789"],
        ["007", "10"],
        ["1", "99999999999999999999"],
        ["2024-02-29", "2024-02-30"],
        [*PRODUCTS, "\r", "\n", '"', "\\", '\\"', "  padded  ", "\0"],
        ["2024-03-01"],
    ]
    rows = [
        (
            *_generate_transaction(rng, dt.date(2024, 5, 5)),
            *[
                rng.choices([rng.choice(values), None, ""], [96, 2, 2])[0]
                for values in values_by_column
            ],
        )
        for _ in range(300)
    ]
    return [*rows, *rows[:5], (None,) * 14, ("",) * 14]


def _generate_task_attempts(rng: random.Random) -> list[tuple]:
    states = ["success", "failed", "upstream_failed", "running", "SUCCESS"]
    errors = [
        "worker 17 lost\n  in line 4",
        "worker 9 lost",
        "",
        None,
        " timed out \r\nagain",
    ]
    rows = []
    for flow in ("north", "North", "south"):
        for day_offset in rng.sample(range(25), 14):
            run_date = dt.date(2024, 2, 20) + dt.timedelta(day_offset)
            for run_type in rng.choice([["daily"], ["daily"], ["daily", "manual"]]):
                start = dt.datetime.combine(run_date, dt.time(rng.choice([1, 2, 23])))
                for task_no in range(12):
                    for _ in range(rng.choices([0, 1, 2], [3, 87, 10])[0]):
                        state = rng.choices(states, [88, 6, 2, 2, 2])[0]
                        end = start + dt.timedelta(seconds=rng.randrange(2000))
                        rows.append(
                            (
                                rng.randrange(10**9),
                                flow,
                                f"{run_type}-{run_date}",
                                run_date,
                                task_no,
                                f"task {task_no}",
                                rng.choice([1, 2]),
                                state,
                                None if state == "upstream_failed" else start,
                                (
                                    None
                                    if state in ("upstream_failed", "running")
                                    else end
                                ),
                                rng.choice(errors) if state == "failed" else None,
                            )
                        )
                        start = end
    return rows + rng.sample(rows, 40)


def _generate_rerun_attempts(rng: random.Random) -> list[tuple]:
    """Generate overlapping runs on a coarse time grid to cover adjacency, ties and boundary gaps."""
    rows, base_time = [], dt.datetime(2024, 3, 9, 22)
    for run in range(90):
        flow = rng.choice(["north", "North", "south"])
        run_date = dt.date(2024, 3, 1 + run % 5)
        start = base_time + dt.timedelta(minutes=5 * rng.randrange(120))
        for task_no in range(rng.randrange(1, 5)):
            end = start + dt.timedelta(
                seconds=rng.choices([300, 0, -300, 0.5, 200_000], [90, 4, 3, 3, 1])[0]
            )
            interval = rng.choices(
                [(start, end), (start, None), (None, end)], [90, 5, 5]
            )[0]
            rows.append(
                (
                    len(rows),
                    flow,
                    f"run-{run // 5}",
                    run_date,
                    task_no,
                    "task",
                    1,
                    "success",
                    *interval,
                    None,
                )
            )
            start = end + dt.timedelta(
                seconds=rng.choice([0, 300, 300.000001, 600, -300])
            )
    return rows + rng.sample(rows, 20)
