"""Randomly generated input tables with a high rate of edge cases and malformed values.

All keys, names and malformed values are synthetic. The data is skewed: one merchant accounts for
a third of the sales and scores. Values are sampled from short lists so that ties are common.
"""

from __future__ import annotations

import math
import random
import unicodedata
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import make_sale_row, write_tables
from tillwatch.sources.schemas import (
    PROFILE_SCHEMA,
    REAL,
    TEXT,
    WHOLE,
    get_profile_columns,
)

CHAIN_KEY = "0000000007"
KEYS = [
    f"{number * 271828183 % 10 ** (8 + number % 3):010d}" for number in range(1, 60)
]
EDGE_CASE_KEYS = [
    None,
    "",
    "7",
    f"{CHAIN_KEY} ",
    KEYS[2].lstrip("0"),
    "０１２３４５６７８９",
    "𝄞",
    "￮",
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "00000000",
        "00000101",
        "202011",
        "20201131",
        "20201100",
        "20200230",
        "20201301",
    ),
    *(
        "2020-11-05",
        "20201105 ",
        "20201105\n",
        "2020110 ",
        "+2020110",
        "２０２０１１０５",
        "20200 15",
    ),
    *("19991231", "20200229", "20210301", "20191130"),
]
NAMES = [
    "가게",
    unicodedata.normalize("NFD", "가게"),
    "가게 ",
    "Shop",
    "shop",
    "학원",
    "주점",
    "",
    None,
]
CODES = ["0010", "0011", "0012", "10", "0013", "0014", "0014 ", "", None]
PROBABILITIES = [
    0.0,
    0.15,
    0.29,
    0.35,
    math.nextafter(0.35, 0),
    0.5,
    0.57,
    0.58,
    1.0,
    0.1,
    0.3,
]
INVALID_PROBABILITIES = [None, math.nan, -0.1, 1.5, math.inf]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all input tables to the folder and return its path."""
    rng = random.Random(seed)
    return write_tables(
        folder,
        online_daily=_with_duplicates(
            rng, [_random_sale_row(rng) for _ in range(1500)]
        ),
        cash_daily=_with_duplicates(rng, [_random_sale_row(rng) for _ in range(700)]),
        merchants=[
            _random_register_row(rng, change_id)
            for change_id in rng.sample(range(1, 999), 120)
        ],
        category_codes=_with_duplicates(
            rng, [_random_code_row(rng) for _ in range(22)]
        ),
        category_recodes=[
            {"from_nm": "학원", "to_nm": "주점"},
            {"from_nm": "주점", "to_nm": "Shop"},
            {"from_nm": "가게", "to_nm": "가게"},
        ],
        districts=[
            {"district_code": "11110", "sido_nm": "동쪽", "gungu_nm": "가구"},
            {"district_code": "11120", "sido_nm": "동쪽", "gungu_nm": None},
            {"district_code": "22210", "sido_nm": "서쪽", "gungu_nm": "가구"},
            {"district_code": "33310", "sido_nm": None, "gungu_nm": ""},
        ],
        profile_train=_with_duplicates(
            rng, [_random_profile_row(rng) for _ in range(150)]
        ),
        profile_score=_with_duplicates(
            rng, [_random_profile_row(rng) for _ in range(110)]
        ),
        profile_export=_random_export_rows(rng),
        score_log=[
            _random_score_row(rng, score_id)
            for score_id in rng.sample(range(1, 9999), 1500)
        ],
        retention_contacts=[
            _random_contact_row(rng, contact_id)
            for contact_id in rng.sample(range(1, 999), 400)
        ],
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_key(rng: random.Random, hot_key_rate: float) -> str | None:
    if rng.random() < hot_key_rate:
        return CHAIN_KEY
    return rng.choice(KEYS if rng.random() < 0.85 else EDGE_CASE_KEYS)


def _random_date(rng: random.Random) -> date:
    return date(2019, 12, 1) + timedelta(days=rng.randrange(381))


def _random_date_string(rng: random.Random, day: date) -> str | None:
    return f"{day:%Y%m%d}" if rng.random() < 0.88 else rng.choice(EDGE_CASE_DATES)


def _to_midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def _random_sale_row(rng: random.Random) -> dict:
    day = _random_date(rng)
    key = _random_key(rng, 1 / 3)
    merchant_terminal = 1000 + (KEYS + EDGE_CASE_KEYS + [CHAIN_KEY]).index(key)
    load_delay = timedelta(
        days=rng.choice([1, 1, 2, 3, 45]), microseconds=rng.choice([0, -1, 7])
    )
    return make_sale_row(
        day=_random_date_string(rng, day),
        key=key,
        amount=rng.choice(
            [None, 0, -500, 500, 500, 1004, 999111999, 2**40, rng.randrange(99999)]
        ),
        count=rng.choice([None, 0, 1, 1, 7]),
        agency=rng.choice(
            ["A01", "A01", "A01", "B02", "B02", "X01", "x01", " X01", "", None]
        ),
        terminal=rng.choices([merchant_terminal, None, rng.randrange(70)], [90, 7, 3])[
            0
        ],
        loaded=_to_midnight(day) + load_delay,
    )


def _random_register_row(rng: random.Random, change_id: int) -> dict:
    return {
        "change_id": change_id,
        "reg_no": _random_key(rng, 0.03),
        "dbr_new_svr_code": rng.choice([*CODES, "9999"]),
        "h_code": rng.choice(
            ["1111012345", "1112000000", "2221099999", "33310", "999", "", None]
        ),
        "dbr_cflag": rng.choice(["1", "1", "1", "0", "1 ", None]),
        "shop_nm": rng.choice(
            [
                '"따옴표", 본점',
                " 양쪽 ",
                "줄\n바꿈",
                "끝\\",
                "😀",
                "가" * 3000,
                "",
                None,
            ]
        ),
        "load_dtm": datetime(2020, rng.choice([1, 2, 5]), rng.choice([1, 28])),
    }


def _random_code_row(rng: random.Random) -> dict:
    return {
        "map_cd": rng.choice(CODES),
        "map_gubun": rng.choice(["V"] * 8 + ["v", "V ", "Z", None]),
        "cd_lv2_nm": rng.choice(NAMES),
        "load_dtm": datetime(rng.choice([2018, 2019]), 1, 1),
    }


def _random_profile_row(rng: random.Random) -> dict:
    int_values = [None, 0, 0, -3, 10, 20, 23, 24, rng.randrange(10**9)]
    float_values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        2.5,
        *(rng.uniform(-9, 99) for _ in range(30)),
    ]
    row = {name: rng.choice(int_values) for name in get_profile_columns(WHOLE)}
    row |= {name: rng.choice(float_values) for name in get_profile_columns(REAL)}
    row |= {
        name: _random_date_string(rng, _random_date(rng))
        for name in get_profile_columns(TEXT)
    }
    if rng.random() < 0.5:
        for metric in ("amt", "cnt"):
            row[f"sum_{metric}"] = sum(
                row[f"m_0{lag}_app_{metric}"] or 0 for lag in range(6)
            )
    label = rng.choice(["Y", "Y", "N", "N", "N", "N", "y", "", None])
    return row | {
        "reg_no": _random_key(rng, 0.1),
        "month_cnt": 6,
        "m3_sd_cnt": None,
        "churn_yn": label,
    }


def _random_score_row(rng: random.Random, score_id: int) -> dict:
    model_id = rng.choices(
        ["prod", "trial", "", "prod ", "flat", "hopeless"], [12, 3, 1, 1, 1, 1]
    )[0]
    score = rng.choice(
        [rng.choice(PROBABILITIES)] * 6
        + [rng.random()] * 3
        + [rng.choice(INVALID_PROBABILITIES)]
    )
    return {
        "score_id": score_id,
        "model_id": model_id,
        "xmit_month": rng.choice(
            [*map(str, range(202002, 202012)), "202010", "202013", "2020101"]
        ),
        "reg_no": _random_key(rng, 1 / 3),
        "result": 0.35 if model_id == "flat" else score,
        "churn_yn": (
            "N" if model_id == "hopeless" else rng.choice(["Y", "N", "N", "y", None])
        ),
    }


def _random_contact_row(rng: random.Random, contact_id: int) -> dict:
    return {
        "contact_id": contact_id,
        "reg_no": _random_key(rng, 1 / 3),
        "contact_date": _random_date_string(
            rng, _random_date(rng).replace(day=rng.choice([1, 28]))
        ),
        "offer": rng.choice(["voucher", "Voucher", "check_in", "", None]),
        "cost": rng.choice([None, 0, -5, 300, 2**36]),
        "outcome": rng.choice(["retained", "retained", "retained ", "leaving", None]),
    }


def _random_export_rows(rng: random.Random) -> list[dict]:
    default_header = ["레코드 수", *sorted(PROFILE_SCHEMA.names)]
    headers = {
        "usual": default_header,
        "shuffled": [
            *rng.sample(PROFILE_SCHEMA.names, len(PROFILE_SCHEMA)),
            "note",
            "note",
            "",
            "Note",
        ],
        "quoted": [f'"{name}"' for name in default_header],
        "short": default_header[:-1],
        "doubled": [*default_header, "reg_no"],
        "stray": ['a"b', *default_header],
    }
    files = {
        name: [
            ",".join(header),
            *(_random_csv_record(rng, len(header)) for _ in range(60)),
            "",
        ]
        for name, header in headers.items()
    }
    files["lone_header"] = ["never_filled"]
    rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return [*rows, {"file_name": "headless", "line_no": 2, "line": files["usual"][1]}]


def _random_csv_record(rng: random.Random, num_fields: int) -> str:
    fields = rng.choices(
        ["", "0", "007", "-12", "20201031", '""', '"5"', "9" * 18], k=num_fields
    )
    malformed_values = [
        "#ERR",
        "1.5",
        "-0.25",
        "1.",
        " 1",
        "1e3",
        "9" * 19,
        "１",
        "1\n",
    ]
    malformed_values += ['"1,234"', 'a"b', '"a""b"', "1,2"]
    if rng.random() < 0.7:
        fields[rng.randrange(num_fields)] = rng.choice(malformed_values)
    return ",".join(fields)
