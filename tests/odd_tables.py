"""Small input tables that cover edge cases.

All data is synthetic, including the card numbers, the merchants, and the deliberately malformed
CSV lines and JSON bodies.
"""

import json
import math
import random
from datetime import datetime, time, timedelta

from basketindex.taxonomy import SERIES_TO_BUCKET, BUCKETS, CODE_TO_FINE_CATEGORY
from tests.support import at, month

CODES = [
    *CODE_TO_FINE_CATEGORY,
    None,
    "",
    "nan",
    "HOME",
    "travel ",
    "café",
    "utilities",
    "water",
]
CARDS = ["", " 1", "007", "1000", "200", "7", "nan", "NaN", "ü", "～", "😀", "4'2"]

HEADER = "trans_date_trans_time,cc_num,category,amt,merchant,trans_num"
TIMES = [
    "2023-03-12 02:30:00",
    "2023-01-31T23:59:59",
    " 2023-02-01 ",
    "2024-02-29",
    "2023-02-29",
    "2023-01-01 24:00:00",
    "2023-01-01 10:00:60",
    "2023-1-5",
    "2023-01-01 10:00",
    "2023",
    "2023-01-01 10:00:00.5",
    "2023-01-01T10:00:00Z",
    "\t2023-01-01",
    "0000-01-01",
    "２０２３-01-01",
    "2023-13-01",
    "",
    "01/02/2023 10:00",
]
AMOUNTS = [
    "5",
    "+5.50",
    "-5",
    "0",
    "-0.0",
    " 7 ",
    ".5",
    "5.",
    "1e2",
    "1E-2",
    "1e999",
    "NaN",
    "inf",
    "Infinity",
    "$5",
    '"5,00"',
    "1d",
    "0x10",
    "1_0",
    "\t5",
    ".",
    "-",
    "1e",
    "٣",
    "",
    '"8"',
]
LINES = [
    "",
    ",,,,,",
    HEADER,
    "2023-01-01,1,home",
    "2023-01-01,1,home,5",
    "2023-01-01,,,5,,",
    "2023-01-01,1,home,5,m,t1,surplus",
    "2023-01-01,1,home,5,m,t1,",
    '2023-01-01,1,home,5,"open',
    '2023-01-01,1,home,5,in"side,t1',
    '2023-01-01,1,home,5,"a"b,t1',
    '2023-01-01,1,home,5, "a",t1',
    '"2023-01-01","0 1 ","","5","""A"", B",""',
    '2023-01-01,"""",",",5,"""""",t2',
    "2023-01-01,1.0,Home,5,back\\,t2",
    "2023-01-01,1,home\r,5,m,t3\r",
    '"',
    '""',
    "#2023-01-01,1",
    '2023-01-01,1,x,5,"' + 'a,""' * 5000 + '",t4',
    "2023-01-01,1,unknown,5,STRASSE SHOP, t1",
]


def _generate_transactions(rng: random.Random) -> list[tuple]:
    rows = []
    for card in CARDS:
        start = rng.randrange(20)
        for offset in range(start, start + rng.choice([1, 4, 9, 30, 52, 52])):
            for _ in range(rng.choice([0, 1, 2, 6])):
                ts = datetime.combine(month("2019-01", offset), time()) + timedelta(
                    hours=rng.randrange(27 * 24)
                )
                amount = rng.choice([1, 1, 1, 1, -1]) * rng.randrange(20000) / 100
                load_lag = timedelta(days=rng.choice([1] * 9 + [2000]))
                rows += [
                    (ts, card, rng.choice(CODES), amount, ts + load_lag)
                ] * rng.choice([1, 2])

    early = at("2024-06-30 23:59:59")
    late = at("2024-07-01")
    for amount in (math.nan, math.inf, -math.inf, 0.0, -3.0):
        rows += [
            (at("2018-06-01"), card, "home", amount, early) for card in ("7", "never")
        ] * 2
    rows += [(at("2020-03-08 02:30:00"), "ties", None, 1.0, early)] * 60
    return rows + [
        (at("2021-10-05"), "unpriced", "home", 5.0, early),
        (at("1999-12-31 23:59:59.999999"), "ancient", "travel", 5.0, early),
        (at("2020-01-01"), "ancient", "home", 5.0, early),
        (at("2020-01-01"), "extreme", "home", 1e12, early),
        (at("2020-01-01"), "extreme", "health_fitness", 1e-6, early),
        *((at(f"2022-0{i}-01"), "extreme", "home", 1.0, early) for i in (1, 2, 3)),
        (at("2020-05-02"), "loses index", "home", 5.0, early),
        (at("2020-04-02"), "loses index", "health_fitness", 5.0, late),
        (at("2024-08-02"), "newcomer", "travel", 5.0, at("2025-01-01")),
        (at("2021-01-02"), "utility", "water", 5.0, early),
    ]


def _generate_prices(rng: random.Random) -> list[tuple]:
    invalid_prices = {
        ("Groceries", "2018-01"): 0.0,
        ("Gas & Transport", "2020-07"): math.nan,
        ("Restaurants & Dining", "2022-09"): math.inf,
        ("Health & Fitness", "2020-04"): -1.0,
        ("Health & Fitness", "2020-05"): -1.0,
        ("Other", "2022-02"): 0.0,
    }
    rows = []
    for series, bucket in {
        **SERIES_TO_BUCKET,
        "POWER": "Energy",
        "LOWER": "other",
    }.items():
        for offset in range(82):
            dt = month("2018-01", offset)
            trend = 200 + offset * len(bucket) / 20
            season = 3 * math.sin(offset / 1.91)
            value = round(trend + season + rng.random(), 3)
            if dt != month("2021-10"):
                rows.append(
                    (
                        dt,
                        series,
                        bucket,
                        invalid_prices.get((bucket, f"{dt:%Y-%m}"), value),
                    )
                )
    return rows


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    files = {
        ("times.csv", HEADER): [f"{text},1,home,5,Straße Shop," for text in TIMES],
        ("amounts.csv", HEADER): [
            f"2023-04-01,2,travel,{text},Air,t1" for text in AMOUNTS
        ],
        ("quotes ü.csv", HEADER): LINES * 2,
        ("Quotes ü.csv", ',"amt",amt,"a,b",trans_date_trans_time'): [
            "0,1,2,x,2023-05-01"
        ]
        * 2,
        ("no amount.csv", "trans_date_trans_time,AMT, amt"): ["2023-05-01,1,1"],
        ("", ""): ["", "2023-05-01,1"],
    }
    rows = []
    for (name, header), lines in files.items():
        received_at = at("2023-06-01") + timedelta(days=rng.randrange(2))
        rows += [
            (len(rows) + i, name, received_at, header, line)
            for i, line in enumerate(lines)
        ]
    return rows


def body(*series: tuple[str | None, list[tuple]]) -> str:
    """Build a JSON response body from (series ID, [(year, period, value), ...]) pairs."""
    payload = [
        {
            "seriesID": name,
            "data": [dict(zip(("year", "period", "value"), row)) for row in data],
        }
        for name, data in series
    ]
    return json.dumps({"status": "ok", "Results": {"series": payload}}, indent=1)


def _generate_responses(rng: random.Random) -> list[tuple]:
    valid = body(("CUUR0000SA0", [("2023", "M01", "999")]))
    entries = [
        ("2023", "M13", "1"),
        ("2023", "S01", "1"),
        ("2023", "m01", "1"),
        ("2023", "M1", "1"),
        ("23", "M01", "1"),
        ("2023\n", "M01", "1"),
        ("2023", "M01", "-"),
        ("2023", "M01", "NaN"),
        ("2023", "M01", " 1"),
        ("2023", "M01", "1e999"),
        ("2023", "M01", None),
        ("2017", "M12", "5"),
        ("2031", "M01", "5"),
        (2022, "M06", 210.5),
        ("2022", "M07", "-1"),
        ("2018", "M01", "2e2"),
    ]
    responses = [
        (500, valid),
        (400, valid),
        (None, valid),
        (200, None),
        (200, ""),
        (200, "<html></html>"),
        (200, valid[:-1]),
        (200, valid + "x"),
        (200, valid + "]"),
        (200, f"{valid},{valid}"),
        (200, valid.replace('"', "'")),
        (200, valid.replace("Results", "results")),
        (200, f"[{valid}]"),
        (200, "42"),
        (200, "null"),
        (200, '{"Results": []}'),
        (200, '{"Results": {"series": {}}}'),
        (200, '{"a": 1, "a": 2, "Results": {"series": []}}'),
        (
            399,
            " \n"
            + body(("CUUR0000SA0", entries), (None, entries), ("EMPTY", []))
            + "\n",
        ),
        (
            200,
            '{"Results": {"series": [1, null, {"seriesID": "A", "data": {}}, {"seriesID": "B", '
            '"data": [3, null, {"year": "2020", "period": "M02", "value": "2"}]}]}}',
        ),
    ]
    series_ids = [
        *SERIES_TO_BUCKET,
        "CUURX101SA0",
        "CUURX101SAM",
        "CUURSAF11",
        "CUUR0000SAX",
    ]
    years = ["2021", "2023"]
    periods = ["M01", "M04", "M10"]
    for _ in range(80):
        data = [
            (rng.choice(years), rng.choice(periods), rng.choice("1112") * 3)
            for _ in range(5)
        ]
        responses.append(
            (200, body(*((name, data) for name in rng.choices(series_ids, k=6))))
        )
    response_ids = rng.sample(range(1000), len(responses))
    return [
        (
            response_id,
            at("2025-01-01") + timedelta(hours=6 * rng.randrange(30)),
            *response,
        )
        for response_id, response in zip(response_ids, responses)
    ]


def _generate_holders(rng: random.Random) -> list[tuple]:
    areas = ["X101", "X101", "x101", "", "0000", None]
    households = [1, 1, 2, None]
    timestamps = [at("2020-01-01"), at("2021-01-01")]
    return [
        (
            i,
            card,
            rng.choice(households),
            rng.choice(areas),
            None,
            None,
            rng.choice(timestamps),
        )
        for i, card in enumerate([*CARDS[1:], "idle", "unpriced", "ancient"] * 3)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    rows = [
        (
            request_id,
            rng.choice([*CARDS, None, "unknown", "unpriced"]),
            rng.choice([*BUCKETS, *BUCKETS, None, "(none)", "Other ", "Travel"]),
            rng.choice([-50, -7, 20, 50] * 3 + [None, 0, 51, -(2**31)]),
            datetime.combine(
                month("2019-01", rng.randrange(80)), time(rng.choice([0, 23]))
            ),
        )
        for request_id in range(300)
    ]
    return rows + rng.choices(rows, k=100)


def build_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for all seven input tables."""
    rng = random.Random(11)
    return {
        "transactions_raw": _generate_transactions(rng),
        "cpi_series": _generate_prices(rng),
        "export_lines": _generate_export_lines(rng),
        "price_responses": _generate_responses(rng),
        "card_holders": _generate_holders(rng),
        "shock_requests": _generate_requests(rng),
        "bucket_overrides": [
            ("travel", "Other"),
            ("HOME", "Groceries"),
            ("utilities", "Energy"),
            ("water", "Unpriced"),
        ],
    }
