"""Compare CSV and JSON parsing with Python reference parsers on deliberately malformed input."""

import json
import random

from basketindex.operators import exports, responses
from tests.odd_tables import body
from tests.support import assert_same_rows, at, make_df


def parse_csv_strict(line):
    """Parse a CSV line character by character; return its fields, or None if quoting is invalid."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
            fields[-1] += char.strip('"')
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def test_fuzzed_csv_matches_reference_parser(spark):
    rng = random.Random(1)
    header = "trans_date_trans_time,amt,cc_num,category"
    suffixes = {
        "".join(rng.choices('""",,a \\\n', k=rng.randrange(9))) for _ in range(20000)
    }
    rows = [
        (n, "f", None, header, f"2020-01-01,1,{suffix}")
        for n, suffix in enumerate(sorted(suffixes))
    ]

    expected = []
    for line_id, *_, line in rows:
        fields = parse_csv_strict(line)
        if fields and len(fields) <= 4:
            expected.append(
                (line_id, *(field or "nan" for field in [*fields, ""][2:4]))
            )
    valid_lines = exports.get_valid_lines(make_df(spark, "export_lines", rows))
    assert len(expected) > 500
    assert_same_rows(valid_lines.select("line_id", "cc_num", "category"), expected)


JSON_CORRUPTION_TOKENS = [
    *'{}[]",:1x\\ \n\t',
    "'",
    "'a'",
    "'a',",
    "'a': 1,",
    '"year": 1,',
    "null",
    "/**/",
]


def reference_verdict(text):
    try:
        document = json.loads(text)
    except ValueError:
        return "bad_json"
    results = document.get("Results") if isinstance(document, dict) else None
    has_series_list = isinstance(results, dict) and isinstance(
        results.get("series"), list
    )
    return "ok" if has_series_list else "no_results"


def test_fuzzed_json_matches_reference_parser(spark):
    rng = random.Random(2)
    valid_body = json.dumps(
        json.loads(body(("A", [("2020", "M01", "1")] * 2), ("B", [])))
    )
    bodies = {valid_body[:length] for length in range(len(valid_body) + 1)}
    while len(bodies) < 20000:
        offset = rng.randrange(len(valid_body) + 1)
        inserted = "".join(rng.choices(JSON_CORRUPTION_TOKENS, k=rng.randrange(3)))
        bodies.add(
            valid_body[:offset]
            + inserted
            + valid_body[offset + rng.choice([0, 1, 1, 2, 9]) :]
        )

    responses_df = make_df(
        spark, "price_responses", [(0, at("2025-01-01"), 200, text) for text in bodies]
    )
    actual = responses.validate_responses(responses_df).select("body_text", "verdict")
    assert_same_rows(actual, [(text, reference_verdict(text)) for text in bodies])


def test_json_parser_rejects_injected_sentinel_and_tolerates_duplicate_keys(spark):
    series = '{"seriesID": "A", "data": [7, {"year": "2020", "period": "M01", "value": "1"}]}'
    valid_body = f'{{"Results": {{"series": [{series}]}}}}'
    expected = [
        (valid_body + ',{"end_of_body":true}]} junk', "bad_json", 0, 0),
        (valid_body + ',{"seal":""}]} junk', "bad_json", 0, 0),
        (f'{{"a":1,"a":2,"Results":{{"series":[1,{series}]}}}}', "ok", 2, 1),
        ('{"a":1,"a":2,"Results":{"series":7}}', "no_results", 0, 0),
        ('[{"a":1,"a":2}]', "no_results", 0, 0),
    ]
    response_rows = [(0, at("2025-01-01"), 200, row[0]) for row in expected]
    actual = responses.add_response_counts(
        make_df(spark, "price_responses", response_rows)
    )
    assert_same_rows(
        actual["body_text", "verdict", "series_count", "observations"], expected
    )
