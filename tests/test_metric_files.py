"""Test that metric record validation and parsing match a strict JSON parser."""

import json
import math
import random

from riskloom.operators.frames import create_local_df
from riskloom.queries.tracking import read_metric_files
from riskloom.schema import TABLE_SCHEMAS
from riskloom.sources.metric_files import parse_metric_files
from riskloom.sources.stored import StoredTable
from tests.odd_tables import generate_edge_case_tables

METRIC_RECORD_JSON = '{"model_name": "a\\"b\\\\", "run_id": "7",\n "x": [{"roc_auc": 2}], "roc_auc": -0.5e1, "threshold": Infinity}'


def generate_corrupted_records(count):
    """Yield synthetic fuzz inputs: the sample record with one or two characters inserted, replaced or removed."""
    rng = random.Random(3)
    for _ in range(count):
        text = METRIC_RECORD_JSON
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "", *"{}[]\",:\\' \n0-.e~/"])
                + text[pos + rng.randrange(2) :]
            )
        yield text


def parse_record_strictly(text):
    try:
        record = json.loads(text, parse_int=float)
    except ValueError:
        record = None
    if not isinstance(record, dict) or not all(
        isinstance(record.get(key), str) for key in ("model_name", "run_id")
    ):
        return False, None, None, None, None
    values = (record.get(key) for key in ("roc_auc", "threshold"))
    metrics = (
        value if isinstance(value, float) and not math.isnan(value) else None
        for value in values
    )
    return True, record["model_name"], record["run_id"], *metrics


def test_corrupted_record_parsing_matches_strict_parser(spark):
    bodies = list(generate_corrupted_records(20_000))
    files_df = create_local_df(
        spark,
        [(index, None, body) for index, body in enumerate(bodies)],
        TABLE_SCHEMAS["metric_files"],
    )
    parsed_df = parse_metric_files(files_df).select(
        "body", "is_valid", "model_name", "run_id", "roc_auc", "threshold"
    )
    assert [
        row for row in parsed_df.collect() if row[1:] != parse_record_strictly(row.body)
    ] == []


def test_invalid_records_are_quarantined_with_raw_body(spark, odd_dir, tmp_path):
    read_metric_files(spark, odd_dir, str(tmp_path))
    invalid_bodies = [
        file["body"]
        for file in generate_edge_case_tables()["metric_files"]
        if not parse_record_strictly(file["body"])[0]
    ]
    quarantined = (
        StoredTable(spark, f"{tmp_path}/quarantine/metric_files").read().collect()
    )
    assert sorted(row.body for row in quarantined) == sorted(invalid_bodies)
