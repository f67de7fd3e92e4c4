"""Tests for bronze file ingestion, using Python's CSV reader as the reference."""

import csv
import hashlib
import json
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ordermill.queries import landing
from ordermill.sources.tables import scan_table
from tests.comparison import assert_same_rows
from tests.samples import HEADER, SAMPLE_LINES, bronze, to_csv_text


def read_json_lines(directory):
    return [
        json.loads(line)
        for part in Path(directory).glob("part-*")
        for line in part.read_text().splitlines()
    ]


def parse_decimal(value):
    numeric_match = value and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", value, re.ASCII | re.IGNORECASE
    )
    return Decimal(value) if numeric_match else None


def parse_timestamp(value):
    try:
        return datetime.strptime((value or "").replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def accepted_files(data_dir):
    deliveries = pq.read_table(f"{data_dir}/extract_files.parquet").to_pylist()
    first_complete_by_name = {}
    for delivery in sorted(
        deliveries, key=lambda row: (row["received_at"], row["delivery_id"])
    ):
        text = delivery["file_text"] or ""
        min_bytes = delivery["min_bytes"]
        if len(text.encode()) >= (40_000_000 if min_bytes is None else min_bytes):
            first_complete_by_name.setdefault(
                delivery["file_name"], (delivery["source_sheet"], text)
            )
    return first_complete_by_name


def parse_extract_rows(file_name, sheet, text):
    header, *body = re.split("\r?\n", text)
    for record in csv.DictReader(filter(None, body), next(csv.reader([header]))):
        raw_values = (record.get(key) or None for key in HEADER.split(","))
        (
            invoice,
            stock_code,
            description,
            quantity,
            timestamp,
            price,
            customer,
            country,
        ) = raw_values
        quantity, price = (
            None if parse_decimal(value) is None else float(value)
            for value in (quantity, price)
        )
        customer = parse_decimal(customer)
        customer = int(customer) if customer is not None and customer % 1 == 0 else None
        lineage = sheet, file_name, hashlib.sha256(text.encode()).hexdigest()
        yield (
            invoice,
            stock_code,
            description,
            quantity,
            parse_timestamp(timestamp),
            price,
            customer,
            country,
            *lineage,
        )


@pytest.mark.parametrize("inputs", ["typical_dir", "awkward_dir"])
def test_bronze_and_manifest_cover_accepted_files_exactly_once(
    spark, request, tmp_path, inputs
):
    data_dir = request.getfixturevalue(inputs)
    loaded_files = accepted_files(data_dir)
    expected = [
        row
        for name, (sheet, text) in loaded_files.items()
        for row in parse_extract_rows(name, sheet, text)
    ]
    assert_same_rows(
        landing.bronze_ingest(spark, data_dir, str(tmp_path)).drop("loaded_at"),
        expected,
    )

    manifest_df = landing.bronze_load_manifest(spark, data_dir, str(tmp_path))
    bronze_df = scan_table(spark, str(tmp_path), "bronze_lines")
    [(loaded_at, rows_after_rerun)] = bronze_df.groupBy("loaded_at").count().collect()
    part_files = list((tmp_path / "bronze_lines.parquet").glob("part-*.snappy.parquet"))
    rows_per_sheet = Counter(row[8] for row in expected)
    rows_per_file = Counter(row[9] for row in expected)
    load_metadata = (
        len(expected),
        ",".join(bronze_df.columns),
        loaded_at,
        sum(part.stat().st_size for part in part_files),
    )
    assert rows_after_rerun == len(expected)
    assert_same_rows(
        manifest_df,
        [
            (name, sheet, len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
            + (rows_per_file[name], rows_per_sheet[sheet], *load_metadata)
            for name, (sheet, text) in loaded_files.items()
        ],
    )
    manifest_entries = read_json_lines(tmp_path / "load_manifest.json")
    assert {entry["output_name"] for entry in manifest_entries} == {
        "bronze_lines.parquet"
    }


def write_csv(path, lines):
    path.write_text(to_csv_text(lines), encoding="utf-8")


def write_parquet(path, lines):
    columns = dict(zip(HEADER.split(","), zip(*lines)))
    pq.write_table(
        pa.table({name: list(columns[name]) for name in sorted(columns)}), path
    )
