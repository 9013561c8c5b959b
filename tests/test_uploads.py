"""CSV upload validation against Python's csv module applied line by line."""

import csv
import io
import os
import re

import pytest

from choicelab.operators import uploads as up
from choicelab.sources.tables import read_table

DATE = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})?$")


def brute_force(lines):
    """Expected (row_number -> has_error) and acceptance of one upload, row by row."""
    lines = sorted(lines)
    header = next(csv.reader([lines[0][1].rstrip("\r").lstrip("﻿")]))
    out, n = {}, 1
    for _, text in lines[1:]:
        text = text.rstrip("\r")
        if not text.strip():
            continue
        n += 1
        values = next(csv.reader(io.StringIO(text)))
        if len(values) != len(header):
            out[n] = True
            continue
        row = dict(zip(header, values))
        out[n] = not row.get("entity_id", "") or not DATE.match(row.get("signup_date", ""))
    return out, bool(out) and not any(out.values())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_upload_validation_matches_csv_module(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    uploads = read_table(spark, data_dir, "lead_uploads")
    by_upload = {}
    for r in uploads.collect():
        by_upload.setdefault(r.upload_id, []).append((r.line_no, r.line))
    checked = up.validate(uploads).collect()
    got = {}
    for r in checked:
        got.setdefault(r.upload_id, {})[r.row_number] = r.error is not None
    verdicts = {r.upload_id: r.accepted for r in up.upload_verdicts(uploads, up.validate(uploads)).collect()}
    for upload_id, lines in by_upload.items():
        want_rows, want_ok = brute_force(lines)
        assert got.get(upload_id, {}) == want_rows, upload_id
        assert verdicts[upload_id] == want_ok, upload_id


def test_quoted_commas_and_header_order(spark):
    # Made-up upload lines for the test.
    lines = [(7, 1, "role,entity_id,company,signup_date"),
             (7, 2, 'CTO,lead_1,"Acme, Inc",2026-01-02\r'),
             (7, 3, ""),
             (7, 4, 'PM,lead_2,"Say ""hi""",')]
    df = spark.createDataFrame(lines, "upload_id long, line_no int, line string")
    rows = {r.row_number: r for r in up.validate(df).collect()}
    assert rows[2].company == "Acme, Inc" and rows[2].signup_date == "2026-01-02" and rows[2].error is None
    assert rows[3].company == 'Say "hi"' and rows[3].role == "PM" and rows[3].upload_accepted


def test_last_of_equal_header_names_counts(spark):
    # Made-up upload with a column named twice; another without entity_id.
    lines = [(1, 1, "entity_id,company,company"), (1, 2, "lead_1,First,Last"), (2, 1, "company"), (2, 2, "Acme")]
    rows = {r.upload_id: r for r in up.validate(spark.createDataFrame(lines, "upload_id long, line_no int, line string")).collect()}
    assert (rows[1].company, rows[1].role, rows[1].request_email, rows[1].error) == ("Last", "", None, None)
    assert rows[2].entity_id == "" and not rows[2].upload_accepted
