"""A plain-Python reading of raw CSV bodies, record by record, used to check the Spark parser."""

from __future__ import annotations

import csv
import io
import re

from dutyflow.functions.missing import MISSING_TOKENS
from dutyflow.sources.entry_files import DECIMAL_FIELDS, ENTRY_FILE_HEADER, INTEGER_FIELDS

INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_body(body: bytes) -> tuple[bool, list[list[str]]]:
    """(header is the expected one, data records as lists of field texts)."""
    records = [r for r in csv.reader(io.StringIO(body.decode("latin-1"), newline="")) if r != []]
    if not records:
        return False, []
    return records[0] == ENTRY_FILE_HEADER, records[1:]


def typed(record: list[str]) -> tuple[str | None, list]:
    """(quarantine reason or None, the 14 typed values)."""
    if len(record) > len(ENTRY_FILE_HEADER):
        return "too_many_fields", []
    padded = record + [None] * (len(ENTRY_FILE_HEADER) - len(record))
    values = [None if v is None or v in MISSING_TOKENS else v for v in padded]
    out = []
    for name, v in zip(ENTRY_FILE_HEADER, values):
        if v is not None and name in INTEGER_FIELDS:
            if not INT_RE.fullmatch(v) or not -(2**63) <= int(v) < 2**63:
                return f"bad_{name}", []
            v = int(v)
        elif v is not None and name in DECIMAL_FIELDS:
            if not DEC_RE.fullmatch(v):
                return f"bad_{name}", []
            v = float(v)
        out.append(v)
    return None, out


def scan_rows(files: list[tuple[int, bytes]]) -> list[tuple]:
    rows = []
    for file_id, body in files:
        ok, records = parse_body(body)
        if not ok:
            continue
        for i, r in enumerate(records):
            if len(r) <= len(ENTRY_FILE_HEADER):
                rows.append((file_id, i, *(r + [None] * (len(ENTRY_FILE_HEADER) - len(r)))))
    return rows


def ingest_rows(files: list[tuple[int, bytes]]) -> tuple[list[tuple], dict[int, tuple[int, int]]]:
    """Loaded rows, and per file (records, loaded)."""
    rows, summary = [], {}
    for file_id, body in files:
        ok, records = parse_body(body)
        loaded = 0
        if ok:
            for i, r in enumerate(records):
                reason, values = typed(r)
                if reason is None:
                    rows.append((file_id, i, *values))
                    loaded += 1
        summary[file_id] = (len(records), loaded)
    return rows, summary
