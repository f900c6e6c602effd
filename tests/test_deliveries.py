"""Changes that raw files bring and declaration lines that never arrived, against plain readings."""

from __future__ import annotations

import datetime as dt

import pytest

from dutyflow.operators import medians
from dutyflow.plans import deliveries
from dutyflow.sources import entry_files as EF
from dutyflow.sources.tables import import_entries, read_table


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_file_changes_match_a_plain_reading(spark, folder, request):
    tables = request.getfixturevalue(folder)
    files = read_table(spark, tables, "entry_files")
    records = {}
    for row in EF.ingest_entry_files(files).collect():
        if row.entry_no is not None and row.item_no is not None:
            records.setdefault(row.file_id, []).append((row.record_no, (row.entry_no, row.item_no), [row[c] for c in deliveries.VALUES]))
    known, want = {}, {}
    for file in sorted(files.select("file_id", "received_at").collect(), key=lambda f: (f.received_at, f.file_id)):
        held = {line: values for _, line, values in sorted(records.get(file.file_id, []), key=lambda r: r[0])}
        new = sum(line not in known for line in held)
        same = sum(line in known and known[line] == values for line, values in held.items())
        want[file.file_id] = (len(held), new, same, len(held) - new - same)
        known |= held
    got = {r.file_id: (r.lines, r.new_lines, r.unchanged_lines, r.changed_lines) for r in deliveries.file_change_report(spark, tables).collect()}
    assert got == want


def test_return_to_an_older_state_is_a_change(spark):
    day = dt.datetime(2019, 5, 1)
    files = spark.createDataFrame(
        [(1, "a", day), (2, "b", day), (3, "c", day - dt.timedelta(1)), (4, "d", day)], "file_id long, file_name string, received_at timestamp_ntz"
    )
    records = [(3, 0, "E", 1, 5.0), (1, 0, "E", 1, 5.0), (1, 1, "E", 1, None), (2, 0, "E", 1, 5.0), (2, 1, "E", 2, None), (2, 2, None, 1, 1.0)]
    rows = [
        {"file_id": f, "record_no": n, "entry_no": e, "item_no": i} | {c: v if c == "dutiablevaluephp" else None for c in deliveries.VALUES}
        for f, n, e, i, v in records
    ]
    kinds = {"item_no": "long"} | dict.fromkeys(EF.DECIMAL_FIELDS, "double")
    schema = "file_id long, record_no long, " + ", ".join(f"{c} {kinds.get(c, 'string')}" for c in EF.ENTRY_FILE_HEADER)
    got = {r.file_id: tuple(r)[3:] for r in deliveries.file_changes(spark.createDataFrame(rows, schema), files).collect()}
    assert got == {3: (1, 1, 0, 0), 1: (1, 0, 0, 1), 2: (2, 1, 0, 1), 4: (0, 0, 0, 0)}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_missing_items_match_a_plain_reading(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows = import_entries(spark, tables).select("entry_no", "item_no").collect()
    rows += EF.ingest_entry_files(read_table(spark, tables, "entry_files")).select("entry_no", "item_no").collect()
    held = {}
    for entry, item in rows:
        if entry is not None and item is not None and item >= 1:
            held.setdefault(entry, set()).add(item)
    want = {(e, n) for e, items in held.items() if max(items) > len(items) for n in range(1, max(items)) if n not in items}
    got = deliveries.missing_entry_items(spark, tables).collect()
    assert sorted((r.entry_no, n) for r in got for n in range(r.first_missing, r.last_missing + 1)) == sorted(want)
    assert all(r.last_item_no == max(held[r.entry_no]) for r in got)


@pytest.mark.parametrize("block", [2, medians.BLOCK_ROWS])
def test_runs_of_missing_items(spark, monkeypatch, block):
    monkeypatch.setattr(medians, "BLOCK_ROWS", block)
    rows = [("A", 3), ("A", 3), ("A", 4), ("A", 8), ("A", 10), ("B", 1), ("B", 2), ("C", 0), ("C", None), (None, 5), ("D", 2)]
    got = {tuple(r) for r in deliveries.missing_items(spark.createDataFrame(rows, "entry_no string, item_no int")).collect()}
    assert got == {("A", 1, 2, 2, 10), ("A", 5, 7, 3, 10), ("A", 9, 9, 1, 10), ("D", 1, 1, 1, 2)}
