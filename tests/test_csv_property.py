"""The Spark CSV parser against Python's csv module on randomly generated, made-up files."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dutyflow.sources import entry_files as EF
from tests.plain_csv import scan_rows

HEADER = EF.ENTRY_FILE_HEADER

# Field texts mixing the characters that make CSV hard: separators, quotes, line breaks,
# Latin-1 letters, spaces and the missing-value tokens.
field_text = st.one_of(
    st.text(alphabet=st.sampled_from(list('ab ,"\n\r\xd1\xe9-.0123')), max_size=12),
    st.sampled_from(["", "NA", "N/A", "NaN", "null", "#N/A N/A", " NA", "1,234.50", "7", "-1e3"]),
)
record = st.lists(field_text, min_size=1, max_size=14)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    files=st.lists(
        st.tuples(st.lists(record, max_size=6), st.sampled_from(["\n", "\r\n"]), st.booleans(), st.booleans()),
        min_size=1,
        max_size=3,
    )
)
def test_scan_matches_python_csv(spark, files):
    bodies = []
    for i, (records, ending, blank_lines, final_newline) in enumerate(files):
        out = io.StringIO()
        writer = csv.writer(out, lineterminator=ending)
        writer.writerow(HEADER)
        for r in records:
            # a record that is one empty field is written as an empty line, which readers skip
            writer.writerow(r if r != [""] else ['""'])
            if blank_lines:
                out.write(ending)
        text = out.getvalue()
        if not final_newline and text.endswith(ending):
            text = text[: -len(ending)]
        bodies.append((i, text.encode("latin-1")))
    df = spark.createDataFrame([(i, f"f{i}.csv", b) for i, b in bodies], "file_id bigint, file_name string, body binary")
    got = sorted(tuple(r) for r in EF.csv_scan(df).collect())
    want = sorted(tuple(r) for r in scan_rows(bodies))
    assert got == want
