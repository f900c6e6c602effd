"""Account numbers, local phones, national ids and secrets. All numbers and secrets are made up for the test."""

from __future__ import annotations

import pytest

from dutyflow.llm.personal_data import with_spans

CASES = [
    ("pay to GB82 WEST 1234 5698 7654 32 today", {("iban", "GB82 WEST 1234 5698 7654 32")}),
    ("pay to DE89370400440532013000.", {("iban", "DE89370400440532013000")}),
    ("pay to DE88370400440532013000.", set()),  # fails mod-97
    ("call me: 555-123-4567", {("local_phone", "555-123-4567")}),
    ("part 555-123-4567 is in stock", set()),  # no word about phones nearby
    ("her SSN is 123-45-6789", {("national_id", "123-45-6789")}),
    ("order 123-45-6789", set()),
    ("her SSN is 000-45-6789", set()),
    ("😀 password = abc123def456ghi", {("secret", "abc123def456ghi")}),
    ("the build abc123def456ghi", set()),
    ("", set()),
]


@pytest.fixture(scope="module")
def found(spark):
    rows = spark.createDataFrame(list(enumerate(text for text, _ in CASES)), "id int, text string")
    return {row.id: row.spans for row in with_spans(rows).collect()}


@pytest.mark.parametrize("at", range(len(CASES)))
def test_added_kinds(found, at):
    text, want = CASES[at]
    assert {(span.kind, text[span.start : span.end]) for span in found[at]} == want
