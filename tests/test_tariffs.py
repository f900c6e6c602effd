"""Suggested tariff chapters against the same model in plain Python."""

from __future__ import annotations

from collections import Counter
from math import log

import pytest
import regex

from dutyflow.plans import tariffs
from dutyflow.plans.cleaning import clean_import_lines

COLUMNS = "row_no long, hs_code string, goods_description string"


def plain_suggestions(lines):
    known, open_lines = [], []
    for row_no, code, goods in lines:
        words = [word.upper() for word in regex.findall(r"\p{L}+", goods or "")]
        coded = regex.match("[0-9]{2}", code or "")
        if not coded:
            open_lines.append((row_no, words))
        elif words:
            known.append((coded[0], words))
    uses, sizes, lines_of = {}, Counter(), Counter(chapter for chapter, _ in known)
    for chapter, words in known:
        uses.setdefault(chapter, Counter()).update(words)
        sizes[chapter] += len(words)
    vocabulary = {word for counts in uses.values() for word in counts}
    found = {}
    for row_no, words in open_lines:
        words = [word for word in words if word in vocabulary]
        if words:
            scores = {
                c: log(n / len(known)) + sum(log((uses[c][w] + 1) / (sizes[c] + len(vocabulary))) for w in words)
                for c, n in lines_of.items()
            }
            best = max(scores.values())
            found[row_no] = (min(c for c, score in scores.items() if score >= best - 1e-9), pytest.approx(best), len(words))
    return found


def suggestions(df):
    return {r.row_no: (r.chapter, r.score, r.known_words) for r in tariffs.suggested_chapters(df).collect()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_suggestions_match_a_plain_model(spark, folder, request):
    lines = clean_import_lines(spark, request.getfixturevalue(folder)).select("row_no", "hs_code", "goods_description")
    want = plain_suggestions([tuple(row) for row in lines.collect()])
    assert want and suggestions(lines) == want


def test_odd_descriptions(spark):
    rows = [
        (1, "0101", "live horses"), (2, "02", "Horse-meat, MEAT"), (3, "02", None), (4, "03", "123"), (5, None, "meat meat pie"),
        (6, "x", "HORSES"), (7, None, "pie"), (8, "", None), (9, None, "live meat"), (10, "1", "été"), (11, "04", "Été"),
    ]
    want = plain_suggestions(rows)
    assert set(want) == {5, 6, 9, 10} and suggestions(spark.createDataFrame(rows, COLUMNS)) == want
    assert suggestions(spark.createDataFrame(rows[4:10], COLUMNS)) == {}
