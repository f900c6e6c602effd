"""Missing-value tokens of raw CSV text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 texts that the usual CSV readers treat as a missing value, compared exactly and
# case-sensitively: the empty string, #N/A, #N/A N/A, #NA, -1.#IND, -1.#QNAN, -NaN, -nan,
# 1.#IND, 1.#QNAN, <NA>, N/A, NA, NULL, NaN, None, n/a, nan, null.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_missing(c: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL where the text equals one of ``tokens`` exactly; otherwise the text unchanged."""
    return F.when(~c.isin(*tokens), c)
