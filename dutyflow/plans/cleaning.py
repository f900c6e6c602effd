"""Makes the extract fit for analysis: repeated lines once, codes and dates in one form, NaN as NULL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.functions.values import nan_as_null
from dutyflow.operators.lineage import materialize
from dutyflow.sources.tables import IMPORT_ENTRY_COLUMNS, POSITION, import_entries

COUNTRY_CODES = ["countryorigin_iso3", "countryexport_iso3"]
AMOUNTS = ["dutiablevaluephp", "dutiestaxes", "gross_mass_kg", "exchange_rate"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """The lines that differ in a column other than ``row_no``, each with its smallest ``row_no``.

    NULL equals NULL and NaN equals NaN. Copies collapse before the shuffle, so a much-repeated line
    costs one row per input partition."""
    values = [c for c in lines.columns if c != POSITION]
    return lines.groupBy(*values).agg(F.min(POSITION).alias(POSITION)).select(*lines.columns)


def country_code(code: Column) -> Column:
    """A country code without the spaces around it, in capitals; NULL if nothing is left."""
    trimmed = F.translate(F.btrim(code, F.lit(" ")), ascii_lowercase, ascii_uppercase)
    return F.when(trimmed != "", trimmed)


def declared_date(text: Column) -> Column:
    """The day that a text writes as YYYY-MM-DD or MM/DD/YYYY; NULL for any other text and for days that
    the calendar lacks."""
    iso = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text).when(
        text.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
        F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2)),
    )
    return F.when(~iso.startswith("0000"), iso).try_cast("date")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Declaration lines with repeats removed, then country codes, tariff codes and dates in one form and
    NaN as NULL. Lines that become equal only through this all stay."""
    changed = {
        **{name: country_code(F.col(name)) for name in COUNTRY_CODES},
        **{name: nan_as_null(name) for name in AMOUNTS},
        "hs_code": F.replace("hs_code", F.lit(".")),
        "entry_date": declared_date(F.col("entry_date")),
    }
    return distinct_lines(lines).withColumns(changed)


def clean_import_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned extract, written once as a table that further jobs read."""
    return materialize(clean_lines(import_entries(spark, tables_dir).select(*IMPORT_ENTRY_COLUMNS)), "clean-lines")


# The cleaned extract in DuckDB's dialect, also as the CTE ``clean`` of other statements.
CLEAN_LINES_CTE = """
clean AS (
  SELECT row_no, entry_no, item_no,
         CASE WHEN regexp_full_match(entry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND entry_date NOT LIKE '0000%'
              THEN TRY_CAST(entry_date AS DATE)
              WHEN regexp_full_match(entry_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND entry_date NOT LIKE '%0000'
              THEN TRY_CAST(entry_date[7:10] || '-' || entry_date[1:2] || '-' || entry_date[4:5] AS DATE)
         END AS entry_date,
         loaded_at, port_code, replace(hs_code, '.', '') AS hs_code, goods_description,
         nullif(upper(trim(countryorigin_iso3, ' ')), '') AS countryorigin_iso3,
         nullif(upper(trim(countryexport_iso3, ' ')), '') AS countryexport_iso3,
         importer_name,
         CASE WHEN NOT isnan(dutiablevaluephp) THEN dutiablevaluephp END AS dutiablevaluephp,
         CASE WHEN NOT isnan(dutiestaxes) THEN dutiestaxes END AS dutiestaxes,
         CASE WHEN NOT isnan(gross_mass_kg) THEN gross_mass_kg END AS gross_mass_kg,
         currency,
         CASE WHEN NOT isnan(exchange_rate) THEN exchange_rate END AS exchange_rate
  FROM (SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM import_entries GROUP BY ALL)
)"""

CLEAN_IMPORT_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean"
