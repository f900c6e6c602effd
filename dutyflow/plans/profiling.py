"""First looks at an extract before its figures are trusted: what its columns hold, and which values are
hardly right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType

from dutyflow.functions.values import nan_as_null
from dutyflow.operators.joins import broadcast_if_small
from dutyflow.operators.medians import group_medians
from dutyflow.sources.tables import IMPORT_ENTRY_COLUMNS, ORIGIN, VALUE, import_entries

TOO_HIGH = 1000  # times the median of the same country of origin


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: missing values (NULL or NaN), exact number of different other values, the range
    and mean of numbers, and the longest and the most frequent text, the first in binary order on a tie.

    Every line is turned into one row per column and value, which are counted before they are shuffled,
    so a frequent value costs one row per input partition."""
    number = [f.name for f in df.schema if isinstance(f.dataType, NumericType)]
    text = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    plain = {f.name: nan_as_null(f.name) + F.lit(0.0) if isinstance(f.dataType, DoubleType) else F.col(f.name) for f in df.schema}
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value")) for name, value in plain.items()])
    counts = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    present = F.col("value").isNotNull()
    is_text = F.col("column_name").isin(text)
    top = F.min(F.when(present & is_text, F.struct((-F.col("n")).alias("less"), "value")))
    found = counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("missing"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(is_text, F.length("value"))).alias("max_length"),
        top.alias("top"),
    )
    ranges = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(measure(plain[name]).cast("double").alias(label) for label, measure in (("minimum", F.min), ("maximum", F.max), ("mean", F.avg))),
        )
        for name in number
    ]
    spans = df.agg(F.array(*ranges).alias("ranges")).select(F.inline("ranges"))  # a row for each column
    return found.join(F.broadcast(spans), "column_name", "left").select(
        "column_name",
        "missing",
        "distinct_values",
        "minimum",
        "maximum",
        "mean",
        "max_length",
        F.col("top.value").alias("top_value"),
        (-F.col("top.less")).alias("top_lines"),
    )


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each column of the extract holds."""
    return profile_columns(import_entries(spark, tables_dir).select(*IMPORT_ENTRY_COLUMNS))


def suspect_values(lines: DataFrame, factor: int = TOO_HIGH) -> DataFrame:
    """The lines whose value is negative, or more than ``factor`` times the median of their country of
    origin, with that median and the reason."""
    valued = lines.select("row_no", ORIGIN, nan_as_null(VALUE).alias(VALUE)).where(F.col(VALUE).isNotNull())
    medians = group_medians(valued, ORIGIN, VALUE, "group_median").withColumnRenamed(ORIGIN, "group")
    judged = valued.join(broadcast_if_small(medians), F.col(ORIGIN).eqNullSafe(F.col("group"))).drop("group")
    too_high = (F.col("group_median") > 0) & (F.col(VALUE) > factor * F.col("group_median"))
    reason = F.when(F.col(VALUE) < 0, F.lit("negative")).when(too_high, F.lit("too_high"))
    return judged.withColumn("reason", reason).where(F.col("reason").isNotNull())


def suspect_value_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the extract whose dutiable value is hardly right."""
    return suspect_values(import_entries(spark, tables_dir))


# The suspect lines in DuckDB's dialect.
SUSPECT_VALUE_LINES_SQL = """
WITH valued AS (
  SELECT row_no, countryorigin_iso3, dutiablevaluephp FROM import_entries WHERE NOT isnan(dutiablevaluephp)
),
medians AS (
  SELECT countryorigin_iso3 AS origin, quantile_disc(dutiablevaluephp, 0.5) AS group_median FROM valued GROUP BY 1
)
SELECT valued.*, group_median, CASE WHEN dutiablevaluephp < 0 THEN 'negative' ELSE 'too_high' END AS reason
FROM valued JOIN medians ON origin IS NOT DISTINCT FROM countryorigin_iso3
WHERE dutiablevaluephp < 0 OR (group_median > 0 AND dutiablevaluephp > 1000 * group_median)
"""


def _column_profile_sql() -> str:
    """One SELECT per column, in DuckDB's dialect."""
    numbers = {"row_no", "item_no", "dutiablevaluephp", "dutiestaxes", "gross_mass_kg", "exchange_rate"}
    selects = []
    for name in IMPORT_ENTRY_COLUMNS:
        value = f"CASE WHEN NOT isnan(CAST({name} AS DOUBLE)) THEN {name} END" if name in numbers else name
        spans = f"min({value}), max({value}), avg({value})" if name in numbers else "NULL, NULL, NULL"
        texts = "NULL, NULL, NULL"
        if name not in numbers and name != "loaded_at":
            top = f"FROM import_entries WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1"
            texts = f"CAST(max(length({name})) AS INTEGER), (SELECT {name} {top}), (SELECT count(*) {top})"
        selects.append(f"SELECT '{name}', count(*) - count({value}), count(DISTINCT {value}), {spans}, {texts} FROM import_entries")
    columns = "column_name, missing, distinct_values, minimum, maximum, mean, max_length, top_value, top_lines"
    return f"WITH profile({columns}) AS ({' UNION ALL '.join(selects)}) SELECT * FROM profile"


COLUMN_PROFILE_SQL = _column_profile_sql()
