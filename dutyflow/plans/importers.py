"""Importers under all spellings of their names, and what they pay compared with others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.functions.values import sum_or_zero
from dutyflow.operators.joins import broadcast_if_small
from dutyflow.operators.medians import group_medians
from dutyflow.plans.cleaning import CLEAN_LINES_CTE
from dutyflow.plans.profiling import SUSPECT_VALUE_LINES_SQL
from dutyflow.plans.trade import plausible_lines, tariff_chapter
from dutyflow.sources.tables import DUTIES, VALUE, import_entries

NAME = "importer_name"


def name_key(name: Column) -> Column:
    """What the spellings of a name have in common: its letters and digits in capitals. A name without
    any stands for itself."""
    core = F.upper(F.regexp_replace(name, r"[^\p{L}\p{N}]+", ""))
    return F.when(core != "", core).otherwise(name)


def name_groups(lines: DataFrame) -> DataFrame:
    """Each importer name with the name that most lines of this importer carry, and the importer's number
    of spellings, lines and value. On a tie the first name in binary order stands for all.

    Lines are counted per name first, so an importer with very many lines costs a row per partition."""
    names = lines.where(F.col(NAME).isNotNull()).groupBy(NAME).agg(F.count("*").alias("lines"), sum_or_zero(VALUE).alias("value"))
    keyed = names.withColumn("key", name_key(F.col(NAME)))
    importers = keyed.groupBy("key").agg(
        F.min(F.struct((-F.col("lines")).alias("fewer"), F.col(NAME).alias("name"))).alias("usual"),
        F.count("*").alias("spellings"),
        F.sum("lines").alias("importer_lines"),
        F.sum("value").alias("importer_value"),
    )
    return keyed.join(importers, "key").select(
        NAME, F.col("usual.name").alias("importer"), "lines", "spellings", "importer_lines", "importer_value"
    )


def importer_name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The different spellings of each importer's name in the extract."""
    return name_groups(import_entries(spark, tables_dir))


def duty_audit(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Per importer: the duties it paid against those usual for its goods.

    The usual rate of a tariff chapter is the lower median of duties per peso over its lines. Lines need an
    importer, a chapter, duties and a positive value. ``names`` gives the importer of each name."""
    rated = (
        lines.select(NAME, tariff_chapter(F.col("hs_code")).alias("chapter"), VALUE, DUTIES)
        .dropna()
        .where(F.col(VALUE) > 0)
        .withColumn("rate", F.col(DUTIES) / F.col(VALUE))
    )
    usual = group_medians(rated, "chapter", "rate", "usual_rate")
    declared = rated.groupBy(NAME, "chapter").agg(F.count("*").alias("lines"), F.sum(VALUE).alias("value"), F.sum(DUTIES).alias("duties"))
    audited = declared.join(broadcast_if_small(usual), "chapter").join(names.select(NAME, "importer"), NAME)
    totals = audited.groupBy("importer").agg(
        F.sum("lines").alias("lines"),
        F.sum("value").alias("value_total"),
        F.sum("duties").alias("duties_paid"),
        F.sum(F.col("value") * F.col("usual_rate")).alias("duties_usual"),
    )
    return totals.withColumn("paid_share", F.when(F.col("duties_usual") != 0, F.col("duties_paid") / F.col("duties_usual")))


def importer_duty_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duties paid by each importer against what is usual for the goods it declared."""
    return duty_audit(plausible_lines(spark, tables_dir), importer_name_groups(spark, tables_dir))


# The same reports in DuckDB's dialect.
IMPORTER_NAME_GROUPS_SQL = r"""
WITH names AS (
  SELECT importer_name, count(*) AS lines, sum(CASE WHEN NOT isnan(dutiablevaluephp) THEN dutiablevaluephp END) AS value,
         coalesce(nullif(upper(regexp_replace(importer_name, '[^\p{L}\p{N}]', '', 'g')), ''), importer_name) AS key
  FROM import_entries WHERE importer_name IS NOT NULL GROUP BY 1
)
SELECT importer_name, first_value(importer_name) OVER (PARTITION BY key ORDER BY lines DESC, importer_name) AS importer, lines,
       count(*) OVER (PARTITION BY key) AS spellings, CAST(sum(lines) OVER (PARTITION BY key) AS BIGINT) AS importer_lines,
       coalesce(sum(value) OVER (PARTITION BY key), 0) AS importer_value
FROM names
"""

IMPORTER_DUTY_AUDIT_SQL = f"""
WITH {CLEAN_LINES_CTE},
suspect AS ({SUSPECT_VALUE_LINES_SQL}),
importers AS ({IMPORTER_NAME_GROUPS_SQL}),
rated AS (
  SELECT importer, hs_code[1:2] AS chapter, dutiablevaluephp AS value, dutiestaxes AS duties, dutiestaxes / dutiablevaluephp AS rate
  FROM clean JOIN importers USING (importer_name)
  WHERE regexp_matches(hs_code, '^[0-9][0-9]') AND dutiablevaluephp > 0 AND dutiestaxes IS NOT NULL
    AND row_no NOT IN (SELECT row_no FROM suspect)
),
usual AS (SELECT chapter, quantile_disc(rate, 0.5) AS usual_rate FROM rated GROUP BY 1)
SELECT importer, count(*) AS lines, sum(value) AS value_total, sum(duties) AS duties_paid, sum(value * usual_rate) AS duties_usual,
       sum(duties) / nullif(sum(value * usual_rate), 0) AS paid_share
FROM rated JOIN usual USING (chapter) GROUP BY 1
"""
