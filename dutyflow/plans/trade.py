"""Where imports come from and how they develop, from the cleaned extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dutyflow.functions.values import sum_or_zero
from dutyflow.operators.joins import broadcast_if_small
from dutyflow.plans.cleaning import CLEAN_LINES_CTE, clean_import_lines
from dutyflow.plans.profiling import SUSPECT_VALUE_LINES_SQL, suspect_value_lines
from dutyflow.sources.tables import DUTIES, ORIGIN, VALUE, read_table

LEVELS = {0: "country", 3: "continent", 7: "all"}  # by the grouping columns that a level leaves out


def share_report(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Lines, value, duties and share of the whole value for the whole table, each continent and each
    country of origin, added up in one pass.

    Codes that the lookup lacks count under a NULL continent. The row for all lines is always there."""
    names = countries.select(F.col("iso3").alias(ORIGIN), "country_name", "continent")
    placed = lines.select(ORIGIN, VALUE, DUTIES, F.lit(1).alias("counts")).join(broadcast_if_small(names), ORIGIN, "left")
    # a line that counts for nothing keeps the total of an empty table
    nothing = lines.sparkSession.range(1).select(F.lit(0).alias("counts"))
    by = ["continent", ORIGIN, "country_name"]
    totals = (
        placed.unionByName(nothing, allowMissingColumns=True)
        .groupingSets([by, ["continent"], []], *by)
        .agg(
            F.grouping_id().alias("left_out"),
            F.sum("counts").alias("lines"),
            sum_or_zero(VALUE).alias("value_total"),
            sum_or_zero(DUTIES).alias("duties_total"),
        )
        .where("lines > 0 OR left_out = 7")
    )
    level = F.element_at(F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair]), F.col("left_out").cast("int"))
    # a row for each code at most, so one task may see them all
    whole = F.max(F.when(F.col("left_out") == 7, F.col("value_total"))).over(Window.partitionBy())
    return totals.select(
        level.alias("level"),
        *by,
        "lines",
        "value_total",
        "duties_total",
        F.when(whole != 0, F.col("value_total") / whole).alias("value_share"),
    )


def continent_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where imports come from: the whole extract, each continent and each country."""
    return share_report(clean_import_lines(spark, tables_dir), read_table(spark, tables_dir, "countries"))


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Per country of origin and month of declaration: lines, value, growth on the calendar month before
    and the value of the year so far. Lines without a country or a date are left out."""
    dated = lines.where(F.col(ORIGIN).isNotNull() & F.col("entry_date").isNotNull())
    monthly = dated.groupBy(ORIGIN, F.trunc("entry_date", "month").alias("month")).agg(
        F.count("*").alias("lines"), sum_or_zero(VALUE).alias("value_total")
    )
    months = Window.partitionBy(ORIGIN).orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    before = F.when(follows, F.lag("value_total").over(months))
    this_year = Window.partitionBy(ORIGIN, F.year("month")).orderBy("month")
    return monthly.select(
        ORIGIN,
        "month",
        "lines",
        "value_total",
        F.when(before != 0, F.col("value_total") / before).alias("growth"),
        F.sum("value_total").over(this_year).alias("year_to_date"),
    )


def origin_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How imports from each country develop from month to month."""
    return monthly_trend(clean_import_lines(spark, tables_dir))


def tariff_chapter(hs_code: Column) -> Column:
    """The two digits that a tariff code starts with; NULL if it doesn't start so."""
    return F.when(hs_code.rlike(r"\A[0-9]{2}"), F.substring(hs_code, 1, 2))


def duty_rates(lines: DataFrame) -> DataFrame:
    """Per tariff chapter and country of origin: lines, value, duties, and duties per peso of value, beside
    the rate of the whole chapter.

    Lines lacking a value, duties or a chapter are left out. Those without a country count for their
    chapter only. Rates are those of the totals, so large lines weigh more; without value they are NULL."""
    rated = lines.select(tariff_chapter(F.col("hs_code")).alias("chapter"), ORIGIN, VALUE, DUTIES).dropna(subset=["chapter", VALUE, DUTIES])
    totals = rated.groupBy("chapter", ORIGIN).agg(
        F.count("*").alias("lines"), F.sum(VALUE).alias("value_total"), F.sum(DUTIES).alias("duties_total")
    )
    # a chapter has a row per country by now
    value, duties = (F.sum(c).over(Window.partitionBy("chapter")) for c in ("value_total", "duties_total"))
    return totals.select(
        "*",
        F.when(F.col("value_total") != 0, F.col("duties_total") / F.col("value_total")).alias("duty_rate"),
        F.when(value != 0, duties / value).alias("chapter_rate"),
    ).where(F.col(ORIGIN).isNotNull())


def chapter_duty_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duties and taxes per peso of dutiable value, by tariff chapter and country of origin."""
    return duty_rates(clean_import_lines(spark, tables_dir))


def origin_dependence(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Per tariff chapter: the number of countries that its goods come from, the country with the largest
    share of the value, and the concentration, which is the sum of all squared shares.

    Only lines with a positive value, a chapter and a country of the lookup count. On a tie the first
    country by code is named."""
    valued = lines.select(tariff_chapter(F.col("hs_code")).alias("chapter"), ORIGIN, VALUE).where(F.col("chapter").isNotNull() & (F.col(VALUE) > 0))
    known = valued.groupBy("chapter", ORIGIN).agg(F.sum(VALUE).alias("value")).join(
        countries.select(F.col("iso3").alias(ORIGIN)), ORIGIN, "left_semi"
    )
    share = F.col("value") / F.sum("value").over(Window.partitionBy("chapter"))
    top = F.min(F.struct((-F.col("share")).alias("less"), F.col(ORIGIN).alias("origin")))
    return (
        known.withColumn("share", share)
        .groupBy("chapter")
        .agg(
            F.count("*").alias("origins"),
            F.sum("value").alias("value_total"),
            top.alias("top"),
            F.sum(F.col("share") * F.col("share")).alias("concentration"),
        )
        .select("chapter", "origins", "value_total", F.col("top.origin").alias("top_origin"), (-F.col("top.less")).alias("top_share"), "concentration")
    )


def plausible_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned extract without the lines whose value is suspect, as one absurd amount would outweigh
    all others."""
    suspect = suspect_value_lines(spark, tables_dir).select("row_no")
    return clean_import_lines(spark, tables_dir).join(suspect, "row_no", "left_anti")


def chapter_origin_dependence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which kinds of goods come from few countries."""
    return origin_dependence(plausible_lines(spark, tables_dir), read_table(spark, tables_dir, "countries"))


# The same reports in DuckDB's dialect.
CONTINENT_SHARE_REPORT_SQL = f"""
WITH {CLEAN_LINES_CTE},
placed AS (
  SELECT clean.*, country_name, continent FROM clean LEFT JOIN countries ON iso3 = countryorigin_iso3
),
levels AS (
  SELECT 'country' AS level, continent, countryorigin_iso3, country_name, count(*) AS lines,
         coalesce(sum(dutiablevaluephp), 0) AS value_total, coalesce(sum(dutiestaxes), 0) AS duties_total
  FROM placed GROUP BY 2, 3, 4
  UNION ALL
  SELECT 'continent', continent, NULL, NULL, count(*), coalesce(sum(dutiablevaluephp), 0), coalesce(sum(dutiestaxes), 0)
  FROM placed GROUP BY 2
  UNION ALL
  SELECT 'all', NULL, NULL, NULL, count(*), coalesce(sum(dutiablevaluephp), 0), coalesce(sum(dutiestaxes), 0) FROM placed
)
SELECT *, value_total / nullif((SELECT value_total FROM levels WHERE level = 'all'), 0) AS value_share FROM levels
"""

ORIGIN_MONTHLY_TREND_SQL = f"""
WITH {CLEAN_LINES_CTE},
monthly AS (
  SELECT countryorigin_iso3, CAST(date_trunc('month', entry_date) AS DATE) AS month, count(*) AS lines,
         coalesce(sum(dutiablevaluephp), 0) AS value_total
  FROM clean WHERE countryorigin_iso3 IS NOT NULL AND entry_date IS NOT NULL GROUP BY 1, 2
)
SELECT m.countryorigin_iso3, m.month, m.lines, m.value_total,
       m.value_total / nullif(before.value_total, 0) AS growth,
       (SELECT sum(y.value_total) FROM monthly y
        WHERE y.countryorigin_iso3 = m.countryorigin_iso3 AND year(y.month) = year(m.month) AND y.month <= m.month) AS year_to_date
FROM monthly m LEFT JOIN monthly before
  ON before.countryorigin_iso3 = m.countryorigin_iso3 AND before.month = m.month - INTERVAL 1 MONTH
"""

CHAPTER_DUTY_RATES_SQL = f"""
WITH {CLEAN_LINES_CTE},
rated AS (
  SELECT hs_code[1:2] AS chapter, * FROM clean
  WHERE regexp_matches(hs_code, '^[0-9][0-9]') AND dutiablevaluephp IS NOT NULL AND dutiestaxes IS NOT NULL
),
chapters AS (
  SELECT chapter, sum(dutiestaxes) / nullif(sum(dutiablevaluephp), 0) AS chapter_rate FROM rated GROUP BY 1
)
SELECT chapter, countryorigin_iso3, count(*) AS lines, sum(dutiablevaluephp) AS value_total, sum(dutiestaxes) AS duties_total,
       sum(dutiestaxes) / nullif(sum(dutiablevaluephp), 0) AS duty_rate, any_value(chapter_rate) AS chapter_rate
FROM rated JOIN chapters USING (chapter) WHERE countryorigin_iso3 IS NOT NULL GROUP BY 1, 2
"""

CHAPTER_ORIGIN_DEPENDENCE_SQL = f"""
WITH {CLEAN_LINES_CTE},
suspect AS ({SUSPECT_VALUE_LINES_SQL}),
totals AS (
  SELECT hs_code[1:2] AS chapter, countryorigin_iso3 AS origin, sum(dutiablevaluephp) AS value FROM clean
  WHERE regexp_matches(hs_code, '^[0-9][0-9]') AND dutiablevaluephp > 0 AND row_no NOT IN (SELECT row_no FROM suspect)
    AND countryorigin_iso3 IN (SELECT iso3 FROM countries)
  GROUP BY 1, 2
),
shares AS (SELECT *, value / sum(value) OVER (PARTITION BY chapter) AS share FROM totals)
SELECT chapter, count(*) AS origins, sum(value) AS value_total, first(origin ORDER BY share DESC, origin) AS top_origin,
       max(share) AS top_share, sum(share * share) AS concentration
FROM shares GROUP BY 1
"""
