"""Raw CSV drops: parse Latin-1 file bodies into declaration rows, with a quarantine.

Each ``entry_files`` row holds one received file (``body``, Latin-1 bytes). Parsing stays in
Spark SQL expressions, so it runs inside whole-stage code generation on the executors that
hold the file; no Python touches the rows:

1. The body is decoded and cut into records with one regular expression that knows quoting:
   a quote at the start of a field opens a quoted section, which may hold commas, line breaks
   and doubled quotes; any other quote is plain text. Records end at LF or CRLF. Blank records
   are dropped; the first record is the header, the others are numbered from 0 (``record_no``).
2. Each record becomes a row and is split into its fields; quoted ones are unquoted and a
   doubled quote reads as one.
3. Missing tokens become NULL, integer and decimal fields are checked against their pattern
   and cast, and a record with too many fields, a value of the wrong type, or a file whose
   header is not the expected one, is quarantined with a reason instead of loaded.

A file's records stay in the task that read the file: CSV with quoted line breaks cannot be
split safely anywhere else than at record boundaries, which only a reader of the whole text
can find.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyflow.functions.missing import MISSING_TOKENS, null_if_missing
from dutyflow.functions.text import BOOLEAN_PATTERN, DECIMAL_PATTERN, FLOAT_PATTERN, INTEGER_PATTERN

# The header every received file starts with: the 14 field names, in file order.
ENTRY_FILE_HEADER: list[str] = [
    "entry_no",
    "item_no",
    "entry_date",
    "port_code",
    "hs_code",
    "goods_description",
    "countryorigin_iso3",
    "countryexport_iso3",
    "importer_name",
    "dutiablevaluephp",
    "dutiestaxes",
    "gross_mass_kg",
    "currency",
    "exchange_rate",
]
HEADER_TEXT = ",".join(ENTRY_FILE_HEADER)
INTEGER_FIELDS = ["item_no"]
DECIMAL_FIELDS = ["dutiablevaluephp", "dutiestaxes", "gross_mass_kg", "exchange_rate"]

# A field: a quote at its very start opens a quoted section, any other quote is plain text.
QUOTED_START = r'"(?:[^"]++|"")*+"?+'
FIELD_PATTERN = rf"(?:{QUOTED_START})?+(?:[^,\r\n]++|\r(?!\n))*+"
# One CSV record and its line ending. Possessive quantifiers keep the match linear and the
# regex engine's recursion shallow on long records.
RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+(?:\r?\n|\z)"
# A line ending at the very end of a record.
RECORD_END_PATTERN = r"(?:\r\n|\n)\z"
# The expected header as the first line that isn't blank.
HEADER_PATTERN = rf"\A(?:\r?\n)*+{HEADER_TEXT}(?:\r?\n|\z)"

REASON_BAD_HEADER = "bad_header"
REASON_TOO_MANY_FIELDS = "too_many_fields"


# Names under which the Latin-1 character set is commonly given, and Spark's name for it.
ENCODING_ALIASES = {"latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1"}


def charset(encoding: str) -> str:
    """Spark's name of a character set, accepting the usual Latin-1 aliases."""
    return ENCODING_ALIASES.get(encoding.lower(), encoding)


def file_records(text: Column) -> Column:
    """The non-blank records of a CSV text, line endings removed, header included."""
    raw = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    stripped = F.transform(raw, lambda r: F.regexp_replace(r, RECORD_END_PATTERN, ""))
    return F.filter(stripped, lambda r: r != F.lit(""))


def record_fields(record: Column) -> Column:
    """The fields of a record as text: a quoted section is unquoted and a doubled quote in it
    reads as one; what follows the section is kept as it is."""

    def unquoted(field: Column) -> Column:
        section = F.regexp_extract(field, r'\A"((?:[^"]++|"")*+)', 1)
        rest = F.regexp_replace(field, rf"\A{QUOTED_START}", "")
        return F.when(field.startswith('"'), F.concat(F.replace(section, F.lit('""'), F.lit('"')), rest)).otherwise(field)

    # with a comma before each field no match is empty
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD_PATTERN})"), 1), unquoted)


def record_text_fields(fields: Column) -> list[Column]:
    """The named text fields of a record; missing trailing ones are NULL."""
    return [F.get(fields, F.lit(i)).alias(name) for i, name in enumerate(ENTRY_FILE_HEADER)]


def rejection(count: Column, text: dict[str, Column]) -> Column:
    """Why a record cannot be loaded (NULL when it can): too many fields, or the first field
    whose value does not fit its type once missing tokens are NULL."""
    reason = F.when(count > F.lit(len(ENTRY_FILE_HEADER)), F.lit(REASON_TOO_MANY_FIELDS))
    for name in INTEGER_FIELDS + DECIMAL_FIELDS:
        value = null_if_missing(text[name])
        pattern = INTEGER_PATTERN if name in INTEGER_FIELDS else DECIMAL_PATTERN
        bad = value.isNotNull() & ~value.rlike(pattern)
        if name in INTEGER_FIELDS:
            bad = bad | (value.isNotNull() & value.try_cast("long").isNull())
        reason = reason.when(bad, F.lit(f"bad_{name}"))
    return reason


def spread_files(entry_files: DataFrame) -> DataFrame:
    """The file rows spread over the cluster's default parallelism when the input has fewer
    splits than that (a few large row groups would otherwise parse in a few tasks). Large
    inputs already have many splits and are left as they are, without a shuffle."""
    spark = entry_files.sparkSession
    target = spark.sparkContext.defaultParallelism
    if entry_files.rdd.getNumPartitions() < target:
        return entry_files.repartition(target, "file_id")
    return entry_files


def _texts(entry_files: DataFrame, encoding: str) -> DataFrame:
    """The files with their decoded ``_text`` and whether it starts with the expected header."""
    decoded = spread_files(entry_files).withColumn("_text", F.decode("body", charset(encoding))).drop("body")
    return decoded.withColumn("_header_ok", F.coalesce(F.col("_text").rlike(HEADER_PATTERN), F.lit(False)))


def _parsed_records(entry_files: DataFrame, encoding: str = "latin-1") -> DataFrame:
    """One row per data record of every file: file_id, record_no, raw text, field count, the
    14 text fields and the quarantine reason (NULL for a loadable record).

    The raw records are exploded first and parsed one by one, so a row never carries its whole
    file. In a file without the expected header, the line in its place is record -1."""
    lines = _texts(entry_files.select("file_id", "body"), encoding).select(
        "file_id", "_header_ok", F.posexplode(file_records(F.col("_text"))).alias("_place", "raw_text")
    )
    data = lines.where((F.col("_place") > 0) | ~F.col("_header_ok"))
    return parsed_lines(data.select("file_id", (F.col("_place") - 1).cast("long").alias("record_no"), "raw_text", "_header_ok"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """The records of ``lines`` (file_id, record_no, raw_text, _header_ok: one record per row)
    parsed and classified like those of whole files. The parse sits in a one-element generator,
    so it runs once per record however many fields read it."""
    parsed = lines.select(
        "file_id",
        "record_no",
        "raw_text",
        "_header_ok",
        F.explode(F.array(record_fields(F.col("raw_text")))).alias("_fields"),
    )
    return _classified(parsed)


def _classified(parsed: DataFrame) -> DataFrame:
    texts = parsed.select(
        "file_id",
        "record_no",
        "raw_text",
        "_header_ok",
        F.size("_fields").alias("_count"),
        *record_text_fields(F.col("_fields")),
    )
    reason = rejection(F.col("_count"), {c: F.col(c) for c in ENTRY_FILE_HEADER})
    return texts.withColumn(
        "reason", F.when(~F.col("_header_ok"), F.lit(REASON_BAD_HEADER)).otherwise(reason)
    )


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Classified records with ``outcome``, typed fields, raw text and reason."""
    return parsed.select(
        F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined")).alias("outcome"),
        "file_id",
        "record_no",
        *typed_fields({c: F.col(c) for c in ENTRY_FILE_HEADER}),
        "raw_text",
        "reason",
    )


def csv_scan(entry_files: DataFrame, encoding: str = "latin-1") -> DataFrame:
    """Every record of every file as 14 text fields, exactly as written (no trimming and no
    missing-token handling; an empty field is the empty string, a missing trailing field NULL).
    Records with more fields than the header, and files without the expected header, are left out."""
    parsed = _parsed_records(entry_files, encoding)
    kept = parsed.where(F.col("_header_ok") & (F.col("_count") <= F.lit(len(ENTRY_FILE_HEADER))))
    return kept.select("file_id", "record_no", *ENTRY_FILE_HEADER)


def normalize_missing(
    text_rows: DataFrame, columns: list[str] | None = None, tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """The text fields (the 14 CSV fields unless ``columns`` says otherwise) with the
    missing-value ``tokens`` turned into NULL; other text unchanged."""
    targets = set(columns or ENTRY_FILE_HEADER)
    return text_rows.select(
        *[null_if_missing(F.col(c), tokens).alias(c) if c in targets else F.col(c) for c in text_rows.columns]
    )


def typed_fields(text: dict[str, Column]) -> list[Column]:
    """The 14 fields typed: missing tokens NULL, item_no bigint, the four amounts double,
    the rest text."""
    out = []
    for name in ENTRY_FILE_HEADER:
        value = null_if_missing(text[name])
        if name in INTEGER_FIELDS:
            value = value.try_cast("long")
        elif name in DECIMAL_FIELDS:
            value = value.try_cast("double")
        out.append(value.alias(name))
    return out


def ingest_with_outcome(entry_files: DataFrame, encoding: str = "latin-1") -> DataFrame:
    """Every data record with ``outcome`` ('loaded' or 'quarantined'), its typed fields, the raw
    record text and the quarantine reason, so one pass can write both tables."""
    return with_outcome(_parsed_records(entry_files, encoding))


def ingest_entry_files(entry_files: DataFrame, encoding: str = "latin-1") -> DataFrame:
    """Typed declaration rows of every well-formed record (resent files included)."""
    return (
        ingest_with_outcome(entry_files, encoding)
        .where(F.col("outcome") == "loaded")
        .select("file_id", "record_no", *ENTRY_FILE_HEADER)
    )


def quarantined_records(entry_files: DataFrame, encoding: str = "latin-1") -> DataFrame:
    """Records set aside: file_id, record_no, raw text and reason."""
    return (
        ingest_with_outcome(entry_files, encoding)
        .where(F.col("outcome") == "quarantined")
        .select("file_id", "record_no", "raw_text", "reason")
    )


def write_ingest(
    entry_files: DataFrame, output_dir: str, mode: str = "errorifexists", encoding: str = "latin-1"
) -> None:
    """Parse every file once and write loaded rows and quarantined records side by side, as
    ``<output_dir>/outcome=loaded`` and ``<output_dir>/outcome=quarantined``."""
    ingest_with_outcome(entry_files, encoding).write.mode(mode).partitionBy("outcome").parquet(output_dir)


def file_ingest_summary(entry_files: DataFrame, encoding: str = "latin-1") -> DataFrame:
    """Per received file: records (non-blank records after the header), rows loaded and
    records quarantined. Counted per file from its own records, without a shuffle."""
    parsed = _texts(entry_files.select("file_id", "file_name", "body"), encoding).select(
        "file_id",
        "file_name",
        "_header_ok",
        F.transform(F.slice(file_records(F.col("_text")), F.lit(2), F.length("_text") + 1), record_fields).alias("_parsed"),
    )

    def loadable(fields: Column) -> Column:
        return rejection(F.size(fields), dict(zip(ENTRY_FILE_HEADER, record_text_fields(fields)))).isNull()

    per_file = parsed.select(
        "file_id",
        "file_name",
        F.coalesce(F.size("_parsed"), F.lit(0)).cast("long").alias("records"),
        F.when(F.col("_header_ok"), F.size(F.filter("_parsed", loadable))).otherwise(F.lit(0)).cast("long").alias("loaded"),
    )
    return per_file.withColumn("quarantined", F.col("records") - F.col("loaded"))


def infer_types(text_rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: the narrowest type that every non-null value fits, in the order
    bigint, double (decimals, inf, infinity), boolean (true/false in any case), string. A
    column without values is double. One aggregation pass over the rows."""
    names = columns or ENTRY_FILE_HEADER
    checks = []
    for name in names:
        c = F.col(name)

        def all_match(pattern: str, c: Column = c) -> Column:
            return F.min(F.when(c.isNull() | c.rlike(pattern), F.lit(1)).otherwise(F.lit(0)))

        checks.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(c).alias("values"),
                all_match(INTEGER_PATTERN).alias("is_int"),
                all_match(FLOAT_PATTERN).alias("is_float"),
                all_match(BOOLEAN_PATTERN).alias("is_bool"),
            ).alias(name)
        )
    flags = text_rows.agg(*checks)
    rows = flags.select(F.explode(F.array(*[F.col(n) for n in names])).alias("f")).select("f.*")
    inferred = (
        F.when(F.col("values") == 0, F.lit("double"))
        .when(F.col("is_int") == 1, F.lit("bigint"))
        .when(F.col("is_float") == 1, F.lit("double"))
        .when(F.col("is_bool") == 1, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return rows.select("column_name", inferred.alias("inferred_type"))


SPARK_TYPES = {"bigint": "long", "double": "double", "boolean": "boolean", "string": "string"}


def apply_inferred_types(text_rows: DataFrame, types: DataFrame) -> DataFrame:
    """``text_rows`` (missing tokens already NULL) with each column cast to its type from
    :func:`infer_types`. The type table has one row per column, so it is read on the driver to
    build the projection; the cast itself runs on the executors.

    A column of whole numbers stays text if one of them is too large for bigint, so that none is lost."""
    chosen = {r["column_name"]: r["inferred_type"] for r in types.collect()}
    whole = [c for c in text_rows.columns if chosen.get(c) == "bigint"]
    if whole:
        too_large = text_rows.agg(*[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("long").isNull()).alias(c) for c in whole])
        chosen |= {c: "string" for c, n in too_large.first().asDict().items() if n}
    return text_rows.select(
        *[
            F.col(c).try_cast(SPARK_TYPES[chosen[c]]).alias(c) if c in chosen else F.col(c)
            for c in text_rows.columns
        ]
    )
