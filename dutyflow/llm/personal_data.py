"""Personal data in text: patterns propose spans, checksums confirm them, nearby words weigh in.

Every kind of finding is one regular expression, a test of the match and a score. Matches are cut
out of the text with ``split``, so their positions follow from the lengths of the pieces between
them. The patterns use possessive quantifiers and look-behinds, which keeps matching linear on long
runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.llm.columns import computed, let, running_totals, text_or_empty, with_row
from dutyflow.sources.tables import read_table

CONTEXT_CHARS = 40
LEAST_SCORE = 0.5
CONTEXT_BONUS = 0.4


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""

    def weight(i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + weight(i)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Whether an account number of capital letters and digits passes the ISO 7064 mod-97 test."""
    moved = F.concat(F.substring(iban, 5, 64), F.substring(iban, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def _valid_ip(match: Column) -> Column:
    return match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2}|)(?:\.|$)){4}$")


@dataclass(frozen=True)
class Kind:
    """A kind of finding. It counts if ``accept(match)`` holds and its score is LEAST_SCORE or more;
    one of the ``context`` words shortly before the match raises the score by CONTEXT_BONUS."""

    name: str
    pattern: str
    accept: Callable[[Column], Column] = lambda match: F.lit(True)
    score: float = 1.0
    context: str = ""


BASE_KINDS: tuple[Kind, ...] = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _valid_ip),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        lambda match: passes_luhn(_digits(match)),
    ),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda match: F.length(_digits(match)).between(9, 15)),
)

MORE_KINDS: tuple[Kind, ...] = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}+"
        r"(?: [A-Z0-9]{1,3}(?![A-Za-z0-9]))?)(?![A-Za-z0-9])",
        lambda match: passes_mod_97(F.replace(match, F.lit(" "))),
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+.(-])(?<!\+[0-9]{1,3}[ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        score=0.3,
        context=r"phone|mobile|call|tel\b|fax|t[ée]l[ée]|telefon",
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        score=0.3,
        context=r"ssn|social security|national id",
    ),
    Kind(
        "secret",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{12,256}+(?![A-Za-z0-9_-])",
        score=0.3,
        context=r"(?:password|passwd|secret|token|api.?key)[\"' ]*[=:][\"' ]*$",
    ),
)
KINDS = BASE_KINDS + MORE_KINDS


def _hits(text: Column, kind: Kind, pieces: Column) -> Column:
    """The matches of a kind between the pieces that ``split`` left, and whether each one counts."""

    def judged(match: Column, i: Column) -> Column:
        counts = kind.accept(match)
        if kind.score < LEAST_SCORE:
            before = F.lower(F.right(F.get(pieces, i), F.lit(CONTEXT_CHARS)))
            counts &= F.lit(kind.score) + F.when(before.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0) >= LEAST_SCORE
        return F.struct(match.alias("match"), counts.alias("counts"))

    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(F.size(pieces) > 1, let(found, lambda matches: F.transform(matches, judged)))


def with_spans(texts: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Adds ``spans``: every counted finding as (start, order, end, kind), sorted, in code points with
    the end exclusive. ``text`` must not be null and is dropped."""
    carried = [c for c in texts.columns if c != "text"]
    cut = texts.select(
        *carried, "text", *(F.split("text", kind.pattern, -1).alias(f"pieces_{i}") for i, kind in enumerate(kinds))
    )
    judged = cut.select(
        *carried,
        *(f"pieces_{i}" for i in range(len(kinds))),
        *(_hits(F.col("text"), kind, F.col(f"pieces_{i}")).alias(f"hits_{i}") for i, kind in enumerate(kinds)),
    )

    def spans(i: int, kind: Kind) -> Column:
        def placed(hits: Column) -> Column:
            # a match ends where its piece and all before it end
            widths = F.zip_with(
                F.slice(F.col(f"pieces_{i}"), F.lit(1), F.size(hits)),
                hits,
                lambda piece, hit: (F.length(piece) + F.length(hit["match"])).cast("long"),
            )
            return F.zip_with(
                running_totals(widths),
                hits,
                lambda end, hit: F.when(
                    hit["counts"],
                    F.struct(
                        (end - F.length(hit["match"])).alias("start"),
                        F.lit(i).alias("order"),
                        end.alias("end"),
                        F.lit(kind.name).alias("kind"),
                    ),
                ),
            )

        nothing = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
        return F.coalesce(F.array_compact(let(F.col(f"hits_{i}"), placed)), nothing)

    return computed(judged, *carried, spans=F.sort_array(F.concat(*(spans(i, kind) for i, kind in enumerate(kinds)))))


def _masked(label: str) -> Callable[[Column, Column], Column]:
    """Joins a piece with the match after it, or with the label if the match counts."""
    return lambda piece, hit: F.concat(
        piece, F.when(hit["counts"], label).otherwise(F.coalesce(hit["match"], F.lit("")))
    )


def mask_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with each finding replaced by its kind, as in ``<EMAIL>``. All rows and columns stay.

    A null text stays null. Where findings of two kinds overlap, the kind masked first (longest
    character set first) takes the shared part. Columns of ``docs`` may carry any name."""
    masked = with_row(docs, text=F.col(text))
    order = sorted(kinds, key=lambda kind: kind.name not in ("email", "phone", "iban"))
    for kind in order:
        pieces = masked.select("row", "text", F.split("text", kind.pattern, -1).alias("pieces"))
        hits = pieces.select("row", "text", "pieces", _hits(F.col("text"), kind, F.col("pieces")).alias("hits"))
        joined = F.zip_with("pieces", "hits", _masked(f"<{kind.name.upper()}>"))
        masked = computed(hits, "row", text=F.when(F.col("hits").isNull(), F.col("text")).otherwise(F.array_join(joined, "")))
    return masked.select(F.col("row").withField(f"`{text}`", F.col("text")).alias("row")).select("row.*")


def _digest(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of e-mail addresses, IP addresses, card numbers and phone
    numbers, a digest of those spans, and all spans found as ``kind:start:end``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", text_or_empty().alias("text"))
    found = with_spans(docs)

    def count(kind: Kind) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind.name)).cast("long").alias(f"n_{kind.name}")

    base = F.filter("spans", lambda s: s["order"] < len(BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(kind) for kind in BASE_KINDS),
        F.sha2(_digest(base), 256).alias("base_sha256"),
        _digest(F.col("spans")).alias("spans"),
    )
