"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

A document passes if every measured ratio lies within the limits of its rule. The defaults follow
published web-corpus filters: enough words, words of ordinary length, few symbols, some function
words, and few repeated lines or phrases.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyflow.llm.columns import computed, let, text_or_empty, with_row
from dutyflow.sources.tables import read_table

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Frequent function words of these languages. Texts in others aren't judged by them.
STOP_WORD_LANGUAGES = ("en", "fr", "es", "de", "it", "pt", "nl")
STOP_WORDS = (
    "the be to of and that have with a in is it for on as are was by this or "
    "de la le les et des en un une du que est pour qui dans sur pas au avec "
    "el los y por con para se lo las del no es su al como "
    "der die und das den von zu mit sich ist im nicht ein eine auf für dem auch "
    "il di che per non una sono della "
    "o do da em os um uma não "
    "het een van dat op te zijn niet"
).split()


@dataclass(frozen=True)
class Rule:
    """Passes when the metric lies in [at_least, at_most] or doesn't apply (NULL); an open end is None."""

    name: str
    metric: str
    at_least: float | None = None
    at_most: float | None = None

    def passes(self) -> Column:
        value = F.col(self.metric)
        limits = []
        if self.at_least is not None:
            limits.append(value >= self.at_least)
        if self.at_most is not None:
            limits.append(value <= self.at_most)
        return F.coalesce(reduce(lambda a, b: a & b, limits, F.lit(True)), F.lit(True))


RULES: tuple[Rule, ...] = (
    Rule("too_short", "n_words", at_least=MIN_WORDS),
    Rule("odd_word_length", "mean_word_chars", at_least=3, at_most=10),
    Rule("symbols", "symbols_per_word", at_most=0.1),
    Rule("few_stop_words", "stop_word_ratio", at_least=0.06),
    Rule("repeated_lines", "repeated_line_ratio", at_most=0.5),
    Rule("repeated_phrases", "repeated_word_ratio", at_most=MAX_REPEATED_PERCENT / 100),
)


def measure(texts: DataFrame) -> DataFrame:
    """Adds the counts and ratios that rules refer to, for a non-null column ``text`` and its language
    code ``lang``. The ratio of stop words is NULL where the language is unknown or has no list.

    Windows of three words are compared within their own document, by a hash that shares 64 bits
    with the window's position and is sorted so that equal ones are neighbours. The cost grows with
    n log n for a text of any length."""
    carried = [c for c in texts.columns if c != "text"]
    split = texts.select(
        *carried,
        F.array_remove(F.split("text", WORD_GAP), "").alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    phrases = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.call_function(
            "shiftleft", F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)), F.col("at_bits")
        ).bitwiseOR(i.cast("long")),
    )
    sorted_phrases = split.withColumn("at_bits", F.length(F.bin(F.size("words").cast("long")))).withColumn(
        "phrases", F.sort_array(phrases)
    )

    # neighbours that differ in their position bits alone hold the same phrase
    def same(phrase: Column, neighbour: Column) -> Column:
        return F.call_function("shiftrightunsigned", phrase.bitwiseXOR(neighbour), F.col("at_bits")) == 0

    followed = F.filter("phrases", lambda x, i: same(x, F.get("phrases", i + 1)))
    preceded = F.when(F.size("followed") > 0, F.filter("phrases", lambda x, i: same(x, F.get("phrases", i - 1))))
    in_phrase = F.transform(
        F.array_union("followed", preceded),
        lambda x: let(
            x - F.call_function("shiftleft", F.call_function("shiftrightunsigned", x, F.col("at_bits")), F.col("at_bits")),
            lambda p: F.array(p, p + 1, p + 2),
        ),
    )
    total = computed(
        sorted_phrases.withColumn("followed", followed),
        *carried,
        n_words=F.size("words").cast("long"),
        word_chars=F.length(F.array_join("words", "")).cast("long"),
        n_symbols=F.col("n_symbols"),
        n_lines=F.size("lines").cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        n_stop_words=F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
        n_repeat_words=F.coalesce(F.size(F.array_distinct(F.flatten(in_phrase))), F.lit(0)).cast("long"),
    )

    def per_word(count: str) -> Column:
        return F.coalesce(F.try_divide(F.col(count), F.col("n_words")), F.lit(0.0))

    return total.withColumns(
        {
            "mean_word_chars": per_word("word_chars"),
            "symbols_per_word": per_word("n_symbols"),
            "stop_word_ratio": F.when(F.col("lang").isin(*STOP_WORD_LANGUAGES), per_word("n_stop_words")),
            "repeated_word_ratio": per_word("n_repeat_words"),
            "repeated_line_ratio": F.coalesce(F.try_divide(F.col("n_dup_lines"), F.col("n_lines")), F.lit(0.0)),
        }
    )


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``broken_rules`` (names, in table order) and ``kept``."""
    broken = F.filter(F.array(*(F.when(~rule.passes(), rule.name) for rule in rules)), lambda name: name.isNotNull())
    return measured.withColumn("broken_rules", broken).withColumn("kept", F.size("broken_rules") == 0)


def keep_good_documents(
    docs: DataFrame, text: str = "text", lang: str = "lang", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with all their columns. The languages count as
    unknown if there is no column ``lang``.

    A null or empty text has no words and is rejected. Repeated rows are judged alike. Columns of
    ``docs`` may carry any name."""
    return judge(measure(with_row(docs, text=text_or_empty(text), lang=F.col(lang) if lang in docs.columns else F.lit(None))), rules).where("kept").select("row.*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts, whether it fails the base limits (under 50 words, or more
    than half of its words in repeated three-word phrases), the rules it breaks, and the verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", text_or_empty().alias("text"))
    judged = judge(measure(docs))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        "broken_rules",
    )
