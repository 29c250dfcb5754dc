"""Quality rules for documents, run as a short-circuit cascade.

Each rule is a SQL condition over a document's measures that rejects it. On a sample, the share
that a rule rejects and the time it takes are measured. Rules then run in the order of
rejections per second, and a document that one rule rejects is not shown to the next.
"""

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import read_documents

#: White space between words, as a regular expression and as characters.
SPACE, SPACES = r"[\x20\x09-\x0D]", " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
#: Rows on which rules are measured, about; they only decide the order of the rules.
SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a condition on ``text`` and the columns of :func:`measures`."""

    name: str
    rejects: str


#: What every document has to meet: enough words, and not mostly repeated runs of them.
BASE_RULES = [
    Rule("few words", f"n_words < {FEWEST_WORDS}"),
    Rule("repeated words", "100 * n_repeat_words > 50 * n_words"),
]
RULES = [
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("word length", "word_chars NOT BETWEEN 2.5 * n_words AND 15 * n_words"),
    Rule("repeated lines", "n_dup_lines > greatest(3, 0.3 * size(split(text, '\\n')))"),
    Rule("capitals", "char_length(regexp_replace(text, '[^A-Z]', '')) > 0.4 * word_chars"),
    # Vowel signs of many scripts are marks.
    Rule("letters", "char_length(regexp_replace(text, '[^\\\\p{L}\\\\p{M}]', '')) < 0.6 * word_chars"),
    Rule("bullets", "regexp_count(text, '(?m)^\\\\s*[-*•]') > 0.9 * size(split(text, '\\n'))"),
    Rule("ellipses", "regexp_count(text, '(?m)(\\\\.\\\\.\\\\.|…)\\\\s*$') > 0.3 * size(split(text, '\\n'))"),
]


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Number of words in runs of three that the text has at least twice.

    Runs are sorted by their hash, so equal ones are neighbours. Each repeated run adds the
    words up to the next repeated run, three at most.
    """

    def runs(hashes: Column) -> Column:
        first = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))
        return F.transform(first, lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("run"), i.alias("at")))

    def repeated(runs: Column) -> Column:
        def has_equal(r: Column, i: Column) -> Column:
            return F.coalesce(r["run"] == F.get(runs, i - 1)["run"], F.lit(False)) | F.coalesce(r["run"] == F.get(runs, i + 1)["run"], F.lit(False))

        return F.sort_array(F.transform(F.filter(runs, has_equal), lambda r: r["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda a, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - a, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    return _with(_with(F.sort_array(_with(F.transform(words, lambda w: F.xxhash64(w)), runs)), repeated), covered)


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` and the columns that rules look at; null texts count as empty.

    ``n_words`` and ``word_chars``: words and their characters; ``n_symbols``: characters of
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that an earlier line equals;
    ``n_repeat_words``: words in runs of three that occur at least twice.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: _without(line, SPACES) > 0)
    return docs.withColumn("words", F.filter(F.split(text, SPACE + "+", -1), lambda w: w != "")).withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": _without(text, SPACES).cast("long"),
            "n_symbols": (F.char_length(text) - _without(text, SYMBOLS)).cast("long"),
            "n_dup_lines": _with(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("words")),
        }
    )


def cascade(docs: DataFrame, rules: list[Rule] | None = None) -> list[Rule]:
    """The rules in the order of rejections per second on a sample of ``docs``.

    Rules that reject nothing there come last, the quickest first. The order changes no verdict.
    """
    sample = docs.select("text").limit(SAMPLE_ROWS).persist()
    rank = []
    sample.count()
    for rule in RULES if rules is None else rules:
        began = time.perf_counter()
        rejected = measures(sample).where(rule.rejects).count()
        cost = time.perf_counter() - began
        rank.append((-rejected / cost, cost, rule))
    sample.unpersist()
    return [rule for *_, rule in sorted(rank, key=lambda r: r[:2])]


def rejected_by(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects a row of :func:`measures`, null if none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(F.expr(rule.rejects), F.lit(rule.name)).otherwise(verdict)
    return verdict


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    own = docs.select("doc_id", "text")
    rules = cascade(own, BASE_RULES + RULES)
    kept = measures(docs.select(F.struct(*docs.columns).alias("row"), "text")).where(rejected_by(rules).isNull())
    return kept.select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    base_failed = F.coalesce(rejected_by(BASE_RULES).isNotNull(), F.lit(False))
    kept = ~base_failed & rejected_by(cascade(docs)).isNull()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measures(docs).select("doc_id", *columns, base_failed.alias("base_failed"), kept.alias("kept"))
