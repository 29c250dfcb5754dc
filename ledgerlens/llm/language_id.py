"""Language identification by known words, backing off to character n-grams.

A model is learned from labelled texts: per language the frequency of each word, and of each
character n-gram inside words. A text's score in a language is the sum of the log frequencies
of its words there. A word outside the vocabulary is scored by its longest n-grams that are
known in any language: five characters first, then four, down to one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import LETTER, ROWS, Hashes, Slice, find, map_rows, ranges, read_documents

LONGEST_GRAM = 5
#: Labelled rows of each language that a model is fitted on, about; of more, a sample by ``doc_id``.
FIT_ROWS = 10_000
#: Steps in which the share of a sample is given.
SHARES = 1 << 40
#: Words, and n-grams, that a model keeps: the most frequent ones.
MODEL_ENTRIES = 200_000
#: Added to every count.
SMOOTHING = 0.1
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Hashes of the known words and n-grams, sorted, and their log frequency by language."""

    languages: list[str]
    words: np.ndarray
    word_scores: np.ndarray
    grams: np.ndarray
    gram_scores: np.ndarray


class _Words:
    """The words of a slice of texts: runs of letters, in lower case."""

    def __init__(self, texts: list[str | None]):
        part = Slice(["\n" + (t or "") for t in texts])
        letters = part.classes == LETTER
        self.start, self.end = part.runs(letters.view(np.uint8))
        self.chars = Hashes(np.where(letters, part.lower, ord(" ")))
        self.hashes = self.chars.of(self.start, self.end)
        self.text = part.text_of(self.start)

    def grams(self, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the n-grams of some words, and which of them each belongs to.

        The blanks around a word belong to its n-grams, but not to its single characters.
        """
        marks = int(n > 1)
        start = self.start[words] - marks
        count = np.maximum(self.end[words] + marks - start - n + 1, 0)
        at = ranges(start, count)
        return self.chars.of(at, at + n), np.repeat(np.arange(len(words)), count)


def _count():
    def work(rows: dict) -> dict:
        found = _Words(rows["text"])
        langs, lang = np.unique(np.array(rows["lang"], dtype=object).astype(str), return_inverse=True)
        out = []
        for j in range(len(langs)):
            mine = np.flatnonzero(lang[found.text] == j)
            hashes, first, count = np.unique(found.hashes[mine], return_index=True, return_counts=True)
            out.append((j, 0, hashes, count))
            for n in range(1, LONGEST_GRAM + 1):
                grams, word = found.grams(mine[first], n)
                grams, of = np.unique(grams, return_inverse=True)
                out.append((j, n, grams, np.bincount(of, count[word], len(grams)).astype(np.int64)))
        return {
            "lang": [str(langs[j]) for j, _, h, _ in out for _ in range(len(h))],
            "size": np.concatenate([np.full(len(h), n, np.int32) for _, n, h, _ in out]),
            "hash": np.concatenate([h for _, _, h, _ in out]).view(np.int64),
            "n": np.concatenate([c for *_, c in out]),
        }

    return work


def _frequencies(counts: DataFrame, languages: list[str], entries: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent items, sorted, and their log frequency in each language.

    An item ranks by its share of the language that uses it most, so small languages keep theirs.
    """
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    by_lang = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{j}") for j, lang in enumerate(languages)]
    top = counts.groupBy("hash").agg(F.sum("n").alias("total"), *by_lang)
    shares = F.array(F.lit(0.0), *[F.col(f"n{j}") / max(1, totals.get(lang, 0)) for j, lang in enumerate(languages)])
    top = top.orderBy(F.desc(F.array_max(shares)), "hash").limit(entries).toArrow()
    hashes = top["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    found = np.array([top[f"n{j}"].to_numpy() for j in range(len(languages))], np.float64).reshape(len(languages), len(hashes)).T
    size = np.array([totals.get(lang, 0) for lang in languages]) + SMOOTHING * (len(hashes) + 1)
    return hashes[order], np.log((found[order] + SMOOTHING) / size)


def fit_language_model(docs: DataFrame, fit_rows: int = FIT_ROWS, entries: int = MODEL_ENTRIES) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs`` (columns ``doc_id, text, lang``).

    Rows without a language or text teach nothing. Of a language with more than ``fit_rows``
    rows, a share that makes about so many is used, chosen by a hash of ``doc_id``; of others,
    every row. With no labelled row the model knows no language and every text is undetermined.
    """
    labelled = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    large = labelled.groupBy("lang").count().where(F.col("count") > fit_rows).collect()
    if large:
        limits = F.create_map(*[F.lit(v) for r in large for v in (r["lang"], fit_rows * SHARES // r["count"])])
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)) < F.coalesce(limits[F.col("lang")], F.lit(SHARES)))
    counts = map_rows(labelled.select("text", "lang"), "lang string, size int, hash bigint, n bigint", _count)
    counts = counts.groupBy("lang", "size", "hash").agg(F.sum("n").alias("n")).persist()
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    words = _frequencies(counts.where("size = 0"), languages, entries)
    grams = _frequencies(counts.where("size > 0"), languages, entries)
    counts.unpersist()
    return LanguageModel(languages, *words, *grams)


def text_scores(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's log likelihood by language, and its number of words.

    An unseen word counts as the mean of its longest n-grams that are known; one whose very
    characters are unknown says nothing.
    """
    found = _Words(texts)
    row = find(model.words, found.hashes)
    scores = np.where(row[:, None] >= 0, model.word_scores[row] if len(model.words) else 0.0, 0.0)
    unseen = np.flatnonzero(row < 0)
    for n in range(LONGEST_GRAM, 0, -1):
        grams, word = found.grams(unseen, n)
        at = find(model.grams, grams)
        word, at = word[at >= 0], at[at >= 0]
        known = np.bincount(word, minlength=len(unseen))
        for j in range(len(model.languages)):
            total = np.bincount(word, model.gram_scores[at, j], len(unseen))
            scores[unseen, j] += total / np.maximum(known, 1)
        unseen = unseen[known == 0]
    by_text = [np.bincount(found.text, scores[:, j], len(texts)) for j in range(len(model.languages))]
    return np.array(by_text).T, np.bincount(found.text, minlength=len(texts))


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column ``struct<lang: string, score: double>`` for the text column of ``docs``.

    ``score`` is the language's share of the likelihood, all languages taken as equally
    frequent. Texts that are null or have no letter give ``und`` and 0; of languages that tie,
    the first in alphabetical order is given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        names = np.array([*m.languages, UNDETERMINED], dtype=object)
        for batch in texts:
            langs, shares = [np.empty(0, object)], [np.empty(0)]
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS).to_pylist()
                if not m.languages:
                    langs.append(np.full(len(part), UNDETERMINED, object))
                    shares.append(np.zeros(len(part)))
                    continue
                scores, count = text_scores(m, part)
                share = np.exp(scores - scores.max(axis=1, keepdims=True))
                langs.append(names[np.where(count > 0, scores.argmax(axis=1), -1)])
                shares.append(np.where(count > 0, 1 / share.sum(axis=1), 0.0))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(langs), pa.string()), pa.array(np.concatenate(shares), pa.float64())], ["lang", "score"]
            )

    return predict(F.col(text))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(docs, model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
