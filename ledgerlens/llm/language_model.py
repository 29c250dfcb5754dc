"""Score texts with a log-bilinear neural language model.

The model predicts a word from the two before it: each context word has a vector for its
distance, and their sum is multiplied with a vector of the word. Words of similar frequency form
a class. The model predicts the class of a word, then the word within its class, so that the
normalising sums, worked out by matrix products over many contexts at once, grow with the square
root of the vocabulary only. Both steps are trained with noise-contrastive estimation, every task
on all texts of its partitions, and the results are averaged.

Each word that the texts have often enough to learn from has vectors of its own, so the vocabulary
grows with the texts. The rare words share one class, and within it a word's probability follows
from its count in the whole corpus.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import ROWS, Hashes, Slice, find, map_rows, read_documents
from ledgerlens.sources.tables import write_table

#: A word has vectors of its own if it occurs so often, and in a corpus of n words at least
#: sqrt(n) / ``COMMON`` times. A model takes about 200 bytes a word in every task.
FEWEST, COMMON = 5, 200
DIMENSIONS = 16
#: Passes over the training texts; after each, the tasks' results are averaged.
PASSES = 1
#: Positions trained on at once, the noise classes they share, and the noise words of each class.
BATCH, NOISE, CLASS_NOISE = 4096, 32, 4
RATE = 0.1
#: Words whose counts every task holds in memory; the counts of all others are joined.
SHARED_COUNTS = 200_000
#: Contexts whose scores are worked out at once, so that they stay in a core's cache.
CACHED = 512
#: Words whose vectors are averaged at once.
BLOCK = 1024
#: Stands for the end of a text.
END = np.uint64(0)


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each word, ASCII letters in lower case, and of each text's end."""
    part = Slice(texts)
    codes = part.codes
    start, end = part.runs(~((codes == 32) | ((codes >= 9) & (codes <= 13))))
    found = Hashes(np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)).of(start, end)
    order = np.argsort(np.concatenate([start, part.ends - 1]), kind="stable")
    text = np.concatenate([part.text_of(start), np.arange(len(texts))])
    return np.concatenate([found, np.full(len(texts), END)])[order], text[order]


def word_counts(docs: DataFrame) -> DataFrame:
    """Rows ``word, n``: how often each word hash is in the column ``text``, text ends included."""

    def start():
        def work(rows: dict) -> dict:
            word, n = np.unique(tokens(rows["text"])[0], return_counts=True)
            return {"word": word.view(np.int64), "n": n}

        return work

    return map_rows(docs.select("text"), "word bigint, n bigint", start, rows=512).groupBy("word").agg(F.sum("n").alias("n"))


def _log_softmax(context: np.ndarray, vectors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log probability of the chosen vector of each context among all ``vectors``."""
    own = np.einsum("ij,ij->i", context, vectors[chosen])
    total, ones = np.empty(len(context), np.float32), np.ones(len(vectors), np.float32)
    with np.errstate(over="ignore", divide="ignore"):
        for at in range(0, len(context), CACHED):
            scores = context[at : at + CACHED] @ vectors.T
            total[at : at + CACHED] = np.exp(scores, out=scores) @ ones
        total = np.log(total)
    # Scores that are too large or small for a plain sum are moved by their maximum first.
    for i in np.flatnonzero(~np.isfinite(total)):
        scores = vectors @ context[i]
        total[i] = np.log(np.exp(scores - scores.max()).sum()) + scores.max()
    return own - total


@dataclass
class LogBilinearModel:
    """``words`` are the hashes of the words with own vectors, the most frequent first.

    A word's number is its place there; the number after the last stands for all rare words.
    ``counts`` has an entry for each number. ``near`` and ``far`` are the vectors of context words
    at distance one and two, ``out`` those of predicted words within their class, and ``top`` those
    of the classes, rare words last. The last element of the latter two is a bias.
    """

    words: np.ndarray
    counts: np.ndarray
    near: np.ndarray
    far: np.ndarray
    out: np.ndarray
    top: np.ndarray

    @property
    def class_size(self) -> int:
        return class_size(len(self.words))

    @cached_property
    def class_of(self) -> np.ndarray:
        return np.append(np.arange(len(self.words)) // self.class_size, len(self.top) - 1)

    @cached_property
    def by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes, and the number of each; the last number is for hashes not found."""
        order = np.argsort(self.words)
        return self.words[order], np.append(order, len(order))

    def numbers(self, found: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the words and of those one and two before; ends stand before a text."""
        hashes, number = self.by_hash
        word = number[find(hashes, found)]
        end = number[find(hashes, np.array([END]))[0]]
        near = np.concatenate([[end], word[:-1]])[: len(word)]
        far = np.concatenate([[end, end], word[:-2]])[: len(word)]
        first = np.concatenate([[True], text[1:] != text[:-1]])[: len(word)]
        return word, near, np.where(first, end, far)

    def context(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        out = np.ones((len(near), DIMENSIONS + 1), np.float32)
        np.add(self.near[near], self.far[far], out=out[:, :-1])
        return out

    def log_probabilities(self, word: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each number in its context."""
        group = self.class_of[word]
        order = np.argsort(group, kind="stable")
        word, group, context = word[order], group[order], self.context(near[order], far[order])
        logs = _log_softmax(context, self.top, group)
        bounds = np.searchsorted(group, np.arange(len(self.top)))
        for k in np.flatnonzero(np.diff(bounds)):
            mine, first = slice(bounds[k], bounds[k + 1]), k * self.class_size
            logs[mine] += _log_softmax(context[mine], self.out[first : first + self.class_size], word[mine] - first)
        out = np.empty(len(word))
        out[order] = logs
        return out

    def rows(self) -> np.ndarray:
        """All vectors as one matrix: a row for each number, then one for each class."""
        n, d = self.near.shape
        out = np.zeros((n + len(self.top), 3 * d + 1), np.float32)
        out[:n, :d], out[:n, d : 2 * d], out[: n - 1, 2 * d :], out[n:, 2 * d :] = self.near, self.far, self.out, self.top
        return out

    def with_rows(self, rows: np.ndarray) -> "LogBilinearModel":
        n, d = self.near.shape
        parts = rows[:n, :d], rows[:n, d : 2 * d], rows[: n - 1, 2 * d :], rows[n:, 2 * d :]
        return LogBilinearModel(self.words, self.counts, *[p.copy() for p in parts])


def class_size(words: int) -> int:
    """Words in a class: about as many as there are classes."""
    return math.isqrt(words - 1) + 1


def _add_at(target: np.ndarray, squares: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
    """Step along the summed gradient of each row, smaller where gradients were large so far."""
    order = np.argsort(rows, kind="stable")
    distinct, first = np.unique(rows[order], return_index=True)
    total = np.add.reduceat(gradient[order], first)
    squares[distinct] += total**2
    target[distinct] += RATE * total / np.sqrt(squares[distinct])


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(x, -30, 30)))


def train_on(model: LogBilinearModel, batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
    """Noise-contrastive estimation: tell each class, and each word in it, from noise.

    Noise classes and words are drawn by their counts.
    """
    random = np.random.default_rng(len(model.counts))
    weights = [model.near, model.far, model.top, model.out]
    squares = [np.full_like(w, 1e-2) for w in weights]
    mass = np.bincount(model.class_of, model.counts)
    share = mass / mass.sum()
    until, before = np.cumsum(model.counts[:-1]), np.cumsum(mass) - mass
    expected_class = np.log(NOISE * share).astype(np.float32)
    expected = np.log(CLASS_NOISE * model.counts / mass[model.class_of]).astype(np.float32)
    for word, near, far in batches:
        group = model.class_of[word]
        order = np.argsort(group, kind="stable")
        word, near, far, group = word[order], near[order], far[order], group[order]
        context = model.context(near, far)

        noise = random.choice(len(share), NOISE, p=share)
        true = _chance((context * model.top[group]).sum(axis=1) - expected_class[group])
        false = -_chance(expected_class[noise] - context @ model.top[noise].T)
        toward = true[:, None] * model.top[group] + false @ model.top[noise]
        top = np.concatenate([true[:, None] * context, false.T @ context])
        top_rows = np.concatenate([group, noise])

        # Rare words, the last class, are not told apart.
        n = int(np.searchsorted(group, len(share) - 1))
        word, group, context = word[:n], group[:n], context[:n]
        if n:
            groups, first, which = np.unique(group, return_index=True, return_inverse=True)
            own = model.out[word]
            true = _chance((context * own).sum(axis=1) - expected[word])
            toward[:n] += true[:, None] * own
            out, out_rows = [true[:, None] * context], [word]
            for place in random.random(CLASS_NOISE):
                noise = np.searchsorted(until, before[groups] + place * mass[groups], side="right")
                noise = np.clip(noise, groups * model.class_size, np.minimum((groups + 1) * model.class_size, len(until)) - 1)
                vectors = model.out[noise][which]
                false = -_chance(expected[noise][which] - (context * vectors).sum(axis=1))
                toward[:n] += false[:, None] * vectors
                out.append(np.add.reduceat(false[:, None] * context, first))
                out_rows.append(noise)
            _add_at(model.out, squares[3], np.concatenate(out_rows), np.concatenate(out))
        for k, (rows, gradient) in enumerate(((near, toward[:, :-1]), (far, toward[:, :-1]), (top_rows, top))):
            _add_at(weights[k], squares[k], rows, gradient)


def new_model(words: np.ndarray, counts: np.ndarray) -> LogBilinearModel:
    """An untrained model that knows only how frequent words are; see :class:`LogBilinearModel`."""
    n = len(words)
    classes = -(-n // class_size(n)) + 1
    random = np.random.default_rng(1)
    near, far, out, top = (random.normal(0, 0.1, (rows, DIMENSIONS)) for rows in (n + 1, n + 1, n, classes))
    model = LogBilinearModel(words, counts, near.astype(np.float32), far.astype(np.float32), out, top)
    mass = np.bincount(model.class_of, counts)
    model.out = np.column_stack([out, np.log(counts / mass[model.class_of])[:-1]]).astype(np.float32)
    model.top = np.column_stack([top, np.log(mass / mass.sum())]).astype(np.float32)
    return model


def _average(table: pa.Table) -> pa.Table:
    """Mean row of each place, by weight."""
    table = table.combine_chunks().sort_by("place")
    places, first = np.unique(table["place"].to_numpy(), return_index=True)
    weight = table["weight"].to_numpy()[:, None]
    values = table["row"].combine_chunks().flatten().to_numpy().reshape(len(weight), -1)
    mean = np.add.reduceat(values * weight, first) / np.add.reduceat(weight, first)
    return pa.table({"place": places, "row": _lists(mean)})


def _lists(rows: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, rows.astype(np.float32).ravel())


def fit_language_model(docs: DataFrame, counts: DataFrame) -> LogBilinearModel:
    """Train on every text of ``docs``; ``counts`` are its :func:`word_counts`.

    Without training texts every word is unknown, and the model knows only rare words and ends.
    """
    spark = docs.sparkSession
    total = counts.agg(F.sum("n")).first()[0] or 0
    least = max(FEWEST, math.sqrt(total) / COMMON)
    often = counts.where((F.col("n") >= least) & (F.col("word") != 0)).toArrow()
    ends = counts.where("word = 0").agg(F.sum("n")).first()[0] or 0
    words = np.append(often["word"].to_numpy().view(np.uint64), END)
    n = np.append(often["n"].to_numpy(), ends).astype(np.float64)
    order = np.lexsort((words, -n))
    model = new_model(words[order], np.append(n[order], total - n.sum()) + 1)

    for _ in range(PASSES):
        shared = spark.sparkContext.broadcast(model)

        def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = shared.value.with_rows(shared.value.rows())
            seen = np.zeros(len(own.counts))

            def parts():
                for batch in batches:
                    for at in range(0, batch.num_rows, ROWS):
                        numbers = own.numbers(*tokens(batch.column(0).slice(at, ROWS).to_pylist()))
                        np.add(seen, np.bincount(numbers[0], minlength=len(seen)), out=seen)
                        for k in range(0, len(numbers[0]), BATCH):
                            yield tuple(c[k : k + BATCH] for c in numbers)

            train_on(own, parts())
            # A word's vectors count by how often the task saw it, those of classes by all it saw.
            weight = np.append(seen, np.full(len(own.top), seen.sum()))
            places, rows = np.flatnonzero(weight), own.rows()
            for at in range(0, len(places), BATCH):
                some = places[at : at + BATCH]
                yield pa.RecordBatch.from_pydict({"block": some // BLOCK, "place": some, "weight": weight[some], "row": _lists(rows[some])})

        # Every task trains a model of its own, so small partitions are taken together.
        texts = docs.select("text").coalesce(2 * spark.sparkContext.defaultParallelism)
        found = texts.mapInArrow(train, "block bigint, place bigint, weight double, row array<float>")
        mean = found.groupBy("block").applyInArrow(_average, "place bigint, row array<float>").toArrow()
        if len(mean):
            rows = model.rows()
            rows[mean["place"].to_numpy()] = mean["row"].combine_chunks().flatten().to_numpy().reshape(len(mean), -1)
            model = model.with_rows(rows)
    return model


def score_texts(docs: DataFrame, model: LogBilinearModel, counts: DataFrame) -> DataFrame:
    """``docs`` (``text`` and columns to keep) with the scores of each row.

    ``n_tokens`` counts words and the text's end, ``n_known`` those in ``counts``, and
    ``train_tokens`` all that ``counts`` has. ``base_score`` is the text's log10 probability by
    smoothed word counts alone, ``score`` the model's. Null texts count as empty.
    """
    spark = docs.sparkSession
    total, total_types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Each count of the model is one more than what the texts have.
    other, other_types = model.counts[-1] - 1, total_types - np.count_nonzero(model.counts[:-1] > 1)
    top = counts.orderBy(F.desc("n"), "word").limit(SHARED_COUNTS).toArrow()
    words = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    shared = spark.sparkContext.broadcast((model, words[order], top["n"].to_numpy()[order]))

    @F.arrow_udf("n_tokens bigint, n_other bigint, logs double, other_logs double, class_logs double, rest array<bigint>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, words, n = shared.value
        # Position -1, for words that are not there, has a count of zero.
        counted = np.log10(np.append(n, 0) + 1.0)

        def measured(texts: list[str | None]) -> pa.Array:
            found, text = tokens(texts)
            size = len(texts)
            word, near, far = model.numbers(found, text)
            at = find(words, found)
            other = word == len(model.words)
            rest = at < 0
            lists = pa.ListArray.from_arrays(np.searchsorted(text[rest], np.arange(size + 1)).astype(np.int32), found[rest].view(np.int64))
            columns = {
                "n_tokens": np.bincount(text, minlength=size),
                "n_other": np.bincount(text[other], minlength=size),
                "logs": np.bincount(text, counted[at], size),
                "other_logs": np.bincount(text, counted[at] * other, size),
                "class_logs": np.bincount(text, model.log_probabilities(word, near, far), size) / np.log(10),
                "rest": lists,
            }
            return pa.StructArray.from_arrays([*map(pa.array, list(columns.values())[:-1]), lists], list(columns))

        for batch in batches:
            yield pa.concat_arrays([measured(batch.slice(at, ROWS).to_pylist()) for at in range(0, max(1, len(batch)), ROWS)])

    kept = F.struct(*[c for c in docs.columns if c != "text"])
    rows = docs.select(kept.alias("kept"), measure("text").alias("m"), F.monotonically_increasing_id().alias("row"))
    rows = write_table(spark, rows, "measured_texts")
    rest = rows.select("row", F.explode("m.rest").alias("word")).join(counts, "word")
    rest = rest.groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("rest_logs"))
    known, rest_logs = F.coalesce("known", F.lit(0)), F.coalesce("rest_logs", F.lit(0.0))
    base = F.col("m.logs") + rest_logs - F.col("m.n_tokens") * float(np.log10(total + total_types + 1))
    within_other = F.col("m.other_logs") + rest_logs - F.col("m.n_other") * float(np.log10(other + other_types + 1))
    return rows.join(rest, "row", "left").select(
        "kept.*",
        "m.n_tokens",
        (F.col("m.n_tokens") - F.size("m.rest") + known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("m.class_logs") + within_other).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document, learned from six sevenths of them."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    learned = docs.where(~held_out)
    counts = write_table(spark, word_counts(learned), "word_counts")
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), fit_language_model(learned, counts), counts)
