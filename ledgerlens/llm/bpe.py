"""Byte-pair encoding and decoding with a public vocabulary file.

A text is normalised (composed, lower case) and cut into letters, single digits and runs of other
signs; white space is dropped. Each distinct piece is encoded once: its bytes form a doubly
linked list, a priority queue holds the neighbours that can merge by the rank of their merge,
and entries whose neighbours have changed since are skipped. Decoding joins vocabulary strings.
"""

import hashlib
import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import CODES, ROWS, Hashes, Slice, map_rows, ranges, read_documents

#: The rule by which vocabulary files of this kind cut texts into pieces.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Letters that belong to an apostrophe before them.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Distinct pieces after which a worker starts a new memory beside the last one; some 200 bytes each.
MEMO_PIECES = 1 << 19
#: Characters that a worker looks at together, unless one text alone is longer.
SLICE_CHARACTERS = 1 << 20
SLICE_TEXTS = 1024
#: Pieces of so many characters are told apart by a cryptographic hash: for long ones, different
#: pieces with one polynomial hash are easily made.
LONG_PIECE = 256
_SPACE, _LETTER, _SIGN, _NUMBER, _SPECIAL = range(5)
_FIRST_SPECIAL = 0xD800  # surrogates stand for special tokens: no valid text has them


def _by_category(codes: Iterable[int]) -> np.ndarray:
    of = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}
    return np.array([of.get(unicodedata.category(chr(c))[0], _SIGN) for c in codes], np.uint8)


@lru_cache(1)
def _table() -> np.ndarray:
    """Class of each character below ``CODES``."""
    classes = _by_category(range(CODES))
    classes[[*range(9, 14), 0x85]] = _SPACE
    classes[_FIRST_SPECIAL : 0xE000] = _SPECIAL
    return classes


def _classes(codes: np.ndarray) -> np.ndarray:
    """Class of each character; the few distinct ones beyond the table are looked up one by one."""
    classes = _table()[np.minimum(codes, CODES - 1)]
    if len(high := np.flatnonzero(codes >= CODES)):
        distinct, which = np.unique(codes[high], return_inverse=True)
        classes[high] = _by_category(distinct.tolist())[which]
    return classes


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class _Memo(dict):
    """Number of each known piece; an unknown one is encoded on its first look-up.

    Pieces that the memory before this one knew are taken over from there.
    """

    def __init__(self, encode: Callable[[str], list[int]], older: "_Memo | None" = None):
        self.encode, self.older = encode, older
        self.bounds, self.ids = array("q", [0]), array("i")

    def __missing__(self, piece: str) -> int:
        if self.older is not None and piece in self.older:
            row = self.older[piece]
            self.ids.extend(self.older.ids[self.older.bounds[row] : self.older.bounds[row + 1]])
        else:
            self.ids.extend(self.encode(piece))
        row = self[piece] = len(self)
        self.bounds.append(len(self.ids))
        return row


class BytePairEncoder:
    """Encodes with a ``tokenizers`` JSON file whose words end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] != PATTERN:
            raise ValueError(f"{path} cuts texts by other rules than this encoder")
        vocab, self.suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        # A pair of ids is one number, which is quicker to look up than a tuple.
        self.pairs = array("q", [(vocab[a] << 32) + vocab[b] for a, b in spec["model"]["merges"]])
        self.merged = array("i", [vocab[a + b] for a, b in spec["model"]["merges"]])
        self.ranks = {pair: rank for rank, pair in enumerate(self.pairs)}
        self.letters = _byte_letters()
        self.inner = [vocab[c] for c in self.letters]
        self.last = [vocab[c + self.suffix] for c in self.letters]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = dict(enumerate(special.values(), _FIRST_SPECIAL))
        self.marks = {text: f"\n{chr(c)}\n" for text, c in zip(special, self.special)}
        self.find_special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))))
        self.strings = [""] * (max([*vocab.values(), *special.values()]) + 1)
        for text, i in [*vocab.items(), *special.items()]:
            self.strings[i] = text
        self.memo = _Memo(self.encode_piece)

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece without white space."""
        if ord(piece[0]) in self.special:
            return [self.special[ord(piece[0])]]
        data = piece.encode()
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        n = len(data)
        before, after = list(range(-1, n)), list(range(1, n + 2))
        rank_of, pairs = self.ranks.get, self.pairs
        # Rank first, then place: of equal merges, the leftmost goes first.
        ranks = [rank_of((a << 32) + b) for a, b in pairwise(symbols)]
        queue = [(rank << 32) + i for i, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(queue)
        symbols.append(-1)  # the end, which merges with nothing
        while queue:
            entry = heapq.heappop(queue)
            rank, left = entry >> 32, entry & 0xFFFFFFFF
            right = after[left]
            if symbols[left] < 0 or right > n or (symbols[left] << 32) + symbols[right] != pairs[rank]:
                continue  # a neighbour has changed since
            merged = symbols[left] = self.merged[rank]
            symbols[right] = -1
            right = after[left] = after[right]
            before[right] = left
            if right < n and (rank := rank_of((merged << 32) + symbols[right])) is not None:
                heapq.heappush(queue, (rank << 32) + left)
            if (left := before[left]) >= 0 and (rank := rank_of((symbols[left] << 32) + merged)) is not None:
                heapq.heappush(queue, (rank << 32) + left)
        return [s for s in symbols if s >= 0]

    def _normal(self, text: str | None) -> str:
        text = self.find_special.sub(lambda m: self.marks[m[0]], text or "")
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and how many each text has."""
        texts = [self._normal(t) for t in texts]
        part = Slice(texts)
        codes = part.codes
        classes = _classes(codes)
        # Letters, and runs of signs, are one piece; each number and special token is its own.
        single = classes >= _NUMBER
        edge = np.flatnonzero((np.diff(classes, prepend=_SPACE) != 0) | single)
        start, end = edge, np.append(edge[1:], len(codes))
        keep = classes[start] != _SPACE
        start, end = start[keep], end[keep]
        # An apostrophe alone takes a known ending from the letters that follow.
        mark = np.flatnonzero((codes[start] == ord("'")) & (end - start == 1) & (classes[np.minimum(end, len(codes) - 1)] == _LETTER))
        taken = np.zeros(len(mark), np.int64)
        for ending in ENDINGS:
            fits = np.ones(len(mark), bool)
            for k, letter in enumerate(ending):
                fits &= codes[np.minimum(end[mark] + k, len(codes) - 1)] == ord(letter)
            taken = np.where(fits & (taken == 0), len(ending), taken)
        end[mark] += taken
        start[mark[taken > 0] + 1] += taken[taken > 0]
        start, end = start[start < end], end[start < end]

        whole = "\n".join(texts)
        if len(self.memo) > MEMO_PIECES:
            self.memo.older = None
            self.memo = _Memo(self.encode_piece, self.memo)
        keys = Hashes(codes).of(start, end)
        for i in np.flatnonzero(end - start >= LONG_PIECE):
            digest = hashlib.blake2b(codes[start[i] : end[i]].tobytes(), digest_size=8).digest()
            keys[i] = int.from_bytes(digest)
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        pieces = map(whole.__getitem__, map(slice, start[first].tolist(), end[first].tolist()))
        rows = np.fromiter(map(self.memo.__getitem__, pieces), np.int64, len(first))[which]
        bounds = np.array(self.memo.bounds)
        counts = bounds[rows + 1] - bounds[rows]
        per_text = np.bincount(part.text_of(start), counts, len(texts)).astype(np.int64)
        return np.array(self.memo.ids)[ranges(bounds[rows], counts)], per_text

    def encode_all(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """:meth:`encode` for slices of ``texts`` that keep memory bounded; none is left out."""
        sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
        cuts, room = [0], SLICE_CHARACTERS
        for i, size in enumerate(sizes.tolist()):
            if i > cuts[-1] and (size > room or i - cuts[-1] == SLICE_TEXTS):
                cuts.append(i)
                room = SLICE_CHARACTERS
            room -= size
        for a, b in zip(cuts, [*cuts[1:], len(texts)] if len(texts) else []):
            yield self.encode(texts[a:b].to_pylist())


def load_encoder(path: str | None = None, kind: type[BytePairEncoder] = BytePairEncoder) -> BytePairEncoder:
    """The encoder of a vocabulary file, by default the one in the folder ``TOKENIZER_DIR``."""
    return kind(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encode_text(spark: SparkSession, encoder: BytePairEncoder, text: str = "text") -> Column:
    """The column ``text`` as ``array<int>`` of token ids; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(encoder)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [(np.empty(0, np.int32), np.empty(0, np.int64)), *shared.value.encode_all(batch)]
            yield as_lists(*map(np.concatenate, zip(*parts)))

    return encode(F.col(text))


def as_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of these lengths."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def decode_ids(spark: SparkSession, encoder: BytePairEncoder, ids: str = "ids") -> Column:
    """Vocabulary strings of the column ``ids`` joined by blanks; null for null."""
    shared = spark.sparkContext.broadcast(encoder.strings)

    @F.arrow_udf("string")
    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strings = pa.array(shared.value, pa.string())
        for batch in lists:
            parts = []
            for at in range(0, max(1, len(batch)), ROWS):
                part = batch.slice(at, ROWS)
                offsets = pc.subtract(part.offsets, part.offsets[0]) if len(part) else pa.array([0], pa.int32())
                words = pa.ListArray.from_arrays(offsets, strings.take(part.flatten()))
                parts.append(pc.if_else(part.is_valid(), pc.binary_join(words, " "), None))
            yield pa.concat_arrays(parts)

    return decode(F.col(ids))


def digest_tokens(docs: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Rows ``doc_id, n_tokens, ids_sha256, decoded_sha256`` for each row of ``docs``.

    The digests are of the token ids as decimal numbers joined by blanks, and of the text that
    they decode to. Both are made where the text is encoded, so neither ids nor decoded texts
    leave the worker. Null and empty texts have no tokens and the digest of an empty string.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def start() -> Callable[[dict], dict]:
        encoder = shared.value
        spellings = [pa.array(map(str, range(len(encoder.strings)))), pa.array(encoder.strings, pa.string())]

        def work(rows: dict) -> dict:
            n_tokens, digests = [], ([], [])
            for ids, counts in encoder.encode_all(pa.array(rows["text"], pa.string())):
                n_tokens += counts.tolist()
                for out, strings in zip(digests, spellings):
                    joined = pc.binary_join(as_lists(strings.take(pa.array(ids)), counts), " ")
                    out += [hashlib.sha256(text.as_buffer()).hexdigest() for text in joined]
            return {"doc_id": rows["doc_id"], "n_tokens": n_tokens, "ids_sha256": digests[0], "decoded_sha256": digests[1]}

        return work

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string", start, SLICE_TEXTS)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and the digests of its token ids and of their decoding."""
    return digest_tokens(read_documents(spark, folder), load_encoder())
