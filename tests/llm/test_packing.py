"""Packed sequences hold every token once, without padding."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, packing
from tests.llm.helpers import ODD, documents, sentence


def check(rows, want, length):
    """Pieces give every document back, sequences have no gap, and few are not full."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append((r.start, r.length, r.doc_tokens, r.ids_crc32, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert documents.keys() == want.keys()
    for doc_id, pieces in documents.items():
        at = 0
        for start, n, total, checksum, ids in sorted(pieces):
            assert start == at and total == len(want[doc_id]) and n > 0
            part = want[doc_id][start : start + n]
            assert checksum == crc32(np.array(part, "<u4").tobytes())
            assert ids is None or ids == part
            at += n
        assert at == len(want[doc_id])
    sizes = []
    for pieces in sequences.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        sizes.append(at)
    short = [n for n in sizes if n != length]
    assert len(set(short)) == len(short) and all(n < length and n & (n - 1) == 0 for n in short)


@pytest.mark.parametrize(("length", "windows", "partitions"), [(2048, 64, 3), (16, 2, 5), (64, 1, 1)])
def test_every_token_is_packed_once(spark, length, windows, partitions):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, "Grüße, 東京 a<|endoftext|>b \x01\x7f", *(sentence(i, 1 + i * 7 % 300) for i in range(80))]
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    encoder = bpe.load_encoder(path, packing.LibraryEncoder)
    packed = packing.pack(documents(spark, texts).repartition(partitions), encoder, length, windows)
    rows = packed.collect()
    assert all(r.ids is not None for r in rows)
    check(rows, want, length)


def test_no_documents_make_no_sequences(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert packing.pack(docs, bpe.load_encoder()).count() == 0


def test_open_windows_take_the_best_fit():
    given = []
    packer = packing.Packer(10, 2, given.append)
    for name, n in [("a", 6), ("b", 7), ("c", 3), ("d", 8), ("e", 25)]:
        packer.add(name, np.arange(n))
    # c fits b exactly; d opens a window; e fills two sequences and then the fullest window.
    sizes = [[(name, start, len(ids)) for name, start, ids, _ in pieces] for pieces in given]
    assert sizes == [[("b", 0, 7), ("c", 0, 3)], [("e", 0, 10)], [("e", 10, 10)], [("d", 0, 8), ("e", 20, 2)]]
    assert [(name, start, len(ids)) for name, start, ids, _ in packer.finish()] == [("a", 0, 6), ("e", 22, 3)]
