"""Token ids and their digests equal those of the ``tokenizers`` library."""

import hashlib
import os

import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import bpe
from tests.llm.helpers import ODD, documents, sentence


def colliding_words() -> tuple[str, str]:
    """Two different words of 2,048 letters with one value under any polynomial hash modulo 2^64."""
    one, other = "a", "b"
    for _ in range(11):
        one, other = one + other, other + one
    return one, other


@pytest.mark.parametrize("memo", [1 << 18, 5])
def test_digests_equal_the_library(spark, monkeypatch, memo):
    monkeypatch.setattr(bpe, "MEMO_PIECES", memo)
    monkeypatch.setattr(bpe, "SLICE_CHARACTERS", 1000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*colliding_words(), " ".join(colliding_words()), *map(sentence, range(9)), *ODD]
    library = Tokenizer.from_file(path)
    want = []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        spelled = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        want.append((i, len(ids), *(hashlib.sha256(s.encode()).hexdigest() for s in spelled)))
    found = bpe.digest_tokens(documents(spark, texts), bpe.load_encoder(path))
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(tuple, found.collect())) == want
    assert bpe.digest_tokens(documents(spark, texts).limit(0), bpe.load_encoder(path)).count() == 0
