"""Every fixed column of the jobs over ``documents`` equals a plain calculation, row by row."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import language_model, quality, repeated_text, secret_scan
from tests.llm.helpers import ODD, documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up credentials, some too short, some inside others.
SECRETS = [
    "é𝄞 Password = 'abcdef' API-key: x apikey:\"q7/+=._-zz\" token:12345",
    f"secret: {'0f' * 12} AKIA{'7Q' * 8} {'0f' * 11}9a {'0f' * 11}9 token=AKIA{'B3' * 9}",
    f"tokentoken: : x secret  :=  y password:  {'ab' * 13}; api_key=AKIAIOSFODNN7",
]
SHARED = sentence(7, 60)
TEXTS = [
    *SECRETS,
    *ODD[:6],
    sentence(1) + SHARED + sentence(2),
    sentence(3) + SHARED,
    SHARED[5:300] + " é" + SHARED,
    "same line here\n" * 30 + "# * $ <b> | & %\n\n \n",
    " ".join(["one two three four"] * 20),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("tables"))
    documents(spark, TEXTS).write.parquet(f"{place}/documents.parquet")
    return place


def rows(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


def test_secrets(spark, folder):
    patterns = {
        "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        "access": (r"(AKIA[A-Z0-9]+)", 20),
        "hex": (r"([0-9a-f]+)", 24),
    }
    want = {}
    for i, text in enumerate(TEXTS):
        found = [(m.start(), k, m.end(), kind) for k, (kind, (p, least)) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if len(m[1]) >= least]
        count = Counter(kind for *_, kind in found)
        want[i] = (*(count[kind] for kind in patterns), sha(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))))
    assert sum(n for row in want.values() for n in row[:3]) > 8
    assert rows(secret_scan.document_secrets(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_quality(spark, folder):
    want = {}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(triples)
        repeated = len({k + j for k, t in enumerate(triples) if often[t] > 1 for j in range(3)})
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated, failed)
    found = quality.document_quality(spark, folder)
    assert rows(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert found.where("base_failed AND kept").count() == 0


def test_repeated_text(spark, folder):
    texts = [(t or "").encode() for t in TEXTS]
    often = Counter(t[k : k + 200] for t in texts for k in range(len(t) - 199))
    want = {}
    for i, text in enumerate(texts):
        removed = bytearray(len(text))
        for k in range(len(text) - 199):
            if often[text[k : k + 200]] > 1:
                removed[k : k + 200] = b"\1" * 200
        kept = bytes(b for b, gone in zip(text, removed) if not gone)
        want[i] = (len(text), sum(removed), len(re.findall(b"\1+", removed)), hashlib.sha256(kept).hexdigest())
    assert sum(row[2] > 0 for row in want.values()) >= 4
    assert rows(repeated_text.document_repeats(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_word_counts_of_the_language_model(spark, folder):
    tokens = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")] + [None] for t in TEXTS]
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(TEXTS))]
    seen = Counter(t for mine, out in zip(tokens, held_out) if not out for t in mine)
    total, distinct = sum(seen.values()), len(seen)
    want = {}
    for i, mine in enumerate(tokens):
        score = sum(math.log10((seen[t] + 1) / (total + distinct + 1)) for t in mine)
        want[i] = (held_out[i], len(mine), sum(seen[t] > 0 for t in mine), total, pytest.approx(score))
    assert rows(language_model.document_scores(spark, folder), "held_out", "n_tokens", "n_known", "train_tokens", "base_score") == want


def test_text_with_many_removed_parts(spark):
    text = "é0123456" * 400_000
    size = len(text.encode())
    spans = [(at, at + 4) for at in range(1, size - 4, 90)]
    row = spark.createDataFrame([(text, spans)], "text string, spans array<struct<start:bigint,end:bigint>>")
    kept = row.select(repeated_text.kept_bytes(F.col("text"), F.col("spans")).alias("kept")).first()["kept"]
    data = text.encode()
    assert kept == data[:1] + b"".join(data[end:start] for (_, end), (start, _) in zip(spans, [*spans[1:], (size, 0)]))
