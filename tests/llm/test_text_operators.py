"""Each text operator against brute force or a library, and on odd rows and empty tables."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import (
    bpe,
    decontamination,
    language_id,
    language_model,
    near_duplicates,
    pseudonyms,
    quality,
    repeated_text,
    secret_scan,
)
from tests.llm.helpers import ODD, documents, sentence

KEY = b"a key made up for this test"


def by_id(df, *columns):
    rows = df.collect()
    found = {r["doc_id"]: r[columns[0]] if len(columns) == 1 else tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_languages_of_held_out_texts(spark):
    speech = {
        "en": "the house that we have seen with the others was in this street and they would like it",
        "de": "das haus welches wir mit den anderen gesehen haben war in dieser strasse und sie möchten es",
        "fr": "la maison que nous avons vue avec les autres était dans cette rue et ils voudraient bien",
    }
    rows = [(i, " ".join(text.split()[i % 5 :]), lang) for i in range(12) for lang, text in speech.items()]
    model = language_id.fit_language_model(spark.createDataFrame([*rows, (99, "???", None)], "doc_id int, text string, lang string"))
    tests = [("They have streets and houses", "en"), ("STRASSEN und Häuser gesehen", "de"), ("avec la maisonnette", "fr")]
    tests += [(t, "und") for t in ODD[:4]]
    df = spark.createDataFrame(tests, "text string, want string")
    for row in df.select("want", language_id.predict_language(df, model).alias("p")).collect():
        assert row["p"]["lang"] == row["want"]
        assert 0 <= row["p"]["score"] <= 1
    nothing = language_id.fit_language_model(spark.createDataFrame([], "doc_id int, text string, lang string"))
    assert df.select(language_id.predict_language(df, nothing)["lang"]).distinct().collect() == [("und",)]


def test_small_languages_are_learned_beside_large_ones(spark):
    rows = [(i, sentence(i, 30), "en") for i in range(3000)] + [(i, "talo katu vesi kivi puu lintu kala metsä", "fi") for i in range(3000, 3003)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id int, text string, lang string"), fit_rows=100)
    df = spark.createDataFrame([("kala ja lintu metsä", "fi"), (sentence(5000, 30), "en"), ("talo vesi", "fi")], "text string, want string")
    assert [r for r in df.select("want", language_id.predict_language(df, model)["lang"]).collect() if r[0] != r[1]] == []


def test_benchmark_items_with_other_values_are_found(spark):
    item = "On Monday the farmer Anna sells 3 kg of apples and 12 pears. How many apples does Anna have left after 3 days?"
    other = item.replace("Anna", "Otto").replace("3", "7").replace("12", "40").replace("kg", "tons")
    broken = item.replace("Anna sells 3", "Otto sells 7").replace("12", "5").replace("after 3", "after 9")
    texts = [sentence(1) + ". " + item + " " + sentence(2), sentence(3) + ". " + other, sentence(4) + ". " + broken, sentence(5), *ODD]
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id int, text string")
    docs = documents(spark, texts)
    assert by_id(decontamination.find_benchmark_items(docs, items), "item_id", "copied") == {0: (7, True), 1: (7, False)}
    kept = decontamination.without_benchmark_items(docs, items)
    assert kept.columns == docs.columns
    assert sorted(by_id(kept, "text")) == list(range(2, len(texts)))
    assert decontamination.find_benchmark_items(docs.limit(0), items.limit(0)).count() == 0


def test_benchmark_questions_with_names_first_equal_values_and_few_words(spark):
    tom = "Tom has 3 apples. Tom buys 5 more. Tom gives 2 to Ann. How many apples does Tom have left?"
    items = spark.createDataFrame([(1, tom), (2, "What is 15 percent of 240?")], "item_id int, text string")
    texts = [
        sentence(1) + ". " + tom.replace("Tom", "Eve"),
        tom.replace("3", "4").replace("5", "4"),
        tom.replace("Tom buys", "Eve buys").replace("3", "7"),
        sentence(2) + ". What is 20 percent of 300? " + sentence(3),
        "It was 20 percent of 300. What is it?",
        tom.lower(),
    ]
    found = by_id(decontamination.find_benchmark_items(documents(spark, texts), items), "item_id")
    assert {i: found.get(i) for i in range(5)} == {0: 1, 1: 1, 2: None, 3: 2, 4: None}


def test_quality_measures_and_verdicts(spark):
    good = sentence(1, 120) + ".\n" + sentence(2, 90)
    symbols = " ".join(w + "#" for w in good.split())
    texts = [good, symbols, "same line again\n" * 40, "one two three four " * 20, *ODD]
    docs = documents(spark, texts)
    found = by_id(quality.measures(docs.select("doc_id", "text")), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = collections.Counter(line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        runs = list(zip(words, words[1:], words[2:]))
        count = collections.Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(3)}
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines.total() - len(lines), len(repeated)
        assert found[i] == want
    kept = quality.good_documents(docs)
    assert by_id(kept, "text") == {0: good}
    assert kept.columns == docs.columns
    assert quality.good_documents(docs.limit(0)).count() == 0


def test_texts_with_vowel_signs_are_letters(spark):
    hindi = "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। (1948, 1)"
    tamil = "மனிதப் பிறிவியினர் சகலரும் சுதந்திரமாகவே பிறக்கின்றனர்; அவர்கள் மதிப்பிலும், உரிமைகளிலும் சமமானவர்கள். (1948, 1)"
    texts = [hindi, tamil, "12:30 (45) 7, 8 = 9; ab cd"]
    measured = quality.measures(documents(spark, texts))
    assert by_id(measured.select("doc_id", quality.rejected_by(quality.RULES).alias("rule")).where("doc_id < 2"), "rule") == {0: None, 1: None}
    letters = [rule for rule in quality.RULES if rule.name == "letters"]
    assert by_id(measured.select("doc_id", quality.rejected_by(letters).alias("rule")), "rule") == {0: None, 1: None, 2: "letters"}


def test_pseudonyms_keep_format_and_links(spark):
    # All values are made up; the card and account numbers only have valid check digits.
    values = ["4111 1111 1111 1111", "DE89 3704 0044 0532 0130 00", "2021-02-28", "31.12.1999", "10.0.255.7", "+1 (736) 555-2678", "078-05-1120", "ann.lee9@mail.example.com"]
    values += ["1985-03-12T08:30:00Z", "1985/03/12", "212-555-0187", "1 212 555 0187", "030 1234567"]
    plain = ["4111 1111 1111 1112", "2021-02-30", "10.0.256.7", "version 1.2.3", "1234567"]
    docs = documents(spark, [f"a {v}, b {v}." for v in values] + plain + ODD)
    found = by_id(docs.select("doc_id", pseudonyms.pseudonymize("text", KEY).alias("p")).select("doc_id", "p.*"), "text", "replaced")
    for i, value in enumerate(values):
        text, count = found[i]
        first, second = re.fullmatch(r"a (.*), b (.*)\.", text).groups()
        assert (first, count) == (second, 2)
        assert first != value
        shape = [re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d+", "0", v))) for v in (first, value)]
        assert shape[0] == shape[1] or "@" in value
        assert pseudonyms.replace_values(text, KEY)[1] == 2  # the pseudonym is valid as well
    for i, text in enumerate(plain + ODD, len(values)):
        assert found[i] == (text, 0)
    linked = [pseudonyms.replace_values(v, KEY)[0] for v in ("+1 212-555-0187", "1-212-555-0187", "212-555-0187", "(212) 555-0187")]
    assert len({re.sub(r"\D", "", v)[-10:] for v in linked}) == 1
    dates = [pseudonyms.replace_values(v, KEY)[0] for v in ("1985-03-12T08:30", "1985/03/12", "1985-03-12")]
    assert {v[:10].replace("/", "-") for v in dates} == {dates[2]}


@pytest.mark.parametrize("size", [1, 2, 10, 1000])
def test_pseudonyms_are_a_permutation(size):
    new = [pseudonyms.pseudonym(v, size, KEY) for v in range(size)]
    assert sorted(new) == list(range(size))
    assert size == 1 or all(a != b for a, b in enumerate(new))
    assert all(pseudonyms.permute(pseudonyms.permute(v, size, KEY), size, KEY, back=True) == v for v in range(size))


def near_copies():
    base = sentence(1, 200).split()
    edited = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (20, 90, 160)]
    return [" ".join(base), *edited, " ".join(base).upper() + "!", sentence(2, 200), sentence(3, 200), "two words", "Two words.", *ODD]


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    texts = near_copies()
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := re.findall(r"\w+", (t or "").lower())) else set() for t in texts]
    similar = [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    links = near_duplicates.link_near_duplicates(documents(spark, texts), recall=0.99999)
    found = by_id(links, "class_id", "n_links")
    assert {i: n for i, (_, n) in found.items()} == {i: len(s) for i, s in enumerate(similar)}
    assert [found[i][0] for i in range(9)] == [0, 0, 0, 0, 0, 5, 6, 7, 7]
    # Many small blocks give the same links as one.
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 2)
    assert by_id(near_duplicates.link_near_duplicates(documents(spark, texts), recall=0.99999), "class_id", "n_links") == found


def test_near_duplicates_of_repeated_rows_and_none(spark):
    docs = documents(spark, near_copies())
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(by_id(kept, "text")) == [0, 5, 6, 7, *range(9, 16)]
    repeated = near_duplicates.link_near_duplicates(docs.union(docs))
    assert by_id(repeated, "class_id") == by_id(near_duplicates.link_near_duplicates(docs), "class_id")
    assert near_duplicates.link_near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_are_dropped_by_row(spark):
    a, b, c, d = (sentence(i, 100) for i in range(4))
    rows = [(1, a, "x"), (1, a, "y"), (2, b, "x"), (2, c, "x"), (3, b, "x"), (None, d, "x"), (None, d, "x"), (None, a, "x"), (None, "", "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row string")
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = collections.Counter((r["doc_id"], r["text"]) for r in kept.collect())
    assert found == collections.Counter([(1, a), (2, b), (2, c), (None, d), (None, ""), (None, None)])


def test_later_stages_reach_rows_without_id(spark):
    item = sentence(7, 40)
    docs = spark.createDataFrame([(None, item), (None, sentence(8)), (1, item), (1, sentence(9))], "doc_id int, text string")
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert {r["text"] for r in decontamination.without_benchmark_items(docs, items).collect()} == {sentence(8), sentence(9)}
    # The password is made up for this test.
    secret = spark.createDataFrame([(None, "password: 'Zx9Kq27LmPw4'", "a/b")], "doc_id int, text string, source string")
    assert "Zx9Kq27LmPw4" not in secret_scan.mask_live_secrets(secret).first()["text"]


def test_repeated_strings_match_brute_force(spark, monkeypatch):
    shared = sentence(9, 60)
    texts = [sentence(1) + shared + sentence(2), shared + sentence(3), "abcdefghijkl" * 40, sentence(4), "x" + shared[5:300] + "ü" * 300, sentence(5), sentence(5), *ODD]
    data = [(t or "").encode() for t in texts]
    count = collections.Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))

    def expected(d):
        covered, end = bytearray(len(d)), 0
        for i in range(len(d) - 199):
            if count[d[i : i + 200]] > 1:
                covered[max(i, end) : i + 200] = b"\1" * (i + 200 - max(i, end))
                end = i + 200
        return bytes(b for b, c in zip(d, covered) if not c)

    docs = documents(spark, texts)
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def kept():
        rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(repeated_text.repeated_spans(docs), "doc_id", "left")
        rows = rows.withColumn("spans", F.coalesce("spans", none))
        return by_id(rows.select("doc_id", repeated_text.kept_bytes(F.col("text"), F.col("spans")).alias("kept")), "kept")

    want = {i: expected(d) for i, d in enumerate(data)}
    assert {i: bytes(k) for i, k in kept().items()} == want
    # Text that is too much for one suffix array gives the same result.
    monkeypatch.setattr(repeated_text, "HEAVY_BYTES", 100)
    assert {i: bytes(k) for i, k in kept().items()} == want
    assert repeated_text.repeated_spans(docs.limit(0)).count() == 0


def test_language_model_scores(spark):
    texts = [f"{a} cat sat on the {b} mat" for a in ("the", "one", "a") for b in ("red", "old", "big")] * 30
    learned = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = language_model.word_counts(learned)
    model = language_model.fit_language_model(learned, counts)
    tests = ["The cat sat on the old mat", "mat old the on sat cat The", "unseen words", *ODD]
    found = by_id(language_model.score_texts(documents(spark, tests), model, counts).drop("n_words"), "n_tokens", "n_known", "base_score", "score")
    assert found[0][2] == pytest.approx(found[1][2])  # the same words
    assert found[0][3] > found[1][3]  # in a likelier order
    assert found[2][:2] == (3, 1)
    assert found[3] == found[4]
    assert found[3][:2] == (1, 1)
    every = np.arange(len(model.counts))
    assert np.exp(model.log_probabilities(every, every * 0 + 2, every * 0 + 3)).sum() == pytest.approx(1, abs=1e-3)


def test_language_model_tells_thousands_of_words_apart(spark):
    # Two made-up vocabularies that no text mixes.
    pick = random.Random(1)
    words = [[f"{kind}{i}" for i in range(1500)] for kind in ("red", "blue")]
    learned = spark.createDataFrame([(" ".join(pick.choices(words[i % 2], k=200)),) for i in range(8000)], "text string")
    counts = language_model.word_counts(learned)
    model = language_model.fit_language_model(learned, counts)
    tests = [f"{words[a][i - 1]} {words[a][i - 2]} {words[b][i]}" for i in range(1500) for a in (0, 1) for b in (0, 1)]
    score = by_id(language_model.score_texts(documents(spark, tests), model, counts), "score")
    fits = [score[i] + score[i + 3] > score[i + 1] + score[i + 2] + 0.2 for i in range(0, len(tests), 4)]
    assert sum(fits) > 0.95 * len(fits)


def test_secrets_by_place_and_owner(spark):
    # The credentials are made up for this test.
    live, copied = "Zx9Kq27LmPw4", "0123456789abcdef01234567"
    texts = [f"é𝄞 Password: '{live}' and", *[f"token={copied}"] * 5, "secret: token : abcdefgh", "AKIA" + "Q7" * 8, *ODD]
    docs = documents(spark, texts)
    found = by_id(secret_scan.scan_secrets(docs), "spans")
    place = {i: [(s["kind"], texts[i][s["start"] : s["end"]]) for s in spans] for i, spans in found.items() if spans}
    assert place.pop(0) == [("assign", f"Password: '{live}")]
    assert place.pop(7) == [("access", texts[7])]
    assert place == {i: [("assign", f"token={copied}"), ("hex", copied)] for i in range(1, 6)}
    masked = secret_scan.mask_live_secrets(docs)
    assert masked.columns == docs.columns
    want = dict(enumerate(texts)) | {0: texts[0].replace(live, "[secret]"), 7: "[secret]"}
    assert by_id(masked, "text") == want
    assert secret_scan.mask_live_secrets(docs.limit(0)).count() == 0


def test_token_ids_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["I'm don't ''s 'sing THEY'LL", "a<|endoftext|>b", "ΑΣ İstanbul é ½ ² 三十 🎉🎉'd", "हिन्दी \x1c\x85 ok", sentence(1), *ODD]
    # A flag made of tag characters, a name with a variation selector, and rare ideographs.
    texts += ["go \U0001f3f4\U000e0067\U000e0062\U000e0065\U000e006e\U000e0067\U000e007f!", "葛\U000e0100城市", "𠮷野家 𠮷a"]
    encoder = bpe.load_encoder(path)
    docs = documents(spark, texts).select("doc_id", bpe.encode_text(spark, encoder).alias("ids"))
    found = by_id(docs.select("doc_id", "ids", bpe.decode_ids(spark, encoder).alias("decoded")), "ids", "decoded")
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert hashlib.sha256(str(found[i][0]).encode()).digest() == hashlib.sha256(str(ids).encode()).digest()
        assert found[i][1] == library.decode(ids, skip_special_tokens=False)
