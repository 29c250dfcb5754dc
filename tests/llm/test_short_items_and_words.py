"""Short benchmark items are found unchanged; ordinary words after "token:" are no secrets."""

from ledgerlens.llm import decontamination, secret_scan
from tests.llm.helpers import documents, sentence


def test_short_items_are_found_unchanged(spark):
    items = ["What is 7 + 5?", "Name the capital.", "Yes.", "", None]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    texts = [f"{sentence(1)} what is 7 + 5? {sentence(2)}", f"{sentence(3)} What is 8 + 5?", "Name the capital.", "Name the old capital. Yes.", "what is", None]
    found = decontamination.find_benchmark_items(documents(spark, texts), benchmark).collect()
    assert sorted(map(tuple, found)) == [(0, 0, 1.0, True), (2, 1, 1.0, True)]


def test_ordinary_words_are_not_masked(spark):
    # Made-up credentials.
    texts = [
        "Ask for the token: tickets, and more tickets.",
        "The secret: Patience. The password: well-known.",
        "token: qX7rT2mLw9, again qX7rT2mLw9",
        "password = kRtYuMnBvC",
    ]
    masked = {r.doc_id: r.text for r in secret_scan.mask_live_secrets(documents(spark, texts)).collect()}
    assert masked == {0: texts[0], 1: texts[1], 2: "token: [secret], again [secret]", 3: "password = [secret]"}
