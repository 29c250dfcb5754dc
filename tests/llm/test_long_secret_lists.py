"""Long lists of hashes are placed and masked in time that grows with their length."""

import hashlib
import time

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import secret_scan
from tests.llm.helpers import documents


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 1000])
def test_running_sums(spark, n):
    numbers = [i % 7 for i in range(n)]
    found = spark.createDataFrame([(numbers,)], "n array<bigint>").select(secret_scan.running_sums(F.col("n"))).first()[0]
    assert found == [sum(numbers[: i + 1]) for i in range(n)]


def test_long_list_of_hashes(spark):
    # A made-up list of checksums, with characters of several bytes in between.
    hashes = [hashlib.md5(str(i).encode()).hexdigest() for i in range(100_000)]
    text = "é𝄞 " + " – ".join(hashes) + " end"
    docs = documents(spark, [text, "plain", None]).repartition(1)
    began = time.monotonic()
    spans = secret_scan.scan_secrets(docs).where("doc_id = 0").select(F.explode("spans.start")).collect()
    assert [s[0] for s in spans] == [3 + 35 * i for i in range(len(hashes))]
    masked = {r.doc_id: r.text for r in secret_scan.mask_live_secrets(docs).collect()}
    assert masked == {0: "é𝄞 " + " – ".join(["[secret]"] * len(hashes)) + " end", 1: "plain", 2: None}
    assert time.monotonic() - began < 120


def test_overlapping_values_get_one_mask(spark):
    # Made-up credentials: the value after "token" is also a hash.
    value = hashlib.md5(b"made up").hexdigest()
    masked = secret_scan.mask_live_secrets(documents(spark, [f"{value} token={value}Zz; {value}"])).first()
    assert masked["text"] == "[secret] token=[secret]; [secret]"
