"""Replace personal data by keyed pseudonyms of the same format.

Card numbers, account numbers, dates, network addresses, phone numbers, identity numbers and
mail addresses are recognised and validated (check digits, calendar, ranges). A value is a number
within its format, and a keyed Feistel network permutes that range: a card number becomes
another valid card number, a date another date. The same key gives equal values equal
pseudonyms in every document, and never the value itself.
"""

import re
import secrets
from collections.abc import Iterator
from datetime import date
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import read_documents

#: Session setting that holds the secret key.
KEY_SETTING = "spark.ledgerlens.pseudonymKey"
ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
MAIL = re.compile(r"(?<![\w.+-])[\w.+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
#: Where a value may start; most of a text is passed over quickly.
START = re.compile(r"[\d+(A-Z](?<![\w.].)(?:(?<=[\d+(])|(?=[A-Z]\d\d))", re.DOTALL)
VALUE = re.compile(
    r"(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)"
    r"|(?P<iso>\d{4}(?P<mark>[-/])\d\d(?P=mark)\d\d)(?:(?=[Tt]\d\d)|(?![\w-]))"
    r"|(?P<day>\d{1,2}(?P<sep>[./])\d{1,2}(?P=sep)\d{4})(?!\w)"
    r"|(?P<identity>\d{3}-\d\d-\d{4})(?![\w-])"
    r"|(?P<account>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?P<phone>\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}|\(\d{3}\) ?\d{3}-\d{4})(?![\w-])"
    r"|(?P<card>\d(?:[ -]?\d){12,18})(?![\w-])"
)
#: Phone numbers without country code and brackets, where no other value is.
NATIONAL = re.compile(r"(?P<phone>(?:1[ .-])?\d{3}(?P<gap>[ .-])\d{3}(?P=gap)\d{4}|0\d{1,4}(?:[ /-]\d{2,8}){1,4})(?![\w-])")


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """Keyed permutation of ``range(size)``: a Feistel network, repeated until in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = (1 << half) - 1
    while True:
        left, right = value >> half, value & low
        for r in reversed(range(ROUNDS)) if back else range(ROUNDS):
            data = b"%d,%d,%d" % (size, r, left if back else right)
            mask = int.from_bytes(blake2b(data, key=key, digest_size=half // 8 + 1).digest()) & low
            left, right = (right ^ mask, left) if back else (right, left ^ mask)
        value = left << half | right
        if value < size:
            return value


def pseudonym(value: int, size: int, key: bytes) -> int:
    """Another number of ``range(size)`` for each number: one step along a secret cycle."""
    return permute((permute(value, size, key) + 1) % size, size, key, back=True)


def _digits(text: str, new: str) -> str:
    """``text`` with its digits replaced in order."""
    rest = iter(new)
    return re.sub(r"\d", lambda _: next(rest), text)


def _letters(text: str, key: bytes) -> str:
    """Permute the ASCII letters and digits of ``text``, each within its own kind."""
    value, size, kinds = 0, 1, []
    for c in text:
        first, n = ("0", 10) if "0" <= c <= "9" else ("a", 26) if "a" <= c <= "z" else ("A", 26) if "A" <= c <= "Z" else (c, 1)
        kinds.append((ord(first), n))
        value, size = value * n + ord(c) - ord(first), size * n
    if size == 1:
        return "x" * len(text)
    value, out = pseudonym(value, size, key), []
    for first, n in reversed(kinds):
        value, c = divmod(value, n)
        out.append(chr(first + c))
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that card numbers carry after ``digits``."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _mod97(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _day(year: int, month: int, day: int, key: bytes) -> date | None:
    try:
        value = date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    size = LAST_DAY - FIRST_DAY + 1
    return date.fromordinal(FIRST_DAY + pseudonym(value, size, key)) if 0 <= value < size else None


def replace_value(kind: str, text: str, key: bytes) -> str:
    """The pseudonym of a recognised value, or the text itself if it isn't valid."""
    digits = re.sub(r"\D", "", text)
    if kind == "mail":
        name, _, host = text.rpartition("@")
        return f"{_letters(name, key)}@{host}"
    if kind == "card" and luhn_digit(digits[:-1]) == digits[-1] and int(digits):
        new = f"{pseudonym(int(digits[:-1]), 10 ** (len(digits) - 1), key):0{len(digits) - 1}}"
        return _digits(text, new + luhn_digit(new))
    if kind == "address" and all(int(p) < 256 for p in text.split(".")):
        new = pseudonym(int.from_bytes(bytes(map(int, text.split(".")))), 1 << 32, key)
        return ".".join(map(str, new.to_bytes(4)))
    if kind == "iso" and (new := _day(int(text[:4]), int(text[5:7]), int(text[8:]), key)):
        return new.isoformat().replace("-", text[4])
    if kind == "day":
        mark = re.search(r"\D", text)[0]
        a, b, year = map(int, text.split(mark))
        if new := _day(year, b, a, key):
            return f"{new.day:02}{mark}{new.month:02}{mark}{new.year}"
        if new := _day(year, a, b, key):
            return f"{new.month:02}{mark}{new.day:02}{mark}{new.year}"
    if kind == "account" and _mod97(text.replace(" ", "")) == 1:
        body = _letters(text[4:], key)
        check = 98 - _mod97(f"{text[:2]}00{body.replace(' ', '')}")
        return f"{text[:2]}{check:02}{body}"
    if kind == "phone" and (8 if text[0] in "+(" else 9) <= len(digits) <= 15:
        # The prefix stays, so a number has the same pseudonym with and without it.
        country = re.match(r"\+\d{1,3}(?!\d)|1(?=[ .-])|0|", text)[0]
        return country + _letters(text[len(country) :], key)
    if kind == "identity" and digits[:3] not in ("000", "666") and digits[0] != "9" and int(digits[3:5]) and int(digits[5:]):
        return _letters(text, key)
    return text


def replace_values(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with pseudonyms for its personal data, and how many values were replaced."""
    count, out, done = 0, [], 0
    if "@" in text:
        text, count = MAIL.subn(lambda m: replace_value("mail", m[0], key), text)
    for start in START.finditer(text):
        at = start.start()
        for pattern in (VALUE, NATIONAL):
            if at < done or not (found := pattern.match(text, at)):
                continue
            kind = next(k for k, v in found.groupdict().items() if v)
            new = replace_value(kind, found[0], key)
            if new != found[0]:
                out += [text[done:at], new]
                done = found.end()
                count += 1
    return "".join([*out, text[done:]]), count


def pseudonymize(text: str | Column, key: bytes) -> Column:
    """A column ``struct<text: string, replaced: int>``; null texts stay null with 0 replaced."""

    @F.arrow_udf("text string, replaced int")
    def replace(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [replace_values(t.as_py(), key) if t.is_valid else (None, 0) for t in batch]
            new = pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int32())
            yield pa.StructArray.from_arrays(new, ["text", "replaced"])

    return replace(F.col(text) if isinstance(text, str) else text)


def session_key(spark: SparkSession) -> bytes:
    """The key of the session's setting; without one, a new key that links values in this run only."""
    setting = spark.conf.get(KEY_SETTING, None)
    return blake2b(setting.encode()).digest() if setting else secrets.token_bytes(64)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with its personal data replaced, and how many values that were."""
    docs = read_documents(spark, folder)
    return docs.select("doc_id", pseudonymize("text", session_key(spark)).alias("p")).select("doc_id", "p.text", "p.replaced")
