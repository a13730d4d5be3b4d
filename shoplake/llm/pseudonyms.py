"""Format-preserving pseudonyms for personal data.

E-mail addresses, telephone numbers, payment cards, IBANs, US social security
numbers, IPv4 addresses and calendar dates are found and validated.  The value
behind each one is permuted with a keyed Feistel network inside its own
format: a card stays a card with a right check digit, a date stays a date, and
punctuation stays where it was.  Equal values get equal pseudonyms in every
document, however they are punctuated, and no value is mapped to itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date
from hashlib import blake2b
from math import isqrt
from secrets import token_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read

KEY_SETTING = "shoplake.pseudonym.key"
ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()
LONGEST_ADDRESS = 320  # characters that an e-mail address may have
LETTERS, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"

MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November",
          "December")

# Tried in this order where several kinds could start at one place.
PATTERNS = {kind: re.compile(pattern, re.ASCII) for kind, pattern in {
    "email": r"(?<![\w.%+\x80-\U0010ffff-])[\w.%+\x80-\U0010ffff-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?(?!\w)",
    "date": r"(?<![\w-])(?:\d{4}-\d\d-\d\d(?=T\d\d:|(?![\w-]))|(?:\d\d[./]\d\d[./]|\d{1,2} (?:" + "|".join(MONTHS) + r") )\d{4}(?![\w-]))",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "card": r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
             r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}(?P<gap>[ .-])\d{3}(?P=gap)\d{4}|0\d{2} \d{4} \d{4}|0\d{3,4} \d{6})(?!\w)",
}.items()}
ANY = re.compile("|".join(p.pattern for p in PATTERNS.values()), re.ASCII)
KINDS = tuple(PATTERNS)
# Card numbers as they are printed, or without separators.
CARD = re.compile(r"(?<!\w)(?:\d{13,19}|(?:[3-6]\d|2[2-7])\d\d([ -])\d{4}\1\d{4}\1\d{4}|3\d{3}([ -])\d{6}\2\d{4,5})(?!\w)", re.ASCII)
IBAN_LENGTHS = {country: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
# Country codes of one and two digits; all others have three.
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
# Digits after the country code, where all telephone numbers of a country have equally many.
PHONE_LENGTHS = {"+1": 10, "+7": 10, "+27": 9, "+30": 10, "+31": 9, "+33": 9, "+34": 9, "+41": 9, "+45": 8, "+48": 9,
                 "+57": 10, "+90": 10, "+91": 10, "+351": 9, "+420": 9, "+421": 9}
HINT = re.compile(r"@|\d\D?\d\D?\d")  # every kind has an at sign or three close digits


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``: Feistel rounds, repeated until the result is in range."""
    side = isqrt(size - 1) + 1

    def noise(i: int, half: int) -> int:
        return int.from_bytes(blake2b(f"{kind}:{size}:{i}:{half}".encode(), key=key, digest_size=32).digest())

    while True:
        left, right = divmod(value, side)
        if back:
            for i in reversed(range(ROUNDS)):
                left, right = (right - noise(i, left)) % side, left
        else:
            for i in range(ROUNDS):
                left, right = right, (left + noise(i, right)) % side
        value = left * side + right
        if value < size:
            return value


def pseudonym(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation without fixed points: one step along a secret cycle of all values."""
    return permute((permute(value, size, key, kind) + 1) % size, size, key, kind, back=True) if size > 1 else value


def luhn(digits: str) -> int:
    """Luhn sum of a number with its check digit; right numbers give 0."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def iban_rest(text: str) -> int:
    """Remainder of an IBAN, check digits included; right ones give 1."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def recode(text: str, key: bytes, kind: str) -> str:
    """Letters and digits permuted together, each within its own alphabet; case and the rest stay."""
    alphabets = [DIGITS if c.isdigit() else LETTERS if c.isascii() and c.isalpha() else "" for c in text]
    value, size = 0, 1
    for c, letters in zip(text.lower(), alphabets):
        if letters:
            value, size = value * len(letters) + letters.index(c), size * len(letters)
    value, out = pseudonym(value, size, key, kind), []
    for c, letters in zip(reversed(text), reversed(alphabets)):
        if letters:
            value, place = divmod(value, len(letters))
            out.append(letters[place].upper() if c.isupper() else letters[place])
        else:
            out.append(c)
    return "".join(reversed(out))


def refill(shape: str, digits: str) -> str:
    """``digits`` put in the places of the letters and digits of ``shape``."""
    rest = iter(digits)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def _email(text: str, key: bytes) -> str | None:
    if sum(map(str.isascii, text)) > LONGEST_ADDRESS:
        return None
    name, _, rest = text.rpartition(".")
    return f"{recode(name, key, 'email')}.{rest}"


def _ip(text: str, key: bytes) -> str | None:
    parts = list(map(int, text.split(".")))
    if max(parts) > 255:
        return None
    value = pseudonym(int.from_bytes(bytes(parts)), 1 << 32, key, "ip")
    return ".".join(map(str, value.to_bytes(4)))


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn(digits) or not int(digits):
        return None
    body = recode(digits[:-1], key, "card")
    return refill(text, body + str(-luhn(body + "0") % 10))


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or iban_rest(plain) != 1:
        return None
    body = recode(plain[4:], key, "iban")
    return refill(text, f"{plain[:2]}{98 - iban_rest(plain[:2] + '00' + body):02d}{body}")


def _date(text: str, key: bytes) -> str | None:
    named = " " in text
    if named:
        number, month, year = text.split()
        text = f"{int(number):02d}.{MONTHS.index(month) + 1:02d}.{year}"
    year_first = text[4] == "-"
    a, b, c = map(int, re.split(r"\D", text))
    month_first = not year_first and text[2] == "/" and a <= 12
    try:
        day = date(a, b, c) if year_first else date(c, a, b) if month_first else date(c, b, a)
    except ValueError:
        return None
    if not 0 <= day.toordinal() - FIRST_DAY < DAYS:
        return None
    new = date.fromordinal(FIRST_DAY + pseudonym(day.toordinal() - FIRST_DAY, DAYS, key, "date"))
    if named:
        return f"{new.day} {MONTHS[new.month - 1]} {new.year}"
    return new.strftime("%Y-%m-%d" if year_first else "%m/%d/%Y" if month_first else f"%d{text[2]}%m{text[2]}%Y")


def _ssn(text: str, key: bytes) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if not 0 < area < 900 or area == 666 or not group or not serial:
        return None
    value = pseudonym(((area - 1) * 99 + group - 1) * 9999 + serial - 1, 899 * 99 * 9999, key, "ssn")
    return f"{value // 9999 // 99 + 1:03d}-{value // 9999 % 99 + 1:02d}-{value % 9999 + 1:04d}"


def country_code(text: str) -> str:
    """The country code at the start of a telephone number, with its plus sign; empty if there is none."""
    return COUNTRY.match(re.sub(r"[^\d+]", "", text))[0] if text[0] == "+" else ""


def _phone(text: str, key: bytes) -> str | None:
    code = country_code(text)
    # A zero in brackets after the code is dialled within the country only.
    start = re.match(r"\D*".join(map(re.escape, code)) + r"(?:\D?\(0\))?", text).end() if code else 0
    digits = re.sub(r"\D", "", text[start:])
    if not 6 <= len(code[1:] + digits) <= 15:
        return None
    return text[:start] + refill(text[start:], recode(digits, key, "phone"))


REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "ip": _ip, "iban": _iban, "date": _date, "ssn": _ssn, "card": _card, "phone": _phone}


def shortened(found: str) -> list[str]:
    """All of a match, then what is left when it ends at an earlier separator, longest first."""
    return [found, *(found[:m.start()] for m in reversed(list(re.finditer(r"[ .-]", found))))]


def full_ibans(found: str) -> list[str]:
    """Readings that are as long as IBANs of their country."""
    return [f for f in shortened(found) if len(f.replace(" ", "")) == IBAN_LENGTHS.get(f[:2])]


def readings(kind: str, match: re.Match, strict: bool) -> list[str]:
    """What a match may stand for, likeliest first: a neighbouring number or word may have been taken in.

    ``strict`` admits cards only as they are printed, or without separators.
    """
    found = match[0]
    if kind not in ("iban", "card", "phone"):
        return [found]
    forms = shortened(found)
    if kind == "card":
        usual = CARD.match(found)
        later = CARD.search(match.string, match.start() + 1, match.end() + 24)
        if strict or later and later.start() < match.end() and not luhn(re.sub(r"\D", "", later[0])):
            forms = []
        elif not found[:4].isdigit():
            forms = [found]
        return [*([usual[0]] if usual else []), *(f for f in forms if 13 <= sum(map(str.isdigit, f)))]
    if kind == "iban":
        later = (PATTERNS["iban"].match(match.string, match.start() + m.end()) for m in re.finditer(" ", found))
        if any(iban_rest(f.replace(" ", "")) == 1 for m in later if m for f in full_ibans(m[0])):
            forms = []
        return full_ibans(found) + forms
    code = country_code(found)
    wanted = PHONE_LENGTHS.get(code)
    return sorted(forms, key=lambda f: len(re.sub(r"\D", "", f)[len(code[1:]):].lstrip("0")) != wanted) if code else [found]


def replace_personal_data(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms for personal data, and how many of each kind were replaced.

    Where a match holds no valid value from its start, the search goes on
    inside it.  Telephone numbers end where their country's do, if those have
    one length; elsewhere a number that follows directly may be taken in.
    """
    counts, parts = dict.fromkeys(KINDS, 0), []
    done = at = refused = 0
    while match := ANY.search(text, at) if at or HINT.search(text) else None:
        start = match.start()
        tried = ((kind, form, REPLACE[kind](form, key)) for kind, pattern in PATTERNS.items()
                 if (own := pattern.match(text, start)) for form in readings(kind, own, start < refused))
        kind, form, new = next((t for t in tried if t[2] is not None), (None, "", None))
        if new is None:
            at, refused = start + 1, max(refused, match.end())
        else:
            parts += text[done:start], new
            done = at = start + len(form)
            counts[kind] += 1
    return "".join([*parts, text[done:]]), counts


def pseudonymised(text: str | Column, key: bytes) -> Column:
    """Struct of the pseudonymised text and the replaced values per kind; a null text stays null."""
    fields = [T.StructField("text", T.StringType()), *(T.StructField(f"n_{k}", T.LongType()) for k in KINDS)]

    @F.arrow_udf(T.StructType(fields))
    def replace(texts: pa.Array) -> pa.Array:
        done = [(None, dict.fromkeys(KINDS, 0)) if t is None else replace_personal_data(t, key) for t in texts.to_pylist()]
        counts = [pa.array([c[k] for _, c in done], pa.int64()) for k in KINDS]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()), *counts],
                                          [f.name for f in fields])

    return replace(text)


def secret_key(spark: SparkSession) -> bytes:
    """The key named by the session, so that runs agree, or else a new one for this run."""
    named = spark.conf.get(KEY_SETTING, None)
    return blake2b(named.encode()).digest() if named else token_bytes(32)


def protect(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all columns and rows stay."""
    return docs.withColumn("text", pseudonymised("text", key or secret_key(docs.sparkSession))["text"])


def protected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without personal data, with the number of replaced values of each kind."""
    docs = read(spark, folder, "documents")
    return docs.select("doc_id", pseudonymised("text", secret_key(spark)).alias("safe")).select("doc_id", "safe.*")
