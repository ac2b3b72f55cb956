"""Format-preserving pseudonymization of PII: numeric identifiers, dates and email local parts.

A value that passes validation for its PII type is mapped to an index among all values of its format, and a keyed
Feistel network permutes that index. The pseudonym is itself valid. The mapping is consistent across documents
without a lookup table or a shuffle, collision-free, and reversible with the key.
"""

import hashlib
import math
import re
import string
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import rebatch_texts
from meterlake.llm.documents import unique_column_name
from meterlake.llm.workers import Arrays, map_column
from meterlake.plans.sizing import repartition_if_small

FEISTEL_ROUNDS = 10
MIN_KEY_BYTES = 16
DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
MONTHS = "January February March April May June July August September October November December".split()

# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class Cipher:
    """Keyed permutations without fixed points; `step` is 1 to pseudonymize and -1 to reverse."""

    key: bytes
    step: int = 1

    def permute(self, index: int, size: int, tweak: str) -> int:
        """Advance `index` by `step` along a keyed cycle over range(size), so that no index maps to itself."""
        position = self._walk(index, size, tweak, inverse=False)
        return self._walk((position + self.step) % size, size, tweak, inverse=True)

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as a mixed-radix number, keeping each symbol within its own alphabet."""
        index = 0
        for symbol, alphabet in zip(symbols, alphabets):
            index = index * len(alphabet) + alphabet.index(symbol)
        index = self.permute(index, math.prod(map(len, alphabets)), tweak)
        result = []
        for alphabet in reversed(alphabets):
            index, symbol_index = divmod(index, len(alphabet))
            result.append(alphabet[symbol_index])
        return result[::-1]

    def permute_digits(self, digits: str, tweak: str) -> str:
        """Map a digit string to another of the same length."""
        return str(self.permute(int(digits), 10 ** len(digits), tweak)).zfill(
            len(digits)
        )

    def _walk(self, index: int, size: int, tweak: str, inverse: bool) -> int:
        """Apply a balanced Feistel network over the next perfect square, cycle-walking until below `size`."""
        modulus = math.isqrt(size - 1) + 1

        def hash_round(round_index: int, half: int) -> int:
            return int.from_bytes(
                hashlib.blake2b(
                    f"{tweak} {size} {round_index} {half}".encode(), key=self.key
                ).digest()
            )

        while True:
            left, right = divmod(index, modulus)
            for round_index in range(FEISTEL_ROUNDS):
                if inverse:
                    left, right = (
                        right - hash_round(FEISTEL_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + hash_round(round_index, right)) % modulus,
                    )
            index = left * modulus + right
            if index < size:
                return index


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: str) -> str:
    replacements = iter(digits)
    return re.sub("[0-9]", lambda _: next(replacements), value)


def _append_luhn_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return payload + str(-sum(sum(divmod(term, 10)) for term in weighted) % 10)


def _pseudonymize_card(value: str, cipher: Cipher) -> str | None:
    digits = _extract_digits(value)
    if _append_luhn_digit(digits[:-1]) != digits:
        return None
    return _replace_digits(
        value, _append_luhn_digit(cipher.permute_digits(digits[:-1], "card"))
    )


def _build_iban(country: str, account: str) -> str:
    number = "".join(
        str(int(symbol, 36)) for symbol in f"{account}{country}00" if symbol != " "
    )
    return f"{country}{98 - int(number) % 97:02}{account}"


def _pseudonymize_iban(value: str, cipher: Cipher) -> str | None:
    country, account = value[:2], value[4:]
    if _build_iban(country, account) != value or not _extract_digits(account):
        return None
    return _build_iban(
        country,
        _replace_digits(
            account, cipher.permute_digits(_extract_digits(account), "iban")
        ),
    )


def _pseudonymize_ssn(value: str, cipher: Cipher) -> str | None:
    is_valid_ssn = re.compile(r"(?!000|666|9)\d{3}(?!00)\d{2}(?!0000)\d{4}").fullmatch
    digits = _extract_digits(value)
    if not is_valid_ssn(digits):
        return None
    while True:
        digits = cipher.permute_digits(digits, "ssn")
        if is_valid_ssn(digits):
            return _replace_digits(value, digits)


def _pseudonymize_phone(value: str, cipher: Cipher) -> str | None:
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    # Preserve the dialling prefix: 1 and 7 are complete country codes, and all others have at least two digits.
    prefix_len = (
        (1 if digits[0] in "17" else 2) if value[0] == "+" else len(digits) - 10
    )
    return _replace_digits(
        value, digits[:prefix_len] + cipher.permute_digits(digits[prefix_len:], "phone")
    )


def _pseudonymize_ipv4(value: str, cipher: Cipher) -> str | None:
    ranges_by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    octets, alphabets = zip(
        *((int(octet), ranges_by_width[len(octet)]) for octet in value.split("."))
    )
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, alphabets, "ipv4")))


def _pseudonymize_email(value: str, cipher: Cipher) -> str | None:
    local_part, domain = value.split("@")
    symbols = re.sub("[^a-z0-9]", "", local_part.lower())
    alphabets = [
        string.digits if symbol.isdigit() else string.ascii_lowercase
        for symbol in symbols
    ]
    chars = iter(cipher.permute_symbols(symbols, alphabets, f"email {domain.lower()}"))
    pseudonym = re.sub(
        "[A-Za-z0-9]",
        lambda m: next(chars).upper() if m[0].isupper() else next(chars),
        local_part,
    )
    return f"{pseudonym}@{domain}"


def _pseudonymize_date(value: str, cipher: Cipher) -> str | None:
    fields = re.findall(r"\w+", value)
    # Parse slash-separated dates as month-first unless that is impossible.
    must_be_day_first = "/" in value and len(fields[0]) < 4 and int(fields[0]) > 12
    month_first = fields[0] in MONTHS or ("/" in value and not must_be_day_first)
    order = (
        "ymd"
        if fields[0].isdigit() and len(fields[0]) == 4
        else "mdy" if month_first else "dmy"
    )
    parts = {
        unit: MONTHS.index(field) + 1 if field in MONTHS else int(field)
        for unit, field in zip(order, fields)
    }
    try:
        day_index = DAYS.index(date(*(parts[unit] for unit in "ymd")).toordinal())
    except ValueError:
        return None
    # Preserve whether the day is after the 12th, so that the same pseudonym parses correctly in every date format.
    while True:
        day_index = cipher.permute(day_index, len(DAYS), "date")
        new_date = date.fromordinal(DAYS[day_index])
        if (new_date.day > 12) == (parts["d"] > 12):
            break
    new_parts = (
        {"y": new_date.year, "m": new_date.month, "d": new_date.day}[unit]
        for unit in order
    )
    is_padded = all(field.isdigit() and len(field) > 1 for field in fields)

    def format_field(match: re.Match) -> str:
        width = 2 if is_padded or match[0].startswith("0") else 1
        return (
            MONTHS[next(new_parts) - 1]
            if match[0] in MONTHS
            else str(next(new_parts)).zfill(width)
        )

    return re.sub(r"\w+", format_field, value)


_MONTH = f"(?:{'|'.join(MONTHS)})"
# Only length separates an IBAN from a trailing amount or uppercase word; unlisted countries use a heuristic.
_IBAN_OF_KNOWN_LENGTH = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)

# Maps each PII type to its regex and a function that returns a match's pseudonym, or None if it is invalid.
PII_TYPES: dict[str, tuple[str, Callable[[str, Cipher], str | None]]] = {
    "email": (
        r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": (
        rf"(?=[A-Z][A-Z]\d\d)(?:{_IBAN_OF_KNOWN_LENGTH}|\w{{4}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?\d{{1,3}})?)",
        _pseudonymize_iban,
    ),
    "ipv4": (r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.\d)", _pseudonymize_ipv4),
    "date": (
        r"\d{4}[-/]\d{2}[-/]\d{2}|\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4}"
        rf"|\d{{1,2}} {_MONTH} \d{{4}}|{_MONTH} \d{{1,2}}, \d{{4}}",
        _pseudonymize_date,
    ),
    "ssn": (r"\d{3}-\d{2}-\d{4}", _pseudonymize_ssn),
    "phone": (
        r"(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    "card": (
        r"(?<!\d\.)\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
}
_PII_PATTERN = "|".join(
    f"(?P<{pii_type}>{pattern})" for pii_type, (pattern, _) in PII_TYPES.items()
)
# A match must not be adjacent to a letter or digit, except that a time may follow a date.
_CANDIDATE_REGEX = re.compile(
    rf"(?<![A-Za-z0-9])(?:{_PII_PATTERN})(?:(?![A-Za-z0-9])|(?=T\d\d:))", re.ASCII
)

_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "replaced": pa.map_(pa.string(), pa.int64())}
)


def pseudonymize_text(text: str, cipher: Cipher) -> tuple[str, Counter]:
    """Return the pseudonymized text and the number of replacements per PII type."""
    segments = []
    counts = Counter()
    last_end = 0
    position = 0
    while match := _CANDIDATE_REGEX.search(text, position):
        pseudonym = PII_TYPES[match.lastgroup][1](match[0], cipher)
        if pseudonym is None:
            position = match.start() + 1
        else:
            segments += text[last_end : match.start()], pseudonym
            counts[match.lastgroup] += 1
            last_end = position = match.end()
    return "".join([*segments, text[last_end:]]), counts


def pseudonymize(docs: DataFrame, key: bytes, undo: bool = False) -> DataFrame:
    """Pseudonymize `PII_TYPES` matches in `text`, and add `replaced` (a count per type) and `n_replaced`.

    Matches that fail validation, such as a wrong check digit, 31 February or a year outside 1900 to 2099, are left
    unchanged. `undo` with the same key restores the original values, though a date may gain or lose a leading zero.
    A date has the same pseudonym in every format, which reveals only whether its day was after the 12th of the month.

    Rows are processed independently and without truncation, so ids may be null or duplicated. Null and empty texts
    pass through with no replacements, and empty input produces empty output.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"The key must have at least {MIN_KEY_BYTES} bytes")
    cipher = Cipher(hashlib.sha256(key).digest(), -1 if undo else 1)

    def replace_pii(arrays: Arrays) -> Arrays:
        for texts in rebatch_texts(arrays):
            results = [{"replaced": []}] * len(texts)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, "[0-9@]")
            ).to_pylist():
                text, counts = pseudonymize_text(texts[row].as_py(), cipher)
                if counts:
                    results[row] = {"text": text, "replaced": sorted(counts.items())}
            yield pa.array(results, _RESULT_TYPE)

    # Only modified texts are serialized back from the Python workers.
    temp_name = unique_column_name(docs, "change")
    result = F.col(temp_name)
    result_df = repartition_if_small(docs).withColumn(
        temp_name,
        map_column(docs, "text", replace_pii, "text string, replaced map<string,long>"),
    )
    total = F.aggregate(
        F.map_values(result["replaced"]),
        F.lit(0).cast("long"),
        lambda acc, count: acc + count,
    )
    output_cols = {
        "text": F.coalesce(result["text"], "text"),
        "replaced": result["replaced"],
        "n_replaced": total,
    }
    return result_df.withColumns(output_cols).drop(temp_name)
