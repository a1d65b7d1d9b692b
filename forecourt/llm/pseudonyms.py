"""Format-preserving pseudonymization of personal data (PII) using only native Spark expressions.

A value that passes its format's validation is encoded as a mixed-radix number, permuted under a
key, and written back with its original punctuation and recomputed check digits. Pseudonyms are
therefore valid, equal values map to equal pseudonyms across documents regardless of punctuation,
and distinct values never collide. No lookup table or shuffle is needed. As in any permutation, one
value in a format's whole range can be expected to map to itself.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import unique_column_name
from forecourt.llm.feistel import Feistel, let

PII_KINDS = ("email", "iban", "card", "phone", "ssn", "ip", "date")

_MONTH_PATTERN = "January|February|March|April|May|June|July|August|September|October|November|December"
_YEAR_PATTERN = r"(?:19|20)\d\d"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Every match starts at a word that contains a digit or an @, or is a month name. Checking this
# first avoids trying every format at every position.
_CANDIDATE_START_PATTERN = r"(?<!\w)(?=[A-Za-z._%+(-]{0,64}+(?:@| ?\d))"

# The years 1900 to 2099 have 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)


@dataclass(frozen=True)
class _PiiFormat:
    """A PII format's regex and its pseudonym function, which returns null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Feistel], Column]


def pseudonymize(
    docs: DataFrame,
    secret: str,
    text: str = "text",
    kinds: Sequence[str] = PII_KINDS,
    day_first: bool = False,
    restore: bool = False,
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add an ``n_<kind>`` count column for each kind.

    - ``email``: the letters and digits before the @. The domain is preserved.
    - ``iban``: IBANs with a valid mod-97 checksum. The country code and letters are preserved.
    - ``card``: 13 to 19 digits with a valid Luhn checksum. The first (network) digit is preserved.
    - ``phone``: North American numbers, and other +-prefixed numbers, which keep their first two
      digits.
    - ``ssn``: United States social security numbers that could have been issued.
    - ``ip``: IPv4 addresses. Each octet keeps its number of digits.
    - ``date``: valid dates from 1900 to 2099. ``day_first`` controls how ``01/02/2003`` is parsed.

    Set ``restore`` and use the same secret to recover the original values. A key derived from the
    secret appears in query plans, so protect them as you would the secret. All other text is
    unchanged, and a null text stays null with counts of 0. No rows are dropped, and existing
    columns with the same names as the count columns are overwritten.
    """
    if not secret or not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(f"Give a secret, and some of the kinds {', '.join(PII_KINDS)}")
    cipher = Feistel(hashlib.sha256(secret.encode()).hexdigest(), backwards=restore)
    formats = [fmt for fmt in _build_pii_formats(day_first) if fmt.kind in kinds]
    alternatives = "|".join(f"(?:{fmt.pattern})" for fmt in formats)
    pii_pattern = F.lit(f"{_CANDIDATE_START_PATTERN}(?:{alternatives})")

    def pseudonymize_match(value: Column) -> Column:
        def build_replacement(fmt: _PiiFormat, pseudonym: Column) -> Column:
            kind = F.when(pseudonym.isNotNull(), fmt.kind)
            return F.struct(
                kind.alias("kind"), F.coalesce(pseudonym, value).alias("value")
            )

        def try_format(fmt: _PiiFormat) -> Column:
            result = let(fmt.pseudonym(value, cipher), partial(build_replacement, fmt))
            return F.when(value.rlike(f"^(?:{fmt.pattern})$"), result)

        return F.coalesce(*map(try_format, formats))

    replacements_col = unique_column_name(docs, "_found")
    original = F.col(text)
    matches = F.when(
        original.rlike("[0-9@]"), F.regexp_extract_all(original, pii_pattern, 0)
    )
    replacements = F.transform(F.coalesce(matches, F.array()), pseudonymize_match)
    rewritten = _interleave(
        F.split(original, pii_pattern), F.col(replacements_col)["value"]
    )

    def count_replacements(kind: str) -> Column:
        return F.size(
            F.filter(replacements_col, lambda replacement: replacement["kind"] == kind)
        ).cast("long")

    columns = {f"n_{kind}": count_replacements(kind) for kind in kinds}
    columns[text] = F.when(F.size(replacements_col) > 0, rewritten).otherwise(original)
    return (
        docs.withColumn(replacements_col, replacements)
        .withColumns(columns)
        .drop(replacements_col)
    )


def _build_pii_formats(day_first: bool) -> list[_PiiFormat]:
    """Build the PII formats. If two match at the same position, the earlier takes precedence."""

    def add_boundaries(pattern: str, separator: str = "-") -> str:
        """Add lookarounds so the pattern does not match inside a longer number."""
        return rf"(?<!\d[{separator}])(?:{pattern})(?![{separator}]?\d)"

    def build_date_format(
        pattern: str, layout: str, separator: str = "-"
    ) -> _PiiFormat:
        return _PiiFormat(
            "date",
            add_boundaries(pattern, separator),
            partial(_pseudonymize_date, layout=layout),
        )

    local_char = r"[A-Za-z0-9._%+-]"
    domain_label = r"[A-Za-z0-9-]{1,63}+"
    iban = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
    grouped_card = (
        r"\d{3}(?<gap>[ -])(?:\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{6}\k<gap>\d{4,5})"
    )
    nanp_international = r"\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}"
    nanp_domestic = r"(?:1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
    return [
        _PiiFormat(
            "email",
            rf"(?<!{local_char}){local_char}{{1,64}}+@{domain_label}(?:\.{domain_label}){{1,8}}",
            _pseudonymize_email,
        ),
        _PiiFormat("iban", rf"{iban}(?!\w)", _pseudonymize_iban),
        _PiiFormat(
            "card",
            rf"(?<!\d\.)[2-9](?:\d{{12,18}}|{grouped_card})(?!\w)",
            _pseudonymize_card,
        ),
        _PiiFormat(
            "phone",
            add_boundaries(f"{nanp_international}|{nanp_domestic}"),
            _pseudonymize_nanp_phone,
        ),
        _PiiFormat(
            "phone",
            r"\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}(?!\d)",
            _pseudonymize_international_phone,
        ),
        _PiiFormat(
            "ssn",
            add_boundaries(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
            _pseudonymize_ssn,
        ),
        _PiiFormat(
            "ip",
            add_boundaries(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", "."),
            _pseudonymize_ip_address,
        ),
        build_date_format(rf"{_YEAR_PATTERN}-\d\d-\d\d", "yyyy-MM-dd"),
        build_date_format(rf"{_YEAR_PATTERN}/\d\d/\d\d", "yyyy/MM/dd", "/"),
        build_date_format(rf"\d\d\.\d\d\.{_YEAR_PATTERN}", "dd.MM.yyyy", "."),
        build_date_format(
            rf"\d\d/\d\d/{_YEAR_PATTERN}",
            "dd/MM/yyyy" if day_first else "MM/dd/yyyy",
            "/",
        ),
        build_date_format(
            rf"[1-9]\d? (?:{_MONTH_PATTERN}) {_YEAR_PATTERN}", "d MMMM yyyy"
        ),
        build_date_format(
            rf"(?:{_MONTH_PATTERN}) [1-9]\d?, {_YEAR_PATTERN}", "MMMM d, yyyy"
        ),
    ]


def _pseudonymize_email(value: Column, cipher: Feistel) -> Column:
    """Permute the local part case-insensitively, preserving each character's class and case."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)

    def get_ascii_base(code: Column) -> Column:
        return F.when(code >= 97, 97).when(code >= 65, 65).otherwise(48)

    def build_pseudonym(codes: Column) -> Column:
        symbols = F.transform(codes, lambda code: code - get_ascii_base(code))
        radices = F.transform(codes, lambda code: F.when(code >= 65, 26).otherwise(10))
        permuted = cipher.permute(
            F.concat(F.lit("@"), F.lower(domain)), symbols, radices
        )
        characters = F.zip_with(
            codes, permuted, lambda code, symbol: F.char(get_ascii_base(code) + symbol)
        )
        return F.concat(
            _interleave(F.split(local_part, "[A-Za-z0-9]"), characters),
            F.lit("@"),
            domain,
        )

    return let(
        F.transform(F.regexp_extract_all(local_part, F.lit("[A-Za-z0-9]"), 0), F.ascii),
        build_pseudonym,
    )


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    country = F.substr(value, F.lit(1), F.lit(2))
    account = F.substr(value, F.lit(5))

    def compute_mod97(account: Column, check_digits: Column) -> Column:
        characters = F.regexp_extract_all(
            F.concat(account, country, check_digits), F.lit(r"\w"), 0
        )
        numbers = F.transform(characters, lambda char: F.conv(char, 36, 10).cast("int"))
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )

    def build_iban(account: Column) -> Column:
        check_digits = F.format_string("%02d", 98 - compute_mod97(account, F.lit("00")))
        return F.concat(country, check_digits, account)

    permuted = _replace_digits(
        account, _permute_digits(cipher, country, _extract_digits(account))
    )
    return F.when(
        compute_mod97(account, F.substring(value, 3, 2)) == 1, let(permuted, build_iban)
    )


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    def compute_luhn_digit(digits: Column) -> Column:
        def apply_luhn_weight(digit: Column, index: Column) -> Column:
            doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
            return F.when(index % 2 == 0, doubled).otherwise(digit)

        terms = F.transform(F.reverse(digits), apply_luhn_weight)
        return F.pmod(
            -F.aggregate(terms, F.lit(0).cast("long"), lambda acc, x: acc + x),
            F.lit(10),
        )

    def build_pseudonym(digits: Column) -> Column:
        payload = F.slice(digits, 1, F.size(digits) - 1)
        permuted = _permute_digits(cipher, "card", payload, keep=1)
        with_check_digit = let(
            permuted,
            lambda new_payload: F.array_append(
                new_payload, compute_luhn_digit(new_payload)
            ),
        )
        return F.when(
            compute_luhn_digit(payload) == F.element_at(digits, -1),
            _replace_digits(value, with_check_digit),
        )

    return let(_extract_digits(value), build_pseudonym)


def _pseudonymize_nanp_phone(value: Column, cipher: Feistel) -> Column:
    """Permute a North American number so its area code and exchange still start with 2 to 9.

    A mistyped leading 0 or 1 maps to 0 or 1.
    """

    def permute_number(number: Column) -> Column:
        lower_bounds = F.transform(
            number, lambda n, i: F.when(i.isin(0, 3) & (n > 1), 2).otherwise(0)
        )
        upper_bounds = F.transform(
            number, lambda n, i: F.when(i.isin(0, 3) & (n < 2), 1).otherwise(9)
        )
        return _permute_between(cipher, "phone", number, lower_bounds, upper_bounds)

    def build_pseudonym(digits: Column) -> Column:
        prefix = F.slice(digits, 1, F.size(digits) - 10)
        number = F.slice(digits, -10, 10)
        return _replace_digits(value, F.concat(prefix, let(number, permute_number)))

    return let(_extract_digits(value), build_pseudonym)


def _pseudonymize_international_phone(value: Column, cipher: Feistel) -> Column:
    return _replace_digits(
        value, _permute_digits(cipher, "phone", _extract_digits(value), keep=2)
    )


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    """Permute an SSN within the valid ranges.

    Area numbers run to 899 but skip 666, so those above 666 are decremented during the permutation.
    """
    parts = F.split(value, "-").cast("array<long>")
    numbers = F.array(parts[0] - (parts[0] > 666).cast("long"), parts[1], parts[2])
    lower_bounds = F.array_repeat(F.lit(1), 3)
    upper_bounds = F.array(*map(F.lit, (898, 99, 9999)))

    def format_ssn(permuted: Column) -> Column:
        area = permuted[0] + (permuted[0] >= 666).cast("long")
        return F.format_string("%03d-%02d-%04d", area, permuted[1], permuted[2])

    return let(
        _permute_between(cipher, "ssn", numbers, lower_bounds, upper_bounds), format_ssn
    )


def _pseudonymize_ip_address(value: Column, cipher: Feistel) -> Column:
    def build_pseudonym(octets: Column) -> Column:
        lower_bounds = F.transform(
            octets, lambda n: F.when(n > 99, 100).when(n > 9, 10).otherwise(0)
        )
        upper_bounds = F.transform(
            octets, lambda n: F.when(n > 99, 255).when(n > 9, 99).otherwise(9)
        )
        permuted = _permute_between(cipher, "ip", octets, lower_bounds, upper_bounds)
        return F.array_join(permuted.cast("array<string>"), ".")

    return let(F.split(value, r"\.").cast("array<long>"), build_pseudonym)


def _pseudonymize_date(value: Column, cipher: Feistel, layout: str) -> Column:
    epoch = F.to_date(F.lit(_FIRST_DAY))
    radices = F.array(*map(F.lit, _DAY_RADICES))

    def format_date(permuted: Column) -> Column:
        return F.date_format(
            F.date_add(epoch, (permuted[0] + radices[0] * permuted[1]).cast("int")),
            layout,
        )

    def build_pseudonym(day_offset: Column) -> Column:
        symbols = F.array(day_offset % radices[0], F.floor(day_offset / radices[0]))
        return F.when(
            day_offset.isNotNull(),
            let(cipher.permute("date", symbols, radices), format_date),
        )

    return let(F.datediff(F.try_to_date(value, layout), epoch), build_pseudonym)


def _permute_between(
    cipher: Feistel,
    tweak: str,
    numbers: Column,
    lower_bounds: Column,
    upper_bounds: Column,
) -> Column:
    """Permute an array of numbers, each within its own inclusive bounds."""
    symbols = F.zip_with(numbers, lower_bounds, lambda number, low: number - low)
    radices = F.zip_with(upper_bounds, lower_bounds, lambda high, low: high - low + 1)
    return F.zip_with(
        cipher.permute(tweak, symbols, radices),
        lower_bounds,
        lambda symbol, low: symbol + low,
    )


def _permute_digits(
    cipher: Feistel, tweak: Column | str, digits: Column, keep: int = 0
) -> Column:
    """Permute all but the first ``keep`` digits, appending that prefix to the tweak."""

    def permute_suffix(digits: Column) -> Column:
        prefix = F.slice(digits, 1, keep)
        suffix = F.slice(digits, keep + 1, F.size(digits))
        radices = F.array_repeat(F.lit(10), F.size(suffix))
        prefix_tweak = F.concat(F.lit(tweak), prefix.cast("string"))
        return F.concat(prefix, cipher.permute(prefix_tweak, suffix, radices))

    return let(digits, permute_suffix)


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<long>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    return _interleave(F.split(value, r"\d"), digits.cast("array<string>"))


def _interleave(outer: Column, inner: Column) -> Column:
    return F.array_join(
        F.zip_with(outer, inner, lambda a, b: F.concat_ws("", a, b)), ""
    )
