"""Replace PII in text with keyed, format-preserving pseudonyms, using only built-in DataFrame functions.

A regex finds candidates, each PII type validates its own matches, and `feistel` permutes the valid ones within
their format. A valid card number maps to another valid card number, and a date to another date. The mapping is
one-to-one and consistent across documents, and needs no lookup table or shuffle.

Pseudonymisation is not anonymisation: anyone with the secret can reverse it, and a pseudonym may be someone else's
real number. Keys derived from the secret appear in query plans, so protect event logs as carefully as the secret.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    left,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    zeroifnull,
    zip_with,
)

from creditlake.functions.columns import column, quoted
from creditlake.llm.feistel import FeistelCipher
from creditlake.llm.rows import let, pack_row, unpacked

_DIGIT, _ALPHANUMERIC = "[0-9]", "[0-9A-Za-z]"

# Boundary lookarounds: a match must not be part of a word or of a longer dotted number.
_BEFORE = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_AFTER = r"(?![0-9A-Za-z])(?!\.[0-9])"

_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_DATE_FORMATS = {
    "yyyy-MM-dd": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "dd.MM.yyyy": r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}",
    "MM/dd/yyyy": r"[0-9]{2}/[0-9]{2}/[0-9]{4}",
    "MMMM d, yyyy": rf"{_MONTH_PATTERN} [1-9][0-9]?, [0-9]{{4}}",
    "d MMMM yyyy": rf"[1-9][0-9]? {_MONTH_PATTERN} [0-9]{{4}}",
}

# The years 1900 to 2099 span 73,049 days, factored here into two radices.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)

# Don't start a card match at a year or at a number before four dashed groups: the false match would hide the real card.
_CARD_NEGATIVE_LOOKAHEAD = r"(?!20[0-9]{2}[ -]|[0-9]{4} [0-9]{4}(?:-[0-9]{4}){3})"

# European country codes by IBAN length, as registered under ISO 13616.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE LT LU XK",
    21: "CH HR LI LV",
    22: "BG DE GB GE IE ME RS VA",
    23: "GI",
    24: "AD CZ ES MD RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY HU PL",
    29: "UA",
    31: "MT",
}

# Credentials are detected by their prefix: a config key name or a cloud access key prefix.
_SECRET_LABEL_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:= ?["']?|: ?["'])"""
)
_ACCESS_KEY_PREFIX = "(?:AKIA|ASIA)"


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    return concat_ws(
        "",
        zip_with(split(text, pattern), replacements, lambda a, b: concat_ws("", a, b)),
    )


def _extract_digits(value: Column) -> Column:
    return _extract_matches(value, _DIGIT).cast("array<long>")


def _replace_digits(value: Column, new_digits: Column) -> Column:
    return _replace_matches(value, _DIGIT, new_digits.cast("array<string>"))


def _permute_after_prefix(
    prefix_len: Column | int, numbers: Column, cipher: FeistelCipher
) -> Column:
    """Keep the first `prefix_len` digits and permute the rest."""
    suffix_len = size(numbers) - prefix_len
    return concat(
        F.slice(numbers, 1, prefix_len),
        cipher.permute(
            F.slice(numbers, prefix_len + 1, suffix_len),
            array_repeat(lit(10), suffix_len),
        ),
    )


def _append_luhn_digit(numbers: Column) -> Column:
    weighted = transform(reverse(numbers), lambda digit, i: digit * (2 - i % 2))
    total = aggregate(
        weighted,
        lit(0).cast("long"),
        lambda acc, n: acc + when(n > 9, n - 9).otherwise(n),
    )
    return array_append(numbers, pmod(-total, lit(10)))


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a card number that passes the Luhn check, preserving the two-digit network prefix."""

    def build_pseudonym(payload: Column) -> Column:
        permuted = let(_permute_after_prefix(2, payload, cipher), _append_luhn_digit)
        return when(
            _append_luhn_digit(payload) == _extract_digits(value),
            _replace_digits(value, permuted),
        )

    return let(_extract_digits(left(value, F.length(value) - 1)), build_pseudonym)


def _iban_check_digits(value: Column) -> Column:
    rearranged = _extract_matches(
        concat(substr(value, lit(5)), left(value, lit(2)), lit("00")), _ALPHANUMERIC
    )
    numbers = transform(rearranged, lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )
    return lpad((98 - remainder).cast("string"), 2, "0")


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN that passes the mod-97 check, preserving the country code and any other letters."""
    permuted = _replace_digits(
        value,
        let(
            _extract_digits(value),
            lambda numbers: _permute_after_prefix(2, numbers, cipher),
        ),
    )
    is_valid = (substring(value, 3, 2) == _iban_check_digits(value)) & (
        size(_extract_digits(value)) >= 8
    )
    return when(
        is_valid, let(permuted, lambda iban: overlay(iban, _iban_check_digits(iban), 3))
    )


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an SSN whose area is 001 to 899 (excluding 666) and whose group and serial are non-zero."""
    area, group, serial = (split(value, "-")[i].cast("long") for i in range(3))
    symbols = array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + when(parts[0] >= 665, 2).otherwise(1),
            parts[1] + 1,
            parts[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, let(cipher.permute(symbols, lit([898, 99, 9999])), format_ssn)
    )


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a phone number, preserving its country code.

    North American numbers keep their leading 1. Others keep their first three digits, which cover any country code.
    """

    def permute_digits(numbers: Column) -> Column:
        prefix_len = (
            when(~value.startswith("+"), size(numbers) - 10)
            .when(numbers[0] == 1, 1)
            .otherwise(3)
        )
        return _permute_after_prefix(prefix_len, numbers, cipher)

    return _replace_digits(value, let(_extract_digits(value), permute_digits))


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address if no octet exceeds 255."""
    octets = split(value, r"\.").cast("array<long>")
    permuted = cipher.permute(octets, array_repeat(lit(256), 4))
    return when(
        array_max(octets) <= 255, array_join(permuted.cast("array<string>"), ".")
    )


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a date from 1900 to 2099. A given date maps to the same new date in every format."""
    min_date, (_, low_radix) = lit(_FIRST_DAY).cast("date"), _DAY_RADICES

    def apply_input_format(func: Callable[[str], Column]) -> Column:
        return coalesce(
            *(
                when(value.rlike(f"^{pattern}$"), func(fmt))
                for fmt, pattern in _DATE_FORMATS.items()
            )
        )

    def build_pseudonym(day_offset: Column) -> Column:
        permuted = cipher.permute(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit(list(_DAY_RADICES)),
        )
        new_date = let(
            permuted,
            lambda symbols: date_add(
                min_date, (symbols[0] * low_radix + symbols[1]).cast("int")
            ),
        )
        formatted = let(
            new_date,
            lambda date: apply_input_format(lambda fmt: date_format(date, fmt)),
        )
        return when(day_offset.between(0, _DAY_RADICES[0] * low_radix - 1), formatted)

    return let(
        datediff(apply_input_format(lambda fmt: try_to_date(value, fmt)), min_date),
        build_pseudonym,
    )


def _permute_alphanumerics(text: Column, cipher: FeistelCipher) -> Column:
    """Map ASCII digits to digits and letters to letters. Case is preserved and does not affect the permutation."""

    def decode_symbol(char: Column, symbol: Column) -> Column:
        alphabet = when(F.ascii(char) <= ord("9"), digits).when(
            F.ascii(char) <= ord("Z"), ascii_uppercase
        )
        return substring(alphabet.otherwise(ascii_lowercase), symbol.cast("int") + 1, 1)

    def permute_chars(chars: Column) -> Column:
        radices = transform(
            chars, lambda char: when(F.ascii(char) <= ord("9"), 10).otherwise(26)
        )
        codes = transform(chars, lambda char: F.ascii(lower(char)))
        symbols = transform(
            codes,
            lambda code: code - when(code <= ord("9"), ord("0")).otherwise(ord("a")),
        )
        return zip_with(chars, cipher.permute(symbols, radices), decode_symbol)

    return _replace_matches(
        text, _ALPHANUMERIC, let(_extract_matches(text, _ALPHANUMERIC), permute_chars)
    )


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an email address, preserving the top-level domain and punctuation."""
    tld = substring_index(value, ".", -1)
    return concat(
        _permute_alphanumerics(left(value, F.length(value) - F.length(tld)), cipher),
        tld,
    )


def _pseudonymise_credential(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a credential, preserving its config key name or access key prefix."""
    prefix = regexp_extract(
        value, f"^(?:{_ACCESS_KEY_PREFIX}|{_SECRET_LABEL_PATTERN})", 0
    )
    return concat(
        prefix, _permute_alphanumerics(substr(value, F.length(prefix) + 1), cipher)
    )


@dataclass(frozen=True)
class PiiType:
    """A Java regex that finds candidates, and a function that returns a candidate's pseudonym, or null if invalid."""

    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _build_bounded_pattern(*patterns: str) -> str:
    return f"{_BEFORE}(?:{'|'.join(patterns)}){_AFTER}"


def _build_grouped_iban_pattern() -> str:
    """Build a regex for IBANs written in groups of four.

    If the country's IBAN length is known, the match ends there so that it does not consume a following number.
    """

    def build_fixed_length_pattern(length: int, countries: str) -> str:
        num_groups, remainder = divmod(length - 4, 4)
        last_group = f" [0-9A-Z]{{{remainder}}}" if remainder else ""
        return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: [0-9A-Z]{{4}}){{{num_groups}}}{last_group}"

    known_pattern = "|".join(
        build_fixed_length_pattern(*entry)
        for entry in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    fallback_pattern = (
        r"[A-Z]{2}[0-9]{2} [0-9A-Z]{4}(?: [0-9][0-9A-Z]{3}){1,6}(?: [0-9]{1,3})?"
    )
    return f"(?=[A-Z]{{2}}[0-9])(?:{known_pattern}|{fallback_pattern})"


# If several PII types match at the same position, the first one listed takes precedence.
PII_TYPES = {
    "email": PiiType(
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![0-9A-Za-z])",
        _pseudonymise_email,
    ),
    "credential": PiiType(
        rf"{_BEFORE}(?:{_ACCESS_KEY_PREFIX}[0-9A-Z]{{16}}{_AFTER}|{_SECRET_LABEL_PATTERN}[0-9A-Za-z_+/-]{{8,}}+)",
        _pseudonymise_credential,
    ),
    "iban": PiiType(
        _build_bounded_pattern(
            r"[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30}", _build_grouped_iban_pattern()
        ),
        _pseudonymise_iban,
    ),
    "card": PiiType(
        _build_bounded_pattern(
            _CARD_NEGATIVE_LOOKAHEAD
            + r"[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})"
        ),
        _pseudonymise_card,
    ),
    "social_security_number": PiiType(
        _build_bounded_pattern(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"), _pseudonymise_ssn
    ),
    "phone": PiiType(
        _build_bounded_pattern(
            r"(?:\+1[ .-]?|1[.-])?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[.-][0-9]{3}[.-])[0-9]{4}",
            r"\+[1-9](?:(?:\)?[ -]?|[ -]?\()[0-9]){7,14}(?![/-][0-9])",
        ),
        _pseudonymise_phone,
    ),
    "ip_address": PiiType(
        _build_bounded_pattern(r"(?:(?:0|[1-9][0-9]{0,2})\.){3}(?:0|[1-9][0-9]{0,2})"),
        _pseudonymise_ip_address,
    ),
    "date": PiiType(
        rf"{_BEFORE}(?:{'|'.join(_DATE_FORMATS.values())})(?:(?=T[0-9])|{_AFTER})",
        _pseudonymise_date,
    ),
}

# Cheap prefilter: every PII candidate matches this pattern, while most prose does not.
_PII_PREFILTER_PATTERN = """[0-9@=]|: ?["']|A[KS]IA"""


def pseudonymise(
    docs: DataFrame,
    secret: str,
    pii_types: Iterable[str] = tuple(PII_TYPES),
    text: str = "text",
) -> DataFrame:
    """Replace valid values of the given `pii_types` throughout each text, and add their count as `n_pseudonyms`.

    All other text is unchanged, including matches that fail validation. Null and empty texts pass through
    with a count of 0. No rows are added or dropped, and duplicate rows produce identical output.
    """
    return _replace_pii(
        docs,
        [
            (PII_TYPES[name], FeistelCipher(secret, name))
            for name in _order_pii_types(pii_types)
        ],
        text,
    )


def depseudonymise(
    docs: DataFrame,
    secret: str,
    pii_types: Iterable[str] = tuple(PII_TYPES),
    text: str = "text",
) -> DataFrame:
    """Reverse `pseudonymise`, given the same secret and PII types."""
    return _replace_pii(
        docs,
        [
            (PII_TYPES[name], FeistelCipher(secret, name, inverse=True))
            for name in _order_pii_types(pii_types)
        ],
        text,
    )


def _order_pii_types(pii_types: Iterable[str]) -> list[str]:
    requested = set(pii_types)
    if not requested or requested - PII_TYPES.keys():
        raise ValueError(f"choose one or more of {', '.join(PII_TYPES)}")
    return [name for name in PII_TYPES if name in requested]


def _replace_pii(
    docs: DataFrame, type_ciphers: Sequence[tuple[PiiType, FeistelCipher]], text: str
) -> DataFrame:
    pii_pattern = "|".join(pii_type.pattern for pii_type, _ in type_ciphers)
    original = col("original")
    matches = col("found")
    pseudonyms = col("pseudonyms")

    def build_pseudonym(value: Column) -> Column:
        return coalesce(
            *(
                when(
                    value.rlike(f"^{pii_type.pattern}$"),
                    pii_type.pseudonym(value, cipher),
                )
                for pii_type, cipher in type_ciphers
            )
        )

    scanned_df = (
        pack_row(docs, original=column(text).cast("string"))
        .withColumn(
            "found",
            when(
                original.rlike(_PII_PREFILTER_PATTERN),
                _extract_matches(original, pii_pattern),
            ),
        )
        .withColumn("pseudonyms", transform(matches, build_pseudonym))
    )
    num_pseudonyms = zeroifnull(array_size(array_compact(pseudonyms)))
    rewritten = _replace_matches(
        original,
        pii_pattern,
        zip_with(pseudonyms, matches, lambda a, b: coalesce(a, b)),
    )
    new_row = col("row").withField(
        quoted(text), when(num_pseudonyms > 0, rewritten).otherwise(original)
    )
    return unpacked(scanned_df.withColumn("row", new_row), n_pseudonyms=num_pseudonyms)
