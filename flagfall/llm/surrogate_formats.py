"""Spark expressions for generating format-preserving surrogate values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.llm.entities import significant_char_pattern
from flagfall.llm.relations import let

LATIN_CONSONANTS = "bcdfghjklmnprstvwz"
# Each character is replaced using the first alphabet whose pattern it matches. Vowels map to vowels
# to keep generated words pronounceable. The Chinese and Korean characters are valid in both
# surnames and given names. Letters from any other script fall back to Latin.
ALPHABETS = (
    (r"\d", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", LATIN_CONSONANTS),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бгджзклмпрстфхчш"),
    ("[αεηιουωάέήίόύώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδζθκλμνξπρτφχ"),
    ("[աեէըիոօ]", "աեիո"),
    ("[ա-ֆ]", "բգդզթլկհմնպսվտր"),
    ("[א-ת]", "בגדהזחטלסקרשת"),
    ("[ء-ي]", "بتجحدرزسشعفقكلمن"),
    ("[अ-औ]", "अआइउए"),
    ("[क-ह]", "कगचजतदनपबमरलवसह"),
    (r"\p{IsHan}", "林文方白江安金高夏宁云华叶石常成"),
    ("[가-힣]", "정진서민유한주성하지원선도연우현"),
    (r"\p{L}", LATIN_CONSONANTS),
)
HEX_DIGITS = "0123456789abcdef"


def generate_surrogate(
    kind: Column, identity: Column, seed: Column, extra_length: int
) -> Column:
    """Generate a value in the same format as ``identity``, determined by ``seed``.

    A positive ``extra_length`` widens a format with no unused values left: IP octets may then have
    any length, and other values get ``extra_length`` more characters.
    """
    template = F.concat(identity, F.repeat(F.right(identity, F.lit(1)), extra_length))

    def generate(seed: Column) -> Column:
        randomized = _randomize_characters(template, seed)
        # Preserve the first digit, which identifies the card network.
        card = F.concat(F.left(identity, F.lit(1)), F.substr(randomized, F.lit(3)))
        is_hex_secret = (kind == "secret") & identity.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")
        is_hex = is_hex_secret | kind.isin("ipv6_address", "mac_address")
        return (
            F.when(
                kind == "ip_address",
                _generate_ip_address(identity, seed, any_length=extra_length > 0),
            )
            .when(
                kind == "card",
                let(card, lambda digits: F.concat(digits, _luhn_digit(digits))),
            )
            .when(kind == "street_address", F.regexp_replace(randomized, "^0", "1"))
            .when(is_hex, _generate_hex_string(template, seed))
            .otherwise(randomized)
        )

    return let(seed, generate)


def apply_mention_format(
    value: Column, kind: Column, prefix: Column, body: Column, suffix: Column
) -> Column:
    """Apply the original mention's prefix, suffix, punctuation and case to ``value``."""
    pattern = significant_char_pattern(kind)
    cased_chars = F.zip_with(
        F.split(value, ""), F.regexp_extract_all(body, pattern, 0), _match_case
    )
    segments = F.zip_with(
        F.split(body, pattern), cased_chars, lambda sep, new: F.concat_ws("", sep, new)
    )
    prefix = F.when(
        kind == "iban", _iban_prefix(F.left(prefix, F.lit(2)), value)
    ).otherwise(prefix)
    formatted = F.array_join(segments, "")
    is_uppercase = body.rlike(r"^(?=.*\p{Lu})\P{Ll}*$")
    return F.concat(
        prefix, F.when(is_uppercase, F.upper(formatted)).otherwise(formatted), suffix
    )


def _pick_character(alphabet: Column, seed: Column, position: Column) -> Column:
    index = F.pmod(F.xxhash64(seed, position), F.length(alphabet)).cast("int")
    return F.substr(alphabet, index + 1, F.lit(1))


def _match_case(new: Column, old: Column) -> Column:
    return F.when(old != F.lower(old), F.upper(new)).otherwise(new)


def _randomize_characters(template: Column, seed: Column) -> Column:
    def replace_char(old: Column, position: Column) -> Column:
        alphabets = (
            F.when(F.lower(old).rlike(pattern), letters)
            for pattern, letters in ALPHABETS
        )
        return _match_case(
            let(
                F.coalesce(*alphabets, old),
                lambda chars: _pick_character(chars, seed, position),
            ),
            old,
        )

    return F.array_join(F.transform(F.split(template, ""), replace_char), "")


def _generate_hex_string(template: Column, seed: Column) -> Column:
    digits = F.transform(
        F.split(template, ""),
        lambda old, position: F.when(old == ":", old).otherwise(
            _pick_character(F.lit(HEX_DIGITS), seed, position)
        ),
    )
    return _match_case(F.array_join(digits, ""), template)


def _generate_ip_address(address: Column, seed: Column, any_length: bool) -> Column:
    def generate_octet(old: Column, position: Column) -> Column:
        n_digits = F.lit(0) if any_length else F.length(old)
        min_value = F.lit([1, 1, 10, 100])[n_digits]
        range_size = F.lit([254, 9, 90, 155])[n_digits]
        return (min_value + F.pmod(F.xxhash64(seed, position), range_size)).cast(
            "string"
        )

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _luhn_digit(digits: Column) -> Column:
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, position: F.when(position % 2 == 1, digit).otherwise(
            F.translate(digit, "0123456789", "0246813579")
        ),
    )
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term.cast("int"))
    return F.pmod(-total, F.lit(10)).cast("string")


def _iban_prefix(country: Column, account: Column) -> Column:
    """Return the country code followed by the account's two ISO 7064 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"))
