"""Column expressions that generate format-preserving entity surrogates from a secret seed."""

import hashlib
import hmac
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.llm.entities import (
    GIVEN_NAMES,
    NUMBER_KINDS,
    mention_label,
    mention_value,
)
from farelake.llm.expressions import hash_bucket, let

# Number of attempts that preserve an entity's exact shape. Later attempts widen the shape, since
# its value space may be exhausted.
SHAPE_PRESERVING_ATTEMPTS = 6

# Maps lowercase character classes to replacement alphabets. The first matching class is used.
ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αάεέηήιίοόυύωώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرزسعفقكلمن",
    r"\p{IsHebrew}": "בגדזחטלסעקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗",
    r"\p{IsHiragana}": "かきくさしすたちなにはまみやらわ",
    r"\p{IsKatakana}": "カキクサシスタチナニハマミヤラワ",
    r"\p{IsHangul}": "김이박최정강조윤장임한오서신",
    r"[\p{L}\p{N}]": "bcdfghjklmnprstvwz",
}
# Suffixes that mark gender in Russian and Greek surnames.
_GENDERED_ENDING = "(?<=...)(?:ова|ева|ина|ская|ов|ев|ин|ский|ος|ης|ας|ου)$"


def keyed_seed(key: str, *message_parts: Column) -> Column:
    """Return the HMAC-SHA-256 of the message parts."""
    key_block = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key_block)) for pad in (0x36, 0x5C)
    )
    digest = F.sha2(
        F.concat(inner_key, F.concat_ws("\0", *message_parts).cast("binary")), 256
    )
    return F.sha2(F.concat(outer_key, F.unhex(digest)), 256)


def surrogate_given_name(identity: Column, key: str) -> Column:
    """Map a given name to another of the same script and gender.

    The mapping is a keyed cyclic permutation, so no two names share a surrogate.
    """
    map_entries = []
    for names in GIVEN_NAMES.values():
        permuted = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        for name, successor in pairwise([*permuted, permuted[0]]):
            map_entries += [F.lit(name.lower()), F.lit(successor.lower())]
    return F.create_map(*map_entries)[identity]


def propose_surrogate(kind: Column, identity: Column, key: str, attempt: int) -> Column:
    """Generate a candidate surrogate of the same kind and shape, using a new seed per attempt."""
    extra_chars = max(attempt - SHAPE_PRESERVING_ATTEMPTS + 1, 0)

    def generate_for_kind(seed: Column) -> Column:
        padded = F.concat(identity, F.lit("0" * extra_chars))
        return (
            F.when(kind == "email", _surrogate_email(identity, seed, key, extra_chars))
            .when(kind == "surname", _surrogate_surname(identity, seed, extra_chars))
            .when(kind == "ipv4", _surrogate_ipv4(identity, seed, extra_chars))
            .when(kind == "card", _surrogate_card(padded, seed))
            .when(kind == "iban", _surrogate_iban(padded, seed))
            .when(kind == "ssn", _surrogate_ssn(padded, seed))
            .when(kind == "phone", _replace_after_prefix(padded, 1, seed))
            .otherwise(_surrogate_token(padded, seed))
        )

    return let(keyed_seed(key, kind, identity, F.lit(str(attempt))), generate_for_kind)


def format_like_mention(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate with the label, case and separators of the original mention."""

    def apply_format(value: Column) -> Column:
        numeric = _match_separators(value, F.upper(surrogate))
        return F.when(kind.isin(*NUMBER_KINDS), numeric).otherwise(
            _match_case(value, surrogate)
        )

    return F.concat(
        mention_label(mention, kind), let(mention_value(mention, kind), apply_format)
    )


def _split_characters(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")


def _seeded_randint(
    seed: Column, index: Column | int, low: Column | int, high: Column | int
) -> Column:
    """Return a pseudorandom integer in [low, high], determined by `seed` and `index`."""
    return (hash_bucket(F.lit(high) - low + 1, seed, F.lit(index)) + low).cast("int")


def _replace_characters(
    text: Column, seed: Column, alphabets: dict[str, str]
) -> Column:
    def replace(character: Column, index: Column) -> Column:
        def prepend_branch(fallback: Column, pattern: str) -> Column:
            alphabet = alphabets[pattern]
            replacement = F.substring(
                F.lit(alphabet), _seeded_randint(seed, index, 1, len(alphabet)), 1
            )
            return F.when(character.rlike(pattern), replacement).otherwise(fallback)

        return reduce(prepend_branch, reversed(alphabets), character)

    return F.array_join(F.transform(_split_characters(text), replace), "")


def _replace_alphanumerics(text: Column, seed: Column) -> Column:
    """Replace ASCII digits and letters."""
    return _replace_characters(
        text, seed, {r"\d": "0123456789", "[a-z]": "abcdefghijklmnopqrstuvwxyz"}
    )


def _replace_after_prefix(text: Column, prefix_len: int, seed: Column) -> Column:
    return F.concat(
        F.left(text, F.lit(prefix_len)),
        _replace_alphanumerics(F.substr(text, F.lit(prefix_len + 1)), seed),
    )


def _pad_by_repeating(text: Column, extra_chars: int) -> Column:
    return F.rpad(text, F.length(text) + extra_chars, text)


def _surrogate_token(text: Column, seed: Column) -> Column:
    hex_surrogate = _replace_characters(
        text, seed, {r"\d": "0123456789", "[a-f]": "abcdef"}
    )
    return F.when(text.rlike("[g-z]"), _replace_alphanumerics(text, seed)).otherwise(
        hex_surrogate
    )


def _surrogate_surname(name: Column, seed: Column, extra_chars: int) -> Column:
    stem = _pad_by_repeating(F.regexp_replace(name, _GENDERED_ENDING, ""), extra_chars)
    return F.concat(
        _replace_characters(stem, seed, ALPHABETS),
        F.regexp_extract(name, _GENDERED_ENDING, 0),
    )


def _surrogate_email(
    address: Column, seed: Column, key: str, extra_chars: int
) -> Column:
    """Generate an email address. Each domain maps to one surrogate domain with the same TLD."""
    local_part, host, tld = (
        F.regexp_extract(address, r"(.*)(@.*)(\..*)", n) for n in (1, 2, 3)
    )
    new_host = let(
        keyed_seed(key, host),
        lambda host_seed: _replace_characters(host, host_seed, ALPHABETS),
    )
    return F.concat(
        _replace_characters(
            _pad_by_repeating(local_part, extra_chars), seed, ALPHABETS
        ),
        new_host,
        tld,
    )


def _surrogate_ipv4(address: Column, seed: Column, extra_chars: int) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless the shape is widened."""

    def generate_octet(digits: Column, index: Column) -> Column:
        if extra_chars:
            return _seeded_randint(seed, index, 1, 254)
        low, high = (
            F.lit(bounds)[F.length(digits) - 1]
            for bounds in ([1, 10, 100], [9, 99, 254])
        )
        return _seeded_randint(seed, index, low, high)

    return F.array_join(
        F.transform(F.split(address, r"\."), generate_octet).cast("array<string>"), "."
    )


def _surrogate_ssn(digits: Column, seed: Column) -> Column:
    """Generate an SSN with no all-zero group and an area number below the unassigned 666."""
    groups = (
        _seeded_randint(seed, -1 - index, 1, high)
        for index, high in enumerate((665, 99, 9999))
    )
    return F.concat(
        F.format_string("%03d%02d%04d", *groups),
        _replace_alphanumerics(digits.substr(10, 99), seed),
    )


def _surrogate_card(digits: Column, seed: Column) -> Column:
    """Generate a card number with the same leading network digit and a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit.cast("int")]
        return F.when(index % 2 == 0, doubled).otherwise(digit.cast("int"))

    def append_check_digit(payload: Column) -> Column:
        terms = F.transform(_split_characters(F.reverse(payload)), luhn_term)
        total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    return let(
        _replace_after_prefix(F.left(digits, F.length(digits) - 1), 1, seed),
        append_check_digit,
    )


def _surrogate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = iban.substr(1, 2)

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    def build_iban(account: Column) -> Column:
        remainder = F.aggregate(
            _split_characters(F.concat(account, country, F.lit("00"))),
            F.lit(0),
            update_remainder,
        )
        return F.concat(country, F.format_string("%02d", 98 - remainder), account)

    return let(_replace_alphanumerics(F.substr(iban, F.lit(5)), seed), build_iban)


def _match_case(template: Column, text: Column) -> Column:
    def copy_case(character: Column, template_char: Column) -> Column:
        return F.when(
            template_char != F.lower(template_char), F.upper(character)
        ).otherwise(character)

    return F.array_join(
        F.zip_with(_split_characters(text), _split_characters(template), copy_case), ""
    )


def _match_separators(template: Column, text: Column) -> Column:
    """Fill the alphanumeric positions of `template` from `text` and append any remaining text."""

    def count_word_chars(prefix: Column) -> Column:
        return F.regexp_count(prefix, F.lit(r"\w"))

    def fill_position(character: Column, index: Column) -> Column:
        replacement = F.substring(
            text, count_word_chars(F.left(template, index + 1)), 1
        )
        return F.when(character.rlike(r"\w"), replacement).otherwise(character)

    formatted = F.array_join(
        F.transform(_split_characters(template), fill_position), ""
    )
    return F.concat(formatted, F.substr(text, count_word_chars(template) + 1))
