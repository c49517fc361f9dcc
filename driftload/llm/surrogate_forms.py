"""Column expressions for normalizing PII mentions and generating format-preserving surrogates.

An entity is a kind and a normalized value: `(212) 555-0134` and `+1 212.555.0134` are the same
phone number. A surrogate is generated for the value, then formatted to match each mention.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftload.llm.columns import let

# Replacement alphabet for each character class, chosen to preserve the script and keep words
# pronounceable. The first matching class is used.
ALPHABETS = {
    "[0-9]": "0123456789",
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    "[аеёиоуыэюяії]": "аеиоу",
    "[αεηιουωά-ίό-ώ]": "αεηιο",
    r"\p{IsCyrillic}": "бвгдзклмнпрстх",
    r"\p{IsGreek}": "βγδζκλμνπρτφχ",
    r"\p{L}": "bcdfghklmnprstvz",
}
HEX_ALPHABET = {"[0-9a-f]": "0123456789abcdef"}
# Family name suffixes that indicate gender and are therefore preserved.
GENDERED_ENDING = (
    "(?<=..)(?:[оеё]ва?|ина?|ская|ский|ov|ova|ová|ska|ski|dóttir|son|ος|ου|ης|η)$"
)
# A phone number's country code and trunk prefix, which are treated as formatting.
DIAL_PREFIX = r"^(?:\+(?:[17]|\d{3}(?=[ .(-])|\d\d)|1(?=[ .-]))?[ .-]?(?:\(?0)?"
# Add a character after this many consecutive collisions, so an unused surrogate is always found.
ATTEMPTS_PER_LENGTH = 6

_GROUPED_KINDS = ("iban", "card", "ssn", "phone")


def normalize_mention(kind: Column, mention: Column) -> Column:
    _, body = _split_prefix(kind, mention)
    without_separators = F.regexp_replace(body, "[^0-9A-Z]", "")
    return F.lower(
        F.when(kind.isin(*_GROUPED_KINDS), without_separators).otherwise(mention)
    )


def match_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply the mention's prefix and separators (numbers) or case (other kinds) to a surrogate."""
    prefix, body = _split_prefix(kind, mention)
    grouped = interleave(F.split(body, "[0-9A-Z]"), _characters(F.upper(surrogate)))

    def match_case(new_char: Column, index: Column) -> Column:
        old_char = mention.substr(F.least(index + 1, F.length(mention)), F.lit(1))
        return F.when(old_char != F.lower(old_char), F.upper(new_char)).otherwise(
            new_char
        )

    cased = F.array_join(F.transform(_characters(surrogate), match_case), "")
    return F.when(kind.isin(*_GROUPED_KINDS), F.concat(prefix, grouped)).otherwise(
        cased
    )


def interleave(left: Column, right: Column) -> Column:
    """Concatenate alternating elements of two arrays into one string, starting with `left`."""
    return F.array_join(F.zip_with(left, right, lambda a, b: F.concat_ws("", a, b)), "")


def generate_surrogate(
    kind: Column, value: Column, attempt: Column, key: str
) -> Column:
    """Generate a deterministic surrogate for a value and attempt, untraceable without `key`."""
    extra_length = F.floor(attempt / ATTEMPTS_PER_LENGTH).cast("int")
    padded = F.concat(value, F.repeat(F.lit("0"), extra_length))

    def generate(seed: Column) -> Column:
        return (
            F.when(kind == "email", _generate_email(value, extra_length, seed, key))
            .when(kind == "name", _generate_family_name(value, extra_length, seed))
            .when(kind == "ipv4", _generate_ipv4(value, extra_length, seed))
            .when(kind == "ipv6", _scramble(padded, seed, HEX_ALPHABET))
            .when(kind == "card", _generate_card_number(padded, seed))
            .when(kind == "iban", _generate_iban(padded, seed))
            .otherwise(_generate_plain_number(padded, seed))
        )

    return let(_keyed_hash(key, kind, value, attempt.cast("string")), generate)


def _split_prefix(kind: Column, mention: Column) -> tuple[Column, Column]:
    prefix = F.when(
        kind == "phone", F.regexp_extract(mention, DIAL_PREFIX, 0)
    ).otherwise("")
    return prefix, F.substr(mention, F.length(prefix) + 1)


def _keyed_hash(key: str, *parts: Column) -> Column:
    """Compute a keyed SHA-256 hash, nested to prevent length extension attacks."""
    inner = F.sha2(F.concat_ws("\n", F.lit(key), *parts), 256)
    return F.sha2(F.concat(F.lit(key), inner), 256)


def _generate_email(
    value: Column, extra_length: Column, seed: Column, key: str
) -> Column:
    """Generate an email address, mapping each domain consistently and preserving its TLD."""
    local_part = F.concat(
        F.substring_index(value, "@", 1), F.repeat(F.lit("0"), extra_length)
    )
    domain, tld = (
        F.regexp_extract(value, r"(@.*)(\.[^.]+)$", group) for group in (1, 2)
    )
    new_domain = let(
        _keyed_hash(key, domain), lambda domain_seed: _scramble(domain, domain_seed)
    )
    return F.concat(_scramble(local_part, seed), new_domain, tld)


def _generate_family_name(value: Column, extra_length: Column, seed: Column) -> Column:
    stem = F.regexp_replace(value, GENDERED_ENDING, "")
    padded_stem = F.rpad(stem, F.length(stem) + extra_length, stem)
    return F.concat(
        _scramble(padded_stem, seed), F.regexp_extract(value, GENDERED_ENDING, 0)
    )


def _generate_ipv4(value: Column, extra_length: Column, seed: Column) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless collisions persist."""

    def generate_octet(octet: Column, index: Column) -> Column:
        digits = F.when(extra_length == 0, F.length(octet)).otherwise(0)
        range_start = F.lit([0, 1, 10, 100])[digits]
        range_size = F.lit([256, 9, 90, 124])[digits]
        return (range_start + F.pmod(F.xxhash64(seed, index), range_size)).cast(
            "string"
        )

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a card number with the same leading network digit and a valid Luhn check digit."""
    middle = value.substr(F.lit(2), F.length(value) - 2)

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    def append_check_digit(payload: Column) -> Column:
        terms = F.transform(_characters(F.reverse(payload)), luhn_term)
        total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    return let(
        F.concat(value.substr(1, 1), _scramble(middle, seed)), append_check_digit
    )


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = value.substr(1, 2)

    def mod97_step(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    def build_iban(account: Column) -> Column:
        rotated = _characters(F.concat(account, country, F.lit("00")))
        check_digits = 98 - F.aggregate(rotated, F.lit(0), mod97_step)
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)

    return let(_scramble(F.substr(value, F.lit(5)), seed), build_iban)


def _generate_plain_number(value: Column, seed: Column) -> Column:
    """Generate a number without a leading 0 or 1, which would look like a dialing prefix."""
    first_digit = _scramble(value.substr(1, 1), F.reverse(seed), {"[0-9]": "2345678"})
    return F.concat(first_digit, _scramble(F.substr(value, F.lit(2)), seed))


def _scramble(
    text: Column, seed: Column, alphabets: dict[str, str] = ALPHABETS
) -> Column:
    def replace_char(char: Column, index: Column) -> Column:
        matches = (
            F.when(char.rlike(pattern), alphabet)
            for pattern, alphabet in alphabets.items()
        )
        position_hash = F.xxhash64(seed, index)
        return let(
            F.coalesce(*matches, char),
            lambda alphabet: alphabet.substr(
                F.pmod(position_hash, F.length(alphabet)) + 1, F.lit(1)
            ),
        )

    return F.array_join(F.transform(_characters(text), replace_char), "")


def _characters(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")
