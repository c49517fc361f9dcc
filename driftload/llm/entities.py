"""Detect personally identifiable information (PII) in text using Spark regular expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. Replacement names always come from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amelia Ana Anna Barbara Camille Carmen Catherine Chloé Claire Claudia Elena Elizabeth
        Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katrin Laura Linda
        Lisa Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Petra Sabine
        Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Antoine Antonio Bob Carlos Charles Christopher Daniel David
        Diego François George Hans Jacques James Javier John Jorge José Joseph Juan Jürgen Klaus
        Louis Luis Lukas Manuel Matthew Michael Miguel Nicolas Pablo Paul Pedro Peter Pierre Richard
        Robert Stefan Thomas William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): """
        Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
    """.split(),
    (
        "Cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей
    """.split(),
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

_TITLE = (
    r"(?:(?:Mrs?|Ms|Dr|Prof|Mme|Mlle|Sra?)\.?|Miss|Herr|Frau|Monsieur|Madame|Señora?"
    r"|[Гг]осподин|[Гг]оспожа|[Κκ]ύριος|[Κκ]υρία)"
)
_NAME = r"\p{Lu}(?:'\p{Lu})?\p{Ll}{1,40}+(?:\p{Lu}\p{Ll}{1,40}+)?(?!\p{Ll})"
# Caseless scripts may not separate words with spaces, so their letters are excluded from entities.
_ALNUM = r"\p{Ll}\p{Lu}0-9"
_WORD_START = f"(?<![{_ALNUM}])"
_WORD_END = f"(?![{_ALNUM}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"

EMAIL = (
    rf"[{_ALNUM}][{_ALNUM}._%+-]{{0,127}}+"
    rf"@(?:[{_ALNUM}-]{{1,63}}+\.){{1,8}}[\p{{Ll}}\p{{Lu}}]{{2,63}}+"
)
# The first matching pattern determines the entity type.
NUMBERS = {
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
    "card": r"\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3}|\d{12})|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "phone": (
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}"
        r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{4}"
    ),
}

# Skip matches that are part of a longer number, such as a decimal or a version string.
_ANY_NUMBER = rf"(?<!\d[.-])(?:{'|'.join(NUMBERS.values())}){_WORD_END}(?![.-]\d)"


def extract_names(text: Column, given_names: Iterable[str]) -> Column:
    """Return the distinct words of the person names found in a text.

    A name is up to three capitalised words following a title, or two or three starting with a
    known given name. A single capitalised word is too ambiguous to count.
    """
    given_pattern = "|".join(rf"\Q{name}\E" for name in given_names) or "(?!)"
    prefilter = r"(?=[\p{Ll}\p{Lu}]++\.? \p{Lu})"
    prefix = rf"(?:(?:{_TITLE} ){{1,3}}+|(?=(?:{given_pattern}) {_NAME}))"
    name_group = rf"({_NAME}(?:[ -](?!{_TITLE} ){_NAME}){{0,2}})"
    matches = F.regexp_extract_all(
        text, F.lit(_WORD_START + prefilter + prefix + name_group), 1
    )
    return F.array_distinct(
        F.flatten(F.transform(matches, lambda name: F.split(name, "[ -]")))
    )


def mention_pattern(names: Column) -> Column:
    """Build a per-document regex matching emails, numeric identifiers and any word in `names`.

    For example, if a text contains `Anna Weber`, then `Weber` and `WEBER` also match on their own.
    """
    names_pattern = F.concat(
        F.lit(r"|(?=\p{Lu})(?iu:"), F.array_join(names, "|"), F.lit(f"){_WORD_END}")
    )
    base_pattern = F.lit(f"{_WORD_START}(?:{EMAIL}|{_ANY_NUMBER}")
    return F.concat_ws(
        "", base_pattern, F.when(F.size(names) > 0, names_pattern), F.lit(")")
    )


def classify_mention(mention: Column) -> Column:
    entity_type = F.when(mention.contains("@"), "email")
    for label, pattern in NUMBERS.items():
        entity_type = entity_type.when(mention.rlike(f"^(?:{pattern})$"), label)
    return entity_type.otherwise("name")
