"""Detect PII and credentials in text using Spark regular expressions.

A *mention* is a matched span of text. Its *identity* is the canonical form shared by all mentions
of the same entity: the lowercased value, with separators removed from numeric identifiers.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.llm.expressions import let

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily
        Emma Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lisa Lucía Maria María Marie Mary
        Monika Olivia Patricia Sarah Sofia Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Andreas Antonio Bob Carlos Charles Daniel David François George Hans James
        Javier Jean John José Joseph Juan Jürgen Klaus Louis Luis Michael Miguel Paul Pedro Peter
        Pierre Richard Robert Stefan Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}
# Honorifics in English, German, French and Spanish.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra".split()

# The label in a credential assignment (e.g. `api_key=`), and service-specific token prefixes.
SECRET_LABEL = (
    r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)"
    r"""["']? ?[=:] ?["']?"""
)
SECRET_PREFIX = r"(?:AKIA|gh[pousr]_|xox[abprs]-|[sp]k_(?:live|test)_|sk-)"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NAME = r"\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?"

# Patterns for structured PII, by kind. If several match, the first takes precedence.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "secret": rf"{SECRET_LABEL}(?=[\w+/-]{{0,64}}\d)[\w+/-]{{8,}}+|{SECRET_PREFIX}[\w-]{{16,}}+",
    "iban": r"[A-Z]{2}\d{2}(?=(?: ?[A-Z]){0,4} ?\d)(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "hex_address": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}"
    r"|(?:\p{XDigit}{2}:){5}\p{XDigit}{2}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ ()-]{0,2}\d){7,14}(?!\.\d)",
}
NUMBER_KINDS = ("iban", "card", "ssn", "phone")

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
# Cheap prefilter: every structured match has a digit or one of these markers in its first word.
_STRUCTURED_PII_LOOKAHEAD = r"""(?=\p{L}*+(?:[\p{N}@_%+(:="'-]|\.\S| [=:])|AKIA)"""
_STRUCTURED_PII_PATTERN = (
    f"{_STRUCTURED_PII_LOOKAHEAD}(?:{'|'.join(PATTERNS.values())})"
)
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_START}"
    rf"(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(_ALL_GIVEN_NAMES)})"
    rf"(?: (?:(?:{'|'.join(TITLES)})\.?|{'|'.join(_ALL_GIVEN_NAMES)})){{0,3}}"
    rf" (?:\p{{Lu}}')?{_NAME}(?:-{_NAME})?{_END}"
)


def extract_names(text: Column) -> Column:
    """Extract the distinct words of person names that start with a title or a known given name."""
    full_names = F.array_join(
        F.regexp_extract_all(text, F.lit(_PERSON_PATTERN), 0), " "
    )
    return F.array_except(
        F.regexp_extract_all(full_names, F.lit(_NAME), 0), F.lit(TITLES)
    )


def mention_pattern(names: Column) -> Column:
    """Build a regex that matches structured PII and any whole-word occurrence of `names`."""
    alternation = F.concat_ws(
        "|",
        F.lit(_STRUCTURED_PII_PATTERN),
        let(F.sort_array(names), _build_names_pattern),
    )
    return F.concat(F.lit(f"{_START}(?:"), alternation, F.lit(f"){_END}"))


def extract_mentions(text: Column) -> Column:
    """Extract all mentions in order of appearance."""
    return F.regexp_extract_all(text, mention_pattern(extract_names(text)), 0)


def mention_kind(mention: Column) -> Column:
    """Classify a mention as a key of PATTERNS, `given_name` or `surname`."""
    name_kind = F.when(mention.isin(_ALL_GIVEN_NAMES), "given_name").otherwise(
        "surname"
    )

    def prepend_case(fallback: Column, kind: str) -> Column:
        return F.when(mention.rlike(f"^(?:{PATTERNS[kind]})$"), kind).otherwise(
            fallback
        )

    return reduce(prepend_case, reversed(PATTERNS), name_kind)


def mention_label(mention: Column, kind: Column) -> Column:
    """Return a secret's label and service prefix, which are preserved; empty for other kinds."""
    label = F.regexp_extract(mention, f"^(?:{SECRET_LABEL})?{SECRET_PREFIX}?", 0)
    return F.when(kind == "secret", label).otherwise("")


def mention_value(mention: Column, kind: Column) -> Column:
    """Return the mention without its label."""
    return F.substr(mention, F.length(mention_label(mention, kind)) + 1)


def mention_identity(mention: Column, kind: Column) -> Column:
    def strip_separators(value: Column) -> Column:
        return F.when(
            kind.isin(*NUMBER_KINDS), F.regexp_replace(value, r"\W", "")
        ).otherwise(value)

    return let(F.lower(mention_value(mention, kind)), strip_separators)


def _build_names_pattern(names: Column) -> Column:
    """Build a regex such as `An(?:dreas|na)|Bo(?:b)` from sorted names; null if there are none.

    Grouping by two-letter prefix avoids comparing each word against every name in the text.
    """

    def get_prefix(i: Column) -> Column:
        return F.left(F.get(names, i), F.lit(2))

    def build_branch(name: Column, i: Column) -> Column:
        opening = F.when(
            ~get_prefix(i).eqNullSafe(get_prefix(i - 1)),
            F.concat(get_prefix(i), F.lit("(?:")),
        )
        closing = F.when(~get_prefix(i).eqNullSafe(get_prefix(i + 1)), ")")
        return F.concat_ws("", opening, F.substr(name, F.lit(3)), closing)

    branches = F.array_join(F.transform(names, build_branch), "|")
    return F.when(
        F.size(names) > 0, F.concat(F.lit(r"(?=\p{Lu})(?:"), branches, F.lit(")"))
    )
