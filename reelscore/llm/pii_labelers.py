"""PII entity types, with their candidate patterns and labelers (labeling functions).

Patterns use possessive quantifiers and start only at valid match boundaries, to avoid backtracking
and deep recursion on very long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscore.llm.label_model import MIN_ACCURACY

# Gazetteers: common given names, honorifics, street types, top-level domains, country calling
# codes, payment card prefixes and well-known API key prefixes.
GIVEN_NAMES = (
    "Ahmed Alice Ana Andreas Anna Antonio Barbara Bob Camille Carlos Carmen Charles Daniel David "
    "Elizabeth Emma Fatima Francisco Hans Isabel James Jane Javier Jean Jennifer John José Joseph "
    "Juan Julia Karen Klaus Laura Linda Lucía Luis Manuel Maria Marie Mary María Michael Michel "
    "Mohammed Monika Nathalie Patricia Paul Peter Philippe Pierre Priya Richard Robert Sabine "
    "Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang"
)
HONORIFICS = "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Mx Prof Sr Sra"
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
TOP_LEVEL_DOMAINS = "au ca ch com de edu es eu fr gov info io it net nl org uk"
CALLING_CODES = "1 31 33 34 39 41 43 44 49 52 55 61 81 86 91"
CARD_PREFIXES = "34 35 36 37 4 51 52 53 54 55 6011 62 65"
API_KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_live_ xoxb- xoxp-"


@dataclass(frozen=True)
class Labeler:
    """A labeling function that votes 1 or -1 when `pattern` is found in a candidate's `field`.

    `field` is `value`, `before` or `after`. If `test` is set, the field must also satisfy it.
    """

    name: str
    field: str
    pattern: str
    vote: int = 1
    test: Callable[[Column], Column] | None = None
    min_accuracy: float = MIN_ACCURACY


@dataclass(frozen=True)
class EntityType:
    """A PII type whose candidates match `pattern`, in texts prefiltered by the `trigger` regex.

    A type with a `check` is a base type: a match is a span if and only if it passes the check.
    """

    name: str
    pattern: str
    trigger: str
    labelers: tuple[Labeler, ...]
    check: Callable[[Column], Column] | None = None


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _format_labeler(pattern: str) -> Labeler:
    return Labeler("format", "value", f"^(?:{pattern})$")


def _gazetteer_labeler(pattern: str) -> Labeler:
    return Labeler("gazetteer", "value", pattern)


def _cue_labeler(words: str, name: str = "cue", vote: int = 1) -> Labeler:
    return Labeler(
        name,
        "before",
        rf"(?iu)(?<!\p{{L}}){_regex_alternation(words)}(?!\p{{L}})",
        vote,
    )


def _negative_cue_labeler(words: str) -> Labeler:
    return _cue_labeler(words, "counter_cue", -1)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return ~value.rlike(r"(?<![0-9])0*+(?:[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")


def _passes_luhn(value: Column) -> Column:
    """Validate the Luhn checksum of a card number, doubling every second digit from the right."""
    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), F.lit(0)),
        lambda digit, i: digit.cast("int") * (1 + i % 2),
    )
    total = F.aggregate(
        terms, F.lit(0), lambda acc, term: acc + term - 9 * (term > 9).cast("int")
    )
    return total % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    """Validate the mod-97 checksum of an IBAN, mapping the letters A-Z to 10-35."""
    rotated = F.regexp_replace(value, "^(.{4})(.*)", "$2$1")
    numbers = F.transform(
        F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), F.lit(0)),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(numbers, F.lit(0), update_remainder) == 1


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


DIGIT = "[0-9]"
CONTACT_PATTERN = r"\w@\w|\+[0-9]|[0-9]{3}-[0-9]{4}|[0-9]\.[0-9]+\.[0-9]+\.[0-9]"
NEAR_CONTACT_LABELERS = (
    Labeler("follows_contact", "before", CONTACT_PATTERN),
    Labeler("precedes_contact", "after", CONTACT_PATTERN),
)
PLACEHOLDER_LABELER = Labeler(
    "filler", "value", r"(?i)([0-9x])(?:[ -]?\1){7}|12345678", -1
)
SERIAL_NUMBER_LABELER = _negative_cue_labeler(
    "build invoice isbn order ref reference serial sku tracking version"
)
# A number that fails the Luhn check is almost never a card. Without the high `min_accuracy` on
# `luhn_failed`, the correlated format-based labelers would outvote the checksum. IBANs keep the
# default, since they are identifiable by format and a mistyped IBAN is still PII.
CHECKSUM_LABELERS = (
    Labeler("luhn", "value", "^[0-9]", 1, _passes_luhn),
    Labeler(
        "luhn_failed", "value", "^[0-9]", -1, lambda value: ~_passes_luhn(value), 0.99
    ),
    Labeler("mod_97", "value", "^[A-Z]", 1, _passes_mod_97),
    Labeler(
        "mod_97_failed", "value", "^[A-Z]", -1, lambda value: ~_passes_mod_97(value)
    ),
)
CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
HONORIFIC_PATTERN = rf"{_regex_alternation(HONORIFICS)}\.? "

ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        (
            _format_labeler(r"[A-Za-z0-9][^@]*@.+\.[A-Za-z]{2,}"),
            _gazetteer_labeler(rf"(?i)\.{_regex_alternation(TOP_LEVEL_DOMAINS)}$"),
            _cue_labeler("contact correo courriel e-?mail write"),
            *NEAR_CONTACT_LABELERS,
        ),
        F.isnotnull,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        DIGIT,
        (
            _format_labeler(r"[1-9][0-9]+(?:\.(?:0|[1-9][0-9]*)){3}"),
            _cue_labeler("address client host ip server"),
            SERIAL_NUMBER_LABELER,
            *NEAR_CONTACT_LABELERS,
        ),
        _is_ip,
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        DIGIT,
        (
            _gazetteer_labeler(f"^{_regex_alternation(CARD_PREFIXES)}"),
            _cue_labeler("card visa"),
            PLACEHOLDER_LABELER,
            *NEAR_CONTACT_LABELERS,
        ),
        _is_card,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        DIGIT,
        (
            _gazetteer_labeler(rf"^\+{_regex_alternation(CALLING_CODES)}"),
            _cue_labeler("call phone tel"),
            PLACEHOLDER_LABELER,
            *NEAR_CONTACT_LABELERS,
        ),
        _is_phone,
    ),
    EntityType(
        "account",
        r"(?<![\w+.-])(?:[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9]{1,3})?"
        r"|[0-9](?:[ -]?[0-9]){12,18})(?!\w)",
        DIGIT,
        (
            _format_labeler(
                r"[A-Z]{2}[0-9]{2}.*[0-9]{2}|[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
            ),
            _gazetteer_labeler(f"^{_regex_alternation(CARD_PREFIXES)}"),
            *CHECKSUM_LABELERS,
            _cue_labeler(
                "account card carte compte cuenta iban karte konto tarjeta visa"
            ),
            SERIAL_NUMBER_LABELER,
            PLACEHOLDER_LABELER,
            *NEAR_CONTACT_LABELERS,
        ),
    ),
    EntityType(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])",
        DIGIT,
        (
            _format_labeler(r"(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}"),
            _cue_labeler("call cell fax mobile phone tel telefon teléfono téléphone"),
            SERIAL_NUMBER_LABELER,
            PLACEHOLDER_LABELER,
            *NEAR_CONTACT_LABELERS,
        ),
    ),
    EntityType(
        "national_id",
        r"(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{8}[A-Z]|[A-Z]{2}[0-9]{6}[A-D])(?![\w-])",
        DIGIT,
        (
            _format_labeler(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
            _cue_labeler("dni identity insurance passport security ssn"),
            SERIAL_NUMBER_LABELER,
            PLACEHOLDER_LABELER,
            *NEAR_CONTACT_LABELERS,
        ),
    ),
    EntityType(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        DIGIT,
        (
            _format_labeler(r"[A-Za-z0-9]{32,64}"),
            _gazetteer_labeler(f"^{_regex_alternation(API_KEY_PREFIXES)}"),
            _cue_labeler("apikey bearer key password secret token"),
            Labeler("assigned", "before", r"""[=:] ?["']\z"""),
            Labeler("slug", "value", r"^(?:[A-Za-z]++[_-]|[0-9]++[_-]){3}", -1),
            _negative_cue_labeler(
                "checksum commit digest hash md5 revision sha sha1 sha256"
            ),
            PLACEHOLDER_LABELER,
        ),
    ),
    EntityType(
        "spelled_email",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        r"[\[(]at[\])]",
        (
            _format_labeler(r".*[\[(]dot[\])].*"),
            _gazetteer_labeler(rf"(?i)\W{_regex_alternation(TOP_LEVEL_DOMAINS)}$"),
            _cue_labeler("contact correo courriel e-?mail write"),
            *NEAR_CONTACT_LABELERS,
        ),
    ),
    EntityType(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {CAPITALISED_WORD_PATTERN}){{2,3}}",
        DIGIT,
        (
            _gazetteer_labeler(rf" {_regex_alternation(STREET_TYPES)}\b"),
            Labeler(
                "unlisted",
                "value",
                rf"^(?!.* {_regex_alternation(STREET_TYPES)}\b)",
                -1,
            ),
            _cue_labeler("address deliver lives? resides? ship"),
            Labeler("postcode", "after", r"^\.?,[\p{L} ,]*+[0-9]{4,5}\b"),
        ),
    ),
    EntityType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{HONORIFIC_PATTERN}{CAPITALISED_WORD_PATTERN}(?: {CAPITALISED_WORD_PATTERN})?"
        rf"|({CAPITALISED_WORD_PATTERN}) (?!\1|{HONORIFIC_PATTERN}|{_regex_alternation(GIVEN_NAMES)} \p{{Lu}}){CAPITALISED_WORD_PATTERN})",
        r"\p{Lu}",
        (
            _format_labeler(f"{HONORIFIC_PATTERN}.*"),
            _gazetteer_labeler(
                f"^(?:{HONORIFIC_PATTERN})?{_regex_alternation(GIVEN_NAMES)} "
            ),
            Labeler(
                "unlisted",
                "value",
                f"^(?!{HONORIFIC_PATTERN}|{_regex_alternation(GIVEN_NAMES)} )",
                -1,
            ),
            _cue_labeler("contact dear name patient regards signed sincerely"),
            Labeler(
                "organisation",
                "after",
                r"^ (?:Airport|Inc|Ltd|Street|University)\b",
                -1,
            ),
        ),
    ),
)

# Additional (field, pattern) features for the final classifier. No labeler votes on these.
CANDIDATE_FEATURES = (
    ("value", r"^.{16}"),
    ("value", r"[ ./-]"),
    ("before", r"[:=]\W{0,2}\z"),
    ("before", r"(?:^|\n|[.!?] )\z"),
    ("after", r"^[.,;!?]"),
)
