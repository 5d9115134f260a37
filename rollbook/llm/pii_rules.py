"""Candidate patterns for PII spans, and the labeling functions that vote on them.

Patterns use possessive quantifiers and only start at the beginning of a run of matching characters. They match the same
spans as their backtracking equivalents, but in linear time and constant stack space on runs of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.llm.spans import evaluate_once


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given names, email providers, street suffixes, IBAN country codes, and access key prefixes.
GIVEN_NAMES = _any_of(
    "Ahmed Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Chloé Claire Daniel David Elena Elizabeth Emily"
    " Emma Fatima Francisco François Hans Isabel James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia"
    " Jürgen Karen Klaus Laura Linda Lucía Luis Lukas Manuel Maria María Marie Mark Mary Michael Michel Mohammed"
    " Monika Nathalie Olivia Patricia Paul Peter Philippe Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan"
    " Thomas Ursula William Wolfgang"
)
MAIL_HOSTS = _any_of("aol gmail gmx hotmail icloud mail outlook proton yahoo")
STREET_WORDS = _any_of(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street Way"
)
IBAN_COUNTRIES = _any_of("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE")
KEY_PREFIXES = _any_of("AIza AKIA ASIA gho_ ghp_ glpat- sk- sk_live_ xoxb- xoxp-")

# Context cues: keywords that appear shortly before a value.
TITLES = _any_of("Dear Dr Frau Herr Madame Monsieur Mr Mrs Ms Prof Señor Señora")
MAIL_CUES = _any_of("contact e-mail email mail reach write")
PHONE_CUES = _any_of("call cell fax mobile phone tel telefon teléfono téléphone")
SECRET_CUES = _any_of("api_key apikey bearer key passwd password secret token")
TECHNICAL_CUES = _any_of(
    "build checksum commit invoice isbn md5 order release serial sha1 sha256 sku ticket version"
)

_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(min_digits, max_digits)


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 16 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term)
    return _has_digit_count(16, 19)(value) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97."""

    def mod97(iban: Column) -> Column:
        rotated = F.split(
            F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4)), ""
        )
        numbers = F.transform(rotated, lambda char: F.conv(char, 36, 10).cast("int"))
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
        )

    return evaluate_once(F.replace(value, F.lit(" ")), mod97) == 1


def _has_at_sign(text: Column) -> Column:
    return text.contains("@")


def _has_obfuscated_at(text: Column) -> Column:
    return text.contains("[at]") | text.contains("(at)")


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _always_true(_: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. `pattern` finds candidate spans in texts that pass the `possible` prefilter.

    `well_formed` validates a value, `listed` looks it up in a gazetteer, and `cues` matches preceding keywords. A span
    of a `base` kind is PII if and only if it is well formed; the classifier decides for the other kinds.
    """

    name: str
    pattern: str
    possible: Callable[[Column], Column]
    cues: str
    well_formed: Callable[[Column], Column] | None = None
    listed: str | None = None
    base: bool = False


KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _has_at_sign,
        MAIL_CUES,
        well_formed=_always_true,
        listed=f"(?i)@{MAIL_HOSTS}",
        base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_digit,
        _any_of("address client host ip server"),
        well_formed=_matches(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        _has_digit,
        _any_of("card carte credit karte mastercard tarjeta visa"),
        well_formed=_is_card_number,
        listed="^(?:2[2-7]|35|4|5[1-5]|6[025])",
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_digit,
        PHONE_CUES,
        well_formed=_has_digit_count(8, 15),
        listed=r"^\+(?:1|3[0-49]|4[13-9]|5[2-7]|61|8[126]|91)",
        base=True,
    ),
    PiiKind(
        "mailbox",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        _has_obfuscated_at,
        MAIL_CUES,
        well_formed=_matches("[^A-Za-z0-9-][A-Za-z]{2,6}$"),
        listed=f"(?i){_AT}{MAIL_HOSTS}",
    ),
    PiiKind(
        "telephone",
        r"(?=[(0-9])(?<![\w+.-])(?<![0-9] )"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![ .-]?[0-9])",
        _has_digit,
        PHONE_CUES,
        well_formed=_matches(r"^(?:\(.*|0.*|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4})$"),
    ),
    PiiKind(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _has_digit,
        _any_of("security ssn taxpayer"),
        well_formed=_matches("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _has_digit,
        _any_of("account compte cuenta iban konto"),
        well_formed=_is_iban,
        listed=f"^{IBAN_COUNTRIES}",
    ),
    PiiKind(
        "address",
        r"[0-9](?<![\w.-].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        _has_digit,
        _any_of("address lives living resides ship"),
        listed=rf" {STREET_WORDS}\b",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{12})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        _has_digit,
        SECRET_CUES,
        listed=f"^{KEY_PREFIXES}",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{TITLES})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        _always_true,
        f"(?:{TITLES}|{_any_of('name named regards signed sincerely')})",
        listed=f"(?:^| ){GIVEN_NAMES} ",
    ),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)

# Prior accuracy of each labeling function, before its votes are compared with the others'.
LABELERS = {
    "form": 0.95,
    "placeholder": 0.95,
    "stutter": 0.95,
    "gazetteer": 0.85,
    "known_issuer": 0.6,
    "cue": 0.9,
    "no_support": 0.9,
    "technical": 0.9,
    "company": 0.6,
}
SPAN_FEATURES = ("long", "spaced", "after_colon")


def span_evidence(kind_index: Column, span: Column) -> Column:
    """Return a span of `KINDS[kind_index]` with its rule results: `formed` (null if no validator), `listed`, `cued`."""

    def dispatch_by_kind(rule: Callable[[PiiKind], Column | None]) -> Column:
        results = enumerate(map(rule, KINDS))
        return F.coalesce(
            *(
                F.when(kind_index == i, result)
                for i, result in results
                if result is not None
            )
        )

    value = span["value"]
    return F.struct(
        kind_index.alias("kind"),
        span.alias("span"),
        dispatch_by_kind(
            lambda kind: kind.well_formed and kind.well_formed(value)
        ).alias("formed"),
        dispatch_by_kind(lambda kind: kind.listed and value.rlike(kind.listed))
        .eqNullSafe(True)
        .alias("listed"),
        dispatch_by_kind(lambda kind: _has_preceding_cue(kind.cues, span)).alias(
            "cued"
        ),
    )


def labeler_votes(evidence: Column) -> Column:
    """Return each labeling function's vote on a span's evidence: 1 for PII, -1 for not PII, and 0 to abstain."""
    span = evidence["span"]
    votes = {
        "form": F.when(evidence["formed"], 1).when(~evidence["formed"], -1),
        "placeholder": F.when(
            span["value"].rlike(r"^\D*+(\d)(?:\D*+\1){5,}+\D*+$"), -1
        ),
        "stutter": F.when(span["value"].rlike(r"(?:^| )(\p{L}++) \1(?: |$)"), -1),
        "gazetteer": F.when(evidence["listed"] & evidence["formed"].isNull(), 1),
        "known_issuer": F.when(evidence["listed"] & evidence["formed"].isNotNull(), 1),
        "cue": F.when(evidence["cued"], 1),
        "no_support": F.when(
            evidence["formed"].isNull() & ~evidence["listed"] & ~evidence["cued"], -1
        ),
        "technical": F.when(_has_preceding_cue(TECHNICAL_CUES, span), -1),
        "company": F.when(
            F.concat_ws(" ", span["before"], span["after"]).rlike(
                r"\w@\w|\+[0-9][ (0-9]"
            ),
            1,
        ),
    }
    return F.array(*(votes[name].otherwise(0) for name in LABELERS))


def span_features(span: Column) -> Column:
    """Return the 0/1 features that the classifier uses in addition to a span's kind and votes."""
    features = {
        "long": F.length(span["value"]) >= 16,
        "spaced": span["value"].contains(" "),
        "after_colon": span["before"].rlike("[:=][ \"']*$"),
    }
    return F.array(*(features[name].cast("int") for name in SPAN_FEATURES))


def _has_preceding_cue(cues: str, span: Column) -> Column:
    """Check whether a cue precedes the span, separated only by whitespace, punctuation and up to two filler words."""
    filler = _any_of("at est ist is me no number on to us")
    return span["before"].rlike(
        rf"(?iu)(?<!\p{{L}}){cues}(?:[\s\p{{Punct}}]++{filler}){{0,2}}[\s\p{{Punct}}]*+$"
    )
