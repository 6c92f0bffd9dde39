"""Definitions of the PII kinds, each with a candidate pattern and three labelers.

Patterns are Java regular expressions. Lookbehinds and possessive quantifiers keep matching linear in the text length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    isnotnull,
    length,
    lit,
    regexp_replace,
    sequence,
    substr,
    translate,
    when,
)

from placesieve.llm.arrays import bind_once


def _any_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?iu:{'|'.join(words.split())})(?!\p{{L}})"


def _left_context_pattern(words: str) -> str:
    """Build a regex matching a left context that ends with one of ``words``, optionally followed by one other word."""
    return rf"{_any_word_pattern(words)}\P{{L}}*+(?:\p{{L}}++\P{{L}}*+)?\z"


# Common given names and surnames in English, German, Spanish and French.
_GIVEN_NAME_PATTERN = _any_word_pattern(
    "Alice Andreas Anna Antonio Barbara Carlos Carmen Catherine Claire Daniel David Elizabeth Emily Emma François "
    "Hans Isabel James Jane Javier Jean Jennifer John José Joseph Juan Julia Karen Klaus Laura Linda Luis Manuel "
    "Maria María Marie Mary Michael Monika Nicolas Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah "
    "Sophie Stefan Susan Thomas Ursula William Wolfgang"
)
_SURNAME_PATTERN = _any_word_pattern(
    "Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer García Garcia Gómez González "
    "Hernández Hoffmann Jackson Johnson Jones Laurent Lefebvre Leroy López Martin Martínez Meyer Miller Moore "
    "Moreau Müller Pérez Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Wagner Weber Williams Wilson"
)
# Words that typically precede a person's name.
_NAME_CUES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra "
    "Author Contact Dear Name Nom Nombre Patient Regards Signed Sincerely"
)
# Words indicating that the following number or code is not a personal identifier.
_NON_PII_CUES = "build checksum commit doi hash invoice isbn item model order part serial sku ticket version"
# Street name suffixes.
_STREET_TYPE_PATTERN = _any_word_pattern(
    "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road Square Street Way"
)
# IBAN country codes.
_IBAN_COUNTRY_PATTERN = _any_word_pattern(
    "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
)


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _is_card_number(span: Column) -> Column:
    def luhn_sum(digits: Column) -> Column:
        def luhn_term(position: Column) -> Column:
            digit = substr(digits, -position, lit(1))
            return (
                when(position % 2 == 0, translate(digit, "0123456789", "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        return aggregate(
            sequence(lit(1), length(digits)),
            lit(0),
            lambda acc, position: acc + luhn_term(position),
        )

    return bind_once(
        _extract_digits(span),
        lambda digits: when(length(digits).between(12, 19), luhn_sum(digits) % 10 == 0),
    )


def _is_ipv4_address(span: Column) -> Column:
    return span.rlike(r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|\z)){4}")


def _is_phone_number(span: Column) -> Column:
    return length(_extract_digits(span)).between(9, 15)


@dataclass(frozen=True)
class Labeler:
    """A labeling function that votes -1 if ``against`` matches, else 1 if ``in_favour`` matches, else 0 (abstain)."""

    in_favour: str
    against: str

    def vote(self, text: Column) -> Column:
        """Return the vote for ``text``, which is a candidate span or its context."""
        return (
            when(text.rlike(self.against), -1)
            .when(text.rlike(self.in_favour), 1)
            .otherwise(0)
        )


def _build_context_labeler(cue_words: str) -> Labeler:
    return Labeler(
        _left_context_pattern(cue_words), _left_context_pattern(_NON_PII_CUES)
    )


@dataclass(frozen=True)
class PiiKind:
    """A PII entity type whose candidates are the leftmost non-overlapping ``pattern`` matches that pass ``check``.

    ``regex`` and ``gazetteer`` vote on the candidate span, and ``context`` on the preceding text. Candidates of a
    ``base`` kind are always reported. ``needs`` is a character that every candidate contains (``"0"`` means any
    digit), used as a prefilter to skip texts that cannot match.
    """

    name: str
    pattern: str
    regex: Labeler
    gazetteer: Labeler
    context: Labeler
    needs: str = "0"
    base: bool = False
    check: Callable[[Column], Column] = isnotnull


_PHONE_CONTEXT_LABELER = _build_context_labeler(
    "call fax mobile phone tel telefon teléfono téléphone"
)

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        regex=Labeler(r"\.[A-Za-z]{2,24}\z", r"\.[0-9]++\z"),
        gazetteer=Labeler(
            "@"
            + _any_word_pattern(
                "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
            ),
            r"\A"
            + _any_word_pattern(
                "admin contact info no-reply noreply sales support webmaster"
            )
            + "@",
        ),
        context=_build_context_labeler(
            "contact correo courriel email mail mailto write"
        ),
        needs="@",
        base=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        regex=Labeler("[0-9]{2}", r"\A(?:[0-9]\.){3}"),
        gazetteer=Labeler(r"\A[1-9]", r"\A(?:0|10|127|169\.254|192\.168|255)\."),
        context=_build_context_labeler("address client host ip login server"),
        base=True,
        check=_is_ipv4_address,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        regex=Labeler(
            r"\A[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}\z",
            r"\A(.)(?:[ -]?\1)++\z",
        ),
        gazetteer=Labeler(r"\A(?:3[47]|4|5[1-5]|6011|65)", r"\A[01789]"),
        context=_build_context_labeler(
            "amex card carte karte kreditkarte mastercard tarjeta visa"
        ),
        base=True,
        check=_is_card_number,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        regex=Labeler(r"\A\+[0-9]{1,3}[ (.-]", r"[ .-]{3}"),
        gazetteer=Labeler(
            r"\A\+(?:1|33|34|39|41|43|44|49|52|55|61|81|86|91)", r"\A\+0"
        ),
        context=_PHONE_CONTEXT_LABELER,
        needs="+",
        base=True,
        check=_is_phone_number,
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![\w+.,-].)[0-9]{1,4}\)?[ ./-]?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![\w-]|[.,][0-9])",
        regex=Labeler(
            r"\A(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\z|\A0[1-9](?:[ .][0-9]{2}){4}\z",
            r"\A(?:19|20)[0-9]{2}[./-]|\A[0-9]{2}[./-][0-9]{2}[./-](?:19|20)[0-9]{2}\z",
        ),
        gazetteer=Labeler(r"\A\(?0(?:20|30|40|89)[ )/]", r"\A\(?8(?:00|55|66|77|88)"),
        context=_PHONE_CONTEXT_LABELER,
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        regex=Labeler("-", r"\A(?:000|666|9)|0000\z"),
        gazetteer=Labeler(r"\A[0-7]..-", r"\A(?:000|666)|123.?45.?6789|078.?05.?1120"),
        context=_build_context_labeler("insurance security ssn taxpayer"),
    ),
    PiiKind(
        "bank_account",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        regex=Labeler(r"\A.{4}(?: .{4}){3}|[0-9]{10}", "[A-Z]{6}"),
        gazetteer=Labeler(
            rf"\A{_IBAN_COUNTRY_PATTERN}", rf"\A(?!{_IBAN_COUNTRY_PATTERN})"
        ),
        context=_build_context_labeler("account bank compte cuenta iban konto"),
    ),
    PiiKind(
        "credential",
        r"(?<![\w-])(?=[\w-]{12})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        regex=Labeler(
            r"\A(?=.*?[a-z])(?=.*?[A-Z])[A-Za-z0-9]{32,}+\z",
            r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-",
        ),
        gazetteer=Labeler(
            r"\A(?:AIza|AKIA|gh[ops]_|sk[_-]|xox[abp]-)",
            "(?i)changeme|example|placeholder|xxxx",
        ),
        context=_build_context_labeler(
            "apikey bearer contraseña key passwd password passwort secret token"
        ),
    ),
    PiiKind(
        "street_address",
        r"[0-9](?<![\w.,-].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        regex=Labeler(r"\A[0-9]++ (?:North|East|South|West) ", r" (\p{L}++) \1"),
        gazetteer=Labeler(_STREET_TYPE_PATTERN, rf"\A(?!.*?{_STREET_TYPE_PATTERN})"),
        context=_build_context_labeler(
            "address adresse deliver dirección live lives ship"
        ),
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{_any_word_pattern(_NAME_CUES)})"
        r"(?: \p{Lu}\.)?(?: \p{Lu}\p{Ll}++){1,2}",
        regex=Labeler(r" \p{Lu}\. \p{L}++\z(?<=er|son|ez|mann)", r"\A(\p{L}++) \1"),
        gazetteer=Labeler(
            f"{_GIVEN_NAME_PATTERN}.*{_SURNAME_PATTERN}",
            rf"\A(?!.*?(?:{_GIVEN_NAME_PATTERN}|{_SURNAME_PATTERN}))|Doe\z",
        ),
        context=_build_context_labeler(_NAME_CUES),
        needs=" ",
    ),
)
