"""PII kinds, and the labeling functions (labelers) that vote on each candidate span.

A labeler reads the `span` and the text `before` and `after` it. It votes 1 for PII, -1 for non-PII,
or 0 to abstain. The patterns use possessive quantifiers and match only at the start of a character
run. This does not change the matches, but avoids quadratic time and deep recursion on long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    floor,
    least,
    lit,
    log2,
    lpad,
    regexp_replace,
    sequence,
    translate,
    when,
)

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Camille Carlos Carmen Claire Daniel David Elena Elizabeth Emily
    Emma François Hans Isabel Jacques James Jane Javier Jean Jennifer John José Juan Julia Jürgen
    Karl Klaus Laura Linda Louis Lucía Luis Manuel Maria María Marie Mary Michael Michel Monika
    Nathalie Nicolas Pablo Patricia Paul Pedro Peter Petra Pierre Richard Robert Sabine Sarah Sophie
    Stefan Susan Thomas Ursula William Wolfgang
"""
# Words indicating that a name refers to a place, an organisation or a document.
NON_PERSON_WORDS = """
    airport avenue bank church college company county foundation inc institute license museum park
    road saint san santa square street university
"""
# Context keywords indicating that the following number or code is not PII.
NEGATIVE_CUES = (
    "build checksum commit hash invoice isbn order release section serial sku version"
)


def _keyword_pattern(words: str) -> str:
    return rf"(?<![\p{{L}}0-9])(?:{'|'.join(words.split())})(?![\p{{L}}0-9])"


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _is_card_number(span: Column) -> Column:
    padded = lpad(_extract_digits(span), 20, "0")
    doubled = translate(padded, "0123456789", "0246813579")

    def add_digit(total: Column, position: Column) -> Column:
        digits = when(position % 2 == 0, padded).otherwise(doubled)
        return total + digits.substr(position, lit(1)).cast("int")

    luhn_sum = aggregate(sequence(lit(1), lit(20)), lit(0), add_digit)
    return F.length(_extract_digits(span)).between(13, 19) & (luhn_sum % 10 == 0)


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII, with its candidate regex `pattern` and its labeling rules.

    `hint` is a prefilter: only texts that match it are searched. A candidate of a `strict` kind is
    PII if and only if it is `well_formed`. `layout` matches the conventional format, `known` is the
    gazetteer pattern, and `cues` are context keywords that precede a span.
    """

    name: str
    pattern: str
    hint: str
    cues: str
    well_formed: Callable[[Column], Column] | None = None
    layout: str | None = None
    known: str | None = None
    strict: bool = False


_PHONE_CUES = "call cell fax handy mobile móvil phone tel telefon teléfono telephone tél téléphone"
PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues="contact correo courriel email kontakt mail write",
        well_formed=lambda span: span.contains("@"),
        layout=r"\.[A-Za-z]{2,}$",
        known=r"(?i)\.(?:com|de|edu|es|fr|gov|net|org|uk)$",
        strict=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        hint="[0-9]",
        cues="address client host ip server",
        well_formed=lambda span: span.rlike(
            r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$"
        ),
        layout=r"[0-9]{2}\..*[0-9]{2}",
        known=r"^(?:10|172\.16|192\.168)\.",
        strict=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        cues="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        well_formed=_is_card_number,
        layout=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        known=r"^(?:34|37|4|5[1-5]|6011).{12}",
        strict=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint="[0-9]",
        cues=_PHONE_CUES,
        well_formed=lambda span: F.length(_extract_digits(span)).between(9, 15),
        layout=r"^\+[0-9]{1,3}[ .-]\(?[0-9]{1,4}\)?(?:[ .-][0-9]{2,8}){1,4}$",
        known=r"^\+(?:1|33|34|44|49)",
        strict=True,
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        hint="[0-9]",
        cues=_PHONE_CUES,
        well_formed=lambda span: _extract_digits(span).rlike("^[2-9]..[2-9]"),
        layout=r"^(?:\(...\) |...-)...-",
    ),
    PiiKind(
        "ssn",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        hint="[0-9]",
        cues="security ssn taxpayer",
        well_formed=lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    PiiKind(
        "secret",
        r"(?<!\w)(?=\w{12})(?=AKIA|[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])\w++",
        hint="[0-9]|AKIA",
        cues="bearer contraseña key passe passwd password passwort pwd secret token",
        layout=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{20}",
        known=r"^(?:AIza|AKIA|ghp_|github_pat_|sk_live_)",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Dr|Frau|Herr|Mr|Mrs|Ms)(?: \p{Lu}\p{Ll}++){1,3}+",
        hint=" ",
        cues="dear dr frau herr madame monsieur mr mrs ms name nom nombre señor señora signed",
        known=_keyword_pattern(GIVEN_NAMES) + " ",
    ),
)


def for_kind(rule: Callable[[PiiKind], Column | None]) -> Column:
    """Apply the rule for each row's `kind` (an index into PII_KINDS); null if the kind has none."""
    cases = ((index, rule(kind)) for index, kind in enumerate(PII_KINDS))
    return coalesce(
        *(when(col("kind") == n, case) for n, case in cases if case is not None)
    )


def votes() -> dict[str, Column]:
    """Return each labeler's vote expression, keyed by labeler name."""
    span = col("span")
    before = col("before")
    after = col("after")

    def preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?iu){_keyword_pattern(cues)}(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"
        )

    well_formed = for_kind(lambda kind: kind.well_formed and kind.well_formed(span))
    raw_votes = {
        "regex_format": 2 * well_formed.cast("int") - 1,
        "regex_layout": for_kind(lambda kind: kind.layout and span.rlike(kind.layout)),
        "regex_glued": -(before.rlike(r"\w-?\z") | after.rlike(r"^-?\w")).cast("int"),
        "gazetteer_known": for_kind(lambda kind: kind.known and span.rlike(kind.known)),
        "gazetteer_impersonal": -span.rlike(
            f"(?i){_keyword_pattern(NON_PERSON_WORDS)}"
        ).cast("int"),
        "context_cue": for_kind(lambda kind: preceded_by(kind.cues)),
        "context_counter_cue": -preceded_by(NEGATIVE_CUES).cast("int"),
    }
    return {
        name: coalesce(vote.cast("int"), lit(0)) for name, vote in raw_votes.items()
    }


def features() -> Column:
    """Return a candidate's low-cardinality classifier features as `name=value` strings."""
    span, length = col("span"), F.length("span")
    feature_columns = {
        "kind": col("kind"),
        "length": least(floor(log2(length)), lit(5)),
        "digits": floor(2 * F.length(_extract_digits(span)) / length),
        "assigned": col("before").rlike(r"""[:=] ?["']?\z"""),
    }
    return array(
        *(
            concat(lit(f"{name}="), value.cast("string"))
            for name, value in feature_columns.items()
        )
    )
