"""PII kinds, each with a candidate pattern and three labeling functions that vote on matches.

Patterns use possessive quantifiers and lookbehinds. These do not change the matches, but keep the
search linear and avoid stack overflows on long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from geospend.frames import let

# Preceding words that indicate a match is a non-PII number or name.
_NEGATIVE_CUES = (
    "version|release|build|order|invoice|isbn|serial|commit|checksum|sha[0-9]*|md5"
)
# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = (
    "Adam|Alice|Ana|Andrew|Anna|Anne|Antonio|Barbara|Camille|Carlos|Carmen|Catherine|Charles|"
    "Christopher|Claire|Daniel|David|Elena|Elizabeth|Emily|Emma|Francisco|François|George|Hans|"
    "Helen|Isabel|Isabelle|Jacques|James|Jane|Javier|Jean|Jennifer|Jessica|John|José|Joseph|Juan|"
    "Julia|Jürgen|Karen|Klaus|Laura|Linda|Lucas|Luis|Manuel|Maria|María|Marie|Martin|Mary|Matthew|"
    "Michael|Michel|Miguel|Monika|Nathalie|Nicolas|Olivia|Patricia|Paul|Pedro|Peter|Petra|Philippe|"
    "Pierre|Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
# Capitalized words that start a sentence or belong to a non-person name.
_NAME_STOPWORDS = (
    "The|An|And|In|Of|This|New|United|Public|License|Street|University|Company|Inc"
)
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class SpanKind:
    """The candidate pattern and labeling rules for one kind of PII.

    ``pattern`` finds candidates in texts that match the ``needs`` prefilter. The regex labeler is
    ``shape``, which returns true, false, or null to abstain. The gazetteer votes positive on
    ``listed`` matches and negative on ``unlisted`` matches. The context labeler votes positive
    after one of the ``cues``. A ``base`` kind's match is reported if and only if ``shape`` is true.
    """

    name: str
    pattern: str
    needs: str
    shape: Callable[[Column], Column]
    listed: str | None
    unlisted: str | None
    cues: str
    base: bool = False

    def votes(self, match: Column, before: Column) -> Column:
        """Return a struct of the three votes: 1 (positive), -1 (negative) or 0 (abstain)."""

        def contains(text: Column, pattern: str | None) -> Column:
            return text.rlike(pattern) if pattern else lit(False)

        def follows_cue(cues: str) -> Column:
            return before.rlike(
                rf"(?iU)\b(?:{cues})(?: (?:is|at|on|no|number))*\W{{0,6}}\z"
            )

        def vote(positive: Column, negative: Column) -> Column:
            return when(negative, -1).when(positive, 1).otherwise(0)

        return struct(
            let(self.shape(match), lambda is_valid: vote(is_valid, ~is_valid)).alias(
                "regex"
            ),
            vote(contains(match, self.listed), contains(match, self.unlisted)).alias(
                "gazetteer"
            ),
            vote(follows_cue(self.cues), follows_cue(_NEGATIVE_CUES)).alias("context"),
        )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(_extract_digits(match)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return when(
        length(_extract_digits(match)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_iban(match: Column) -> Column:
    """Validate the IBAN checksum: 1 modulo 97 after moving the first four characters to the end."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(translate(match, " ", ""), "(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _looks_random(match: Column) -> Column:
    """Detect random-looking strings by their letter-to-digit transitions.

    Returns false for a number, path or UUID, true for three or more transitions, otherwise null.
    """
    is_benign = match.rlike(
        r"\A[0-9+/-]++\z|/[^/]*+/|\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-"
    )
    n_transitions = regexp_count(match, lit("[A-Za-z][0-9]"))
    return when(is_benign, False).when(n_transitions >= 3, True)


# Spans with the same start offset are reported in this order.
KINDS = (
    SpanKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        shape=lambda match: lit(True),
        listed=r"(?i)@(?:gmail|gmx|hotmail|icloud|outlook|proton|yahoo|mail[0-9]*)\.",
        unlisted=r"(?i)\A(?:no-?reply|postmaster)@|\.(?:gif|jpg|png)\z",
        cues="e-?mail|mailto|contact|write to|courriel|correo",
        base=True,
    ),
    SpanKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs="[0-9]",
        shape=lambda match: match.rlike(rf"\A(?>{_OCTET}\.){{3}}{_OCTET}\z"),
        listed=None,
        unlisted=r"\A(?:0|10|127|192\.168|255)\.",
        cues="ip|address|host|server|client",
        base=True,
    ),
    SpanKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        needs="[0-9]",
        shape=_is_card,
        listed=r"\A(?:34|37|4|5[1-5]|6011)",
        unlisted=r"\A0",
        cues="card|visa|mastercard|amex|carte|karte|tarjeta",
        base=True,
    ),
    SpanKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="[0-9]",
        shape=lambda match: length(_extract_digits(match)).between(10, 15),
        listed=r"\A\+(?:1|33|34|44|49|52)",
        unlisted=r"\A\+0",
        cues="call|phone|tel|fax|mobile|telefon|téléphone|teléfono",
        base=True,
    ),
    SpanKind(
        "local_phone",
        r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        needs="[0-9]",
        shape=lambda match: _extract_digits(match).rlike(r"\A[2-9]..[2-9]"),
        listed=None,
        unlisted=r"\A\(?8(?:00|33|44|55|66|77|88)",
        cues="call|phone|tel|fax|mobile|cell",
    ),
    SpanKind(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="[0-9]",
        shape=lambda match: ~match.rlike(r"\A(?:000|666|9)|-00-|-0000"),
        listed=None,
        unlisted="123-45-6789",
        cues="ssn|social security",
    ),
    SpanKind(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        needs="[0-9]",
        shape=_is_iban,
        listed=r"\A(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        unlisted=None,
        cues="iban|account|compte|konto|cuenta",
    ),
    SpanKind(
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]{16})(?![A-Za-z][a-z/-]*+(?![\w+]))[\w+/-]++",
        needs="",
        shape=_looks_random,
        listed=r"\A(?:AIza|AKIA|ASIA|ghp_|glpat-|sk_live_|xox[bp]-)",
        unlisted="(?i)example|placeholder|xxxx",
        cues=r"\w*(?:token|secret|password|passwd|key)|bearer",
    ),
    SpanKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\.)? \p{Lu}\p{Ll}++(?!\p{L}| \p{Lu}\p{Ll})",
        needs="",
        shape=lambda match: when(match.rlike(r"\A(\S++) \1\z"), False),
        listed=rf"\A(?:{_GIVEN_NAMES}) ",
        unlisted=rf"(?U)\b(?:{_NAME_STOPWORDS})\b",
        cues="mr|mrs|ms|dr|prof|dear|name|signed|herr|frau|madame|monsieur|señora?",
    ),
)
