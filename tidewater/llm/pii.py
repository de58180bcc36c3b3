"""Personal data in texts: patterns propose, checksums confirm, context adjusts.

Everything here is a column expression, so texts never leave the JVM. A regular
expression proposes spans; a validator (Luhn for cards, mod-97 for IBANs, digit
counts and ranges) confirms them; a word such as "card" just before a span adds to
its score. Possessive quantifiers keep a long run of digits or letters from being
tried again at every character.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

_DIGITS = "regexp_replace(s.value, '[^0-9]', '')"


class Kind(NamedTuple):
    """``pattern``: proposes; ``hint``: text without it has no match; ``valid``: SQL
    condition on ``s.value``; ``score``: of a confirmed span without context;
    ``context``: words that add 0.3 when they stand in the 40 characters before."""

    pattern: str
    hint: str
    valid: str
    score: float
    context: str


#: Spans that score less are dropped. Confirmed emails, addresses, cards and phone numbers always reach it.
LEAST_SCORE = 0.6

#: Characters in an IBAN, and the countries that prescribe as many.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Each country's own length, so that a word or number after an IBAN is not taken for its end."""
    forms = []
    for size, countries in IBAN_COUNTRIES.items():
        fours, rest = divmod(size - 4, 4)
        end = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{fours}}}{end}")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


# A match can begin where the last one ended, or where no earlier character could have begun it.
KINDS = {
    "email": Kind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "true", 0.7, "mail|contact|write|kontakt|correo"
    ),
    "ip": Kind(
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
        r"s.value rlike '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])([.]0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$'", 0.6, "ip|host|server|address",
    ),
    "card": Kind(r"[0-9](?:[\x20-]?[0-9])++", "", f"length({_DIGITS}) between 13 and 19 and luhn_check({_DIGITS})", 0.7, "card|visa|credit|karte|carte|tarjeta"),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", "+", f"length({_DIGITS}) between 9 and 15", 0.6, "phone|call|tel|mobile|fax"),
    "iban": Kind(
        _iban_pattern(), "",
        """aggregate(
             split(concat(substring(replace(s.value, ' ', ''), 5), substring(replace(s.value, ' ', ''), 1, 4)), ''), 0,
             (rest, c) -> case when c = '' then rest when c rlike '[0-9]' then (rest * 10 + int(c)) % 97 else (rest * 100 + ascii(c) - 55) % 97 end) = 1""",
        0.7, "iban|account|konto|bank",
    ),
    # nine digits in this form are often something else, so context must speak for them
    "ssn": Kind(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", "s.value not like '000%' and s.value not like '666%' and s.value not like '9%'", 0.4, "ssn|social security"),
}
BASE = ("email", "ip", "card", "phone")


def _parts(text: str, kind: str) -> dict[str, Column]:
    """Columns ``<kind>_found``, all matches in ``text``, and ``<kind>_gaps``, the texts before, between and after them."""
    pattern, hint = KINDS[kind].pattern, KINDS[kind].hint
    possible = F.contains(F.col(text), F.lit(hint)) if hint else F.col(text).rlike("[0-9]{2}|[0-9][ -][0-9]")
    found = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    return {
        f"{kind}_found": F.when(possible, found).otherwise(F.array().cast("array<string>")),
        f"{kind}_gaps": F.when(possible, F.split(F.col(text), pattern, -1)).otherwise(F.array(F.col(text))),
    }


def _spans(kind: str) -> Column:
    """The confirmed spans of one kind with their scores, in order; from its parts."""
    rule = KINDS[kind]
    return F.expr(f"""
        filter(
          aggregate(
            zip_with(slice({kind}_gaps, 1, size({kind}_found)), {kind}_found, (gap, value) -> named_struct('gap', gap, 'value', value)),
            named_struct('at', 0, 'spans', cast(array() as array<struct<kind: string, start: int, stop: int, value: string, score: double>>)),
            (done, next) -> named_struct(
              'at', done.at + length(next.gap) + length(next.value),
              'spans', concat(done.spans, array(named_struct(
                'kind', '{kind}',
                'start', done.at + length(next.gap),
                'stop', done.at + length(next.gap) + length(next.value),
                'value', next.value,
                'score', cast({rule.score} + if(right(next.gap, 40) rlike '(?i)({rule.context})', 0.3, 0.0) as double))))),
            done -> done.spans),
          s -> s.score >= {LEAST_SCORE} and {rule.valid})""")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``found`` to ``docs`` (with a column ``text``): an array of (kind, start, stop, value, score).

    Positions count code points from 0; stop is exclusive. Spans are in the order of
    KINDS, then of their place; spans of different kinds may overlap. A null or empty
    text has none.
    """
    columns = docs.columns
    at = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    for kind in KINDS:
        at = at.withColumns(_parts("_text", kind))
    return at.select(*(F.col(f"`{c}`") for c in columns), F.concat(*(_spans(kind) for kind in KINDS)).alias("found"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace the personal data in ``text`` by its kind in brackets, such as [EMAIL]; other columns stay."""
    columns = docs.columns
    out = docs
    for kind in KINDS:
        rule = KINDS[kind]
        parts = {f"_{name}": column for name, column in _parts("text", kind).items()}
        out = out.withColumns(parts).withColumn(
            "text",
            F.expr(f"""case when size(_{kind}_found) > 0 then array_join(flatten(zip_with(_{kind}_gaps, _{kind}_found, (gap, value) ->
                array(gap, case when value is not null and exists(array(named_struct('value', value)), s -> {rule.valid})
                  and {rule.score} + if(right(gap, 40) rlike '(?i)({rule.context})', 0.3, 0.0) >= {LEAST_SCORE}
                  then '[{kind.upper()}]' else coalesce(value, '') end))), '') else text end"""),
        )
    return out.select(*(F.col(f"`{c}`") for c in columns))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count personal data in every document and list where it stands."""
    found = find_personal_data(read_table(spark, sf_dir, "documents", ["doc_id", "text"])).select("doc_id", "found")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"
    kinds = ", ".join(f"'{k}'" for k in BASE)
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in BASE),
        F.sha2(F.expr(listed.format(f"filter(found, s -> s.kind in ({kinds}))")), 256).alias("base_sha256"),
        F.expr(listed.format("found")).alias("spans"),
    )
