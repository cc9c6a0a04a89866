"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score.

For each kind a regular expression proposes spans, a validator decides which of them can be real
(Luhn for payment cards, mod 97 for bank accounts, digit counts and ranges for others), and words
near a span, such as "phone" before a number, raise its score. Kinds whose form alone says little
are reported only if such a word stands near.

Everything is a built-in expression over one row, so texts are never shuffled. Spark's functions
give the matches of a pattern but not where they are; the places are the running sum of the
lengths of the matches and of the text between them. It is taken over blocks of ``_BLOCK`` matches,
which keeps texts with very many matches linear. The patterns use possessive repeats and look
behind, so they neither try a long run of digits or letters from each of its positions nor recurse.

Edge cases: a null or empty text has no spans; a null id and repeated rows give one row each; an
empty table gives an empty result. Only the two named columns are read, so others may have any name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5
_BLOCK = 512


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` end in their Luhn check digit."""
    number = F.reverse(digits(value))
    places = F.sequence(F.lit(1), F.length(number))
    doubled = lambda i: F.substring(number, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + F.when(doubled(i) > 9, doubled(i) - 9).otherwise(doubled(i))) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, its first four characters moved to the end and A-Z read as 10-35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    step = lambda rest, c: F.when(c.between("0", "9"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), step) == 1


def _digit_count(value: Column, least: int, most: int) -> Column:
    return F.length(digits(value)).between(least, most)


_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"
_ADDRESS = rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``valid`` maps a proposed text to whether it is confirmed."""

    name: str
    pattern: str
    valid: object
    score: float
    context: str


# Kinds that are reported by form and checksum alone, then those that the context has to support.
BASE_KINDS = [
    Kind(
        "email",
        # \G: an address may begin right where the last one ended, inside a run of its characters.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True), 0.7, "mail|contact|kontakt|contacto|write to",
    ),
    Kind("ip", r"(?=[0-9])(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda v: v.rlike(_ADDRESS), 0.6, r"\bip\b|address|server|host|login|adresse"),
    Kind(
        "card",
        r"(?=[0-9])(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
        passes_luhn, 0.7, "card|visa|credit|debit|karte|carte|tarjeta",
    ),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: _digit_count(v, 8, 15), 0.6, r"\btel|phone|call|fax|mobile|fono|móvil|anruf|appel"),
]
ADDED_KINDS = [
    Kind(
        "iban",
        r"(?=[A-Z])(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: (?=[A-Z]*[0-9])[A-Z0-9]{4}){1,6}(?: [0-9]{1,3})?)(?![A-Za-z0-9])",
        passes_mod_97, 0.7, "iban|account|konto|compte|cuenta",
    ),
    Kind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+.(-])(?<![0-9+][ (.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}(?:[ .-][0-9]{2,4}){0,2}+(?![ .-]?[0-9])",
        lambda v: _digit_count(v, 8, 12), 0.3, r"\btel|phone|call|fax|mobile|móvil|anruf|appel",
    ),
]
KINDS = BASE_KINDS + ADDED_KINDS
_NO_SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _pieces(text: Column, pattern: str, matches: Column) -> Column:
    """Each match with the length of the text between it and the last one, and the text around it.

    The text before it reaches back over one other match, as in "phone 1 or 2".
    """
    gaps, none = F.split(text, pattern, -1), F.array(F.lit(""))
    zipped = F.arrays_zip(
        matches.alias("value"), gaps.alias("gap"), F.slice(gaps, F.lit(2), F.size(matches)).alias("next"),
        F.concat(none, gaps).alias("last_gap"), F.concat(none, matches).alias("last"),
    )
    tail = lambda c: F.right(c, F.lit(CONTEXT_BEFORE))
    return F.transform(
        F.slice(zipped, F.lit(1), F.size(matches)),
        lambda z: F.struct(
            F.length(z["gap"]).alias("gap"), z["value"].alias("value"),
            tail(F.concat(tail(z["last_gap"]), z["last"], tail(z["gap"]))).alias("before"), F.left(z["next"], F.lit(CONTEXT_AFTER)).alias("after"),
        ),
    )


def _placed(pieces: Column) -> Column:
    """Pieces as (start, end, value, before, after)."""
    last_end = lambda spans: F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], F.lit(0))

    def append(spans: Column, p: Column) -> Column:
        start = last_end(spans) + p["gap"]
        span = F.struct(start.alias("start"), (start + F.length(p["value"])).alias("end"), p["value"].alias("value"), p["before"].alias("before"), p["after"].alias("after"))
        return F.concat(spans, F.array(span))

    def append_block(blocks: Column, number: Column) -> Column:
        # The first span only hands over where the last block ended.
        so_far = last_end(F.try_element_at(blocks, F.lit(-1)))
        text = F.lit("")
        begin = F.array(F.struct(so_far.alias("start"), so_far.alias("end"), text.alias("value"), text.alias("before"), text.alias("after")))
        block = F.aggregate(F.slice(pieces, number * _BLOCK + 1, F.lit(_BLOCK)), begin.cast(_NO_SPANS), append)
        return F.concat(blocks, F.array(F.slice(block, F.lit(2), F.lit(_BLOCK))))

    numbers = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / _BLOCK).cast("int"))
    return F.flatten(F.aggregate(numbers, F.array().cast(f"array<{_NO_SPANS}>"), append_block))


def _scored(kind: Kind, spans: Column) -> Column:
    """Confirmed spans as (kind, start, end, value, score)."""
    near = lambda s: F.lower(F.concat_ws(" ", s["before"], s["after"])).rlike(kind.context)
    return F.transform(
        F.filter(spans, lambda s: kind.valid(s["value"])),
        lambda s: F.struct(
            F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            (F.lit(kind.score) + F.when(near(s), CONTEXT_BONUS).otherwise(0.0)).alias("score"),
        ),
    )


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for every row; a span is (kind, start, end, value, score).

    ``start`` and ``end`` count code points, ``end`` exclusive. Spans are in the order of ``KINDS``,
    then by place; those of different kinds may overlap. Spans of ``ADDED_KINDS`` need a score of at
    least ``MIN_SCORE``.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    # Each step is a column of its own, so that it is computed once per row and not once per use.
    rows = rows.withColumns({k.name: F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)) for k in KINDS})
    has = {k.name: F.size(k.name) > 0 for k in KINDS}
    rows = rows.select("doc_id", *[F.when(has[k.name], _pieces(F.col("text"), k.pattern, F.col(k.name))).alias(k.name) for k in KINDS])
    found = []
    for kind in KINDS:
        spans = F.when(F.col(kind.name).isNotNull(), _placed(F.col(kind.name)))
        scored = _scored(kind, F.coalesce(spans, F.array().cast(_NO_SPANS)))
        found.append(scored if kind in BASE_KINDS else F.filter(scored, lambda s: s["score"] >= MIN_SCORE))
    return rows.select("doc_id", F.concat(*found).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(found: DataFrame) -> DataFrame:
    """Per row of :func:`find_personal_data`: spans of each base kind, their digest, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"].isin([k.name for k in BASE_KINDS]))
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select(
        "doc_id", *[count(k.name) for k in BASE_KINDS], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
