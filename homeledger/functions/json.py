"""JSON on the wire: decoding message payloads into listing fields and encoding them back.

Payloads are parsed with one ``from_json`` call against a schema in which every field is text.
Spark then keeps a number, boolean or object where text is expected as its JSON text ('3'). ``pictures`` is read
from its JSON text in a second, small parse, so a wrongly typed list loses only that field.

Spark writes numbers anew while parsing (3.10 as 3.1, 1E5 as 100000.0), and does not tell a list from a
string that holds one. Texts with such values are marked before the parse: numbers become strings that begin
with the control character U+0001, and so do strings that begin like a list. The marks are taken off the parsed values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homeledger.schemas import WIRE_TO_STORED

# Characters JSON allows around a value.
_JSON_WS = " \t\r\n"
# Strict JSON: Spark's reader also takes 'single quotes' and NaN unless told otherwise.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRING_ARRAY = rf"(?s)\s*\[\s*(?:{_JSON_STRING}\s*(?:,\s*{_JSON_STRING}\s*)*+)?+\]\s*"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_LIST_START = r"(?:[ \t\r\n]|\\[tnr]|\\u00(?:20|09|0[aAdD]))*+(?:\[|\\u005[bB])"
_MARK = r"\u0001"
_REWRITTEN_NUMBER = r'-?[0-9]++(?:[.eE][0-9.eE+-]++|(?<=-0))\s*+[,\]}]'
_NEEDS_MARKS = rf'[:\[,]\s*+(?:{_REWRITTEN_NUMBER}|"(?=[\[\\\s]){_LIST_START})'
_NUMBERS = rf'(?s)\G((?:[^"0-9-]++|{_JSON_STRING})*+)({_JSON_NUMBER})(?=\s*+[,\]}}])'
_LISTS_IN_STRINGS = rf'(:\s*+")(?={_LIST_START})'
_MARKS = r'^\x01|"\\u0001([-0-9][^"]*+)"|\\u0001'
# The key that ends every parsed list; its value tells whether the text was marked.
_END_KEY = "end of payload"


def text_schema(keys: list[str]) -> T.StructType:
    """A parse schema reading every key as text."""
    return T.StructType([T.StructField(k, T.StringType()) for k in keys])


WIRE_TEXT_SCHEMA = text_schema([w for w, _ in WIRE_TO_STORED])


def decode_utf8(value: Column) -> Column:
    """Payload bytes as text; NULL when the bytes are NULL or not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def _marked(text: Column) -> Column:
    numbers = F.regexp_replace(text, F.lit(_NUMBERS), F.lit(r'$1"\\u0001$2"'))
    return F.regexp_replace(numbers, F.lit(_LISTS_IN_STRINGS), F.lit(r"$1\\u0001"))


def parse_object(text: Column, schema: T.StructType, lists: tuple[str, ...] = ()) -> Column:
    """An array with one struct to ``explode``: ``whole``, and ``fields`` with each key's text.

    A string gives its content, any other value its JSON text. Of the keys in ``lists``, strings that
    look like a list give NULL. ``text`` is parsed as the first item of a list that ends in an object
    of our own. The list has exactly two items, the last one ours, if ``text`` is a single JSON value
    (``whole``): text left over behind it either breaks the list or changes its length or end.
    A text that itself holds an escaped U+0001 is not marked.
    """
    marks = F.regexp_like(text, F.lit(_NEEDS_MARKS)) & ~F.contains(text, F.lit(_MARK))
    body = F.when(marks, F.concat(_marked(text), F.lit(f',{{"{_END_KEY}":"marked"}}]')))
    padded = F.concat(F.lit("["), body.otherwise(F.concat(text, F.lit(f',{{"{_END_KEY}":"plain"}}]'))))
    items = T.ArrayType(T.StructType([*schema.fields, T.StructField(_END_KEY, T.StringType())]))

    def without_marks(first: Column, key: str) -> Column:
        value = F.regexp_replace(first[key], F.lit(_MARKS), F.lit("$1"))
        return F.when(~first[key].startswith("\x01"), value) if key in lists else value

    def read(parsed: Column) -> Column:
        first, end = F.get(parsed, F.lit(0)), F.get(parsed, F.lit(1))[_END_KEY]
        exact = F.struct(*[without_marks(first, f.name).alias(f.name) for f in items.elementType.fields])
        whole = (F.size(parsed) == 2) & end.isNotNull()
        return F.struct(whole.alias("whole"), F.when(end == "marked", exact).otherwise(first).alias("fields"))

    return F.transform(F.array(F.from_json(padded, items, _STRICT)), read)


def is_single_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is exactly one JSON object (surrounding JSON white space allowed)."""
    body = F.btrim(text, F.lit(_JSON_WS))
    return (parsed["whole"] & body.startswith("{") & body.endswith("}")).eqNullSafe(F.lit(True))


def string_list(json_text: Column) -> Column:
    """A JSON array of strings from its text; anything else gives NULL."""
    return F.when(
        F.regexp_like(json_text, F.lit(f"^{_STRING_ARRAY}$")), F.from_json(json_text, T.ArrayType(T.StringType()))
    )


def wire_fields(parsed: Column) -> list[Column]:
    """The 14 record fields of a payload parsed by :func:`parse_object` under their stored names, in stored order."""
    cols = []
    for wire, stored in WIRE_TO_STORED:
        c = parsed["fields"][wire]
        cols.append((string_list(c) if stored == "pictures" else c).alias(stored))
    return cols


def encode_record(fields: dict[str, Column]) -> Column:
    """UTF-8 JSON object text under the wire key names; NULL fields are left out.

    ``fields`` maps stored names to columns. '' and empty lists are written.
    """
    stored_to_wire = {s: w for w, s in WIRE_TO_STORED}
    return F.to_json(F.struct(*[fields[s].alias(stored_to_wire[s]) for s in fields]))
