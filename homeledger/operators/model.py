"""Language-model extraction: batch inference over page text and parsing of logged replies.

A reply is usable only when, trimmed of white space, it is exactly one JSON object. Fields are
read by exact key; numbers keep their JSON text ('3'). Inference runs the caller's model inside
``mapInPandas``: the model is created once per partition and fed Arrow batches, and a failure
on one row gives NULL fields for that row only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homeledger.functions.json import is_single_object, parse_object, text_schema
from homeledger.functions.text import digits_only, fold_case, strip_ws, utc_day
from homeledger.session import ship_python_code

# Keys of the model's reply, paired with output column names.
MODEL_KEYS = [
    ("price", "price"),
    ("address", "address"),
    ("bedrooms", "bedrooms"),
    ("bathrooms", "bathrooms"),
    ("tenure", "tenure"),
    ("EPC Rating", "epc_rating"),
]
MODEL_FIELDS = [c for _, c in MODEL_KEYS]
REPLY_SCHEMA = text_schema([k for k, _ in MODEL_KEYS])


def parse_reply(reply: Column) -> list[Column]:
    """The trimmed reply text and its parsed form (behind a one-element explode, so the
    reply is parsed once however many fields are read)."""
    text = strip_ws(reply)
    return [text.alias("_text"), F.explode(parse_object(text, REPLY_SCHEMA)).alias("_parsed")]


def reply_fields() -> list[Column]:
    """``ok`` and the six fields; the fields are NULL unless the reply is usable."""
    ok = is_single_object(F.col("_text"), F.col("_parsed"))
    return [ok.alias("ok"), *[F.when(ok, F.col("_parsed.fields")[k]).alias(c) for k, c in MODEL_KEYS]]


def parsed_replies(replies: DataFrame) -> DataFrame:
    """Every reply with ``ok``, its six fields, its time, and whether there was no reply at all."""
    staged = replies.select(
        "reply_id", "link", "model", "replied_at", F.col("reply").isNull().alias("null_reply"),
        *parse_reply(F.col("reply")),
    )
    return staged.select("reply_id", "link", "model", "replied_at", "null_reply", *reply_fields())


def parse_model_replies(replies: DataFrame) -> DataFrame:
    return parsed_replies(replies).select("reply_id", "link", "model", "ok", *MODEL_FIELDS)


def model_reply_failure_rates(replies: DataFrame) -> DataFrame:
    parsed = parsed_replies(replies)
    return parsed.groupBy("model", utc_day(F.col("replied_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("replies"),
        F.count(F.when(~F.col("ok"), 1)).alias("failed"),
        F.count(F.when(F.col("null_reply"), 1)).alias("null_replies"),
    ).withColumn("failure_rate", F.col("failed") / F.col("replies"))


def model_rule_agreement(replies: DataFrame, latest: DataFrame) -> DataFrame:
    """Per model and field, how often usable model answers equal the current listing record."""
    ok = parse_model_replies(replies).where("ok")
    cur = latest.select(
        "link", *[F.col(f).alias(f"r_{f}") for f in ["price", "bedrooms", "bathrooms", "tenure"]]
    )
    j = ok.join(cur, "link")

    def fold(c):
        return fold_case(c, strip_ws)

    pairs = {
        "price": (digits_only(F.col("price")), F.col("r_price")),
        "bedrooms": (F.col("bedrooms"), F.col("r_bedrooms")),
        "bathrooms": (F.col("bathrooms"), F.col("r_bathrooms")),
        "tenure": (fold(F.col("tenure")), fold(F.col("r_tenure"))),
    }
    per_field = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                (m.isNotNull() & r.isNotNull() & (m != "") & (r != "")).alias("compared"),
                (m == r).alias("agreed"),
            )
            for name, (m, r) in pairs.items()
        ]
    )
    long = j.select("model", F.inline(per_field))
    return long.groupBy("model", "field").agg(
        F.count(F.when(F.col("compared"), 1)).alias("compared"),
        F.count(F.when(F.col("compared") & F.col("agreed"), 1)).alias("agreed"),
    ).withColumn(
        "agreement", F.when(F.col("compared") > 0, F.col("agreed") / F.col("compared"))
    )


def _run_model(make_model: Callable[[], Callable[[str], str]], key_cols: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = make_model()
        for batch in batches:
            replies = []
            for text in batch["text"]:
                try:
                    replies.append(model(text))
                except Exception:
                    replies.append(None)
            out = batch[key_cols].copy()
            out["reply"] = replies
            yield out

    return run


def batch_model_extract(
    texts: DataFrame,
    make_model: Callable[[], Callable[[str], str]],
    key_cols: list[str] | None = None,
) -> DataFrame:
    """Ask the model about each row's ``text`` and parse its reply into the six fields.

    ``make_model`` is called once per partition and returns a ``text -> reply`` function. Rows
    keep their key columns; ``ok`` is false and the fields NULL when the model fails or its
    reply is not one JSON object.
    """
    ship_python_code()
    key_cols = key_cols or ["page_id"]
    inputs = texts.select(*key_cols, "text")
    out_schema = T.StructType(
        [inputs.schema[c] for c in key_cols] + [T.StructField("reply", T.StringType())]
    )
    replies = inputs.mapInPandas(_run_model(make_model, key_cols), out_schema)
    staged = replies.select(*key_cols, "reply", *parse_reply(F.col("reply")))
    return staged.select(*key_cols, "reply", *reply_fields())
