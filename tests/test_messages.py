"""Message decoding, the key check, rejects, the latest record per link and JSON round trips."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homeledger.operators import listings
from homeledger.operators import messages as M
from homeledger.schemas import MESSAGE_LOG_SCHEMA, STORED_FIELDS
from homeledger.plans import producer

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _log(spark, payloads, start=0):
    # Listing messages made up for the test, one second apart on one log partition.
    rows = [
        (None, None if p is None else bytearray(p if isinstance(p, bytes) else p.encode()), "properties", 0,
         start + i, T0 + dt.timedelta(seconds=start + i))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA)


def test_decoding_cases(spark):
    payloads = [
        '{"link":"a","bedrooms":3}',
        '{"link":"a","price":{"q":1}}',
        '{"link":"a","ground rent":"£5","z":1}',
        '{"link":"a","pictures":"x"}',
        '{"link":"a",',
        "junk",
        '[{"link":"a"}]',
        "null",
        "{}",
        "",
        None,
        '{"link":""}',
        '{"link":" "}',
        b'\xff{"link":"a"}',
        '{"link":"a"} trailing',
        '{"link":"b","pictures":["x","y"],"Council tax band":"c","council_tax_band":"Z"}',
    ]
    got = {r["offset"]: r for r in M.classify_messages(_log(spark, payloads)).collect()}
    reasons = [got[i]["reason"] for i in range(len(payloads))]
    assert reasons == [
        None, None, None, None,
        "malformed_json", "malformed_json", "malformed_json", "malformed_json",
        "missing_link", "malformed_json", "malformed_json", "missing_link", None,
        "malformed_json", "malformed_json", None,
    ]
    assert got[0]["bedrooms"] == "3"
    assert got[1]["price"] == "1"  # the object's JSON text '{"q":1}', digits only
    assert got[2]["ground_rent"] is None
    assert got[3]["pictures"] is None and got[3]["link"] == "a"
    assert got[13]["payload"] is None  # not valid UTF-8
    assert got[15]["pictures"] == ["x", "y"] and got[15]["council_tax_band"] == "c"


def test_object_price_keeps_its_json_text(spark):
    raw = M.raw_listing_messages(_log(spark, ['{"link":"a","price":{"q":1}}'])).first()
    assert raw["price"] == '{"q":1}'


def test_accepted_plus_rejected_is_the_input(spark, sf001):
    from homeledger.sources.tables import read_messages

    log = read_messages(spark, sf001)
    c = M.classify_messages(log)
    assert c.count() == log.count()
    assert c.where("reason is null").count() + c.where("reason is not null").count() == log.count()


def test_latest_replaces_whole_record_and_ignores_late_messages(spark):
    payloads = [
        '{"link":"a","price":"£100","bedrooms":"2"}',
        '{"link":"b","price":"£200","bedrooms":"1"}',
        '{"link":"b","price":"£210","bedrooms":"1"}',
        '{"link":"a","price":"£90"}',
        '{"link":"","price":"£1","bedrooms":"9"}',
    ]
    log = _log(spark, payloads)
    late = _log(spark, ['{"link":"a","price":"£5","bedrooms":"7"}'], start=10).withColumn(
        "timestamp", F.lit(T0 - dt.timedelta(days=1))
    )
    latest = {r["link"]: r for r in M.latest_listings(log.unionByName(late)).collect()}
    assert set(latest) == {"a", "b"}
    assert (latest["a"]["price"], latest["a"]["bedrooms"]) == ("90", None)
    assert (latest["b"]["price"], latest["b"]["bedrooms"]) == ("210", "1")


def test_fill_defaults_only_fills_nulls(spark):
    log = _log(spark, ['{"link":"a","pictures":[],"service_charge":""}', '{"link":"b"}'])
    rows = {r["link"]: r for r in listings.fill_listing_defaults(M.latest_listings(log)).collect()}
    assert rows["b"]["pictures"] == [] and rows["b"]["ground_rent"] == "" and rows["b"]["tenure"] is None
    assert rows["b"]["price"] is None and rows["b"]["bedrooms"] is None
    twice = listings.fill_listing_defaults(listings.fill_listing_defaults(M.latest_listings(log)))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, listings.fill_listing_defaults(M.latest_listings(log)).collect()))


text = st.one_of(st.none(), st.text(max_size=12))
record = st.fixed_dictionaries(
    {f: (st.one_of(st.none(), st.lists(st.text(max_size=8), max_size=3)) if f == "pictures" else text) for f in STORED_FIELDS}
)


@settings(max_examples=20, deadline=None)
@given(st.lists(record, min_size=1, max_size=5))
def test_encode_then_decode_gives_back_the_record(spark, records):
    from homeledger.schemas import LISTING_SCHEMA

    df = spark.createDataFrame([tuple(r[f] for f in STORED_FIELDS) for r in records], LISTING_SCHEMA)
    msgs = producer.message_rows(df).select(
        "key", "value", "topic", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    back = M.raw_listing_messages(msgs).select(*STORED_FIELDS).collect()
    assert sorted(map(repr, (tuple(r) for r in back))) == sorted(map(repr, (tuple(r[f] for f in STORED_FIELDS) for r in records)))


def test_encode_listing_json_round_trip_on_real_log(spark, sf001):
    from homeledger.sources.tables import read_messages

    latest = M.latest_listings(read_messages(spark, sf001)).select(*STORED_FIELDS)
    enc = listings.encode_listing_json(latest).select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("properties").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    back = M.raw_listing_messages(enc).select(*STORED_FIELDS)
    assert back.exceptAll(latest).count() == 0 and latest.exceptAll(back).count() == 0
