"""History operators give the same rows however many ranges their input is split into: the carry
across ranges is checked against runs where the whole history is one range."""

from homeledger.operators import sequences as S
from homeledger.sources.tables import read_messages
from tests.helpers import bag


def test_price_history_is_independent_of_the_split(spark, sf001):
    log = read_messages(spark, sf001)
    small = S.price_history_per_link(log, ranges=90).collect()
    whole = S.price_history_per_link(log, ranges=1).collect()
    assert bag(small) == bag(whole) and len(small) > 0


def test_change_events_are_independent_of_the_split(spark, sf001):
    log = read_messages(spark, sf001)
    assert bag(S.listing_change_events(log, 90).collect()) == bag(S.listing_change_events(log, 1).collect())


def test_late_messages_are_independent_of_block_size(spark, sf001):
    log = read_messages(spark, sf001)
    small = S.late_messages(log, block_size=7).collect()
    assert bag(small) == bag(S.late_messages(log, block_size=10**12).collect()) and len(small) > 0


def _cut_log(spark):
    # Listing messages made up for the test, one minute apart on one log partition.
    import datetime as dt
    import json

    from homeledger.schemas import MESSAGE_LOG_SCHEMA

    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    prices = {
        "hot": ["£500,000", None, "POA", "£500,000", "£520,000", None, "£480,000", "£470,000", "£490,000"],
        "rises": ["£300,000", "£310,000", None, "£320,000"],
        "late_cut": [None, "POA", "£200,000", "£200,000", "£199,999"],
        "never_priced": [None, "POA"],
    }
    rows, offset = [], 0
    for i in range(max(len(v) for v in prices.values())):
        for link, seq in prices.items():
            if i < len(seq):
                payload = json.dumps({"link": link, "price": seq[i]}).encode()
                rows.append((None, bytearray(payload), "properties", 0, offset, t0 + dt.timedelta(minutes=offset)))
                offset += 1
    rows.append(rows[3])  # a message delivered twice
    rows.append((None, bytearray(b"{not json"), "properties", 0, offset, t0))
    return spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA), rows


def _brute_first_cuts(rows):
    import json
    import re

    per_link = {}
    for _, value, _, part, off, ts in sorted(set((r[0], bytes(r[1]), r[2], r[3], r[4], r[5]) for r in rows)):
        try:
            msg = json.loads(value)
        except ValueError:
            continue
        per_link.setdefault(msg["link"], []).append((ts, part, off, msg["price"]))
    out = {}
    for link, msgs in per_link.items():
        msgs.sort()
        last = None
        for ts, _, _, price in msgs:
            digits = re.sub("[^0-9]", "", price) if price is not None else ""
            value = int(digits) if re.fullmatch("[0-9]{1,18}", digits) else None
            if value is None:
                continue
            if last is not None and value < last:
                first = msgs[0][0]
                out[link] = (ts, last, value, (ts - first).total_seconds() / 86400)
                break
            last = value
    return out


def test_first_price_cut_matches_brute_force_at_any_split(spark):
    log, rows = _cut_log(spark)
    expected = _brute_first_cuts(rows)
    assert set(expected) == {"hot", "late_cut"}
    for ranges in (1, 3, 40):
        got = {
            r.link: (r.first_cut_at.astimezone(expected[r.link][0].tzinfo), r.price_before, r.price_after,
                     round(r.days_to_first_cut, 9))
            for r in S.days_to_first_price_cut(log, ranges=ranges).collect()
        }
        assert got == {k: v[:3] + (round(v[3], 9),) for k, v in expected.items()}


def test_first_price_cut_is_independent_of_the_split(spark, sf001):
    log = read_messages(spark, sf001)
    small = S.days_to_first_price_cut(log, ranges=90).collect()
    assert bag(small) == bag(S.days_to_first_price_cut(log, ranges=1).collect()) and len(small) > 0
