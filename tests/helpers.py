import collections
import datetime
import decimal


def norm(v):
    """A value comparable across Spark and DuckDB results."""
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def as_dicts(df):
    return [r.asDict(recursive=True) for r in df.collect()]
