"""The strict timestamp parser against a Python reference on generated texts."""

import datetime as dt
import random
import re

from quotegrid.functions import date_from_text, parse_timestamp

GRAMMAR = re.compile(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def _reference(text):
    if text is None or not GRAMMAR.match(text):
        return None, None
    iso = text[:-1] + "+00:00" if text.endswith("Z") else text
    try:
        value = dt.datetime.fromisoformat(iso)
    except ValueError:
        return None, None
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    utc = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return utc, dt.date.fromisoformat(text[:10])


def _texts(n, seed=11):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        y = rnd.randint(1990, 2090)
        mo, d = rnd.randint(0, 13), rnd.randint(0, 32)
        h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        sep = rnd.choice(["T", " ", "t", "_"])
        frac = rnd.choice(["", ".1", ".123", ".123456", ".123456789", "."])
        zone = rnd.choice(["", "Z", "+00:00", "-05:00", "+05:30", "+14:00", "z", "+0500", "UTC"])
        text = f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}"
        if rnd.random() < 0.1:
            text = rnd.choice(["", "N/A", "1709287200", "2024/03/01 10:00", " " + text, text + " "])
        out.append(text)
    return out


def test_parser_matches_python_reference(spark):
    texts = _texts(600)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_timestamp("t").alias("ts"), date_from_text("t").alias("d")).collect()
    mismatches = [
        (r.t, r.ts, r.d, _reference(r.t))
        for r in got
        if (r.ts, r.d) != _reference(r.t)
    ]
    assert not mismatches, mismatches[:5]
    assert sum(1 for r in got if r.ts is not None) > 50
