import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import normalize
from sensorlake.operators import correlate
from sensorlake.plans import messages

SCHEMA = "timestamp timestamp, SensorType string, latitude double, longitude double, CO int, temperature double"
T0 = dt.datetime(2026, 6, 1, 10, 0, 30)


def _averages(spark, rows, fn=correlate.site_window_averages):
    df = spark.createDataFrame(rows, SCHEMA)
    out = fn(correlate.windowed_sides(df))
    return sorted(
        (r.window.start.strftime("%H:%M"), r.lat, r.lon, *[r[c] for c in out.columns[3:]]) for r in out.collect()
    )


def _air(ts, co, lat=31.9381):
    return (ts, "air_quality", lat, -6.0664, co, None)


def _weather(ts, t, lat=31.9381):
    return (ts, "weather", lat, -6.0664, None, t)


def test_two_windows_with_per_side_averages(spark):
    rows = [_air(T0, 10), _air(T0, 20), _weather(T0, 5.0), _weather(T0, 7.0), _weather(T0, 9.0)]
    got = _averages(spark, rows)
    assert got == [("09:59", 31.9381, -6.0664, 15.0, 7.0), ("10:00", 31.9381, -6.0664, 15.0, 7.0)]
    pairs = _averages(spark, rows, correlate.colocated_pairs)
    assert [p[3:] for p in pairs] == [(2, 3, 6), (2, 3, 6)]
    assert _averages(spark, rows, correlate.pair_averages) == got


def test_window_edges_and_single_type(spark):
    assert _averages(spark, [_air(T0, 10)]) == []
    edge = [_air(dt.datetime(2026, 6, 1, 10, 0, 59, 999000), 1), _weather(dt.datetime(2026, 6, 1, 10, 1, 0), 2.0)]
    assert [r[0] for r in _averages(spark, edge)] == ["10:00"]
    apart = [_air(dt.datetime(2026, 6, 1, 10, 0, 59, 999000), 1), _weather(dt.datetime(2026, 6, 1, 10, 2, 0), 2.0)]
    assert _averages(spark, apart) == []


def test_site_rounding_and_null_coordinates(spark):
    assert {r[1] for r in _averages(spark, [_air(T0, 1, 31.93811), _weather(T0, 2.0, 31.93814)])} == {31.9381}
    assert _averages(spark, [_air(T0, 1, 31.93814), _weather(T0, 2.0, 31.93816)]) == []
    assert _averages(spark, [_air(T0, 1, None), _weather(T0, 2.0, None)]) == []


def test_null_measures(spark):
    got = _averages(spark, [_air(T0, 10), _air(T0, None), _weather(T0, 5.0)])
    assert {r[3] for r in got} == {10.0}
    only_null = _averages(spark, [_air(T0, None), _weather(T0, 5.0)])
    assert len(only_null) == 2 and all(r[3] is None for r in only_null)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_join_form_equals_conditional_aggregate(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    a = normalize(messages.site_window_averages(spark, data_dir).collect())
    b = normalize(messages.pair_averages(spark, data_dir).collect())
    assert a == b
    pairs = messages.colocated_pairs(spark, data_dir)
    assert pairs.count() == sum(a.values())
    assert pairs.where(F.col("pairs") != F.col("air_rows") * F.col("weather_rows")).count() == 0


def test_flagship_has_no_join_and_one_shuffle(spark, data_root):
    plan = messages.site_window_averages(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_strict_flagship_counts_null_co_as_zero(spark):
    from sensorlake.operators import decode, enrich

    # Made-up wire messages for the test.
    def msg(ts, kind, readings):
        return (
            '{"Timestamp":"2026-06-01T%sZ","SensorId":"x_0001","SensorType":"%s","Readings":%s,'
            '"Location":{"latitude":31.9381,"longitude":-6.0664},"Status":"OK"}' % (ts, kind, readings)
        ).encode()

    values = [
        (0, msg("10:00:30.000", "air_quality", '{"CO":10}')),
        (1, msg("10:00:31.000", "air_quality", '{"CO":null}')),
        (2, msg("10:00:32.000", "weather", '{"temperature":5}')),
    ]
    records = spark.createDataFrame(values, "offset bigint, value binary")
    for mode, expected in (("typed", 10.0), ("strict", 5.0)):
        enriched = enrich.enrich_messages(decode.decode_messages(records, mode=mode, keep=()), mode=mode)
        got = {r.avg_CO for r in correlate.site_window_averages(correlate.windowed_sides(enriched)).collect()}
        assert got == {expected}


def _python_event_time(text):
    import re
    from datetime import datetime, timedelta, timezone

    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\.(\d{1,3})(Z|([+-])(\d{2})(\d{2})?)", text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone, sign, zh, zm = m.groups()
    try:
        local = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int(frac.ljust(3, "0")) * 1000)
    except ValueError:
        return None
    offset = timedelta(0) if zone == "Z" else (1 if sign == "+" else -1) * timedelta(hours=int(zh), minutes=int(zm or 0))
    return (local - offset).replace(tzinfo=timezone.utc)


def _python_site(value):
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(value)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("strict", [False, True])
def test_flagship_matches_plain_python(spark, data_root, folder, strict):
    """Window averages recomputed from the plain-Python decoder, independent of Spark's expressions."""
    import math
    from collections import defaultdict
    from datetime import timedelta, timezone

    from python_decoder import decode as python_decode

    data_dir = f"{data_root}/{folder}"
    groups = defaultdict(lambda: {"air": 0, "weather": 0, "co": [], "t": []})
    for r in spark.read.parquet(f"{data_dir}/sensor_messages.parquet").select("value").collect():
        rec, _ = python_decode(r.value, strict)
        if rec is None or rec["SensorType"] not in ("air_quality", "weather"):
            continue
        ts = _python_event_time(rec["Timestamp"])
        lat, lon = rec["Location"].get("latitude"), rec["Location"].get("longitude")
        if ts is None or lat is None or lon is None:
            continue
        if math.isnan(lat) or math.isnan(lon):
            key_lat, key_lon = lat, lon
        else:
            key_lat, key_lon = _python_site(lat), _python_site(lon)
        minute = ts.replace(second=0, microsecond=0)
        for start in (minute - timedelta(minutes=1), minute):
            g = groups[(start, key_lat, key_lon)]
            if rec["SensorType"] == "air_quality":
                g["air"] += 1
                co = rec["Readings"].get("CO")
                if co is not None:
                    if math.isnan(co):
                        co = 0.0
                    elif abs(co) >= 2**31:
                        co = math.copysign(2**31 - (1 if co > 0 else 0), co) if strict else None
                    if co is not None:
                        g["co"].append(float(math.trunc(co)))
            else:
                g["weather"] += 1
                t = rec["Readings"].get("temperature")
                if t is not None:
                    g["t"].append(t)
    expected = {}
    for (start, lat, lon), g in groups.items():
        if g["air"] and g["weather"]:
            avg_co = sum(g["co"]) / len(g["co"]) if g["co"] else None
            avg_t = sum(g["t"]) / len(g["t"]) if g["t"] else None
            expected[(start, lat, lon)] = (avg_co, avg_t)
    fn = messages.site_window_averages_strict if strict else messages.site_window_averages
    got = {
        (r.window.start.replace(tzinfo=timezone.utc), r.lat, r.lon): (r.avg_CO, r.avg_temperature)
        for r in fn(spark, data_dir).collect()
    }
    assert got.keys() == expected.keys()

    def close(a, b):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-9 * max(1.0, abs(a))

    bad = [k for k in expected if not all(close(x, y) for x, y in zip(expected[k], got[k]))]
    assert not bad, [(k, expected[k], got[k]) for k in bad[:3]]
