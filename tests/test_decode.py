import math

import pytest

from python_decoder import decode as python_decode
from sensorlake.operators import decode, enrich
from sensorlake.plans import messages

# Messages below are made up for the test; they follow the producer's wire format.
VALID = (
    '{"Timestamp":"2024-01-01T00:01:04.373Z","SensorId":"air_quality_0925","SensorType":"air_quality",'
    '"Readings":{"CO":39,"NO2":20,"PM10":80,"PM2_5":112,"ozone":128},'
    '"Location":{"latitude":31.9381,"longitude":-6.0664},"Status":"ACCEPTABLE"}'
)


def _records(spark, values):
    rows = [(i, None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "offset bigint, value binary")


def _with_reading(text):
    return VALID.replace('"CO":39', f'"CO":{text}')


CASES = [
    # (value, typed accepted, strict accepted)
    (VALID, True, True),
    (VALID[:-1] + ',"Extra":1}', True, True),
    (_with_reading('"NE"'), True, False),
    (_with_reading('"NaN"'), True, False),
    (_with_reading("true"), True, False),
    (_with_reading("[1]"), True, False),
    (_with_reading("null"), True, True),
    (_with_reading('"12.9"'), True, True),
    (_with_reading("1e30"), True, True),
    (VALID.replace('{"CO":39,"NO2":20,"PM10":80,"PM2_5":112,"ozone":128}', "{}"), True, True),
    (VALID.replace('{"CO":39,"NO2":20,"PM10":80,"PM2_5":112,"ozone":128}', "null"), False, False),
    (VALID.replace('{"CO":39,"NO2":20,"PM10":80,"PM2_5":112,"ozone":128}', '"x"'), False, False),
    (VALID.replace('"air_quality_0925"', "5"), False, False),
    (VALID.replace('"ACCEPTABLE"', "null"), False, False),
    (VALID.replace('"Timestamp"', '"timestamp"'), False, False),
    (VALID[:60], False, False),
    ("[" + VALID + "]", False, False),
    ("", False, False),
    (None, False, False),
    (VALID + " trailing", False, False),
    (VALID + VALID, False, False),
    (VALID + "," + VALID, False, False),
    (" \t" + VALID + "\n", True, True),
]


@pytest.mark.parametrize("strict", [False, True])
def test_decode_cases(spark, strict):
    mode = "strict" if strict else "typed"
    got = {r.offset for r in decode.decode_messages(_records(spark, [c[0] for c in CASES]), mode=mode, keep=("offset",)).collect()}
    expected = {i for i, c in enumerate(CASES) if c[2 if strict else 1]}
    assert got == expected


def test_decoded_values(spark):
    values = [_with_reading("null"), _with_reading('"12.9"'), _with_reading("1e30"), _with_reading('"NE"')]
    records = _records(spark, values)
    typed = {r.offset: r for r in enrich.enrich_messages(decode.decode_messages(records, keep=("offset",)), keep=("offset",)).collect()}
    strict = {
        r.offset: r
        for r in enrich.enrich_messages(decode.decode_messages(records, mode="strict", keep=("offset",)), mode="strict", keep=("offset",)).collect()
    }
    assert typed[0].CO is None and typed[0].Readings["CO"] is None
    assert strict[0].CO == 0 and math.isnan(strict[0].Readings["CO"])
    assert typed[1].CO == 12 and strict[1].CO == 12
    assert typed[2].CO is None and strict[2].CO == 2147483647
    assert typed[3].TextReadings == {"CO": "NE"} and "CO" not in typed[3].Readings
    assert 3 not in strict


def test_numbers_beyond_a_double_are_numbers_however_sent(spark):
    values = [_with_reading(x) for x in ("1e999", '"1e999"', "-1e999", '"Infinity"', "5")]
    typed = {r.offset: (r.Readings.get("CO"), r.TextReadings) for r in decode.decode_messages(_records(spark, values), keep=("offset",)).collect()}
    assert typed == {0: (math.inf, {}), 1: (math.inf, {}), 2: (-math.inf, {}), 3: (None, {"CO": "Infinity"}), 4: (5.0, {})}
    strict = {r.offset: r.Readings["CO"] for r in decode.decode_messages(_records(spark, values), mode="strict", keep=("offset",)).collect()}
    assert strict == {0: math.inf, 1: math.inf, 2: -math.inf, 4: 5.0}


def test_invalid_reasons(spark):
    values = [None, "", VALID[:60], VALID + " x", "[" + VALID + "]", "42", VALID.replace('"Timestamp"', '"Time"'), VALID]
    got = {r.offset: r.reason for r in decode.invalid_messages(_records(spark, values), keep=("offset",)).collect()}
    assert got == {
        0: "null_or_empty",
        1: "null_or_empty",
        2: "not_json",
        3: "not_json",
        4: "not_object",
        5: "not_object",
        6: "bad_envelope",
    }


def _norm_map(m):
    if m is None:
        return None
    return tuple(sorted((k, "NaN" if isinstance(v, float) and math.isnan(v) else v) for k, v in m.items()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("strict", [False, True])
def test_decode_matches_python_decoder(spark, data_root, folder, strict):
    """Whole-table check against a plain-Python statement of the same rules."""
    data_dir = f"{data_root}/{folder}"
    records = spark.read.parquet(f"{data_dir}/sensor_messages.parquet").select("partition", "offset", "value").collect()
    expected, reasons = [], {}
    for r in records:
        rec, why = python_decode(r.value, strict)
        if rec is None:
            if why != "strict":
                reasons[(r.partition, r.offset)] = why
            continue
        expected.append(
            (r.partition, r.offset, rec["Timestamp"], rec["SensorId"], rec["SensorType"], _norm_map(rec["Readings"]),
             _norm_map(rec["Location"]), rec["Status"], _norm_map(rec.get("TextReadings")))
        )
    df = messages.decode_messages_strict(spark, data_dir) if strict else messages.decode_messages(spark, data_dir)
    got = [
        (r.partition, r.offset, r.Timestamp, r.SensorId, r.SensorType, _norm_map(r.Readings), _norm_map(r.Location), r.Status,
         None if strict else _norm_map(r.TextReadings))
        for r in df.collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    if not strict:
        invalid = {(r.partition, r.offset): r.reason for r in messages.invalid_messages(spark, data_dir).collect()}
        assert invalid == reasons


def test_payload_text_keeps_bytes(spark):
    df = _records(spark, [" \t{}\n", "", None])
    got = sorted(decode.payload_text(df, "offset").collect())
    assert [r.message for r in got] == [" \t{}\n", "", None]


def test_decoding_parses_each_record_once(spark, data_root):
    """The JSON parse must not be copied into pushed-down filters."""
    plan = messages.site_window_averages(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _message(readings='{"CO": 1}', extra=""):
    return (
        '{"Timestamp": "2026-06-01T00:00:00.000Z", "SensorId": "a", "SensorType": "air_quality", "Status": "GOOD", '
        f'"Location": {{}}, "Readings": {readings}{extra}}}'
    )


def test_only_whole_messages_are_accepted(spark):
    # Damaged messages made up for this test.
    good = _message()
    texts = [good, f" {good}\n", good + "]", good + "] garbage", good + ", 1", good + good, _message(extra=', "x": 1, "x": 2')]
    records = spark.createDataFrame([(0, i, t.encode()) for i, t in enumerate(texts)], "partition int, offset long, value binary")
    for mode in ("typed", "strict"):
        assert sorted(r.offset for r in decode.decode_messages(records, mode).collect()) == [0, 1, 6]
    assert sorted(r.offset for r in decode.invalid_messages(records).collect()) == [2, 3, 4, 5]


def test_last_value_of_a_repeated_key_counts_and_numbers_end_where_the_string_does(spark):
    text = _message('{"CO": 1, "CO": 2, "NO2": "12.9\\n"}')
    records = spark.createDataFrame([(0, 0, text.encode())], "partition int, offset long, value binary")
    row = decode.decode_messages(records).first()
    assert row.Readings == {"CO": 2.0} and row.TextReadings == {"NO2": "12.9\n"}
    assert decode.decode_messages(records, "strict").count() == 0
