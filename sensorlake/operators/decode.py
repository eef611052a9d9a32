"""Decoding topic records into the six-field sensor record, with built-in expressions only.

A record is accepted when its value, read as UTF-8, is exactly one JSON object whose keys
``Timestamp``, ``SensorId``, ``SensorType`` and ``Status`` hold JSON strings and whose
``Readings`` and ``Location`` hold JSON objects. Key names are case-sensitive and extra
keys are ignored.

The text is parsed once with ``try_parse_json``, as the first element of an array whose second
element is the text's own hash. Only a text that is one whole JSON value leaves that hash in second
and last place: the parser would stop at a bracket in the text, and a comma would add an element.
Of a key that an object repeats, the last value counts.

Two modes:

* ``typed`` keeps every accepted message. A reading that is a JSON number, or a string
  holding one, becomes a double; JSON null becomes NULL; any other reading (such as the
  compass text ``"NE"``) moves to ``TextReadings``. Non-numeric coordinates become NULL.
* ``strict`` applies the legacy rules: any entry of ``Readings`` or ``Location`` that
  is neither numeric nor null rejects the whole message, and null entries become NaN.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON number grammar, used to accept readings sent as numeric strings such as "12.9".
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

ENVELOPE_STRINGS = ("Timestamp", "SensorId", "SensorType", "Status")
ENVELOPE_OBJECTS = ("Readings", "Location")
ENVELOPE = (*ENVELOPE_STRINGS, *ENVELOPE_OBJECTS)

REASONS = ("null_or_empty", "not_json", "not_object", "bad_envelope")


def payload_text(records: DataFrame, *keep: str) -> DataFrame:
    """Value bytes as UTF-8 text in column ``message``; other columns are dropped unless kept."""
    return records.select(*keep, F.col("value").cast("string").alias("message"))


def _numbers_beyond_doubles(entries: Column, doc: Column, path: str) -> Column:
    """An object's ``entries`` with number text for numbers beyond the range of a double.

    Those read as infinities, whose text could also be that of a JSON string. Only where such a text occurs,
    the object is read again with its entries' types.
    """
    infinite = F.exists(F.map_values(entries), lambda v: v.isin("Infinity", "-Infinity"))

    def text(_k: Column, v: Column) -> Column:
        plain = F.try_variant_get(v, "$", "string")
        number = F.schema_of_variant(v) != "STRING"
        return F.when(number & (plain == "Infinity"), "1e999").when(number & (plain == "-Infinity"), "-1e999").otherwise(plain)

    return F.when(infinite, F.transform_values(F.try_variant_get(doc, path, "map<string,variant>"), text)).otherwise(entries)


def _plain_name(name: Column) -> Column:
    """A field's name without regard to ASCII case and underscores."""
    return F.translate(name, ascii_uppercase + "_", ascii_lowercase)


def _usual_names(docs: DataFrame) -> DataFrame:
    """Parsed texts whose outer object has the required names, and whether any was spelled otherwise.

    A missing name is filled from the one field whose plain name is the same; with several of them it stays missing.
    Only objects that lack a name are taken apart, once each.
    """
    doc, outer = F.col("_doc"), F.col("_outer")
    lacking = reduce(or_, (F.try_variant_get(doc, f"$[0].{name}", "variant").isNull() for name in ENVELOPE))
    found = F.when(lacking, F.try_variant_get(doc, "$[0]", "map<string,variant>"))
    docs = docs.select("*", F.inline(F.array(F.struct(found.alias("_outer")))))

    def field(name: str) -> Column:
        alike = F.filter(F.map_keys(outer), lambda key: _plain_name(key) == name.lower())
        usual = F.when(F.map_contains_key(outer, name), F.lit(name)).when(F.size(alike) == 1, F.try_element_at(alike, F.lit(1)))
        return F.try_element_at(outer, usual).alias(name)

    parts = [F.to_variant_object(F.struct(*map(field, ENVELOPE))), *(F.try_variant_get(doc, f"$[{i}]", "variant") for i in (1, 2))]
    mended = F.to_variant_object(F.filter(F.array(*parts), lambda part: part.isNotNull()))
    return docs.withColumns({"_doc": F.when(outer.isNull(), doc).otherwise(mended), "renamed": outer.isNotNull()}).drop("_outer")


def _fields(records: DataFrame, keep: tuple[str, ...], any_spelling: bool = False) -> DataFrame:
    """Parse each record once and extract the envelope fields of its single JSON element.

    ``Readings`` and ``Location`` come out as ``MAP<STRING, STRING>``: casting a variant
    to a string gives a number's JSON text, a string's value, NULL for JSON null and the
    compact JSON of an array, object or boolean, which is all the entry rules need.
    Both steps are generators, so later filters on the
    extracted fields are evaluated on generator output instead of being pushed below it
    and recomputing the parse.
    """
    text = F.col("value").cast("string")
    # Without this setting of the session, an object with a repeated key fails to parse.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    raw = [] if "value" in keep else ["value"]
    docs = records.select(*keep, *raw, F.inline(F.array(F.struct(wrapped.alias("_doc"), mark.alias("_mark")))))
    doc = F.col("_doc")
    if any_spelling:
        docs, keep = _usual_names(docs), (*keep, "renamed")
    marked = F.try_variant_get(doc, "$[1]", "long") == F.col("_mark")
    single = F.coalesce(marked & F.try_variant_get(doc, "$[2]", "variant").isNull(), F.lit(False))
    parts = [single.alias("_single")]
    for name in ENVELOPE_STRINGS:
        node = F.try_variant_get(doc, f"$[0].{name}", "variant")
        parts.append((F.schema_of_variant(node) == "STRING").alias(f"_{name}_ok"))
        parts.append(F.try_variant_get(doc, f"$[0].{name}", "string").alias(name))
    for name in ENVELOPE_OBJECTS:
        parts.append(F.try_variant_get(doc, f"$[0].{name}", "map<string,string>").alias(f"_{name}"))
    return docs.select(*keep, *raw, "_doc", F.inline(F.array(F.struct(*parts))))


def _envelope_ok() -> Column:
    ok = F.col("_single")
    for name in ENVELOPE_STRINGS:
        ok = ok & F.coalesce(F.col(f"_{name}_ok"), F.lit(False))
    for name in ENVELOPE_OBJECTS:
        ok = ok & F.col(f"_{name}").isNotNull()
    return ok


def _is_number(v: Column) -> Column:
    return v.rlike(JSON_NUMBER)


def _is_other(v: Column) -> Column:
    """Neither a number (or a string holding one) nor JSON null."""
    return v.isNotNull() & ~_is_number(v)


def _has_other(entries: Column) -> Column:
    return F.exists(F.map_values(entries), _is_other)


def decode_messages(
    records: DataFrame, mode: str = "typed", keep: tuple[str, ...] = ("partition", "offset"), any_spelling: bool = False
) -> DataFrame:
    """Decode topic records (a ``value`` column) into sensor records; rejected records are dropped.

    Output columns: ``keep``, Timestamp, SensorId, SensorType, Readings, Location, Status,
    and in typed mode TextReadings. With ``any_spelling`` the required names also count in other
    case or with underscores, and a column ``renamed`` after ``keep`` tells where that was needed.
    """
    if mode not in ("typed", "strict"):
        raise ValueError(f"unknown decode mode {mode!r}; use 'typed' or 'strict'")
    keep = tuple(keep)
    accepted = _fields(records, keep, any_spelling).where(_envelope_ok())
    accepted = accepted.withColumns({f"_{x}": _numbers_beyond_doubles(F.col(f"_{x}"), F.col("_doc"), f"$[0].{x}") for x in ENVELOPE_OBJECTS})
    keep = (*keep, "renamed") if any_spelling else keep
    readings, location = F.col("_Readings"), F.col("_Location")

    def as_double(_k: Column, v: Column) -> Column:
        return v.try_cast("double")

    if mode == "strict":
        accepted = accepted.where(~_has_other(readings) & ~_has_other(location))
        nan = F.lit(float("nan"))

        def strict_value(_k: Column, v: Column) -> Column:
            return F.coalesce(v.try_cast("double"), nan)

        return accepted.select(
            *keep,
            "Timestamp",
            "SensorId",
            "SensorType",
            F.transform_values(readings, strict_value).alias("Readings"),
            F.transform_values(location, strict_value).alias("Location"),
            "Status",
        )
    return accepted.select(
        *keep,
        "Timestamp",
        "SensorId",
        "SensorType",
        F.transform_values(F.map_filter(readings, lambda _k, v: ~_is_other(v)), as_double).alias("Readings"),
        F.transform_values(location, lambda _k, v: F.when(_is_number(v), v.try_cast("double"))).alias("Location"),
        "Status",
        F.map_filter(readings, lambda _k, v: _is_other(v)).alias("TextReadings"),
    )


def invalid_messages(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Records that typed decoding rejects, with the raw value and the first failing reason.

    Reasons, in order: ``null_or_empty``, ``not_json`` (not exactly one JSON value),
    ``not_object`` and ``bad_envelope`` (a required key missing, null or mistyped).
    """
    keep = tuple(keep)
    fields = _fields(records, keep)
    reason = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), "null_or_empty")
        .when(~F.col("_single"), "not_json")
        # A record holding exactly one JSON value holds an object when its text opens with '{'.
        .when(~F.col("value").cast("string").rlike(r"^[ \t\n\r]*\{"), "not_object")
        .when(~_envelope_ok(), "bad_envelope")
    )
    raw = [] if "value" in keep else ["value"]
    return fields.select(*keep, *raw, reason.alias("reason")).where(F.col("reason").isNotNull())
