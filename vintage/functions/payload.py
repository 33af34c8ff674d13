"""Reading payloads: JSON text holding the four hourly metrics.

Parsing rules.  Each metric key is looked up by its exact, case-sensitive name.
A JSON number gives its value and the string ``"NaN"`` gives NaN; anything else
(a quoted number, a boolean, a nested value, a missing key) gives NULL, and so
does every field of a payload that is not a JSON object.  The parse runs once per
row in the JVM (``from_json``), and Catalyst prunes fields nobody reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vintage.schemas import METRICS, PAYLOAD, PAYLOAD_KEYS

# The four metric keys in the order a MySQL JSON column stores them (by key
# length, then name); payloads we write for staging use this order.
STORED_KEY_ORDER = ("precipitation", "temperature_2m", "wind_speed_10m", "relative_humidity_2m")


def _clean(value: Column) -> Column:
    # from_json turns the strings "Infinity" and "-Infinity" into numbers; only
    # "NaN" is an accepted non-numeric spelling, so the infinities become NULL.
    return F.when(~value.isin(float("inf"), float("-inf")), value)


#: Standard JSON only: no single quotes, no bare NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _only_element(text: Column) -> Column:
    """The text as the only element of a JSON array.  The parser stops after the first
    value, so anything behind the text then breaks the array or adds an element."""
    return F.concat(F.lit("["), text, F.lit("]"))


def _parsed(text: Column) -> Column:
    """The payload in an array, parsed once; of another length for text that is no JSON."""
    array = _only_element(text)
    # The parser must accept "NaN" in quotes, and then it also accepts it bare.  The few
    # texts with such a word are checked by a function that accepts no bare one.
    plain = ~text.rlike("NaN|Infinity")
    checked = F.when(plain | F.json_array_length(array).isNotNull(), array)
    return F.from_json(checked, ArrayType(PAYLOAD), {"allowSingleQuotes": "false"})


def _metric(parsed: Column, key: str) -> Column:
    return _clean(F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)).getField(key)))


def parse_payload(payload: Column | str) -> Column:
    """Struct of the four metrics (payload key names) parsed from JSON text."""
    parsed = F.array(_parsed(F.col(payload) if isinstance(payload, str) else payload))
    # Inside the lambda the parsed array is a value, so that no field parses it again.
    return F.get(F.transform(parsed, lambda p: F.struct(*[_metric(p, k).alias(k) for k in PAYLOAD_KEYS])), F.lit(0))


def with_metrics(
    df: DataFrame,
    payload: Column | str = "payload",
    names: dict[str, str] | None = None,
) -> DataFrame:
    """``df`` plus the four metrics parsed from ``payload``, named by ``names``
    (payload key to column name; the silver names by default).

    The JSON text is parsed once per row, whatever is done with the metrics.  They come from
    a generator of one row, because the optimizer copies a plain expression into every
    later condition on it, and would parse the text again for each mention there.
    """
    names = names or dict(METRICS)
    metrics = parse_payload(payload)
    parsed = df.select("*", F.inline(F.array(metrics)).alias(*[f"_parsed_{k}" for k in PAYLOAD_KEYS]))
    return parsed.select(*[F.col(c) for c in df.columns], *[F.col(f"_parsed_{k}").alias(n) for k, n in names.items()])


def encode_payload(values: dict[str, Column], key_order=PAYLOAD_KEYS) -> Column:
    """JSON object with exactly the four metric keys; NULL values written as null."""
    return F.to_json(
        F.struct(*[values[k].cast("double").alias(k) for k in key_order]),
        {"ignoreNullFields": "false"},
    )


def json_value(text: Column) -> Column:
    """The JSON value that a text consists of, as a variant; NULL for invalid text."""
    only = F.try_parse_json(_only_element(text))
    second = F.try_variant_get(only, "$[1]", "variant")
    return F.when(second.isNull(), F.try_variant_get(only, "$[0]", "variant"))


def is_valid_json(text: Column) -> Column:
    """True when the text is one JSON value (any kind, null and arrays included).  An
    object may repeat a key."""
    return F.coalesce(F.size(F.from_json(_only_element(text), "array<string>", STRICT)) == 1, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is a JSON object."""
    return F.json_object_keys(F.when(is_valid_json(text), text)).isNotNull()
