"""Scalar column functions shared by readers, features and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEM_KEY = "value_prop"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_one_value(text: Column) -> Column:
    """Parse JSON text strictly: null unless the text is one value and nothing else.

    Spark's parser stops after the first value. An object that closes only at the text's end leaves nothing behind
    it; any other text must also parse as the only member of an array and of an object.
    """
    plain = text.rlike(r"^\s*\{[^{}]*\}\s*$")
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    return F.when(plain | alone, F.try_parse_json(text))


def computed_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``value`` as column ``name`` so that each row computes it once.

    A filter on a plain column moves below it and computes its expression anew wherever the condition names it. It can't
    pass a generator, here one with a single row.
    """
    return df.select(*[c for c in df.columns if c != name], F.explode(F.array(value)).alias(name))


def item_from_payload(payload: Column | str, key: str = ITEM_KEY) -> Column:
    """The string under ``key`` of a JSON-object payload, else null.

    Null when the payload is null, unparsable, not an object, lacks the key,
    or holds a non-string value there (JSON null, number, object...). The
    decoded string is returned as is: no trimming or case folding.
    """
    v = parse_one_value(_as_column(payload))
    return item_from_variant(v, key)


def item_from_variant(v: Column, key: str = ITEM_KEY) -> Column:
    """Same rule as :func:`item_from_payload` for an already parsed VARIANT."""
    return string_value(F.try_variant_get(v, f"$.{key}", "variant"))


def string_value(value: Column) -> Column:
    """The string held by a VARIANT value, or null when it holds anything else."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), value.cast("string"))


def number_value(value: Column) -> Column:
    """The number held by a VARIANT value as a double, or null when it holds anything else."""
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), value.cast("double"))


def with_payload_item(df: DataFrame, payload: str = "event_data", out: str = "value_prop_id",
                      key: str = ITEM_KEY) -> DataFrame:
    """Add ``out`` by the rule of :func:`item_from_payload`, parsing each payload once.

    The value under ``key`` gets its own projection; since the next one reads
    it twice, Catalyst keeps it separate instead of parsing the JSON twice.
    """
    tmp = f"_{out}_value"
    staged = df.withColumn(tmp, F.try_variant_get(parse_one_value(F.col(payload)), f"$.{key}", "variant"))
    return staged.withColumn(out, string_value(F.col(tmp))).drop(tmp)


def payload_shape(payload: Column | str, key: str = ITEM_KEY) -> Column:
    """Classify a payload by the first shape that fits.

    null_payload, unparsable, not_object, no_key, null_value, not_string, item.
    """
    text = _as_column(payload)
    v = parse_one_value(text)
    top = F.schema_of_variant(v)
    value = F.try_variant_get(v, f"$.{key}", "variant")
    value_type = F.schema_of_variant(value)
    return (F.when(text.isNull(), "null_payload")
            .when(v.isNull(), "unparsable")
            .when(~top.startswith("OBJECT"), "not_object")
            .when(value.isNull(), "no_key")
            .when(value_type == "VOID", "null_value")
            .when(value_type != "STRING", "not_string")
            .otherwise("item"))


def day_to_timestamp(day: Column | str) -> Column:
    """A date promoted to midnight, as a zone-less timestamp."""
    return _as_column(day).cast("timestamp_ntz")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null so that it is missing, not a value that spreads through sums."""
    c = _as_column(c)
    return F.when(~F.isnan(c), c)


def timestamp_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal from a date, datetime or ISO string."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def to_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Normalise an anchor given as a date, datetime or ISO string."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip()).replace(tzinfo=None)


def shift_days(value: dt.datetime, days: int) -> dt.datetime:
    """Move a timestamp by whole days (negative values go back)."""
    return value + dt.timedelta(days=days)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when the denominator is 0 or null."""
    return F.try_divide(_as_column(num).cast("double"), _as_column(den).cast("double"))


def wall_clock_micros(time: Column) -> Column:
    """Microseconds from 1970 to a timestamp without zone. The session's time zone and its clock changes have no part."""
    seconds = F.datediff(time, F.lit("1970-01-01")).cast("long") * 86_400 + F.hour(time) * 3_600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")
