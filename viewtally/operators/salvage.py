"""Recovery of views from rejected messages where the producer's intent is unambiguous."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.times import DAY_MS, SECOND_MS, is_valid_epoch_ms
from viewtally.schemas import OFFSET_KEY

MAX_ARRIVAL_SKEW_MS = 7 * DAY_MS

_WRAPPER_SCHEMA = "items array<map<string, string>>, broken string"
_NON_STRING_PATTERN = r"\A([\[{]|(true|false)\z)"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_ISO_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def salvage_views(rejected: DataFrame) -> DataFrame:
    """Recover views from rejected records, each with its partition, offset, rejection reason and ``item`` index.

    Parsing tolerates single quotes, arrays of messages, extra fields, names that differ in case or underscores,
    quoted integers, numbers in place of strings, and timestamps in seconds, microseconds or ISO 8601 with a
    time zone. Nothing is guessed: messages that are truncated, lack a value or have a fractional user ID stay
    rejected. So do those with a numeric timestamp, unless exactly one unit puts it near the arrival time.
    """
    items = rejected.select(
        "*", F.posexplode(_parse_json_objects(F.col("payload"))).alias("item", "fields")
    )
    views = items.select(
        *OFFSET_KEY,
        "item",
        "reason",
        _parse_integer(_get_field("userid"))
        .try_cast("int")
        .cast("bigint")
        .alias("user_id"),
        _parse_string(_get_field("postcode")).alias("postcode"),
        _parse_string(_get_field("webpage")).alias("webpage"),
        _parse_epoch_ms(_get_field("timestamp")).alias("event_ms"),
    )
    return views.dropna().filter(is_valid_epoch_ms("event_ms"))


def _parse_json_objects(payload: Column) -> Column:
    """Parse the payload's JSON objects. The wrapper makes trailing content, which Spark would ignore, an error."""
    as_array = F.when(payload.rlike(r"\A\s*\["), payload).otherwise(
        F.concat(F.lit("["), payload, F.lit("]"))
    )
    wrapped = F.concat(F.lit('{"items":'), as_array, F.lit("}"))
    parsed = F.from_json(
        wrapped, _WRAPPER_SCHEMA, {"columnNameOfCorruptRecord": "broken"}
    )
    return F.when(parsed["broken"].isNull(), parsed["items"])


def _get_field(normalised_name: str) -> Column:
    """Return the value of the last field whose name matches after lowercasing and removing underscores."""
    matches = F.filter(
        F.map_entries("fields"),
        lambda entry: F.lower(F.replace(entry.key, F.lit("_"))) == normalised_name,
    )
    return F.try_element_at(matches, F.lit(-1)).value


def _parse_string(value: Column) -> Column:
    return F.when(~value.rlike(_NON_STRING_PATTERN), value)


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def _parse_epoch_ms(text: Column) -> Column:
    number = _parse_integer(text)
    arrival_ms = F.unix_millis("arrival_time")
    candidates_ms = F.array(
        F.try_multiply(number, F.lit(SECOND_MS)),
        number,
        F.unix_millis(F.timestamp_micros(number)),
    )
    plausible_ms = F.filter(
        candidates_ms,
        lambda ms: ms.between(
            arrival_ms - MAX_ARRIVAL_SKEW_MS, arrival_ms + MAX_ARRIVAL_SKEW_MS
        ),
    )
    iso_ms = F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), F.unix_millis(text.try_cast("timestamp"))
    )
    return iso_ms.when(F.size(plausible_ms) == 1, F.get(plausible_ms, 0))
