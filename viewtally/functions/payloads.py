"""Strict JSON decoding and encoding of page-view messages.

A valid payload is one standard JSON object with exactly ``userId`` (a 32-bit integer), ``postcode`` and
``webpage`` (strings) and ``timestamp`` (integer epoch milliseconds in the years 1 to 9999), all non-null.

``from_json`` alone is too permissive: it skips unknown fields, coerces ``12`` to the string "12" and
ignores trailing content after the first value. Two preprocessing steps allow strict validation without
leaving the JVM:

* every string token is prefixed with a tag, which distinguishes quoted from unquoted values and prevents
  payload keys from colliding with the wrapper's keys;
* the payload is wrapped in an array with an end marker, which is reached only if exactly one value came
  before it.

Payload size never affects validation. Spark's limits on number length, string length and nesting depth are lifted.
Long payloads are rewritten to avoid the two non-configurable limits: key length and the depth of a value read as text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.times import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS

# Maps JSON field names to column names, in the order that producers write the fields.
FIELD_TO_COLUMN = {
    "userId": "user_id",
    "postcode": "postcode",
    "webpage": "webpage",
    "timestamp": "event_ms",
}

_STRING_TAG = "s"
_STRING_TOKEN_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}

# Payloads up to this length cannot hit the non-configurable key length or nesting depth limits.
_MAX_SAFE_LENGTH = 1_900
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LONG_NAME_PATTERN = rf'\G((?:[^"]++|{_STRING_PATTERN}(?!\s*+:)|"(?:[^"\\]|\\.){{0,100}}+")*+)({_STRING_PATTERN})'
_BRACKET_OR_CONTENT_PATTERN = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING_PATTERN})++'
_LONG_NAME, _ITS_VALUE = "name", "value"

# Fast path: nearly all messages use the standard producer layout with no escapes. Splitting them on
# delimiters is several times cheaper than parsing them as JSON.
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)"
_UNESCAPED_STRING_PATTERN = r'"[ !#-\[\]-\x{10FFFF}]*+"'
_FAST_PATH_PATTERN = rf'\A\{{"userId":{_INTEGER_PATTERN},"postcode":{_UNESCAPED_STRING_PATTERN},"webpage":{_UNESCAPED_STRING_PATTERN},"timestamp":{_INTEGER_PATTERN}\}}\z'
# The (delimiter, count) arguments of the two ``substring_index`` calls that extract each field on the fast path.
_FAST_PATH_FIELD_POSITIONS = {
    "userId": ((",", 1), (":", -1)),
    "postcode": (('"', 6), ('"', -1)),
    "webpage": (('"', -4), ('"', 1)),
    "timestamp": ((":", -1), ("}", 1)),
}


def encode() -> Column:
    """Serialize ``user_id``, ``postcode``, ``webpage`` and ``event_ms`` as a JSON payload, including null fields."""
    message = F.struct(
        *(F.col(column).alias(name) for name, column in FIELD_TO_COLUMN.items())
    )
    return F.to_json(message, {"ignoreNullFields": "false"}).alias("payload")


def decode(records_df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``user_id``, ``postcode``, ``webpage``, ``event_ms`` and ``reason`` to every record.

    ``reason`` is null for a valid payload. Otherwise it names the first failed check: ``malformed``,
    ``unknown_field``, ``missing_field`` or ``bad_type``. For duplicate keys, the last value is used.
    """
    sql_by_field = {
        "userId": _field_token_sql("userId"),
        "postcode": _string_value_sql(_field_token_sql("postcode")),
        "webpage": _string_value_sql(_field_token_sql("webpage")),
        "timestamp": _field_token_sql("timestamp"),
    }
    user_id_sql, postcode_sql, webpage_sql, event_ms_sql = (
        f"if(_usual, {_fast_path_field_sql(payload_col, name)}, {fallback_sql})"
        for name, fallback_sql in sql_by_field.items()
    )
    typed_df = _parse_payloads(records_df, payload_col).selectExpr(
        "*",
        f"bigint(try_cast({user_id_sql} AS int)) AS _user_id",
        f"{postcode_sql} AS _postcode",
        f"{webpage_sql} AS _webpage",
        f"try_cast({event_ms_sql} AS bigint) AS _event_ms",
    )
    known_names_sql = ", ".join(f"'{_STRING_TAG}{name}'" for name in FIELD_TO_COLUMN)
    any_missing_sql = " OR ".join(
        f"{_field_token_sql(name)} IS NULL" for name in FIELD_TO_COLUMN
    )
    reason_sql = f"""CASE
        WHEN _usual IS NOT TRUE AND _names IS NULL THEN 'malformed'
        WHEN NOT _usual AND size(array_except(_names, array({known_names_sql}))) > 0 THEN 'unknown_field'
        WHEN NOT _usual AND ({any_missing_sql}) THEN 'missing_field'
        WHEN _user_id IS NULL OR _postcode IS NULL OR _webpage IS NULL
          OR _event_ms IS NULL OR _event_ms NOT BETWEEN {MIN_TIMESTAMP_MS} AND {MAX_TIMESTAMP_MS} THEN 'bad_type'
    END"""
    # Use a generator so the output is computed once. With a plain projection, predicate pushdown would
    # re-parse each payload for every column reference in a filter.
    return typed_df.selectExpr(
        *records_df.columns,
        f"""inline(array(struct(_user_id, _postcode, _webpage, _event_ms, {reason_sql})))
            AS (user_id, postcode, webpage, event_ms, reason)""",
    )


def filter_valid(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter("reason IS NULL")


def filter_rejected(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter("reason IS NOT NULL")


def nullify_valid_payloads(
    decoded_df: DataFrame, payload_col: str = "payload"
) -> DataFrame:
    """Set the payload of valid records to null, which halves the cached size of decoded records."""
    return decoded_df.withColumn(
        payload_col, F.when(F.isnotnull("reason"), F.col(payload_col))
    )


def to_archive_rows(decoded_df: DataFrame) -> DataFrame:
    """Convert valid records to the archive schema."""
    return filter_valid(decoded_df).selectExpr(
        "user_id", "postcode", "webpage", "timestamp_millis(event_ms) AS event_time"
    )


def with_user_id(records_df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``user_id`` from the integer ``userId`` of any payload that is a single JSON object, even if otherwise invalid."""
    user_id_sql = f"try_cast(if(_usual, {_fast_path_field_sql(payload_col, 'userId')}, {_field_token_sql('userId')}) AS bigint)"
    return _parse_payloads(records_df, payload_col).selectExpr(
        *records_df.columns, f"explode(array({user_id_sql})) AS user_id"
    )


def explode_top_level_fields(
    records_df: DataFrame, payload_col: str = "payload"
) -> DataFrame:
    """Return one row with ``field_name`` and ``value_kind`` per distinct top-level key of each JSON object."""
    fast_path_sql = "map('userId', 'number', 'postcode', 'string', 'webpage', 'string', 'timestamp', 'number')"
    value_kind_sql = f"""CASE left(coalesce(_values[int(array_position(_names, name)) - 1], 'null'), 1)
        WHEN '{_STRING_TAG}' THEN 'string' WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
        WHEN '{{' THEN 'object' WHEN '[' THEN 'array' ELSE 'number'
    END"""
    restored_names = F.expr(
        f"transform(_names, (name, place) -> if(name = '{_ITS_VALUE}', _values[place + 1], name))"
    )
    names_sql = f"array_except(_names, array('{_LONG_NAME}'))"
    fallback_sql = f"map_from_entries(transform({names_sql}, name -> struct({_string_value_sql('name')}, {value_kind_sql})))"
    parsed_df = _parse_payloads(records_df, payload_col).withColumn(
        "_names", restored_names
    )
    return parsed_df.selectExpr(
        *records_df.columns,
        f"explode(if(_usual, {fast_path_sql}, {fallback_sql})) AS (field_name, value_kind)",
    )


def _fast_path_field_sql(payload_sql: str, field_name: str) -> str:
    """Build SQL that extracts a field as text from a fast-path payload."""
    for delimiter, count in _FAST_PATH_FIELD_POSITIONS[field_name]:
        payload_sql = f"substring_index({payload_sql}, '{delimiter}', {count})"
    return payload_sql


def _field_token_sql(field_name: str) -> str:
    """Build SQL that returns the last parsed token for a field, or null if it is missing or a JSON null."""
    return f"get(_values, int(array_position(_names, '{_STRING_TAG}{field_name}')) - 1)"


def _string_value_sql(token_sql: str) -> str:
    """Build SQL that strips the tag from a JSON string token and returns null for other types."""
    return f"if(startswith({token_sql}, '{_STRING_TAG}'), substr({token_sql}, {len(_STRING_TAG) + 1}), NULL)"


def _parse_payloads(records_df: DataFrame, payload_col: str) -> DataFrame:
    """Add the fast-path flag ``_usual`` and, for other payloads, tagged ``_names`` and ``_values`` in reverse order.

    Both arrays are null if the payload is not exactly one JSON object.
    """
    flagged_df = records_df.withColumn(
        "_usual", F.col(payload_col).rlike(_FAST_PATH_PATTERN)
    )
    tagged_sql = f"""regexp_replace({payload_col}, r'{_STRING_TOKEN_PATTERN}', '"{_STRING_TAG}$1')"""
    json_sql = f"if(length({payload_col}) <= {_MAX_SAFE_LENGTH}, {tagged_sql}, {_fit_parser_limits_sql(tagged_sql)})"
    parsed_df = flagged_df.selectExpr(
        "*",
        f"if(NOT _usual, {_parse_items_sql(json_sql, 'map<string, string>')}, NULL) AS _json",
    )
    fields_sql = "if(_json.broken IS NULL AND map_contains_key(get(_json.items, 1), 'end'), _json.items[0], NULL)"
    return parsed_df.selectExpr(
        *flagged_df.columns,
        f"reverse(map_keys({fields_sql})) AS _names",
        f"reverse(map_values({fields_sql})) AS _values",
    )


def _parse_items_sql(json_sql: str, item_type: str) -> str:
    """Build SQL that parses JSON text and an end marker into ``items``. ``broken`` is set if parsing fails."""
    options_sql = ", ".join(
        f"'{name}', '{value}'" for name, value in _STRICT_JSON_OPTIONS.items()
    )
    wrapped_sql = f"""concat('{{"items":[', {json_sql}, ',{{"end":0}}]}}')"""
    return f"from_json({wrapped_sql}, 'items array<{item_type}>, broken string', map({options_sql}))"


def _fit_parser_limits_sql(tagged_sql: str) -> str:
    """Build SQL that empties nested values in tagged JSON and moves each long key into the value of a separate field.

    The result is null for malformed JSON, detected by a parse that discards values and so works at any depth.
    """
    renamed_sql = f"""regexp_replace({tagged_sql}, r'{_LONG_NAME_PATTERN}', '$1"{_LONG_NAME}":$2,"{_ITS_VALUE}"')"""
    pruned_sql = f"""aggregate(
        regexp_extract_all({renamed_sql}, r'{_BRACKET_OR_CONTENT_PATTERN}', 0),
        struct(0 AS depth, '' AS kept),
        (so_far, piece) -> struct(
            so_far.depth + int(piece IN ('[', '{{')) - int(piece IN (']', '}}')),
            if(so_far.depth - int(piece IN (']', '}}')) < 2, concat(so_far.kept, piece), so_far.kept))).kept"""
    return f"if({_parse_items_sql(renamed_sql, 'struct<end int>')}.broken IS NULL, {pruned_sql}, NULL)"
