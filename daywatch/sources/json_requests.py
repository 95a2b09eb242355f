"""Activity records posted as JSON, checked against the fourteen-field schema with native expressions.

`from_json` is lenient in two ways that matter here: it reads the number 5 and the string "5" alike,
and it ignores whatever follows the first value. Both are closed by adding a mark to the end of
every string in the body before parsing. A value that ends in the mark was a string; and the body is
parsed as the first element of an array whose second, unmarked element it cannot have supplied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    expr,
    from_json,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import ArrayType

from daywatch.functions.clock import is_valid_time, strict_date
from daywatch.functions.numeric import finite
from daywatch.functions.sql import columns
from daywatch.schemas import ACTIVITY_FIELDS, STRING, schema

_STRING_SENTINEL = "_"
_CLOSING_QUOTE_PATTERN = r'\G([^"]*+"[^"\\]*+(?:\\.[^"\\]*+)*+)"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

_OBJECT_SCHEMA = schema(
    **{name + _STRING_SENTINEL: STRING for name in ACTIVITY_FIELDS}, closed=STRING
)
_ENVELOPE_SCHEMA = schema(items=ArrayType(_OBJECT_SCHEMA), error=STRING)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def _cast_field(name: str) -> Column:
    """The field's value, or null if it is absent, null or unfit."""
    raw = f"get(envelope.items, 0).{name}{_STRING_SENTINEL}"
    text = f"IF(endswith({raw}, '{_STRING_SENTINEL}'), left({raw}, length({raw}) - 1), NULL)"

    def spelt(pattern: str) -> str:
        return rf"regexp_extract({raw}, r'\A({pattern}){_STRING_SENTINEL}?\z')"

    match name:
        case "date":
            return strict_date(text)
        case "login_time":
            return when(is_valid_time(text), expr(text))
        case "data_transferred_mb":
            return finite(f"try_cast({spelt(_JSON_NUMBER_PATTERN)} AS DOUBLE)")
        case "usb_connected":
            return expr(f"try_cast({spelt('(?i:true|false|1|0)')} AS BOOLEAN)")
    return expr(text)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add `status`, the sorted `bad_fields` and the fourteen typed fields, which are null unless accepted.

    A `body` that is not exactly one JSON object is `malformed`. One with an absent, null or unfit
    field is `invalid`. The volume and the USB flag may be quoted; extra fields are ignored.
    """
    marked = regexp_replace("body", _CLOSING_QUOTE_PATTERN, f'$1{_STRING_SENTINEL}"')
    envelope = from_json(
        concat(lit('{"items":['), marked, lit(',{"closed":1}]}')),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    one_object = """(envelope.error IS NULL AND size(envelope.items) = 2
                     AND get(envelope.items, 0) IS NOT NULL AND get(envelope.items, 1).closed IS NOT NULL)"""
    unfit = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in sorted(ACTIVITY_FIELDS)
    )
    # The generator keeps later filters from parsing the body again for every field that they mention.
    return (
        requests.withColumn("envelope", explode(array(envelope)))
        .withColumns({name: _cast_field(name) for name in ACTIVITY_FIELDS})
        .withColumns(
            columns(
                bad_fields=f"IF({one_object}, array_compact(array({unfit})), array())"
            )
        )
        .withColumns(
            columns(
                status=f"IF({one_object}, IF(size(bad_fields) = 0, 'accepted', 'invalid'), 'malformed')"
            )
        )
        .selectExpr(
            *requests.columns,
            "status",
            "bad_fields",
            *(
                f"IF(status = 'accepted', {name}, NULL) AS {name}"
                for name in ACTIVITY_FIELDS
            ),
        )
    )
