"""JSON message payloads: encoding rows, decoding them against the declared
transaction schema, and classifying payloads that break it.

Decoding is permissive and per field (Spark's ``from_json``): a wrongly typed
field becomes NULL while the others survive, and text that is not one JSON
object gives all fields NULL. Classification parses the payload once into a
VARIANT and reads the JSON type of every declared key with ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions._cols import as_col
from cardlake.schemas import TRANSACTION, TRANSACTION_COLUMNS

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def encode_json(columns=None) -> Column:
    """One JSON object per row holding ``columns``; NULL fields written as null."""
    cols = list(columns or TRANSACTION_COLUMNS)
    return F.to_json(F.struct(*[F.col(c) for c in cols]), _JSON_OPTIONS)


def payload_text(value) -> Column:
    """Message payload bytes as UTF-8 text."""
    return as_col(value).cast("string")


#: Standard JSON only: no single quotes, and no NaN or Infinity for numbers.
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def is_one_value(text) -> Column:
    """Whether text is a single JSON value. A parser stops after the first complete
    value, so the text must also be valid as an array's element and a field's value."""
    text = as_col(text)
    return (
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    )


def decode_payload(text) -> Column:
    """Struct of the eleven transaction fields decoded from JSON text; all of them are
    NULL unless the text is one complete JSON value."""
    text = as_col(text)
    return F.from_json(F.when(is_one_value(text), text).otherwise(F.when(text.isNotNull(), F.lit(""))), TRANSACTION, _STRICT)


def decoded_fields(struct_col: str = "payload") -> list[Column]:
    """The eleven decoded fields as top-level columns, in declared order."""
    return [F.col(f"{struct_col}.{name}").alias(name) for name in TRANSACTION_COLUMNS]


# JSON types (as schema_of_variant names them, without precision) each kind of
# declared field may hold; VOID is JSON null, allowed everywhere.
_ALLOWED_TYPES = {
    "text": ["STRING", "VOID"],
    "integer": ["BIGINT", "VOID"],
    "number": ["BIGINT", "DOUBLE", "DECIMAL", "FLOAT", "INT", "VOID"],
}


def _kind(field: T.StructField) -> str:
    if isinstance(field.dataType, T.StringType):
        return "text"
    if isinstance(field.dataType, T.IntegerType):
        return "integer"
    return "number"


def _base_type(type_name: Column) -> Column:
    """'DECIMAL(2,1)' -> 'DECIMAL'; object and array types keep their leading word."""
    return F.regexp_extract(type_name, r"^[A-Z]+", 0)


def json_key_types(value) -> Column:
    """Struct of the JSON type of each declared key's value (NULL when the key is
    absent, 'VOID' for JSON null), or NULL unless the payload is valid UTF-8
    text holding one JSON object. The payload is parsed once into a VARIANT;
    keys are matched case-sensitively."""
    value = as_col(value)
    text = payload_text(value)
    parsed = F.try_parse_json(text)
    is_object = F.coalesce(
        F.schema_of_variant(parsed).startswith("OBJECT") & is_one_value(text), F.lit(False)
    )
    types = F.struct(
        *[
            _base_type(F.schema_of_variant(F.try_variant_get(parsed, f"$.{f.name}", "variant"))).alias(f.name)
            for f in TRANSACTION.fields
        ]
    )
    return F.when(F.is_valid_utf8(value) & is_object, types)


def payload_fault(value, key_types) -> Column:
    """First way a payload breaks the declared schema, or NULL if it does not.

    ``key_types`` is :func:`json_key_types` of the payload, computed in an
    earlier projection.

    'null_value'      the payload is NULL
    'not_json_object' not UTF-8 text holding one complete JSON object
    'missing_field'   a declared key is absent (keys are case-sensitive)
    'wrong_type'      a declared key holds a value of the wrong JSON type;
                      JSON null is allowed for every field
    """
    value, key_types = as_col(value), as_col(key_types)
    missing = F.lit(False)
    wrong = F.lit(False)
    for field in TRANSACTION.fields:
        type_name = key_types[field.name]
        missing = missing | type_name.isNull()
        wrong = wrong | ~type_name.isin(_ALLOWED_TYPES[_kind(field)])
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(key_types.isNull(), F.lit("not_json_object"))
        .when(missing, F.lit("missing_field"))
        .when(wrong, F.lit("wrong_type"))
    )
