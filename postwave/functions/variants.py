"""Typed reads of semi-structured JSON values held as Spark VARIANT.

JSON is parsed once with ``try_parse_json``; these helpers turn a variant
value into a SQL value only when its JSON type fits, so a boolean never
becomes 1.0 and a number never becomes text.  Each helper takes and returns
a Spark SQL expression string so that callers can use it inside lambdas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A decimal number in text: optional surrounding white space, sign, fraction
# and exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A whole number in text: optional surrounding white space and sign.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

_NUMBER_TYPES = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT')"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def jtype(v: str) -> str:
    """The JSON type of a variant as Spark names it ('STRING', 'BIGINT', 'OBJECT<..>', ...)."""
    return f"schema_of_variant({v})"


def is_number(v: str) -> str:
    return f"({jtype(v)} IN {_NUMBER_TYPES} OR {jtype(v)} LIKE 'DECIMAL%')"


def is_string(v: str) -> str:
    return f"({jtype(v)} = 'STRING')"


def text_to_double(s: str) -> str:
    """A text holding a decimal number as DOUBLE, else null."""
    return (f"CASE WHEN {s} RLIKE {_sql_literal(DECIMAL_TEXT)} "
            f"THEN try_cast(trim({s}) AS DOUBLE) END")


def text_to_bigint(s: str) -> str:
    """A text holding a whole number in the BIGINT range as BIGINT, else null."""
    return (f"CASE WHEN {s} RLIKE {_sql_literal(INTEGER_TEXT)} "
            f"THEN try_cast(trim({s}) AS BIGINT) END")


def as_string(v: str) -> str:
    """A JSON string as STRING (escapes resolved); any other type gives null."""
    return f"CASE WHEN {is_string(v)} THEN try_variant_get({v}, '$', 'string') END"


def as_boolean(v: str) -> str:
    return f"CASE WHEN {jtype(v)} = 'BOOLEAN' THEN try_variant_get({v}, '$', 'boolean') END"


def as_double(v: str) -> str:
    """A JSON number, or a string holding a decimal number, as DOUBLE."""
    text = f"try_variant_get({v}, '$', 'string')"
    return (f"CASE WHEN {is_number(v)} THEN try_variant_get({v}, '$', 'double') "
            f"WHEN {is_string(v)} THEN {text_to_double(text)} END")


def as_bigint(v: str) -> str:
    """A whole JSON number, or a string holding an integer, as BIGINT."""
    dec = f"try_variant_get({v}, '$', 'decimal(38,18)')"
    dbl = f"try_variant_get({v}, '$', 'double')"
    text = f"try_variant_get({v}, '$', 'string')"
    return (f"CASE WHEN {is_number(v)} THEN "
            f"CASE WHEN {dec} = floor({dec}) AND ({dec} <> 0 OR {dbl} = 0) "
            f"THEN try_cast({dec} AS BIGINT) END "
            f"WHEN {is_string(v)} THEN {text_to_bigint(text)} END")


def is_numeric_like(v: str) -> str:
    """True for a JSON number or a string holding a decimal number."""
    text = f"try_variant_get({v}, '$', 'string')"
    return (f"coalesce({is_number(v)} OR ({is_string(v)} AND "
            f"{text} RLIKE {_sql_literal(DECIMAL_TEXT)}), false)")


def field(v: str, key: str) -> str:
    """The variant at key of an object; SQL null when absent, variant null when JSON null."""
    return f"variant_get({v}, '$.{key}')"


def as_number(v: str) -> str:
    """A JSON number as DOUBLE; strings and every other type give null."""
    return f"CASE WHEN {is_number(v)} THEN try_variant_get({v}, '$', 'double') END"


CONVERTERS = {"double": as_double, "bigint": as_bigint, "boolean": as_boolean,
              "string": as_string, "number": as_number}


def read_typed(df: DataFrame, fields: list[tuple[str, str, str]], keep: list[str]) -> DataFrame:
    """Select ``keep`` plus typed fields read from variants, in two projections.

    ``fields`` is a list of (output name, variant SQL expression, kind), kind
    being 'double', 'bigint', 'boolean' or 'string'.  The variants are
    extracted once in the first projection; the second converts each one,
    so no path lookup is repeated inside a field's type checks.
    """
    staged = df.select(*keep, *[F.expr(expr).alias(f"_v_{name}") for name, expr, _ in fields])
    return staged.select(*keep, *[F.expr(CONVERTERS[kind](f"`_v_{name}`")).alias(name)
                                  for name, _, kind in fields])


_DUCK_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def duck_json_read(source: str, path: str, kind: str) -> str:
    """DuckDB expression reading ``path`` of JSON text ``source`` by the same typing rules.

    Used only to state expected results in SQL: a JSON number or a numeric
    string for 'double' (and 'number', numbers only), a whole number or an
    integer string for 'bigint', true/false for 'boolean', a JSON string for
    'string'; anything else is null.
    """
    p = f"'{path}'"
    t = f"json_type({source}, {p})"
    text = f"json_extract_string({source}, {p})"
    number = f"CAST(json_extract({source}, {p}) AS DOUBLE)"
    is_number = f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    if kind == "number":
        return f"CASE WHEN {is_number} THEN {number} END"
    if kind == "double":
        return (f"CASE WHEN {is_number} THEN {number} WHEN {t} = 'VARCHAR' AND "
                f"regexp_full_match({text}, '{DECIMAL_TEXT}') THEN "
                f"TRY_CAST(trim({text}, {_DUCK_WHITE_SPACE}) AS DOUBLE) END")
    if kind == "bigint":
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({source}, {p}) "
                f"AS BIGINT) WHEN {t} = 'DOUBLE' AND {number} = floor({number}) THEN "
                f"TRY_CAST({number} AS BIGINT) WHEN {t} = 'VARCHAR' AND "
                f"regexp_full_match({text}, '{INTEGER_TEXT}') THEN "
                f"TRY_CAST(trim({text}, {_DUCK_WHITE_SPACE}) AS BIGINT) END")
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST(json_extract({source}, {p}) AS BOOLEAN) END"
    return f"CASE WHEN {t} = 'VARCHAR' THEN {text} END"


def duck_numeric_like(source: str, path: str) -> str:
    """DuckDB: true for a JSON number or a string holding a decimal number at ``path``."""
    p = f"'{path}'"
    t = f"json_type({source}, {p})"
    return (f"coalesce({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR ({t} = 'VARCHAR' AND "
            f"regexp_full_match(json_extract_string({source}, {p}), '{DECIMAL_TEXT}')), false)")


END_MARK = "~end~"


def with_parsed_json(df: DataFrame, text: str, parsed: str) -> DataFrame:
    """Add ``parsed``: the VARIANT of a JSON text, or null when the text is not valid JSON.

    The parser stops after the first value, so the text is parsed inside an array with an end
    mark behind it; anything else after the value then shows.  Of repeated keys the last counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    framed = F.concat(F.lit("["), F.col(text), F.lit(f',"{END_MARK}"]'))
    return (df.withColumn("_framed", F.try_variant_get(
                F.try_parse_json(framed), "$", "array<variant>"))
            .withColumn(parsed, F.when(
                (F.size("_framed") == 2)
                & (F.try_variant_get(F.get("_framed", F.lit(1)), "$", "string") == END_MARK),
                F.get("_framed", F.lit(0))))
            .drop("_framed"))
