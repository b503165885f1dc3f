"""Decoding of broker envelopes whose value is a UTF-8 JSON transaction.

The payload is parsed once with ``from_json`` into a struct of VARIANT fields.
A variant keeps the JSON kind of each value (text, integer, decimal, double,
null), so one parse serves the strict decoder, the lenient coercion and the
corrupt-record detection, all on the JVM side.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.schemas import FIELD_KINDS, TXN_FIELDS

METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
JAVA_METHOD_LIMIT = "65535"  # Spark's default: the largest method that Java allows
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# JSON text accepted as a number by lenient coercion.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def compile_large_decoders(spark: SparkSession) -> None:
    """Let Spark split the decoding of a payload into methods that the JVM compiles, unless the session chose a limit.

    Spark puts a whole stage's expressions into a few methods, and HotSpot
    interprets those above 8,000 bytes of bytecode for good. Above this limit
    Spark generates code for each projection instead, in small methods.
    """
    if spark.conf.get(METHOD_LIMIT_CONF) == JAVA_METHOD_LIMIT:
        spark.conf.set(METHOD_LIMIT_CONF, "8000")


def payload_schema(extra_fields=()) -> T.StructType:
    fields = [T.StructField(name, T.VariantType()) for name in list(TXN_FIELDS) + list(extra_fields)]
    return T.StructType(fields)


def parsed_payload(value: Column, extra_fields=()) -> Column:
    """Struct of variant fields parsed from a binary JSON payload; null unless it is one JSON object.

    The parser stops at the end of a value and ignores what follows it. Between
    the start of an array and a last element, there is room for one value only
    (see :func:`_closes_its_array`).
    """
    elements = F.from_json(_before_last(value, "{}"), T.ArrayType(payload_schema(extra_fields)), {"allowSingleQuotes": "false"})
    is_object = F.rtrim(value.cast("string"), F.lit(" \t\r\n")).endswith("}")
    # As an index, the condition shares its parse with the value; around the value it would parse again.
    return F.get(elements, F.when(is_object & (F.size(elements) == 2) & ~_closes_its_array(value), F.lit(0)))


def _before_last(value: Column, last: str) -> Column:
    return F.concat(F.lit("["), value.cast("string"), F.lit(f",{last}]"))


def _variant(value: Column, path: str) -> Column:
    return F.call_function("try_variant_get", value, F.lit(path), F.lit("variant"))


def _closes_its_array(value: Column) -> Column:
    """Whether a text ends an array that it is put into, by a bracket of its own after a value and a comma.

    The array then has two elements, however many it is given. Only texts with such a bracket are parsed for it.
    """
    text = value.cast("string")
    has_bracket = text.contains("]")
    alone = F.call_function("try_parse_json", F.when(has_bracket, F.concat(F.lit("[["), text, F.lit("],0]"))))
    return has_bracket & (_variant(alone, "$[0][0]").isNull() | _variant(alone, "$[0][1]").isNotNull() | _variant(alone, "$[1]").isNull())


def payload_problem(value: Column, parsed: Column) -> Column:
    """Kind of damage of a payload, or null when it is a readable JSON object.

    The first that applies: null value, empty value, not utf-8, not json,
    not an object. ``parsed`` should be a column reference to the parsed
    struct, so that the parse runs once per row.
    """
    text = value.cast("string")
    return (
        F.when(value.isNull(), F.lit("null value"))
        .when(F.octet_length(value) == 0, F.lit("empty value"))
        .when(~_is_valid_utf8(text), F.lit("not utf-8"))
        .when(
            parsed.isNull(),
            F.when(_is_json(value), F.lit("not an object")).otherwise(F.lit("not json")),
        )
    )


def _is_valid_utf8(text: Column) -> Column:
    return F.call_function("is_valid_utf8", text)


def _is_json(value: Column) -> Column:
    """Whether the text is one JSON value and nothing else."""
    elements = F.call_function("try_parse_json", _before_last(value, "0"))
    return _variant(elements, "$[1]").isNotNull() & _variant(elements, "$[2]").isNull() & ~_closes_its_array(value)


def field_kind(v: Column) -> Column:
    """JSON kind of a variant value: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'VOID', ...

    Null when the field is absent.
    """
    return F.call_function("schema_of_variant", v)


def _variant_get(v: Column, type_name: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit(type_name))


def _is_integer_kind(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS)


def _is_number_kind(kind: Column) -> Column:
    return _is_integer_kind(kind) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def strict_value(v: Column, kind: Column, kind_name: str) -> Column:
    """Value of a field when its JSON kind matches the declared kind, else null."""
    if kind_name == "text":
        return F.when(kind == "STRING", _variant_get(v, "string"))
    if kind_name == "integer":
        return F.when(_is_integer_kind(kind), _variant_get(v, "bigint"))
    return F.when(_is_number_kind(kind), _variant_get(v, "double"))


def lenient_value(v: Column, kind: Column, kind_name: str) -> Column:
    """Value coerced leniently: numbers given as decimal text, whole fractions for integers."""
    if kind_name == "text":
        return F.when(kind == "STRING", _variant_get(v, "string"))
    text = _variant_get(v, "string")
    numeric_text = (kind == "STRING") & text.rlike(_DECIMAL_TEXT)
    if kind_name == "double":
        return F.when(_is_number_kind(kind), _variant_get(v, "double")).when(
            numeric_text, text.try_cast("double")
        )
    as_decimal = F.when(_is_number_kind(kind) & ~_is_integer_kind(kind), _variant_get(v, "decimal(38,18)")).when(
        numeric_text, text.try_cast("decimal(38,18)")
    )
    # A whole value has no fractional part; try_cast leaves out-of-range values null.
    whole = F.when(as_decimal == F.floor(as_decimal), as_decimal.try_cast("bigint"))
    return F.when(_is_integer_kind(kind), _variant_get(v, "bigint")).otherwise(whole)


def decode_envelopes(envelopes: DataFrame, lenient: bool = False, extra_text_fields=(), keep=()) -> DataFrame:
    """Flatten each envelope's payload into the eight transaction fields.

    Keeps topic, partition, offset and the broker time (as ``broker_time``).
    Adds ``is_corrupt`` and, in lenient mode, the internal columns
    ``_wrong_<field>`` (a present value of the wrong type) used by validation.
    Corrupt payloads give null fields. Envelope columns named in ``keep`` are
    carried through unchanged.

    The work is staged in projections (parse, then JSON kinds, then values)
    so that each expensive expression is evaluated once per row.
    """
    compile_large_decoders(envelopes.sparkSession)
    names = list(TXN_FIELDS) + list(extra_text_fields)
    kinds = dict(FIELD_KINDS)
    kinds.update({name: "text" for name in extra_text_fields})
    parsed = envelopes.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        "value",
        parsed_payload(F.col("value"), extra_text_fields).alias("_p"),
        *keep,
    )
    typed = parsed.select(
        "topic",
        "partition",
        "offset",
        "broker_time",
        payload_problem(F.col("value"), F.col("_p")).isNotNull().alias("is_corrupt"),
        *[F.col("_p").getField(n).alias("_v_" + n) for n in names],
        *keep,
    ).select(
        "topic",
        "partition",
        "offset",
        "broker_time",
        "is_corrupt",
        *[F.col("_v_" + n) for n in names],
        *[field_kind(F.col("_v_" + n)).alias("_k_" + n) for n in names],
        *keep,
    )
    value_of = lenient_value if lenient else strict_value
    cols = [F.col("topic"), F.col("partition"), F.col("offset"), F.col("broker_time")]
    for n in names:
        cols.append(
            F.when(~F.col("is_corrupt"), value_of(F.col("_v_" + n), F.col("_k_" + n), kinds[n])).alias(n)
        )
    cols.append(F.col("is_corrupt"))
    present = []
    if lenient:
        present = [
            (~F.col("is_corrupt") & F.col("_k_" + n).isNotNull() & (F.col("_k_" + n) != "VOID")).alias("_present_" + n)
            for n in names
        ]
    decoded = typed.select(*cols, *present, *keep)
    if not lenient:
        return decoded
    wrong = [(F.col("_present_" + n) & F.col(n).isNull()).alias("_wrong_" + n) for n in names]
    return decoded.select(
        "topic", "partition", "offset", "broker_time", *names, "is_corrupt", *wrong, *keep
    )
