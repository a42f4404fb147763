"""JSON request bodies as Spark VARIANT values: validity, shape, field access and
the truthiness rules of the account and scoring routes.

Parsing uses ``try_parse_json`` (JVM side, no Python), once per text into a staged
column. A duplicated key keeps its last value. The parser stops after the first
complete value, so a text is parsed as the first element of an array whose second
element is the text's own hash: only a text that is one whole value leaves both in place.

Each helper uses its input only once or twice: Catalyst may inline a staged column
into every use when it pushes filters down, and small expressions keep the generated
code compact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# First two letters of a VARIANT schema name -> JSON type. Every other schema read
# from JSON text is numeric (BIGINT, DECIMAL, DOUBLE).
_KINDS = {"OB": "object", "AR": "array", "VO": "null", "BO": "boolean", "ST": "string"}

# JSON texts of falsy values: null, "", false, [], {} and numeric zero.
_FALSY = r'^(null|""|false|\[\]|\{\}|-?0(\.0*)?([eE][+-]?[0-9]+)?)$'


def _kind_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in _KINDS.items() for x in kv])


def with_parsed(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: the VARIANT of JSON text column ``src``, or SQL null when the text
    is not exactly one JSON value, with white space around it or not."""
    raw, mark = f"{out}__raw", f"{out}__mark"
    df = df.withColumn(mark, F.sha2(F.col(src), 256)).withColumn(
        raw, F.try_parse_json(F.concat(F.lit("["), F.col(src), F.lit(',"'), F.col(mark), F.lit('"]'))))
    whole = (F.try_variant_get(F.col(raw), "$[1]", "string") == F.col(mark)) \
        & F.variant_get(F.col(raw), "$[2]", "variant").isNull()
    return df.withColumn(out, F.when(whole, F.variant_get(F.col(raw), "$[0]", "variant"))).drop(raw, mark)


def as_document(src: Column, array: str) -> Column:
    """A JSON text of any size as struct: ``d``, whose field ``array`` holds the elements of that
    array of the text's object, each a VARIANT, and ``whole``, null unless the text is exactly one
    JSON value. A VARIANT of the whole text could hold 128 MB only."""
    # As in with_parsed, only a text that is one value leaves what follows it in place.
    around = F.concat(F.lit('{"d":'), src, F.lit(',"whole":"'), F.sha2(src, 256), F.lit('"}'))
    found = F.from_json(around, f"d struct<{array} array<variant>>, whole string", {"maxStringLen": str((1 << 31) - 1)})
    return F.when(found["whole"] == F.sha2(src, 256), found)


def is_falsy_text(src: Column) -> Column:
    """Whether a valid JSON text is null, '', false, 0, [] or {}."""
    return src.rlike(r'^\s*(null|""|false|\[\s*\]|\{\s*\}|-?0(\.0*)?([eE][+-]?[0-9]+)?)\s*$')


def kind(v: Column) -> Column:
    """JSON type of a VARIANT: object, array, null, boolean, string or number; SQL
    null for a missing value."""
    prefix = F.substring(F.schema_of_variant(v), 1, 2)
    return F.when(prefix.isNotNull(), F.coalesce(F.element_at(_kind_map(), prefix), F.lit("number")))


def field(v: Column, name: str) -> Column:
    """The value of key ``name`` (a plain identifier) of an object VARIANT, matched
    exactly; SQL null when absent or when ``v`` is not an object."""
    return F.variant_get(v, f"$.{name}", "variant")


def truthy(x: Column) -> Column:
    """Truthiness of a JSON value: null, '', false, 0, [] and {} are false; a missing
    value (SQL null) is false."""
    return F.coalesce(~F.to_json(x).rlike(_FALSY), F.lit(False))


def text(x: Column) -> Column:
    """A JSON value as text: strings as themselves, other values as JSON text, null
    for a missing value or JSON null."""
    j = F.to_json(x)
    return F.when(j.startswith('"'), F.try_variant_get(x, "$", "string")).when(j != "null", j)


def is_int(x: Column) -> Column:
    """A JSON integer (not a float, string or boolean)."""
    return F.coalesce(F.schema_of_variant(x) == "BIGINT", F.lit(False))
