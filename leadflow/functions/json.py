"""Strict JSON reading on top of the VARIANT type.

``try_parse_json`` rejects single quotes, NaN, comments and trailing commas,
but ignores text after the first value. A text is accepted only if it parses both
as the one element of an array and as the value of an object's field: text after
the value, even if it closes one of the two wrappers, breaks the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_json(text: Column) -> Column:
    """The single JSON value in ``text`` as a VARIANT, or null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    # The element is taken inside a lambda so ``items`` is evaluated once.
    return F.get(F.transform(F.array(items),
                             lambda a: F.when((F.array_size(a) == 1) & in_object.isNotNull(),
                                              F.get(a, 0))), 0)


_TYPE_NAMES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string",
               "BOOLEAN": "boolean", "VOID": "null", "BIGINT": "number", "INT": "number",
               "SMALLINT": "number", "TINYINT": "number", "DECIMAL": "number",
               "DOUBLE": "number", "FLOAT": "number"}


def vtype(v: Column) -> Column:
    """Coarse JSON type of a VARIANT: object, array, string, number, boolean, null.

    ``v`` is referenced once, so nesting this inside other expressions keeps
    the plan linear in size.
    """
    names = F.create_map(*[F.lit(x) for kv in _TYPE_NAMES.items() for x in kv])
    head = F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)
    return F.try_element_at(names, head)


def field(v: Column, name: str) -> Column:
    """``v[name]`` as a VARIANT; SQL null when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def json_text(v: Column) -> Column:
    """The value as JSON text (numbers as written out, strings quoted)."""
    return F.to_json(v)


def is_truthy(v: Column) -> Column:
    """Python truthiness of a decoded JSON value (null, '', 0, false, [], {} are false)."""
    t = vtype(v)
    return (F.when(t.isNull() | (t == "null"), False)
            .when(t == "string", F.length(as_string(v)) > 0)
            .when(t == "boolean", F.try_variant_get(v, "$", "boolean"))
            .when(t == "number", F.try_variant_get(v, "$", "double") != 0)
            .when(t == "array", F.array_size(F.try_variant_get(v, "$", "array<variant>")) > 0)
            .otherwise(F.size(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))) > 0))


def number_text(v: Column, text: Column, name: str) -> Column:
    """The number ``v`` as the JSON ``text`` writes it for field ``name``: 85.0 and 1e2 stay as they are."""
    written = F.regexp_extract_all(text, F.lit(rf'(?<!\\)"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    value = F.try_variant_get(v, "$", "double")
    same = F.filter(written, lambda w: w.try_cast("double") == value)
    return F.coalesce(F.try_element_at(same, F.lit(-1)), json_text(v))


def _quoted(s: Column) -> Column:
    """A text as Python writes it in quotes."""
    escaped = F.replace(F.replace(F.replace(F.replace(s, F.lit("\\"), F.lit("\\\\")),
                                            F.lit("\n"), F.lit("\\n")),
                                  F.lit("\r"), F.lit("\\r")), F.lit("\t"), F.lit("\\t"))
    control = r"[\x00-\x1F\x7F-\xA0\xAD]"
    in_hex = F.array_join(F.transform(F.split(escaped, ""), lambda c: F.when(
        c.rlike(control), F.concat(F.lit("\\x"), F.lower(F.lpad(F.hex(F.ascii(c)), 2, "0")))).otherwise(c)), "")
    shown = F.when(escaped.rlike(control), in_hex).otherwise(escaped)
    return F.when(s.contains("'") & ~s.contains('"'), F.concat(F.lit('"'), shown, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(shown, F.lit("'"), F.lit("\\'")), F.lit("'")))


def py_repr_text(v: Column) -> Column:
    """Python ``repr`` of a decoded JSON value, as used in error messages.

    Lists and objects are their JSON text with each string and each stretch between strings rewritten.
    """
    t = vtype(v)
    parts = F.regexp_extract_all(json_text(v), F.lit(r'"(?:[^"\\]|\\.)*"|[^"]+'), F.lit(0))

    def rewritten(part: Column) -> Column:
        between = part
        for old, new in ((",", ", "), (":", ": "), ("true", "True"), ("false", "False"), ("null", "None")):
            between = F.replace(between, F.lit(old), F.lit(new))
        return F.when(part.startswith('"'), _quoted(as_string(F.try_parse_json(part)))).otherwise(between)

    return (F.when(t.isNull() | (t == "null"), F.lit("None"))
            .when(t == "string", _quoted(as_string(v)))
            .when(t == "boolean", F.when(F.try_variant_get(v, "$", "boolean"), "True").otherwise("False"))
            .when(t == "number", json_text(v))
            .otherwise(F.array_join(F.transform(parts, rewritten), "")))


def py_str_text(v: Column) -> Column:
    """Python ``str`` of a decoded JSON value (strings as is, null as 'None')."""
    t = vtype(v)
    return (F.when(t == "string", as_string(v))
            .when(t == "null", F.lit("None"))
            .when(t == "boolean", F.when(F.try_variant_get(v, "$", "boolean"), "True").otherwise("False"))
            .otherwise(json_text(v)))
