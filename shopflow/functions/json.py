"""JSON column expressions over Spark's variant type.

``try_parse_json`` reads the first complete JSON value of a text and ignores whatever
follows it, so ``{"a":1} junk`` would pass.  :func:`strict_json` closes that gap without
leaving the JVM: it parses ``[text,<check>]`` where ``<check>`` is a hash of the text.  The
wrapper only parses into a two-element array ending in that number when the text was exactly
one JSON value; trailing tokens either break the array, close it early or shift the check
number out of its place.  All accessors below read through the wrapper's ``$[0]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def strict_json(text: Column) -> Column:
    """Variant ``[value, check]`` when ``text`` is exactly one JSON value, else null.

    Duplicate object keys fail too, since ``try_parse_json`` rejects them.
    """
    check = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]")))
    complete = ((F.try_variant_get(wrapped, "$[1]", "bigint") == check)
                & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(complete, wrapped)


def with_parsed(df, text: Column, name: str):
    """``df`` plus a column ``name`` holding :func:`strict_json` of ``text``, computed once.

    The parse sits in a one-row generator.  Filters on columns derived from it then stay
    above the generator instead of being pushed below it with the parse inlined, which
    would parse each text again for every predicate that reads it.

    The parse is a column before it enters the generator.  Spark takes a generator's output to be as
    large as its input: a wide column that first appears there makes all that is selected from it look many
    times smaller than it is, and joins would send large tables to every executor.
    """
    parsed = df.withColumn("_parsed", strict_json(text))
    return parsed.select(*[F.col(f"`{c}`") for c in df.columns], F.inline(F.array(F.struct(F.col("_parsed").alias(name)))))


def starts_object(text: Column) -> Column:
    """True when the first non-whitespace character is ``{``.

    For a text that :func:`strict_json` accepted this is exactly "the value is an object",
    without building the schema of the whole document.
    """
    return F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{"))


def _path(path: str) -> str:
    return "$[0]" + (path if path.startswith((".", "[")) or not path else "." + path)


def node(doc: Column, path: str = "") -> Column:
    """The variant at ``path`` of the wrapped value; SQL null when absent."""
    return F.try_variant_get(doc, _path(path), "variant")


def text(doc: Column, path: str) -> Column:
    """The value at ``path`` as text: strings as they are, other values as JSON text."""
    return F.try_variant_get(doc, _path(path), "string")


def type_name(value: Column) -> Column:
    """Spark's name for the JSON type of a variant value (``STRING``, ``BIGINT``, ``OBJECT<..>``)."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return F.coalesce(F.startswith(type_name(value), F.lit("OBJECT")), F.lit(False))


def integer(value: Column) -> Column:
    """The value as BIGINT when it is a JSON integer, else null (strings do not count)."""
    return F.when(type_name(value).isin(*INTEGER_TYPES),
                  F.try_variant_get(value, "$", "bigint"))


def integer_or_digits(value: Column) -> Column:
    """A JSON integer, or a string of ASCII digits that fits a BIGINT; else null."""
    as_text = F.try_variant_get(value, "$", "string")
    digits = F.when((type_name(value) == "STRING") & F.regexp_like(as_text, F.lit(r"^[0-9]+\z")),
                    as_text.try_cast("bigint"))
    return F.coalesce(integer(value), digits)


def text_map(doc: Column) -> Column:
    """The wrapped object as ``map<string,string>``.

    Strings stay as they are, integers become digits, other numbers the text of the same
    numeric value (``10.50`` gives ``10.5``), nested values their JSON text, JSON null a null.
    Going through variant keeps every digit of large decimals, which a direct
    ``from_json`` to a string map would round through a double.
    """
    return F.try_variant_get(doc, "$[0]", "map<string,string>")


def texts_of(fields: Column) -> Column:
    """A map of variants as texts; unlike :func:`text_map` it keeps ``33.0`` apart from ``33``."""
    def value_text(_, value: Column) -> Column:
        found = F.try_variant_get(value, "$", "string")
        whole = F.startswith(type_name(value), F.lit("DECIMAL")) & ~F.contains(found, F.lit("."))
        return F.when(whole, F.concat(found, F.lit(".0"))).otherwise(found)
    return F.transform_values(fields, value_text)
