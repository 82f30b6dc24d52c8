"""Strict JSON parsing that distinguishes absent fields, nulls, numbers and numeric strings.

`from_json` conflates these cases and accepts NaN and trailing text, so documents are
parsed as variants and each top-level field is extracted as a (type, text) struct.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"\A-?\d+(\.\d+)?\z"
_DIGITS = r"\A\d+\z"
# JSON escape sequences for the high and low halves of a surrogate pair.
_HIGH_SURROGATE = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW_SURROGATE = r"\\u[dD][c-fC-F]\p{XDigit}{2}"


def with_json_fields(
    df: DataFrame, json_col: str, names: Sequence[str] | None
) -> DataFrame:
    """Parse `json_col`, adding `is_json` and, for objects, `fields`. Never fails on invalid JSON.

    `fields` is a struct of the fields in `names`; other fields are ignored. If `names` is None,
    it is a map of all fields. Lone surrogates are replaced with U+FFFD.
    """
    # The parser stops after one value. To detect trailing text, wrap the input as [input, hash]:
    # the second element matches the hash only if the input is exactly one JSON value.
    sentinel = F.xxhash64(json_col)
    sanitised = _sanitise_lone_surrogates(F.col(json_col))
    wrapped = F.concat(
        F.lit("["), sanitised, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_json = F.try_variant_get("_document", "$[1]", "bigint").eqNullSafe(sentinel)
    is_object = F.col("is_json") & F.ltrim(
        F.col(json_col), F.lit(" \t\r\n")
    ).startswith("{")
    if names is None:
        values = "try_variant_get(_document, '$[0]', 'map<string,variant>')"
        fields = (
            f"transform_values(_values, (name, value) -> {_variant_entry_sql('value')})"
        )
    else:
        values = _struct_sql(
            {name: f"try_variant_get(_document, '$[0].{name}')" for name in names}
        )
        fields = _struct_sql(
            {name: _variant_entry_sql(f"_values.`{name}`") for name in names}
        )
    return (
        df.withColumn("_document", with_pushdown_barrier(F.try_parse_json(wrapped)))
        .withColumn("is_json", is_json)
        .withColumn("_values", with_pushdown_barrier(F.when(is_object, F.expr(values))))
        .withColumn(
            "fields",
            with_pushdown_barrier(F.when(F.isnotnull("_values"), F.expr(fields))),
        )
        .drop("_document", "_values")
    )


def _sanitise_lone_surrogates(text: Column) -> Column:
    """Replace lone surrogate escapes with U+FFFD.

    Spark stores each as '?', so keys that differ only in them would collide and corrupt the object.
    """
    # Rewrite escaped backslashes as Unicode escapes so that every backslash starts an escape.
    normalised = F.replace(text, F.lit(r"\\"), F.lit(r"\u005c"))
    pattern = (
        rf"{_HIGH_SURROGATE}(?!{_LOW_SURROGATE})|(?<!{_HIGH_SURROGATE}){_LOW_SURROGATE}"
    )
    return F.when(
        text.contains(r"\u"), F.regexp_replace(normalised, pattern, "�")
    ).otherwise(text)


def _variant_entry_sql(value: str) -> str:
    """Build SQL for the type and text of the variant `value`, without inferring nested schemas."""
    text = f"cast({value} AS string)"
    first_char = (
        f"if(ascii({text}) IN (ascii('['), ascii('{{')), left(to_json({value}), 1), '')"
    )
    nested_type = f"CASE {first_char} WHEN '[' THEN 'ARRAY' WHEN '{{' THEN 'OBJECT' END"
    return _struct_sql(
        {"type": f"coalesce({nested_type}, schema_of_variant({value}))", "text": text}
    )


def _struct_sql(fields: dict[str, str]) -> str:
    return f"struct({', '.join(f'{sql} AS `{name}`' for name, sql in fields.items())})"


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so predicate pushdown cannot duplicate it."""
    return F.explode(F.array(expr))


@dataclass(frozen=True, eq=False)
class JsonField:
    """Typed accessor for one entry of `fields`. Its predicates never evaluate to null."""

    entry: Column

    @classmethod
    def named(cls, name: str) -> JsonField:
        """Return the top-level field whose name exactly matches `name`."""
        return cls(F.col("fields")[name])

    @property
    def is_present(self) -> Column:
        return self.entry["type"].isNotNull()

    @property
    def is_null(self) -> Column:
        return self.entry["type"].eqNullSafe("VOID")

    @property
    def is_string(self) -> Column:
        return self.entry["type"].eqNullSafe("STRING")

    @property
    def is_integer(self) -> Column:
        """Whether the field is an integer literal that fits in 64 bits."""
        return self.entry["type"].eqNullSafe("BIGINT")

    @property
    def is_number(self) -> Column:
        base_type = F.substring_index(self.entry["type"], "(", 1)
        return base_type.isin("BIGINT", "DECIMAL", "DOUBLE").eqNullSafe(True)

    def json_type(self) -> Column:
        """Return the JSON type: absent, null, string, number, boolean, array or object."""
        return (
            F.when(~self.is_present, "absent")
            .when(self.is_string, "string")
            .when(self.is_number, "number")
            .when(self.is_null, "null")
            .when(self.entry["type"] == "BOOLEAN", "boolean")
            .when(self.entry["type"] == "ARRAY", "array")
            .otherwise("object")
        )

    def string(self, if_absent: str | None = None) -> Column:
        """Return the string value, `if_absent` if the field is missing, or null for other types."""
        value = F.when(self.is_string, self.entry["text"])
        return value if if_absent is None else value.when(~self.is_present, if_absent)

    def number(self) -> Column:
        """Cast a number or plain decimal string to double; return null otherwise."""
        text = self.entry["text"]
        return F.when(
            self.is_number | text.rlike(_PLAIN_DECIMAL), text.try_cast("double")
        )

    def integer(self) -> Column:
        """Cast an integer literal or digit string to bigint if it fits; return null otherwise."""
        text = self.entry["text"]
        is_integral = self.is_integer | (self.is_string & text.rlike(_DIGITS))
        return F.when(is_integral, text.try_cast("bigint"))
