"""Strict parsing of JSON text."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON = {"allowSingleQuotes": "false"}

# Marks what this module puts around and into untrusted text. It is drawn afresh, so no text can hold it.
_SENTINEL = uuid.uuid4().hex[:16]

_END_OF_FRACTION_OR_SIGNED_NUMBER = r"[-+.eE]\d++\s*+[,}\]]"
_FRACTION_OR_SIGNED_NUMBER = r"[:,\[]\s*+(?:-|\d++[.eE])[-+.eE\d]++\s*+[,}\]]"
_UP_TO_NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-(?!\d))*+)(-?\d[-+.eE\d]*+)'
)
_DOUBLE_ESCAPED_SURROGATES = r"\\(\\uD[89AB]..)\\(\\uD[C-F]..)"


def parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse text that is one whole JSON object; anything else gives null.

    A missing or wrongly typed value nulls only its own field. On its own, ``from_json`` ignores
    whatever follows the first value, and returns the same struct of nulls for ``{}`` and for
    prose. So the text is parsed as the middle of three array elements, and both others must be seen.
    """
    is_struct = isinstance(schema, StructType)

    def if_whole(parsed: Column) -> Column:
        # The parser passes over nested syntax errors as over wrong types. Reading a flawed text
        # again without types tells which it was.
        untyped = F.from_json(
            parsed["flawed"], StructType().add("three", "string"), _STRICT_JSON
        )
        is_json = parsed["flawed"].isNull() | untyped["three"].isNotNull()
        three = parsed["three"]
        is_sealed = (F.array_size(three) == 3) & (
            F.concat(three[0]["_seal"], three[2]["_seal"]) == 2 * _SENTINEL
        )
        return F.when(
            is_sealed & is_json, three[1].dropFields("_seal") if is_struct else three[1]
        )

    seal = f'{{"_seal":"{_SENTINEL}"}}'
    element = (
        StructType([*schema, StructField("_seal", StringType())])
        if is_struct
        else schema
    )
    enclosed = F.from_json(
        F.concat(F.lit(f'{{"three":[{seal},'), text, F.lit(f",{seal}]}}")),
        StructType().add("three", ArrayType(element)).add("flawed", "string"),
        {**_STRICT_JSON, "columnNameOfCorruptRecord": "flawed"},
    )
    return _evaluate_once(enclosed, if_whole)


def parse_preserving_literals(
    text: Column, parse: Callable[[Column], Column], parsed_type: DataType
) -> Column:
    """``parse(text)``, with every number and escape that ends up in a text field spelt as it was written.

    ``from_json`` writes such values anew, which turns ``1.10`` into ``1.1`` and loses digits of long
    numbers. The few texts that hold any are parsed again with those literals sealed in strings,
    written out as JSON in which all text fields are plain strings, unsealed, and read back.
    ``parsed_type``, the type that ``parse`` returns, must have no numeric fields.
    """
    backslash = rf"{_SENTINEL}\\{_SENTINEL}"
    sealed = F.regexp_replace(
        text, _UP_TO_NEXT_NUMBER, f'$1"{_SENTINEL}<$2>{_SENTINEL}"'
    )
    sealed = _apply_replacements(
        sealed, {r"\\": 2 * backslash, r"\u": f"{backslash}u", r"\/": f"{backslash}/"}
    )
    # Inside nested JSON the seals have been escaped once more, and so is what replaces them.
    in_nested_json = {
        rf"\"{_SENTINEL}<": "",
        rf">{_SENTINEL}\"": "",
        rf"{_SENTINEL}\\\\{_SENTINEL}": r"\\",
    }
    in_plain_text = {f"{_SENTINEL}<": "", f">{_SENTINEL}": "", backslash: "\\"}

    def unsealed(both: Column) -> Column:
        written = F.regexp_replace(
            F.to_json(both[1]), _DOUBLE_ESCAPED_SURROGATES, "$1$2"
        )
        exact = F.from_json(
            _apply_replacements(written, in_nested_json | in_plain_text), parsed_type
        )
        return F.when(both[0].isNotNull(), F.coalesce(exact, both[0]))

    return _evaluate_once(
        F.transform(F.array(text, F.when(_may_be_reformatted(text), sealed)), parse),
        unsealed,
    )


def get_string_field(text: Column, key: str) -> Column:
    """The string that a JSON object holds under ``key``; null for values of any other type."""
    member = parse_object(text, StructType().add(key, VariantType()))[key]
    return F.when(F.schema_of_variant(member) == "STRING", member.cast("string"))


def _may_be_reformatted(text: Column) -> Column:
    """Whether there is an escape, a character beyond U+FFFF or a number that the parser may write differently."""
    has_escape = text.contains(r"\u") | text.contains(r"\/")
    has_wide_character = (F.octet_length(text) > F.length(text)) & text.rlike(
        r"[\x{10000}-\x{10FFFF}]"
    )
    # The first scan is the quicker one, but it also stops at versions in strings, such as "[client/2.2]".
    has_number = text.rlike(_END_OF_FRACTION_OR_SIGNED_NUMBER) & text.rlike(
        _FRACTION_OR_SIGNED_NUMBER
    )
    return has_escape | has_wide_character | has_number


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """As the argument of a lambda a value is computed once, and not at each place where it is used."""
    return F.transform(F.array(value), use)[0]


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
