"""Reading one landed JSON record: a small tokenizer plus typing rules as column expressions.

Landed values must be reported exactly as written (``7.0`` stays ``7.0``), which Spark's JSON
functions do not guarantee: they re-render floating-point numbers. The tokenizer therefore runs
Python's ``json`` module on Arrow batches and returns, per expected
key, the value's text and its JSON kind. Every rule after that (integers, timestamps, lengths,
required keys) is a built-in Spark expression.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from decimal import Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _make_tokenizer(fields: tuple[str, ...]):
    """Build the batch tokenizer as a closure, so executors need only ``json`` and ``pyarrow``."""

    class Number(str):
        """The text of a JSON number, kept exactly as written."""

    def reject_constant(name):
        raise ValueError(f"not JSON: {name}")

    def render(value):
        if isinstance(value, Number):
            return str(value)
        if isinstance(value, dict):
            return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + render(v) for k, v in value.items()) + "}"
        if isinstance(value, list):
            return "[" + ",".join(render(v) for v in value) + "]"
        return json.dumps(value, ensure_ascii=False)

    def whole(text):
        return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

    class Boolean(str):
        """The text of true or false."""

    class Object(str):
        """The text of a nested object."""

    class Array(str):
        """The text of a nested array."""

    absent, expected, plain = object(), frozenset(fields), {str, Number, type(None)}
    kinds_of = {str: "string", Number: "number", type(None): "null", Boolean: "boolean", Object: "object", Array: "array", object: None}

    def as_text(value):
        if type(value) in plain:
            return value
        return {bool: Boolean, dict: Object, list: Array}[type(value)](render(value))

    def tokenize_docs(docs: pa.Array) -> pa.Array:
        """Tokenize a batch of record texts; a record parses only if it is one JSON object.

        Objects nested too deeply for the parser count as malformed. Half of a surrogate pair, which
        JSON can escape but no text can hold, becomes the replacement character.
        """
        decode = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=reject_constant).decode
        records, others = [], []
        for doc in docs.to_numpy(zero_copy_only=False).tolist():
            record, more = {}, None
            if doc is not None:
                try:
                    obj = decode(doc)
                    if type(obj) is dict:
                        if not plain.issuperset(map(type, obj.values())):
                            obj = {k: as_text(v) if k in expected else None for k, v in obj.items()}
                        record, more = obj, [] if obj.keys() <= expected else [k for k in obj if k not in expected]
                except (ValueError, RecursionError):
                    pass
            if more is not None and "\\u" in doc:  # only an escape can stand for half of a pair
                record = {k: None if v is None else type(v)(whole(v)) for k, v in record.items()}
                more = [whole(k) for k in more]
            records.append(record)
            others.append(more)
        out = {"parsed": pa.array([more is not None for more in others], pa.bool_()), "others": pa.array(others, pa.list_(pa.string()))}
        for f in fields:
            values = [record.get(f, absent) for record in records]
            out[f] = pa.array([None if v is absent else v for v in values], pa.string())
            out[f"{f}__kind"] = pa.array([kinds_of[type(v)] for v in values], pa.string())
        return pa.StructArray.from_arrays(list(out.values()), list(out))

    return tokenize_docs


def tokenize_schema(fields: tuple[str, ...]) -> T.StructType:
    """``parsed``, the keys that are not among ``fields`` as ``others``, and the text and kind of each field (null: no such key)."""
    cols = [T.StructField("parsed", T.BooleanType()), T.StructField("others", T.ArrayType(T.StringType()))]
    for f in fields:
        cols.append(T.StructField(f, T.StringType()))
        cols.append(T.StructField(f"{f}__kind", T.StringType()))
    return T.StructType(cols)


def tokenize(doc: Column, fields: tuple[str, ...]) -> Column:
    """Column of ``tokenize_schema(fields)`` for a column of record texts."""
    batch = _make_tokenizer(tuple(fields))
    return F.arrow_udf(batch, tokenize_schema(tuple(fields)))(doc)


def _make_layout_reader():
    """Build the batch function as a closure, for the same reason as the tokenizer."""
    kinds = {str: "string", int: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}

    def reject_constant(name):
        raise ValueError(f"not JSON: {name}")

    def layout_of(doc):
        try:
            # Only the kind matters, so numbers of any size are read as zero.
            obj = json.loads(doc, parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=reject_constant)
        except (TypeError, ValueError, RecursionError):
            return None
        if not isinstance(obj, dict):
            return None
        return sorted(f"{k}:{kinds[type(v)]}".encode("utf-16", "surrogatepass").decode("utf-16", "replace") for k, v in obj.items())

    def read_layouts(docs: pd.Series) -> pd.Series:
        return pd.Series([layout_of(doc) for doc in docs], dtype=object)

    return read_layouts


def layout(doc: Column) -> Column:
    """Sorted ``key:kind`` of a record's top-level keys; null unless the text is one JSON object."""
    return F.pandas_udf(_make_layout_reader(), T.ArrayType(T.StringType()))(doc)


MEMBERS = "array<struct<key: string, kind: string, text: string, whole: long>>"


def _make_member_reader():
    """Build the batch function as a closure, for the same reason as the tokenizer."""
    lowest, highest, spaces = -(2**63), 2**63 - 1, " \t\n\r"

    class Number(str):
        """The text of a JSON number, kept exactly as written."""

    def reject_constant(name):
        raise ValueError(f"not JSON: {name}")

    kinds = {Number: "number", str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    nested = {dict, list}

    def whole_value(text):
        if len(text) < 19 and text.lstrip("-").isdigit():
            return int(text)
        try:
            value = Decimal(text)
        except ArithmeticError:  # an exponent beyond what decimals hold
            return None
        return int(value) if lowest <= value <= highest and value == value.to_integral_value() else None

    def plain(text):
        return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

    def plain_members(decoder, doc):
        """The values by key, if the text is an object without nested values and without escapes, which could make two keys alike."""
        if "\\u" in doc:
            return None
        try:
            obj = decoder.decode(doc)
        except (ValueError, RecursionError):
            return None
        return obj if type(obj) is dict and nested.isdisjoint(map(type, obj.values())) else None

    def members_as_written(decoder, doc):
        def past_spaces(at):
            while doc[at] in spaces:
                at += 1
            return at

        found = {}
        at = past_spaces(0)
        if doc[at] != "{":
            return None
        at = past_spaces(at + 1)
        while doc[at] != "}" or found:
            if doc[at] != '"':
                return None
            key, at = decoder.raw_decode(doc, at)
            at = past_spaces(at)
            if doc[at] != ":":
                return None
            at = past_spaces(at + 1)
            value, end = decoder.raw_decode(doc, at)
            kind = kinds[type(value)]
            text = None if kind == "null" else plain(value if kind == "string" else doc[at:end])
            found[plain(key)] = kind, text
            at = past_spaces(end)
            if doc[at] == "}":
                break
            if doc[at] != ",":
                return None
            at = past_spaces(at + 1)
        return None if doc[at + 1:].strip(spaces) else found

    def read_members(docs: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=reject_constant)
        keys, found_kinds, texts, wholes, ends, broken = [], [], [], [], [0], []
        for doc in docs.to_numpy(zero_copy_only=False).tolist():
            own = None
            try:
                own = plain_members(decoder, doc)
                if own is not None:
                    own_kinds = [kinds[type(v)] for v in own.values()]
                    own_texts = [("true" if v else "false") if type(v) is bool else v for v in own.values()]
                else:
                    own = members_as_written(decoder, doc)
                    own_kinds, own_texts = zip(*own.values()) if own else ((), ())
                own_wholes = [whole_value(text) if kind == "number" else None for kind, text in zip(own_kinds, own_texts)]
            except (TypeError, ValueError, IndexError, ArithmeticError, RecursionError):
                own = None
            if own is not None:
                keys.extend(own)
                found_kinds.extend(own_kinds)
                texts.extend(own_texts)
                wholes.extend(own_wholes)
            ends.append(len(keys))
            broken.append(own is None)
        columns = keys, found_kinds, texts, wholes
        types = {"key": pa.string(), "kind": pa.string(), "text": pa.string(), "whole": pa.int64()}
        values = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=pa.array(broken, pa.bool_()))

    return read_members


def members(doc: Column) -> Column:
    """Every top-level key of a record with its value; null unless the text is one JSON object.

    A repeated key has its last value. ``text`` is the content of a string and otherwise the value as
    written, null for null. ``whole`` is the value of a number that is whole and fits 64 bits, as 7.0 does.
    """
    return F.arrow_udf(_make_member_reader(), MEMBERS)(doc)


# --- typing rules -----------------------------------------------------------------------------

# A JSON string holding a decimal number: optional sign, digits, optional fraction. ``\z`` is the very end of
# the text; ``$`` would let a final line break pass.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# One that a decimal holds whatever its digits are.
SHORT_DECIMAL = r"^[+-]?[0-9]{1,30}(\.[0-9]{1,30})?\z"
# The parts of any accepted number: sign, digits before and after the point, exponent.
NUMBER_PARTS = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
# A timestamp as landed: date, then optionally 'T' or a space and a time with an optional 1-6
# digit fraction and an optional 'Z' or +-HH:MM offset (the offset is dropped, not applied).
TIMESTAMP_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\z"

# Longest whole part, without leading zeros, that can fit 64 bits.
_LONG_DIGITS = 19


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _rounded(text: Column) -> Column:
    """The whole number nearest to a number of any length and exponent, as a decimal; null beyond 19 digits."""

    def of_parts(p: Column) -> Column:
        digits = F.concat(p["whole"], p["fraction"])
        shift = F.when(p["power"] == "", F.lit(0)).otherwise(F.coalesce(
            p["power"].try_cast("int"), F.when(p["power"].startswith("-"), F.lit(-(10**9))).otherwise(F.lit(10**9)))).cast("long")
        telling = F.ltrim(digits, F.lit("0"))
        # How many of the telling digits stand before the decimal point.
        point = F.length(p["whole"]) + shift - (F.length(digits) - F.length(telling))
        return _bound(F.struct(p["sign"].alias("sign"), telling.alias("telling"), point.alias("point")), of_digits)

    def of_digits(d: Column) -> Column:
        near = d["point"].between(0, _LONG_DIGITS)
        places = F.when(near, d["point"]).otherwise(0).cast("int")
        size = F.concat(F.lit("0"), F.rpad(F.substring(d["telling"], F.lit(1), places), places, "0")).cast("decimal(38,0)")
        up = near & (F.substring(d["telling"], places + 1, F.lit(1)) >= "5")
        rounded = (size + up.cast("int")) * F.when(d["sign"] == "-", F.lit(-1)).otherwise(F.lit(1))
        return F.when((d["telling"] != "") & (d["point"] > _LONG_DIGITS), F.lit(None)).otherwise(rounded).cast("decimal(38,0)")

    parts = [F.regexp_extract(text, NUMBER_PARTS, i).alias(name) for i, name in enumerate(("sign", "whole", "fraction", "power"), 1)]
    return _bound(F.struct(*parts), of_parts)


def integer_value(text: Column, kind: Column) -> Column:
    """The 64-bit integer a landed value denotes, rounded half away from zero; null if none.

    Accepted: any JSON number, or a JSON string of a decimal number. The value must fit a signed
    64-bit integer after rounding. It is decided from the digits as written, however many there are.

    Short numbers without an exponent, which is nearly all of them, are rounded by a cast. The expression stays small,
    so that Spark can compile queries that use it for several fields.
    """
    number = (F.when(~kind.isin("number", "string"), F.lit(None))
              .when(text.rlike(SHORT_DECIMAL), text.try_cast("decimal(38,0)"))
              .when((kind == "number") | text.rlike(DECIMAL_TEXT), _rounded(text)))
    return number.try_cast("long")


def timestamp_value(text: Column, kind: Column) -> Column:
    """The wall-clock timestamp a landed string names (offset dropped); null if none."""
    # In a text of this form, date and time have fixed places, so only a fraction is searched for.
    time = F.when(F.length(text) == 10, F.lit("00:00:00")).otherwise(F.substring(text, 12, 8))
    frac = F.when(text.contains("."), F.regexp_extract(text, TIMESTAMP_TEXT, 3)).otherwise("")
    normal = F.concat(F.substring(text, 1, 10), F.lit(" "), time, frac)
    return F.when((kind == "string") & text.rlike(TIMESTAMP_TEXT), normal.try_cast("timestamp_ntz"))


def text_value(text: Column, kind: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(kind == "string", text)


def cut_name(name: Column, limit: int = 50) -> Column:
    """A name cut to ``limit`` code points when only trailing spaces lie beyond them."""
    return F.when((F.length(name) > limit) & (F.length(F.rtrim(name)) <= limit),
                  F.substring(name, 1, limit)).otherwise(name)
