"""Decoding and encoding of topic payloads as Spark column expressions.

Producers send UTF-8 JSON.  The service accepts a payload only when it reads
as one of its record types:

* trade (purchase or sale): an object with keys ``ticker`` and ``qty`` only,
  ``qty`` an object with key ``value`` only, or a bare number standing for it;
* request: an object with key ``ticker`` only, or a bare JSON string naming
  the instrument.

Only the first JSON value of a payload counts; text after it is ignored.
A repeated key keeps its last occurrence.  A payload that does not read
(null, empty, invalid UTF-8, malformed, single-quoted, wrong shape, unknown
key, quantity beyond 64 bits) decodes to an unreadable record instead of
failing the job.

Everything here is built from Spark's own JSON and variant functions, so
decoding runs inside the JVM with whole-stage code generation; no Python runs
per row.  The variant parser keeps the last of repeated keys only with
``spark.sql.variant.allowDuplicateKeys`` set, which
:func:`ledgerline.session.apply_required_conf` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names (as printed by schema_of_variant) that are JSON numbers.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
# A quantity written as text must hold a whole number, optionally signed.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Text that stands for a missing quantity.
_NULL_TEXT = r"^\s*(?:null)?\s*$"

# Payloads in the producers' usual form, with or without blanks between their
# parts, which decode without a JSON parser: a ticker of printable ASCII with no
# quote or backslash (so no escapes and nothing to resolve), and an integer of at
# most 18 digits (so within 64 bits) without leading zeros.  Anything else takes
# the full path.
_PLAIN_TICKER = r'"([ !#-\[\]-~]*)"'
_PLAIN_INTEGER = r'(-?(?:0|[1-9][0-9]{0,17}))'


def _spaced(*parts: str) -> str:
    """A pattern of whole payloads made of ``parts``, with any JSON white space around each."""
    blanks = r"[ \t\r\n]*+"
    return "^" + blanks + blanks.join(parts) + blanks + "$"


_PLAIN_TRADE = _spaced(r"\{", '"ticker"', ":", _PLAIN_TICKER, ",", '"qty"', ":", r"\{", '"value"', ":", _PLAIN_INTEGER, r"\}", r"\}")
_PLAIN_COMMAND = _spaced(r"\{", '"ticker"', ":", _PLAIN_TICKER, r"\}")


def usual_form(value: Column) -> Column:
    """Payload bytes, where those in the producers' usual form all become one payload of that form."""
    text = value.cast("string")
    return (F.when(text.rlike(_PLAIN_TRADE), F.lit('{"ticker":"","qty":{"value":0}}').cast("binary"))
            .when(text.rlike(_PLAIN_COMMAND), F.lit('{"ticker":""}').cast("binary")).otherwise(value))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def parse_payload(value: Column) -> Column:
    """Parse payload bytes into a variant; null when they are not readable JSON.

    Null, empty, invalid UTF-8 and malformed payloads give null.
    """
    text = value.cast("string")
    return F.when(value.isNotNull() & F.is_valid_utf8(text), F.try_parse_json(text))


def _object_fields(v: Column) -> Column:
    """``map<string, variant>`` of a JSON object, null for any other JSON value."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def _only_keys(fields: Column, *allowed: str) -> Column:
    extra = F.array_except(F.map_keys(fields), F.array(*[F.lit(k) for k in allowed]))
    return F.size(extra) == 0


def _field(fields: Column, name: str) -> Column:
    return F.try_element_at(fields, F.lit(name))


# The first JSON object of a readable payload; strings are skipped as units, as they may hold braces.
_NO_BRACES = r'(?:[^{}"]|"(?:[^"\\]|\\.)*+")*+'
_FIRST_OBJECT = rf"^\s*(\{{{_NO_BRACES}(?:\{{{_NO_BRACES}\}}{_NO_BRACES})?\}})"


def _number_text(text: Column, *names: str) -> Column:
    """The characters of the last number that one of the fields ``names`` holds, null if there is none.

    A parsed number has lost how it was written (``1.50``, ``1e3``) and, with an
    exponent or many digits, its exact value.
    """
    pattern = rf'"(?:{"|".join(names)})"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    found = F.regexp_extract_all(F.regexp_extract(text, _FIRST_OBJECT, 1), F.lit(pattern), F.lit(1))
    return F.try_element_at(found, F.lit(-1))


def _whole_part(number: Column) -> Column:
    """The part of a JSON number before its fraction, from its characters; null beyond 64 bits.

    Exact for any number of digits: the exponent moves the point within the
    text, and what then stands behind the point is cut off.
    """
    shape = r"^-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$"
    whole, fraction, exponent = (F.regexp_extract(number, shape, i) for i in (1, 2, 3))
    digits = F.ltrim(F.concat(whole, fraction), F.lit("0"))
    # An exponent beyond 64 bits moves the point out of any text.
    shift = F.when(exponent == "", F.lit(0)).otherwise(F.coalesce(
        exponent.try_cast("bigint"), F.when(exponent.startswith("-"), F.lit(-(1 << 40))).otherwise(F.lit(1 << 40))))
    # Digits before the point: those written there and moved there, less the zeros in front.
    places = F.length(digits) - F.length(fraction) + F.greatest(F.least(shift, F.lit(1 << 40)), F.lit(-(1 << 40)))
    moved = F.rpad(digits, F.least(places, F.lit(20)).cast("int"), F.lit("0"))
    return (F.when((digits == "") | (places <= 0), F.lit(0).cast("bigint"))
            .when(places <= 19, F.concat(F.when(number.startswith("-"), F.lit("-")).otherwise(F.lit("")), moved).try_cast("bigint")))


class _Stages:
    """Builds a decoding as a chain of projections over a frame.

    Each intermediate value (the parsed payload, its fields, their types) is
    a column of its own, computed once per row and referenced by name by the
    next step.  Spark keeps such steps apart rather than copying an
    expensive expression into every place that uses it, so each payload is
    parsed once.

    The result leaves through a one-row generator (``inline``).  Filters on
    decoded fields therefore stay above the decoding: pushed further down,
    a filter would have every intermediate step copied into its condition.
    """

    def __init__(self, df: DataFrame, prefix: str):
        self.df = df
        self.prefix = prefix
        self.names: list[str] = []
        self.guard: Column | None = None

    def add(self, **cols: Column) -> list[Column]:
        """Add steps; once a guard is set, steps run only on rows it selects."""
        if self.guard is not None:
            cols = {k: F.when(self.guard, v) for k, v in cols.items()}
        named = {f"{self.prefix}{k}": v for k, v in cols.items()}
        self.df = self.df.withColumns(named)
        self.names.extend(named)
        return [F.col(n) for n in named]

    def finish(self, out: str, result: Column) -> DataFrame:
        keep = [c for c in self.df.columns if c not in self.names and c != out]
        return self.df.select(*keep, F.inline(F.array(F.struct(result.alias(out)))))


def _ticker_steps(st: _Stages, ticker_v: Column, payload: Column,
                  kind: Column | None = None, known_keys: bool = True) -> tuple[Column, Column]:
    """(ok, ticker) for the variant held by a ``ticker`` field.

    Missing or null gives a null ticker; a string is kept exactly; a number or
    boolean becomes its JSON text; an object or array is not readable.
    ``kind`` is the field's variant type when a step already computed it.
    """
    if kind is None:
        (kind,) = st.add(tkind=F.schema_of_variant(ticker_v))
    ok = ticker_v.isNull() | ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))
    ticker = (F.when(ticker_v.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
              .when(kind == "STRING", F.variant_get(ticker_v, "$", "string"))
              .when(_is_number(kind), F.coalesce(_number_text(payload, "ticker"), F.to_json(ticker_v)) if known_keys else F.to_json(ticker_v))
              .otherwise(F.to_json(ticker_v)))
    return ok, ticker


def _qty_steps(st: _Stages, qty_v: Column, payload: Column, known_keys: bool = True, **with_first: Column) -> tuple[Column, ...]:
    """(ok, has_qty, qty) for the variant held by a ``qty`` field.

    Missing or null: no quantity.  An object may only hold ``value``.  A bare
    number stands for the value.  Anything else is not readable.  The value:
    null stays null, as do an empty string and the string ``null``; integers
    are kept; a number with a fraction is truncated toward zero; any other
    string must hold an integer; results must fit in 64 bits.  Columns in ``with_first`` are added in the first step and
    returned after the three results.
    """
    qkind, qfields, *extra = st.add(qkind=F.schema_of_variant(qty_v), qfields=_object_fields(qty_v),
                                    **with_first)
    has_qty = qty_v.isNotNull() & (qkind != "VOID")
    (value_v,) = st.add(value=F.when(qfields.isNotNull(), _field(qfields, "value"))
                        .when(_is_number(qkind), qty_v))
    vkind, as_long = st.add(vkind=F.schema_of_variant(value_v),
                            vlong=F.try_variant_get(value_v, "$", "bigint"))
    text = F.variant_get(value_v, "$", "string")
    absent = value_v.isNull() | (vkind == "VOID") | ((vkind == "STRING") & text.rlike(_NULL_TEXT))
    # Integers are exact as parsed; other numbers are read from their characters.
    exact = _whole_part(_number_text(payload, "value", "qty") if known_keys else F.to_json(value_v))
    number = F.when(vkind == "BIGINT", as_long).when(_is_number(vkind), exact).when(
        (vkind == "STRING") & text.rlike(_INTEGER_TEXT), as_long)
    value_ok = absent | number.isNotNull()
    shape_ok = (qfields.isNotNull() & (_only_keys(qfields, "value") if known_keys else F.lit(True))) | _is_number(qkind)
    ok = ~has_qty | (shape_ok & value_ok)
    return (ok, has_qty, F.when(has_qty & ~absent, number), *extra)


def with_decoded_trade(df: DataFrame, value: str = "value", out: str = "decoded", known_keys: bool = True) -> DataFrame:
    """Add ``out``: purchase or sale payload bytes in column ``value`` decoded.

    ``out`` is ``struct<readable boolean, ticker string, has_qty boolean, qty bigint>``.
    ``has_qty`` tells whether ``qty`` was present and not null; ``qty`` is the
    quantity's value, null when absent or holding null.  Unreadable payloads
    give ``readable`` false with null ticker and qty and ``has_qty`` false.
    With ``known_keys`` false, keys that the service does not know are ignored;
    as they may hold anything, numbers are then taken as parsed.
    """
    st = _Stages(df, "_dt_")
    text = F.col(value).cast("string")
    plain_ticker, plain_qty = st.add(pt=F.regexp_extract(text, _PLAIN_TRADE, 1),
                                     pq=F.regexp_extract(text, _PLAIN_TRADE, 2))
    (plain,) = st.add(plain=F.coalesce(plain_qty != "", F.lit(False)))
    st.guard = ~plain & text.isNotNull()
    (v,) = st.add(v=parse_payload(F.col(value)))
    (fields,) = st.add(fields=_object_fields(v))
    ticker_v, qty_v = st.add(tv=_field(fields, "ticker"), qv=_field(fields, "qty"))
    qty_ok, has_qty, qty, ticker_kind = _qty_steps(st, qty_v, text, known_keys, tkind=F.schema_of_variant(ticker_v))
    ticker_ok, ticker = _ticker_steps(st, ticker_v, text, ticker_kind, known_keys)
    readable = F.coalesce(fields.isNotNull() & (_only_keys(fields, "ticker", "qty") if known_keys else F.lit(True))
                          & ticker_ok & qty_ok, F.lit(False))
    (readable,) = st.add(readable=readable)
    readable = F.coalesce(readable, F.lit(False))
    return st.finish(out, F.when(plain, F.struct(
        F.lit(True).alias("readable"), plain_ticker.alias("ticker"), F.lit(True).alias("has_qty"),
        plain_qty.cast("bigint").alias("qty"),
    )).otherwise(F.struct(
        readable.alias("readable"),
        F.when(readable, ticker).alias("ticker"),
        (readable & F.coalesce(has_qty, F.lit(False))).alias("has_qty"),
        F.when(readable, qty).alias("qty"),
    )))


def with_decoded_command(df: DataFrame, value: str = "value", out: str = "decoded", known_keys: bool = True) -> DataFrame:
    """Add ``out``: position-request payload bytes in column ``value`` decoded.

    ``out`` is ``struct<readable boolean, ticker string>``.  A bare JSON
    string is a request for that string; an object may only hold ``ticker``,
    whose absence or null value asks for the null instrument.  With
    ``known_keys`` false, other keys are ignored.
    """
    st = _Stages(df, "_dc_")
    text = F.col(value).cast("string")
    (plain_ticker,) = st.add(pt=F.regexp_extract(text, _PLAIN_COMMAND, 1))
    (plain,) = st.add(plain=F.coalesce(text.rlike(_PLAIN_COMMAND), F.lit(False)))
    st.guard = ~plain & text.isNotNull()
    (v,) = st.add(v=parse_payload(F.col(value)))
    kind, fields = st.add(kind=F.schema_of_variant(v), fields=_object_fields(v))
    (ticker_v,) = st.add(tv=_field(fields, "ticker"))
    ticker_ok, ticker = _ticker_steps(st, ticker_v, text, known_keys=known_keys)
    as_object = fields.isNotNull() & (_only_keys(fields, "ticker") if known_keys else F.lit(True)) & ticker_ok
    as_string = v.isNotNull() & (kind == "STRING")
    readable = F.coalesce(as_object | as_string, F.lit(False))
    return st.finish(out, F.when(plain, F.struct(
        F.lit(True).alias("readable"), plain_ticker.alias("ticker"),
    )).otherwise(F.struct(
        readable.alias("readable"),
        F.when(as_string, F.variant_get(v, "$", "string")).when(readable, ticker).alias("ticker"),
    )))


def with_decoded_quantity(df: DataFrame, value: str = "value", out: str = "decoded") -> DataFrame:
    """Add ``out``: a stored balance payload ``{"value": N}`` (or a bare number) decoded.

    ``out`` is ``struct<readable boolean, value bigint>``; a null payload is
    not readable here (callers treat it as a deletion before decoding).
    """
    st = _Stages(df, "_dq_")
    (v,) = st.add(v=parse_payload(F.col(value)))
    ok, has_qty, qty = _qty_steps(st, v, F.col(value).cast("string"))
    readable = F.coalesce(v.isNotNull() & has_qty & ok, F.lit(False))
    (readable,) = st.add(readable=readable)
    return st.finish(out, F.struct(readable.alias("readable"), F.when(readable, qty).alias("value")))


_WRITE_NULLS = {"ignoreNullFields": "false"}


def encode_key(ticker: Column) -> Column:
    """Instrument key as compact JSON text ``{"ticker":T}``; null ticker as ``{"ticker":null}``.

    Quotation marks, backslashes and control characters are escaped; every
    other character, non-ASCII included, is written as itself.
    """
    return F.to_json(F.struct(ticker.cast("string").alias("ticker")), _WRITE_NULLS)


def encode_quantity(value: Column) -> Column:
    """Quantity or balance as compact JSON text ``{"value":N}`` (``{"value":null}`` for null)."""
    return F.to_json(F.struct(value.cast("bigint").alias("value")), _WRITE_NULLS)


def encode_trade(ticker: Column, has_qty: Column, qty: Column) -> Column:
    """Canonical trade payload ``{"ticker":T,"qty":{"value":N}}`` with null fields written out."""
    quantity = F.when(has_qty, F.struct(qty.cast("bigint").alias("value")))
    return F.to_json(F.struct(ticker.cast("string").alias("ticker"), quantity.alias("qty")),
                     _WRITE_NULLS)


def utf8_text(data: Column) -> Column:
    """Bytes read as UTF-8 text; each maximal invalid sequence becomes U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))
