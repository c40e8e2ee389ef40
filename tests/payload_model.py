"""A slow, plain-Python statement of the payload rules, used only by tests.

It reads one payload at a time with the standard library's JSON parser and
applies the record rules directly, so that the Spark expressions in
``ledgerline.functions.payloads`` can be checked against it row by row.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal, localcontext

_INT64 = (-(1 << 63), (1 << 63) - 1)
_INTEGER_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


# False ignores keys that the record types do not have.
KNOWN_KEYS = True


class _Num:
    def __init__(self, text: str):
        self.text = text


class _Bad(Exception):
    pass


def _pairs(items):
    out = {}
    for k, v in items:
        out[k] = v  # last occurrence wins
    return out


def _reject_constant(name):
    raise _Bad(name)


_DECODER = json.JSONDecoder(object_pairs_hook=_pairs, parse_int=_Num, parse_float=_Num,
                            parse_constant=_reject_constant)


def first_json_value(data: bytes | None):
    """(ok, value) for the first JSON value of ``data``; text after it is ignored."""
    if data is None or len(data) == 0:
        return False, None
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    text = text.lstrip(" \t\r\n")
    try:
        value, _ = _DECODER.raw_decode(text)
    except (ValueError, _Bad):
        return False, None
    return True, value


def _ticker(v):
    if v is None:
        return True, None
    if isinstance(v, str):
        return True, v
    if isinstance(v, bool):
        return True, "true" if v else "false"
    if isinstance(v, _Num):
        return True, v.text
    return False, None


def _number(v: _Num):
    with localcontext(prec=1000):
        n = int(Decimal(v.text))  # truncates toward zero
    return n if _INT64[0] <= n <= _INT64[1] else None


def _value(v):
    if v is None:
        return True, None
    if isinstance(v, _Num):
        n = _number(v)
        return n is not None, n
    if isinstance(v, str) and v.strip() in ("", "null"):
        return True, None
    if isinstance(v, str) and _INTEGER_TEXT.match(v):
        n = int(v.strip())
        ok = _INT64[0] <= n <= _INT64[1]
        return ok, n if ok else None
    return False, None


def decode_trade(data: bytes | None):
    """(readable, ticker, has_qty, qty) for a purchase or sale payload."""
    bad = (False, None, False, None)
    ok, doc = first_json_value(data)
    if not ok or not isinstance(doc, dict) or KNOWN_KEYS and set(doc) - {"ticker", "qty"}:
        return bad
    t_ok, ticker = _ticker(doc.get("ticker"))
    if not t_ok:
        return bad
    q = doc.get("qty")
    if q is None:
        return True, ticker, False, None
    if isinstance(q, dict):
        if KNOWN_KEYS and set(q) - {"value"}:
            return bad
        v_ok, value = _value(q.get("value"))
    elif isinstance(q, _Num):
        v_ok, value = _value(q)
    else:
        return bad
    if not v_ok:
        return bad
    return True, ticker, True, value


def decode_command(data: bytes | None):
    """(readable, ticker) for a position-request payload."""
    ok, doc = first_json_value(data)
    if not ok:
        return False, None
    if isinstance(doc, str):
        return True, doc
    if not isinstance(doc, dict) or KNOWN_KEYS and set(doc) - {"ticker"}:
        return False, None
    t_ok, ticker = _ticker(doc.get("ticker"))
    return (True, ticker) if t_ok else (False, None)


def decode_quantity(data: bytes | None):
    """(readable, value) for a stored balance payload, read like a trade's ``qty``."""
    ok, doc = first_json_value(data)
    if not ok or doc is None:
        return False, None
    if isinstance(doc, dict):
        if set(doc) - {"value"}:
            return False, None
        return _value(doc.get("value"))
    if isinstance(doc, _Num):
        return _value(doc)
    return False, None
