"""Text encodings of the outputs: JSON strings, SPARQL literals, form values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a JSON string writes as a \uxxxx escape (lower-case hex): the control characters
# other than tab, newline and return, < > &, and the line and paragraph separators.
_JSON_HEX_ESCAPED = [chr(c) for c in range(0x20) if chr(c) not in "\t\n\r"] + ["<", ">", "&", "\u2028", "\u2029"]
_JSON_NEEDS_ESCAPE = r'[\x00-\x1f"\\<>&\u2028\u2029]'


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def json_quote(text: Column) -> Column:
    """``text`` as a quoted JSON string.

    Quote and backslash get a backslash, tab, newline and return are written
    \\t, \\n and \\r, and other control characters, < > & and the line and
    paragraph separators become \\uxxxx; other characters stay as they are.
    """
    escaped = _replace(_replace(text, "\\", "\\\\"), '"', '\\"')
    escaped = _replace(_replace(_replace(escaped, "\n", "\\n"), "\r", "\\r"), "\t", "\\t")
    for ch in _JSON_HEX_ESCAPED:
        escaped = _replace(escaped, ch, "\\u%04x" % ord(ch))
    body = F.when(text.rlike(_JSON_NEEDS_ESCAPE), escaped).otherwise(text)
    return F.concat(F.lit('"'), body, F.lit('"'))


def json_list(values: Column) -> Column:
    """A string array as a JSON array, or ``null`` for a null array."""
    items = F.transform(values, lambda x: F.coalesce(json_quote(x), F.lit("null")))
    return F.coalesce(F.concat(F.lit("["), F.array_join(items, ","), F.lit("]")), F.lit("null"))


def sparql_quote(text: Column) -> Column:
    """``text`` as a quoted SPARQL string literal.

    Only backslash, quote, newline, return and tab are escaped.
    """
    escaped = _replace(_replace(text, "\\", "\\\\"), '"', '\\"')
    escaped = _replace(_replace(_replace(escaped, "\n", "\\n"), "\r", "\\r"), "\t", "\\t")
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def form_value(text: Column) -> Column:
    """``text`` encoded as an application/x-www-form-urlencoded value.

    ASCII letters, digits and - _ . ~ stay, a space becomes +, and every other
    UTF-8 byte is %XX with upper-case hex. Spark's ``url_encode`` differs only
    in keeping * and encoding ~, which the two replacements undo.
    """
    return _replace(_replace(F.url_encode(text), "*", "%2A"), "%7E", "~")
