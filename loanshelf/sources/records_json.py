"""The stored snapshot as JSON documents, one per title.

A document is a compact JSON object with the fields ``Biblionumber``,
``Updated`` (RFC 3339 text), ``ItemsTotal``, ``Checkouts1m``, ``Checkouts6m``,
``Branches`` and ``Availability`` (arrays of strings, or null), in that order.

Reading is strict: every document is parsed as a VARIANT, and the JSON type
of each known field is checked (an integer where a count is expected, a
string for the time, arrays of strings for the lists). A document that is not
such an object fails the whole read, because a snapshot that cannot be read
back would otherwise turn into deleted titles. Missing counts read as 0, a missing
time as the zero time (0001-01-01 UTC), and missing, null or empty lists as null. Unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanshelf.functions.encoding import json_list, json_quote
from loanshelf.functions.times import ZERO_MICROS, format_rfc3339_utc, parse_rfc3339

_COUNT_FIELDS = ("ItemsTotal", "Checkouts1m", "Checkouts6m")
_LIST_FIELDS = ("Branches", "Availability")
_MAX_TITLE_ID = 4294967295  # title ids are unsigned 32-bit numbers


def _field(doc: Column, name: str) -> Column:
    """The VARIANT value of a top-level field; SQL null when the field is absent."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def _kind(doc: Column, name: str) -> Column:
    """The JSON type of a field: BIGINT, STRING, ARRAY<...>, VOID for null, or null if absent."""
    return F.schema_of_variant(_field(doc, name))


def parsed_documents(docs: DataFrame, doc_column: str = "doc") -> DataFrame:
    """Adds ``_v``, the document parsed as a VARIANT, null unless the text is one JSON value.

    The parser stops after the first value and ignores what follows, so the
    text is parsed as the first element of a list whose second is its hash,
    and the list must have exactly those two.

    The parse runs once per document. It is emitted by a generator (``inline``
    of a one-element array): filters on a generator's output stay above it,
    whereas a filter over a plain projection would be pushed below it with
    the parse inlined once for every field the filter looks at.
    """
    text = F.col(doc_column)
    mark = F.sha2(text, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    single = (F.try_variant_get(wrapped, "$[1]", "string") == mark) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    value = F.when(single, F.try_variant_get(wrapped, "$[0]", "variant"))
    return docs.select("*", F.inline(F.array(F.struct(value.alias("_v")))))


def malformed(v: Column) -> Column:
    """True when the parsed document is not a record object of the right field types."""
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    ok = is_object
    id_kind = _kind(v, "Biblionumber")
    title_id = F.try_variant_get(v, "$.Biblionumber", "bigint")
    ok = ok & (id_kind == "BIGINT") & title_id.between(0, _MAX_TITLE_ID)
    for name in _COUNT_FIELDS:
        kind = _kind(v, name)
        ok = ok & (kind.isNull() | kind.isin("VOID", "BIGINT"))
    time_kind = _kind(v, "Updated")
    ok = ok & (time_kind.isNull() | time_kind.isin("VOID", "STRING"))
    for name in _LIST_FIELDS:
        kind = _kind(v, name)
        values = F.try_variant_get(v, f"$.{name}", "array<string>")
        ok = ok & (kind.isNull() | kind.isin("VOID", "ARRAY<STRING>", "ARRAY<VOID>"))
        ok = ok & ~F.coalesce(F.exists(values, lambda x: x.isNull()), F.lit(False))
    return ~F.coalesce(ok, F.lit(False))


def updated_text(v: Column) -> Column:
    return F.try_variant_get(v, "$.Updated", "string")


def bad_time(v: Column) -> Column:
    """The time is absent, null, or not a valid RFC 3339 date-time."""
    return parse_rfc3339(updated_text(v)).isNull()


def _count(v: Column, name: str) -> Column:
    return F.coalesce(F.try_variant_get(v, f"$.{name}", "bigint"), F.lit(0).cast("long"))


def _list(v: Column, name: str) -> Column:
    values = F.try_variant_get(v, f"$.{name}", "array<string>")
    return F.when(F.size(values) > 0, values)


def records_from_json(docs: DataFrame, doc_column: str = "doc") -> DataFrame:
    """Typed title records from JSON documents; fails the job on any malformed document.

    A record without a time gets the zero time. Python's ``datetime`` can't hold
    it, so collect such rows as text, as a number or through Arrow.
    The check is a filter, so it runs whichever columns a consumer keeps.
    """
    v = F.col("_v")
    problem = malformed(v) | (updated_text(v).isNotNull() & bad_time(v))
    checked = parsed_documents(docs, doc_column).where(
        F.when(problem, F.raise_error(F.concat(F.lit("malformed stored record: "),
                                               F.substring(F.col(doc_column), 1, 200))))
        .otherwise(F.lit(True)))
    return checked.select(
        F.try_variant_get(v, "$.Biblionumber", "bigint").alias("biblionumber"),
        _count(v, "ItemsTotal").alias("items_total"),
        _count(v, "Checkouts1m").alias("checkouts_1m"),
        _count(v, "Checkouts6m").alias("checkouts_6m"),
        _list(v, "Branches").alias("branches"),
        _list(v, "Availability").alias("availability"),
        F.coalesce(parse_rfc3339(updated_text(v)), F.timestamp_micros(F.lit(ZERO_MICROS))).alias("updated"),
    )


# The time written for a record that has none (the zero time of the format).
ZERO_TIME = "0001-01-01T00:00:00Z"


def record_json(records: DataFrame) -> Column:
    """The canonical document of each record: compact, fields in fixed order, UTC time."""
    updated = F.coalesce(format_rfc3339_utc(F.col("updated")), F.lit(ZERO_TIME))
    return F.concat(
        F.lit('{"Biblionumber":'), F.col("biblionumber").cast("string"),
        F.lit(',"Updated":'), json_quote(updated),
        F.lit(',"ItemsTotal":'), F.col("items_total").cast("string"),
        F.lit(',"Checkouts1m":'), F.col("checkouts_1m").cast("string"),
        F.lit(',"Checkouts6m":'), F.col("checkouts_6m").cast("string"),
        F.lit(',"Branches":'), json_list(F.col("branches")),
        F.lit(',"Availability":'), json_list(F.col("availability")),
        F.lit("}"),
    )


def records_to_json(records: DataFrame) -> DataFrame:
    """(biblionumber, json) for each record."""
    return records.select("biblionumber", record_json(records).alias("json"))


def write_json_lines(documents: DataFrame, path: str) -> None:
    """Write the ``json`` column as gzip-compressed JSON lines, one document per line."""
    documents.select("json").write.mode("errorifexists").option("compression", "gzip").text(path)


def snapshot_problems(docs: DataFrame, key_column: str = "biblionumber", doc_column: str = "doc") -> DataFrame:
    """One row per stored document and problem found: (biblionumber, problem).

    ``malformed`` stands alone; otherwise ``key_mismatch``, ``missing_counts``,
    ``bad_time``, ``unsorted`` (a list not strictly increasing by code point),
    ``negative`` and ``checkouts_order`` (one-month count above six-month).
    """
    v = F.col("_v")
    doc_id = F.coalesce(F.try_variant_get(v, "$.Biblionumber", "bigint"), F.lit(0).cast("long"))
    counts = {name: F.try_variant_get(v, f"$.{name}", "bigint") for name in _COUNT_FIELDS}

    def unsorted(name: str) -> Column:
        values = F.try_variant_get(v, f"$.{name}", "array<string>")
        return values.isNotNull() & ~values.eqNullSafe(F.array_sort(F.array_distinct(values)))

    checks = [
        ("key_mismatch", doc_id != F.col(key_column)),
        ("missing_counts", _field(v, "Checkouts1m").isNull() | _field(v, "Checkouts6m").isNull()),
        ("bad_time", bad_time(v)),
        ("unsorted", unsorted("Branches") | unsorted("Availability")),
        ("negative", F.least(*[F.coalesce(c, F.lit(0)) for c in counts.values()]) < 0),
        ("checkouts_order", F.coalesce(counts["Checkouts1m"], F.lit(0)) > F.coalesce(counts["Checkouts6m"], F.lit(0))),
    ]
    found = F.when(malformed(v), F.array(F.lit("malformed"))).otherwise(
        F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
                 lambda p: p.isNotNull()))
    return (parsed_documents(docs, doc_column)
            .select(F.col(key_column).alias("biblionumber"), F.explode(found).alias("problem")))
