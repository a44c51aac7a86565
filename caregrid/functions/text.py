"""Text, sentinel and JSON-list expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\u0000"

# Strict JSON: no single-quoted strings (Spark's reader allows them by default).
STRICT_JSON = {"allowSingleQuotes": "false"}

def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_in(c, tokens: list[str]) -> Column:
    """Exact, case-sensitive, untrimmed sentinel match -> NULL; NULL stays NULL."""
    c = col_(c)
    return F.when(~c.isin(*tokens), c)


def strip_nul(c) -> Column:
    """Remove every NUL character."""
    return F.translate(col_(c), NUL, "")


def lower_trim(c) -> Column:
    return F.lower(F.trim(col_(c)))


def json_string_array(c) -> Column:
    """Parse text holding a whole JSON array into ARRAY<STRING>; NULL when the text
    is not exactly one JSON array.  Non-string elements come back as JSON text."""
    c = col_(c)
    return F.when(c.rlike(r"^\s*\[") & is_valid_json(c), F.from_json(c, "array<string>", STRICT_JSON))


def json_count(c) -> Column:
    """Element count of a JSON-array text; 0 when NULL, 5 or fewer characters,
    or not a JSON array (so '["a"]' counts 0)."""
    c = col_(c)
    arr = json_string_array(c)
    return F.when((F.length(c) > 5) & arr.isNotNull(), F.size(arr)).otherwise(F.lit(0)).cast("int")


def json_distinct_count(c) -> Column:
    """Distinct (case-sensitive) element count with the same guard as :func:`json_count`."""
    c = col_(c)
    arr = json_string_array(c)
    return (F.when((F.length(c) > 5) & arr.isNotNull(), F.size(F.array_distinct(arr)))
            .otherwise(F.lit(0)).cast("int"))


def whole_json(c) -> Column:
    """The text as the first element of a VARIANT array if all of it is one JSON value, else NULL.

    Parsers stop after the first value and ignore the rest.  So a hash of the text follows it in the array: the text is
    one value only if the array has two elements and the second is that hash.
    """
    c = col_(c)
    seal = F.xxhash64(c)
    listed = F.call_function("try_parse_json", F.concat(F.lit("["), c, F.lit(","), seal, F.lit("]")))
    size = F.size(F.call_function("try_variant_get", listed, F.lit("$"), F.lit("array<variant>")))
    return F.when((size == 2) & (F.call_function("try_variant_get", listed, F.lit("$[1]"), F.lit("bigint")) == seal), listed)


def is_valid_json(c) -> Column:
    """True when the text is one complete JSON value."""
    return whole_json(c).isNotNull()


def tolerant_list(c) -> Column:
    """Forgiving list decode used by the search path.

    NULL, '' or '[]' (after trimming) -> []; a JSON array -> its non-null elements
    as text, order and duplicates kept; text that is not valid JSON -> [trimmed
    text]; valid JSON that is not an array -> [].
    """
    c = col_(c)
    t = F.trim(c)
    arr = json_string_array(t)
    empty = F.array().cast("array<string>")
    return (
        F.when(c.isNull() | (t == "") | (t == "[]"), empty)
        .when(arr.isNotNull(), F.filter(arr, lambda x: x.isNotNull()))
        .when(~is_valid_json(t), F.array(t))
        .otherwise(empty)
    )


def populated(c) -> Column:
    """Non-NULL and neither blank nor '[]' after trimming."""
    c = col_(c)
    return c.isNotNull() & ~F.trim(c).isin("", "[]")


def non_empty(c) -> Column:
    c = col_(c)
    return c.isNotNull() & (c != "")


def or_default(c, default: str) -> Column:
    """The value, or ``default`` when NULL or empty."""
    c = col_(c)
    return F.when(non_empty(c), c).otherwise(F.lit(default))


def norm_ws(c) -> Column:
    """Lower-case, collapse runs of white space to one space, trim."""
    return F.trim(F.regexp_replace(F.lower(col_(c)), r"(?U)\s+", " "))


def head_list(arr, n: int = 6) -> Column:
    """'a, b, c' of the first ``n`` items plus ' (+k more)'; '—' when empty."""
    arr = col_(arr)
    k = F.size(arr) - F.lit(n)
    head = F.array_join(F.slice(arr, 1, n), ", ")
    return (F.when(F.size(arr) == 0, F.lit("—"))
            .when(k > 0, F.concat(head, F.lit(" (+"), k.cast("string"), F.lit(" more)")))
            .otherwise(head))


def clamp01(c) -> Column:
    c = col_(c)
    return F.when(c.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), c)))


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (Spark's trim removes spaces only)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def two_decimals(c) -> Column:
    """Two-decimal text of a value in [0, 1000): half-even on the exact binary value
    (so 0.625 -> '0.62', 0.675 -> '0.68'), as standard float formatting does."""
    return F.format_number(col_(c), 2)
