"""Text rules as Spark column expressions (JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, as a whole string.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The longest leading decimal number of a string.
LEADING_DECIMAL_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"
# Price phrases that mean the game is free (compared lower-cased and trimmed).
FREE_PHRASES = ["free to play", "free", "free demo", "play for free"]
# Characters removed from a game name to make a file-safe image name.
FILE_UNSAFE_CHARS = r"""[\\/*?:"<>|'%]"""


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Only standard JSON: Spark also takes single quotes and special numbers unless told not to.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text) -> Column:
    """True if the whole text is one JSON object; a repeated key is allowed, text behind it is not.

    The text is read as the first element of an array that ends with the length of the text, so
    that anything behind the object breaks the array or moves its end.
    """
    t = as_column(text)
    wrapped = F.concat(F.lit("["), t, F.lit(","), F.length(t), F.lit("]"))
    parts = F.from_json(wrapped, "array<string>", STRICT_JSON)
    whole = (F.size(parts) == 2) & (F.try_element_at(parts, F.lit(2)) == F.length(t).cast("string"))
    return F.coalesce(whole & t.rlike(r"^\s*\{"), F.lit(False))


def unescape_amp(c) -> Column:
    """Replace the HTML entity ``&amp;`` by ``&``."""
    return F.replace(as_column(c), F.lit("&amp;"), F.lit("&"))


def list_to_text(c) -> Column:
    """List flattened to text the way the CSV stage writes it: values joined by ', '.

    ``&amp;`` becomes ``&`` in every value; a null or empty list gives ''.
    """
    arr = as_column(c)
    joined = F.array_join(F.transform(arr, unescape_amp), ", ")
    return F.coalesce(joined, F.lit(""))


def parse_decimal(c) -> Column:
    """The string as a double when it is a finite decimal number, else null."""
    s = as_column(c)
    value = s.try_cast("double")
    ok = s.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def name_key(c) -> Column:
    """Lower case with leading and trailing white space removed."""
    return F.lower(F.regexp_replace(as_column(c), r"(?U)^\s+|\s+$", ""))


def null_if_empty(c) -> Column:
    s = as_column(c)
    return F.when(s != F.lit(""), s)


def ensure_list(c) -> Column:
    """A null list becomes the empty list."""
    return F.coalesce(as_column(c), F.array().cast("array<string>"))


def normalized_price(price) -> tuple[Column, Column]:
    """Split a raw price text into (price_amount, price_label).

    Null, '' and the free phrases give label 'Free'; otherwise, after removing
    '$' and ',', the longest leading decimal number gives the amount; any
    other text is kept lower-cased and trimmed as the label.
    """
    p = as_column(price)
    s = F.lower(F.trim(p))
    stripped = F.regexp_replace(s, r"[$,]", "")
    lead = F.regexp_extract(stripped, LEADING_DECIMAL_PATTERN, 1)
    amount = F.when(lead != F.lit(""), lead.try_cast("double"))
    is_free = p.isNull() | (p == F.lit("")) | s.isin(FREE_PHRASES)
    price_amount = F.when(~is_free, amount)
    price_label = (F.when(is_free, F.lit("Free"))
                   .when(amount.isNull(), s))
    return price_amount, price_label


def price_display(amount, label) -> Column:
    """Display label: '$' and the amount with two decimals, else 'Free' or the text."""
    a = as_column(amount)
    lab = as_column(label)
    money = F.concat(F.lit("$"), F.format_string("%.2f", F.round(a, 2)))
    return (F.when(a.isNotNull(), money)
            .when(F.lower(lab).contains("free"), F.lit("Free"))
            .otherwise(lab))


def file_safe_name(c) -> Column:
    """Name without file-unsafe characters, trimmed."""
    return F.trim(F.regexp_replace(as_column(c), FILE_UNSAFE_CHARS, ""))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC, whatever the session time zone."""
    return F.lit(text.replace("T", " ") + "+00:00").cast("timestamp")
