"""Column expressions that turn raw sales text into typed values.

Everything here is a plain ``Column`` built from Spark's built-in
functions, so parsing runs inside whole-stage code generation and never
leaves the JVM.  All parsers are total: text that does not follow the
rule becomes null instead of raising, whatever ``spark.sql.ansi.enabled``
says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that a sales file uses to mean "no value".
NULL_TOKENS = ["", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None"]

# Characters stripped from both ends of header names and text values.
_EDGE_CHARS = " \t\r\n"

# A decimal number: optional sign, digits, optional point and digits,
# surrounding blanks allowed.  No exponents, currency or group separators.
_NUMBER = r"^[ \t\r\n]*[+-]?[0-9]+(\.[0-9]+)?[ \t\r\n]*$"

# An order time: date with '-' or '/', optional 'T' or space plus HH:MM,
# HH:MM:SS or HH:MM:SS.fraction, optional 'Z' or +-HH:MM (ignored).
_TIMESTAMP = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?$"
)

# The optional zone suffix of an order time, dropped to keep wall time.
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

# Exactly YYYY-MM-DD, used for dates embedded in file names.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.btrim(c, F.lit(_EDGE_CHARS))


def null_tokens_to_null(c: Column) -> Column:
    """Map the exact null tokens of a sales file to SQL null; keep other text unchanged."""
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    return F.when(F.array_contains(tokens, c), F.lit(None).cast("string")).otherwise(c)


def is_number_text(c: Column) -> Column:
    """True when the text is a plain decimal number (null input gives null)."""
    return c.rlike(_NUMBER)


def parse_decimal(c: Column, precision: int, scale: int) -> Column:
    """Parse plain decimal text to ``decimal(precision, scale)``, rounding half up.

    Anything that is not a plain number, or does not fit, becomes null.
    """
    return F.when(is_number_text(c), strip_ws(c).try_cast(f"decimal({precision},{scale})"))


def parse_quantity(c: Column) -> Column:
    """Parse a quantity: a plain number rounded half to even to an integer."""
    exact = parse_decimal(c, 38, 18)
    return F.bround(exact, 0).try_cast("int")


def parse_unit_price(c: Column) -> Column:
    """Parse a price in USD, kept to 4 decimals (half up)."""
    return parse_decimal(c, 14, 4)


def parse_discount(c: Column) -> Column:
    """Parse a discount fraction, kept to 4 decimals; missing or unparseable gives 0."""
    return F.coalesce(parse_decimal(c, 7, 4), F.lit(0).cast("decimal(7,4)"))


def parse_number_double(c: Column) -> Column:
    """Parse a plain number without rounding, as a double (for profiling)."""
    return parse_decimal(c, 38, 18).cast("double")


def parse_order_timestamp(c: Column) -> Column:
    """Parse an order time to ``timestamp_ntz``, keeping wall-clock time.

    Accepts ``YYYY-MM-DD`` or ``YYYY/MM/DD``, optionally followed by ``T`` or a
    space and ``HH:MM``, ``HH:MM:SS`` or ``HH:MM:SS.fraction``, optionally
    followed by ``Z`` or ``+HH:MM``/``-HH:MM``, which is dropped.  Impossible
    dates and times give null.  The text is checked against the rule first,
    then brought to ISO form and cast, which rejects impossible values.
    """
    s = strip_ws(c)
    iso = F.translate(F.regexp_replace(s, _ZONE_SUFFIX, ""), "/", "-")
    return F.when(s.rlike(_TIMESTAMP), iso.try_cast("timestamp_ntz"))


def date_from_file_name(file_name: Column) -> Column:
    """Date embedded in a daily file name.

    The stem (name without its last extension) is split at its first
    underscore; the rest must be exactly ``YYYY-MM-DD`` and a real date.
    """
    text = file_date_text(file_name)
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def file_date_text(file_name: Column) -> Column:
    """The text after the first underscore of the file-name stem (null when none)."""
    stem = F.regexp_replace(file_name, r"\.[^.]*$", "")
    return F.when(stem.contains("_"), F.regexp_extract(stem, r"^[^_]*_(.*)$", 1))


def split_header(header_line: Column) -> Column:
    """Header names: the first line split at commas, each stripped; [] when absent."""
    names = F.transform(F.split(header_line, ",", -1), strip_ws)
    return F.when(header_line.isNull(), F.array().cast("array<string>")).otherwise(names)
