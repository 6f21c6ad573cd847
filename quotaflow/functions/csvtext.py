"""Splitting and typing raw CSV lines with Spark expressions.

A landing line is split as CSV with a comma separator and double-quote quoting: a
field that starts with a quote runs to the closing quote (a doubled quote inside is
one quote character) and the quotes are removed; an unterminated quote runs to the
end of the line.  Every record is one physical line, so files can be split freely.
An empty line has no fields; a trailing comma adds an empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field preceded by a comma: a quoted field (with anything glued after its closing
# quote), an unterminated quoted field, or a bare one.  The repetitions never give back what
# they took, so the length of a field costs no stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*|\z)|[^",][^,]*|(?=,|\z))'
# The opening quote, the quoted text and its closing quote (if any) of a field.
_OPENING = r'^"([^"]*+(?:""[^"]*+)*+)"?'
# Surrounding white space, Unicode aware (blanks, tabs, no-break spaces ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_cr(line) -> Column:
    """The line without one trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(F.endswith(line, F.lit("\r")), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def csv_fields(line: Column) -> Column:
    """array<string> of the line's CSV fields without their enclosing quotes (empty line: []).

    Lines without a quote character, nearly all of them, are cut with a plain split;
    only lines holding a quote go through the field pattern.
    """
    return (F.when(line == "", F.array().cast("array<string>"))
            .when(F.instr(line, '"') == 0, F.split(line, ",", -1))
            .otherwise(F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), unquote)))


def unquote(token: Column) -> Column:
    """A raw field without its enclosing quotes; a doubled quote inside becomes one."""
    opened = F.regexp_replace(token, _OPENING, "$1")
    return F.when(token.startswith('"'), F.replace(opened, F.lit('""'), F.lit('"'))).otherwise(token)


def trim_space(c: Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, no-break spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def trim_blanks(c: Column) -> Column:
    """Remove surrounding spaces and tabs.  Text without any, nearly all, skips the slow pattern."""
    trimmed = F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")
    return F.when(c.contains(" ") | c.contains("\t"), trimmed).otherwise(c)


def parse_integer(c: Column, type_name: str) -> Column:
    """Optionally signed digits that fit ``type_name`` (int or bigint), else null.

    The text is referenced once (a non-matching value extracts to '' and fails the
    cast), which keeps the expression small when the optimizer inlines it.
    """
    return F.regexp_extract(c, r"^([+-]?[0-9]+)\z", 1).try_cast(type_name)


def parse_decimal(c: Column, type_name: str, marks: str = ".") -> Column:
    """Optionally signed digits with at most two decimals after one of ``marks``."""
    text = F.translate(c, ",", ".") if "," in marks else c
    digits = F.regexp_extract(text, r"^([+-]?[0-9]+(\.[0-9]{1,2})?)\z", 1)
    if "," in marks:
        # a value holding both marks, or two of them, must not pass after translation
        digits = F.when(F.regexp_count(c, F.lit(r"[.,]")) <= 1, digits)
    return digits.try_cast(type_name)


def parse_day_first_date(c: Column) -> Column:
    """``d/M/yyyy`` with one- or two-digit day and month; impossible dates give null."""
    s = trim_space(c)
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    iso = F.concat_ws(
        "-",
        F.regexp_extract(s, pattern, 3),
        F.lpad(F.regexp_extract(s, pattern, 2), 2, "0"),
        F.lpad(F.regexp_extract(s, pattern, 1), 2, "0"),
    )
    return F.when(s.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))
