"""Reading rules for untyped spreadsheet cells.

Cells arrive as text exactly as typed.  These helpers turn them into typed
columns with JVM-side expressions only, so they stay inside whole-stage
codegen:

* trimming either of Unicode space separators only (SQL ``TRIM`` style: space
  and no-break space go, tabs stay) or of every Unicode whitespace character
  (Python ``str.strip`` style);
* placeholder tokens (``''``, ``'nan'``, ...) mapped to null, exactly or
  ignoring case;
* numbers accepted only in plain decimal or scientific notation, so
  ``'12,50'``, ``'€12'`` or ``'0x10'`` read as null instead of failing the run;
* whole numbers rounded half away from zero through ``decimal(38,0)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (space, no-break space, ...).
SPACE_SEPARATORS = "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
# Unicode whitespace of any kind: tabs, line breaks and the information separators besides.
WHITESPACE = SPACE_SEPARATORS + "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\u2028\u2029"
# Leading/trailing Unicode whitespace of any kind, tabs and line breaks included,
# plus the information separators that Python's str.strip also removes.
ANY_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
# Optional sign, digits, optional fraction, optional exponent; nothing after them, not even a line break.
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Zero with an exponent, which a decimal rejects when the exponent is large.
ZERO = r"^[+-]?[0.]+[eE].*"


@dataclass(frozen=True)
class TextRule:
    """How one text cell is normalised: which characters are trimmed and what counts as null.

    Null tokens are no numbers, so number cells needn't be compared with them.
    """

    trim: str | None = SPACE_SEPARATORS
    null_tokens: tuple[str, ...] = ("",)
    null_tokens_any_case: tuple[str, ...] = ()

    def apply(self, col: Column | str) -> Column:
        return normalize_text(col, self)


SQL_TRIM = TextRule()
PYTHON_STRIP = TextRule(trim=WHITESPACE, null_tokens=("",), null_tokens_any_case=("nan",))
RAW = TextRule(trim=None, null_tokens=())


def sql_literal(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_ref(name: str) -> str:
    """SQL reference to a column by name."""
    return "`" + name.replace("`", "``") + "`"


def trim_sql(expr: str, rule: TextRule = SQL_TRIM) -> str:
    c = f"CAST({expr} AS STRING)"
    return c if rule.trim is None else f"trim(BOTH {sql_literal(rule.trim)} FROM {c})"


def text_sql(expr: str, rule: TextRule = SQL_TRIM) -> str:
    """SQL for a normalised text cell: trimmed, placeholder tokens as null."""
    c = trim_sql(expr, rule)
    if rule.null_tokens_any_case:
        listed = ", ".join(sql_literal(t.lower()) for t in rule.null_tokens_any_case)
        c = f"CASE WHEN lower({c}) NOT IN ({listed}) THEN {c} END"
    for token in rule.null_tokens:
        c = f"nullif({c}, {sql_literal(token)})"
    return c


def number_sql(expr: str, rule: TextRule = SQL_TRIM) -> str:
    """SQL for the text of a number cell, empty when the cell is no plain number."""
    return f"regexp_extract({trim_sql(expr, rule)}, {sql_literal(NUMBER)}, 0)"


def double_sql(expr: str, rule: TextRule = SQL_TRIM) -> str:
    number = f"try_cast({number_sql(expr, rule)} AS DOUBLE)"
    return f"nullif(nullif({number}, double('Infinity')), double('-Infinity'))"


def whole_sql(expr: str, rule: TextRule = SQL_TRIM) -> str:
    number = f"regexp_replace({number_sql(expr, rule)}, {sql_literal(ZERO)}, '0')"
    return f"try_cast(try_cast({number} AS DECIMAL(38,0)) AS BIGINT)"


def unreadable_sql(expr: str, rule: TextRule = SQL_TRIM) -> str:
    return f"coalesce(NOT ({text_sql(expr, rule)} RLIKE {sql_literal(NUMBER)}), FALSE)"


# Each helper below accepts a column name (built as one SQL expression, a single
# call into the JVM) or a Column (built with the Column API).

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(col: Column | str, rule: TextRule = SQL_TRIM) -> Column:
    """Trim a text cell and map placeholder tokens to null."""
    if isinstance(col, str):
        return F.expr(text_sql(column_ref(col), rule))
    c = col.cast("string")
    if rule.trim is not None:
        c = F.trim(c, F.lit(rule.trim))
    is_null = F.lit(False)
    if rule.null_tokens:
        is_null = is_null | c.isin(list(rule.null_tokens))
    if rule.null_tokens_any_case:
        is_null = is_null | F.lower(c).isin([t.lower() for t in rule.null_tokens_any_case])
    return F.when(~is_null, c)


def is_number(text: Column) -> Column:
    """True when already-normalised text reads as a number."""
    return text.rlike(NUMBER)


def parse_double(col: Column | str, rule: TextRule = SQL_TRIM) -> Column:
    """Text to double; anything that is not a plain number, or beyond a double's range, becomes null."""
    if isinstance(col, str):
        return F.expr(double_sql(column_ref(col), rule))
    t = normalize_text(col, rule)
    number = F.when(is_number(t), t).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_whole(col: Column | str, rule: TextRule = SQL_TRIM) -> Column:
    """Text to bigint, rounding half away from zero ('4115.0' -> 4115, '3.5' -> 4)."""
    if isinstance(col, str):
        return F.expr(whole_sql(column_ref(col), rule))
    t = normalize_text(col, rule)
    return F.regexp_replace(F.when(is_number(t), t), ZERO, "0").try_cast("decimal(38,0)").try_cast("bigint")


def unreadable_number(col: Column | str, rule: TextRule = SQL_TRIM) -> Column:
    """True when a cell holds text that is present but does not read as a number."""
    if isinstance(col, str):
        return F.expr(unreadable_sql(column_ref(col), rule))
    t = normalize_text(col, rule)
    return t.isNotNull() & ~is_number(t)


def half_away_round(col: Column | str, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` uses HALF_UP)."""
    return F.round(_col(col), digits)


# Timestamp layouts accepted besides ISO: the shop's local "dd/MM/yyyy HH:mm" exports.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm")


def parse_timestamp(col: Column | str, rule: TextRule = SQL_TRIM,
                    formats: tuple[str, ...] = TIMESTAMP_FORMATS) -> Column:
    """Text to timestamp without zone; unreadable text (e.g. '0000-00-00 00:00:00') becomes null."""
    t = normalize_text(col, rule)
    parsed = [t.try_cast("timestamp_ntz")] + [F.try_to_timestamp(t, F.lit(f)).cast("timestamp_ntz") for f in formats]
    return F.coalesce(*parsed)
