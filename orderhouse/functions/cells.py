"""Rules for parsing the text cells of an export into typed values.

The rules are Spark SQL strings because they are applied to dozens of columns at once, and parsing
one string is far cheaper than making hundreds of ``Column`` calls. They never raise on bad input
and are independent of ANSI mode and the session time zone.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from orderhouse.schema import ColumnKind, SourceColumn

UNPARSABLE = "unparsable"
OVERFLOW = "overflow"
TOO_LONG = "too_long"

# Assumed distance, in kilometres, for values such as '<1km'.
SHORT_DISTANCE_KM = "0.5"

_MONTHS = "january,february,march,april,may,june,july,august,september,october,november,december"

_SPACE = r"\p{IsWhite_Space}"
_BLANK = rf"^{_SPACE}*+\z"
_PLAIN_NUMBER = r"^\d++\.?+\d*+\z"
_NUMBER = rf"^{_SPACE}*+([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+){_SPACE}*+\z"
_UNIT = "(?iu:km)"
_SHORT_DISTANCE = rf"^{_SPACE}*+{_UNIT}*+<"
# Matches e.g. '7:05 PM, April 2 2026'. The minute, month and day are validated afterwards.
_TIME = (
    rf"^{_SPACE}*+(?:0?[1-9]|1[0-2]):\d\d?{_SPACE}++[AaPp][Mm],"
    rf"{_SPACE}++[A-Za-z]++{_SPACE}++\d\d?{_SPACE}++(?!0000)\d\d\d\d{_SPACE}*+\z"
)


def value(column: SourceColumn) -> str:
    """Return SQL that parses a number, distance or timestamp into its staging type.

    Blank and invalid cells evaluate to null.
    """
    col_name = column.name
    if column.kind is ColumnKind.TIME:
        tokens_sql = rf"regexp_extract_all({col_name}, r'\w+', 0)"
        return f"if({col_name} RLIKE r'{_TIME}', {_let_sql('words', tokens_sql, _make_timestamp_sql('words'))}, NULL)"
    decimal_type = column.data_type.simpleString()
    # Check the magnitude first: an exponent such as 1e-999999999 would make the exact cast expand
    # a billion digits. The returned value is never converted through a double.
    safe_cast_sql = f"""CASE
        WHEN numeral = '' THEN NULL
        WHEN abs(double(numeral)) < 1e-3 THEN cast(0 AS {decimal_type})
        WHEN abs(double(numeral)) < 1e20 THEN try_cast(numeral AS {decimal_type})
    END"""
    return f"""CASE
        WHEN {col_name} IS NULL OR {col_name} = '' THEN NULL
        WHEN {col_name} = '0' THEN cast(0 AS {decimal_type})
        WHEN {col_name} RLIKE r'{_PLAIN_NUMBER}' THEN try_cast({col_name} AS {decimal_type})
        ELSE {_let_sql("numeral", _extract_number_sql(column.kind, col_name), safe_cast_sql)}
    END"""


def violated_rule_sql(column: SourceColumn, parsed_col: str) -> str:
    """Return SQL for the name of the rule a cell violates, or null if it is valid.

    ``parsed_col`` names the column that holds the cell's parsed value.
    """
    col_name = column.name
    if column.is_text:
        # Check the byte length first, since counting code points scans the whole string.
        max_length = column.max_length
        is_too_long = f"octet_length({col_name}) > {max_length} AND char_length({col_name}) > {max_length}"
        return f"if({is_too_long}, '{TOO_LONG}', NULL)"
    is_number = (
        "false"
        if column.kind is ColumnKind.TIME
        else f"{_extract_number_sql(column.kind, 'cell')} <> ''"
    )
    violation_sql = f"""CASE
        WHEN cell RLIKE r'{_BLANK}' THEN NULL
        WHEN {is_number} THEN '{OVERFLOW}'
        ELSE '{UNPARSABLE}'
    END"""
    return f"if({parsed_col} IS NULL AND {col_name} <> '', {_let_sql('cell', col_name, violation_sql)}, NULL)"


def _let_sql(name: str, expression: str, body: str) -> str:
    """Return SQL that evaluates ``expression`` once and binds it to ``name`` within ``body``.

    The lambda also stops codegen from putting the rules for all columns in one Java method, which
    would be too large to JIT-compile and would run at less than half the speed.
    """
    return f"transform(array({expression}), {name} -> {body})[0]"


def _extract_number_sql(kind: ColumnKind, cell_sql: str) -> str:
    """Return SQL that extracts a number without padding, separators or units (``''`` if none)."""
    if kind is ColumnKind.DISTANCE:
        number_sql = (
            f"regexp_extract(regexp_replace({cell_sql}, r'{_UNIT}', ''), r'{_NUMBER}')"
        )
        return f"if({cell_sql} RLIKE r'{_SHORT_DISTANCE}', '{SHORT_DISTANCE_KM}', {number_sql})"
    return f"regexp_extract(replace({cell_sql}, ',', ''), r'{_NUMBER}')"


def _make_timestamp_sql(tokens_sql: str) -> str:
    hour, minute, am_pm, month, day, year = (
        f"{tokens_sql}[{index}]" for index in range(6)
    )
    month_name = f"translate({month}, '{ascii_uppercase}', '{ascii_lowercase}')"
    is_pm = f"left({am_pm}, 1) IN ('P', 'p')"
    return f"""try_make_timestamp_ntz(
        int({year}), find_in_set({month_name}, '{_MONTHS}'), int({day}),
        int({hour}) % 12 + if({is_pm}, 12, 0), int({minute}), 0
    )"""
