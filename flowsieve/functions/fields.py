"""SQL expression builders for splitting and validating the fields of a CSV line.

Spark's CSV parser is fast, but it does not report a line's field count or which field is invalid,
and it accepts ``NaN``, ``Inf`` and ``5d`` as numbers. A single regex therefore routes simple lines
directly to the parser, and only the few remaining lines are validated field by field.
"""

from collections.abc import Sequence

from flowsieve.functions.sql import array_of, is_finite

BAD_NUMBER = "bad_number"
MISSING_NUMBER = "missing_number"

# All patterns use possessive quantifiers to keep matching linear in the line length.
_FIELD_AND_COMMA = '((?:"[^"]*+"|[^,])*+),'
_DECIMAL = r"^ *+[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\\z"
_PLAIN_NUMBER = "[0-9]{1,300}+(?:[.][0-9]*+)?+"
_PLAIN_TEXT = '[^,"]*+'
_PLAIN_LABEL = '[.]*+[^,"]++'


def is_simple_line(line: str, numeric_flags: Sequence[bool]) -> str:
    """Build a predicate for the common case: a valid line without quotes, signs or exponents."""
    feature_patterns = [
        _PLAIN_NUMBER if is_numeric else _PLAIN_TEXT for is_numeric in numeric_flags
    ]
    return rf"{line} rlike '^{','.join([*feature_patterns, _PLAIN_LABEL])}\\z'"


def split_fields(line: str) -> str:
    """Build SQL that splits a line on unquoted commas and strips enclosing double quotes."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), '{_FIELD_AND_COMMA}')"
    unescaped = """replace(substr(piece, 2, length(piece) - 2), '""', '"')"""
    unquoted = f"""transform({raw_fields}, piece -> if(piece like '"%"', {unescaped}, piece))"""
    return f"""if(contains({line}, '"'), {unquoted}, split({line}, ','))"""


def validate_fields(fields: str, numeric_flags: Sequence[bool]) -> str:
    """Build SQL that maps each field to ``bad_number``, ``missing_number`` or null if valid."""
    is_numeric = f"get({array_of(map(str, numeric_flags), 'boolean')}, place)"
    is_decimal = f"text rlike '{_DECIMAL}' and {is_finite('try_cast(text as double)')}"
    return f"""transform({fields}, (text, place) -> case
        when {is_numeric} and text = '' then '{MISSING_NUMBER}'
        when {is_numeric} and not ({is_decimal}) then '{BAD_NUMBER}'
    end)"""


def blank_invalid_fields(fields: str, errors: str) -> str:
    """Build SQL that joins fields into a well-formed CSV line, leaving invalid fields empty."""
    quoted_field = """concat('"', replace(text, '"', '""'), '"')"""
    cleaned_field = f"if(fault is null and text != '', {quoted_field}, '')"
    return f"array_join(zip_with({fields}, {errors}, (text, fault) -> {cleaned_field}), ',')"
