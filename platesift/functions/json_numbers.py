"""Normalize numeric literals in JSON text so that Spark parses them without losing precision.

A variant stores a plain-notation number of up to 38 digits as a decimal, but rounds any other to a
double. An id such as 45035996273704965e-1 would then look like an integer, and a rating just above
10 would round to 10.
"""

from __future__ import annotations

from platesift.functions.sql_text import quote

DECIMAL_DIGITS = 38

_PRECISION_LOSS_PATTERN = quote(rf"\d(?:[eE][-+\d]|[\d.]{{{DECIMAL_DIGITS}}})")
_TOKEN_PATTERN = quote(r'(?s)"(?:[^"\\]++|\\.?)*+"?|[-+.\deE]++|[^-+.\deE"]++')
_NUMBER_PATTERN = quote(r"\A(-?)(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([-+]?\d++))?\z")


def normalize_numbers_sql(json_expr: str) -> str:
    """Build SQL that rewrites JSON numbers in plain notation, without exponents or redundant zeros.

    Numbers with more than 38 digits are truncated and end in a sticky digit of 1, which keeps them
    non-integer and preserves comparisons with any lower-precision bound. Numbers of 1e38 or more,
    and those small enough to lose digits, remain doubles. Strings and any other tokens that are not
    strict JSON numbers are left unchanged.
    """
    sign, integer_part, fraction, exponent = (
        f"regexp_extract(token, {_NUMBER_PATTERN}, {group})" for group in range(1, 5)
    )
    significand = f"trim(LEADING '0' FROM {integer_part} || {fraction})"
    number_parts = (
        f"named_struct('digits', trim(TRAILING '0' FROM {significand}), 'point',"
        f" length({significand}) - length({fraction}) + zeroifnull(try_cast({exponent} AS double)))"
    )
    max_digits = f"{DECIMAL_DIGITS} + int(least(n.point, 0))"
    digits = f"if(length(n.digits) > {max_digits}, left(n.digits, {max_digits} - 1) || '1', n.digits)"
    plain_notation = f"""CASE
        WHEN n.digits = '' THEN '0'
        WHEN n.point <= -323 THEN {sign} || '5e-324'
        WHEN n.point > {DECIMAL_DIGITS} OR {max_digits} < least(length(n.digits), 20) THEN token
        WHEN n.point <= 0 THEN concat({sign}, '0.', repeat('0', int(-n.point)), {digits})
        WHEN n.point >= least(length(n.digits), {DECIMAL_DIGITS})
            THEN {sign} || rpad(n.digits, int(n.point), '0')
        ELSE {sign} || overlay({digits} PLACING '.' FROM int(n.point) + 1 FOR 0)
    END"""
    normalized_number = f"transform(array({number_parts}), n -> {plain_notation})[0]"
    normalized_token = (
        f"if(regexp_like(token, {_NUMBER_PATTERN}), {normalized_number}, token)"
    )
    tokens = f"transform(regexp_extract_all({json_expr}, {_TOKEN_PATTERN}, 0), token -> {normalized_token})"
    return f"if(regexp_like({json_expr}, {_PRECISION_LOSS_PATTERN}), array_join({tokens}, ''), {json_expr})"
