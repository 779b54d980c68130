"""Type checks and parsers for booleans, numbers and timestamps stored as strings.

`parse_test_flags` returns a bitmask with one bit per check, so `bit_and` gives the checks that an entire
column passes. The aggregate is mergeable, so it works in a single pass, per load and on streams.
"""

from rulewright.functions.sql import contains_match, matches_fully
from rulewright.functions.times import MICROS_PER_MINUTE, to_micros

# Accepted boolean tokens, matched ignoring case and surrounding whitespace.
TRUE_TOKENS = ("true", "t", "1")
FALSE_TOKENS = ("false", "f", "0")

# Regexes for the supported datetime formats, keyed by layout id.
LAYOUTS = {
    1: r"\d{4}-\d{2}-\d{2}",
    2: r"\d{2}\.\d{2}\.\d{4}",
    3: r"\d{4}/\d{2}/\d{2}",
    4: r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}",
    5: r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d+",
    6: r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d+[+-]\d{2}:?\d{2}",
    7: r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+Z",
}
_DAY_FIRST, _SLASHED, _WITH_OFFSET = 2, 3, 6
_MAX_OFFSET_MINUTES = 18 * 60

# Stricter than Spark's cast, which accepts '1d' and 'NaN'. Possessive quantifiers avoid backtracking on long digit runs.
NUMBER_PATTERN = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"

FLAG, NUMBER, INTEGER, BLANK = 1, 2, 4, 8
LAYOUT_BITS = {layout: BLANK << layout for layout in LAYOUTS}


def has_flag(bitmask: str, bit: int) -> str:
    """Check whether `bit` is set in `bitmask`."""
    return f"(({bitmask} & {bit}) != 0)"


def _is_token(text: str, tokens: tuple[str, ...]) -> str:
    return matches_fully(
        text, rf"\p{{IsWhite_Space}}*+(?i:{'|'.join(tokens)})\p{{IsWhite_Space}}*+"
    )


def parse_test_flags(text: str) -> str:
    """Build the bitmask of type checks that a non-null string passes. Blank strings pass both numeric checks."""
    fits_bigint = f"NOT {contains_match(text, '[.eE]')} AND try_cast({text} AS BIGINT) IS NOT NULL"
    numeric_bits = f"{NUMBER} + IF({fits_bigint}, {INTEGER}, 0) + IF(trim({text}) IN ('0', '1'), {FLAG}, 0)"
    layout_branches = " ".join(
        f"WHEN {matches_fully(text, pattern)} THEN {LAYOUT_BITS[layout]}"
        for layout, pattern in LAYOUTS.items()
    )
    boolean_bit = f"IF({_is_token(text, TRUE_TOKENS + FALSE_TOKENS)}, {FLAG}, 0)"
    # The first and fourth branches are fast paths that skip regexes ordinary text cannot match.
    return f"""
        CASE WHEN {text} >= 'A' THEN {boolean_bit}
             WHEN {matches_fully(text, NUMBER_PATTERN)} THEN {numeric_bits}
             WHEN trim({text}) = '' THEN {NUMBER + INTEGER + BLANK}
             WHEN substr({text}, 5, 1) NOT IN ('-', '/') AND substr({text}, 3, 1) != '.' THEN {boolean_bit}
             {layout_branches}
             ELSE 0 END"""


def parse_flag(text: str) -> str:
    """Parse a string that passes the boolean check into a boolean."""
    return _is_token(text, TRUE_TOKENS)


def parse_integer(text: str) -> str:
    """Parse a string that passes the integer check into a bigint; null if blank."""
    return f"CASE WHEN trim({text}) != '' THEN try_cast({text} AS BIGINT) END"


def parse_double(text: str) -> str:
    """Parse a string that passes the number check into the nearest double; null if blank."""
    return f"CASE WHEN trim({text}) != '' THEN try_cast({text} AS DOUBLE) + 0D END"


def parse_micros(text: str, layout: str) -> str:
    """Parse a string with the given layout id into UTC epoch microseconds; null for an invalid date, time or offset."""
    iso_text = f"""
        CASE {layout}
            WHEN {_DAY_FIRST} THEN concat_ws('-', substr({text}, 7), substr({text}, 4, 2), left({text}, 2))
            WHEN {_SLASHED} THEN replace({text}, '/', '-')
            ELSE regexp_extract({text}, '^.{{10}}(.{{9}}([.][0-9]{{1,6}})?)?', 0) END"""
    local_micros = to_micros(f"try_cast({iso_text} AS TIMESTAMP_NTZ)")
    offset_micros = f"IF({layout} = {_WITH_OFFSET}, {_offset_minutes(text)}, 0) * {MICROS_PER_MINUTE}L"
    year = f"substr({text}, IF({layout} = {_DAY_FIRST}, 7, 1), 4)"
    return f"CASE WHEN {year} != '0000' THEN {local_micros} - {offset_micros} END"


def _offset_minutes(text: str) -> str:
    hhmm = f"try_cast(right(replace({text}, ':', ''), 5) AS INT)"
    minutes = f"({hhmm} DIV 100 * 60 + {hhmm} % 100)"
    return f"CASE WHEN abs({hhmm}) % 100 < 60 AND abs({minutes}) <= {_MAX_OFFSET_MINUTES} THEN {minutes} END"
