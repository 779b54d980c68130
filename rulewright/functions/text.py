"""String formatting for typed values, and string shapes (character-class patterns).

Value sets and shapes are defined on strings, so every type has one canonical format: `True`, `42`, `12.50`,
`2.0`, `2.5e-05`, `2025-03-01 00:00:00.000000`.
"""

import string

from rulewright.functions.sql import quote_text

# Shape symbols and the ASCII characters they represent. Separators map to themselves.
# Non-ASCII digits also map to "9", and all other characters map to "_".
SHAPE_SYMBOLS = {
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "9": string.digits,
    "P": ";!?",
}
SHAPE_SEPARATORS = "@.:/-_"

TIME_TEXT_PATTERN = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}"

# The shortest scientific notation that round-trips to the double x. Java 17 sometimes prints extra digits.
# Ignoring trailing zeros, only subnormals can need fewer than 15 digits. Just above a power of two, the
# 16-digit decimal that round-trips can be the next one above the nearest.
_SCIENTIFIC_CANDIDATES = "transform(sequence(IF(abs(x) < 2.3e-308, 0, 14), 15), digits -> format_string('%.' || digits || 'e', x))"
_NEXT_DECIMAL_CANDIDATE = (
    "concat(CAST(substring_index(format_string('%.15e', x), 'e', 1) AS DECIMAL(17, 15)) + int(sign(x)) * 1e-15BD,"
    " 'e', substring_index(format_string('%.15e', x), 'e', -1))"
)
_SHORTEST_ROUND_TRIP = f"filter({_SCIENTIFIC_CANDIDATES} || array({_NEXT_DECIMAL_CANDIDATE}, format_string('%.16e', x)), s -> double(s) = x)[0]"

# Variant for large integers that uses the exact bigint digits, since double rounding in Java 17 can get the last digit wrong.
_ROUNDED_CANDIDATES = "transform(array(10000, 1000, 100, 10, 1), u -> round(CAST(bigint(x) AS DECIMAL(20)) / u) * u)"
_LONG_DIGITS = (
    f"concat(regexp_replace(string(filter({_ROUNDED_CANDIDATES}, r -> double(r) = x)[0]), '^(-?[0-9])', '$1.'),"
    " CASE WHEN abs(x) < 1e17 THEN 'e+16' WHEN abs(x) < 1e18 THEN 'e+17' ELSE 'e+18' END)"
)


def shape(text: str) -> str:
    """Map each code point to its shape symbol, e.g. 'Hi there!' becomes 'Aa_aaaaaP'."""
    digits_normalized = f"regexp_replace({text}, {quote_text(r'\p{Nd}')}, '9')"
    return ascii_shape(
        f"IF({text} RLIKE '[^ -~]', regexp_replace({digits_normalized}, '[^ -~]', '_'), {text})"
    )


def ascii_shape(text: str) -> str:
    """Compute the shape of printable ASCII, such as a formatted number, with a lookup table instead of a regex."""
    source_chars = "".join(SHAPE_SYMBOLS.values())
    symbols = "".join(symbol * len(chars) for symbol, chars in SHAPE_SYMBOLS.items())
    other_chars = "".join(
        c for c in " " + string.punctuation if c not in source_chars + SHAPE_SEPARATORS
    )
    return f"translate({text}, {quote_text(source_chars + other_chars)}, '{symbols}{'_' * len(other_chars)}')"


def shape_example(text: str) -> str:
    """Return the canonical example string with the same shape as `text`."""
    return f"replace({shape(text)}, 'P', {quote_text(SHAPE_SYMBOLS['P'][0])})"


def digest(text: str) -> str:
    """Compute a 32-byte SHA-256 digest to use in place of a string that is too long to shuffle or store."""
    return f"unhex(sha2({text}, 256))"


def surrogate_key(text: str, keep_shape: bool) -> str:
    """Build a short hash key that identifies `text`. With `keep_shape`, the key's shape also identifies the input's shape."""
    value_hash = f"translate(sha2({text}, 256), '0123456789', 'ghijklmnop')"
    # Encode the shape's hash with characters that map to ten distinct shape symbols.
    shape_hash = (
        f"translate(sha2({shape(text)}, 256), '0123456789abcdef', 'aA9;@.:/-_aA9;@.')"
    )
    return f"concat({value_hash}, {shape_hash})" if keep_shape else value_hash


def boolean_text(value: str) -> str:
    return f"CASE {value} WHEN true THEN 'True' WHEN false THEN 'False' END"


def time_text(time: str) -> str:
    """Format a TIMESTAMP_NTZ with exactly six fractional digits."""
    return f"rpad(regexp_replace(string({time}), '(:[0-9][0-9])$', '$1.'), 26, '0')"


def double_text(number: str) -> str:
    """Format a double as its shortest round-trip string, using scientific notation below 1e-4 and from 1e16 up.

    Spark's default format already matches from 1e-3 up to 1e7. Less common magnitudes are handled in a lambda,
    which binds the number once and keeps the long fallback expressions out of the generated code.
    """
    fixed_point = (
        "regexp_replace(string(CAST(x AS DECIMAL(38, 21))), '(?<=[0-9])0+$', '')"
    )
    scientific = f"IF(abs(x) BETWEEN 1e16 AND 1e19 AND try_cast(x AS BIGINT) = x, {_LONG_DIGITS}, {_SHORTEST_ROUND_TRIP})"
    fallback = (
        f"CASE WHEN abs(x) >= 1e-4 AND abs(x) < 1e16 THEN {fixed_point}"
        " WHEN abs(x) = double('inf') THEN IF(x > 0, 'inf', '-inf')"
        f" ELSE regexp_replace({scientific}, '[.]?0*e', 'e') END"
    )
    needs_fallback = f"abs({number}) >= 1e7 OR abs({number}) < 1e-3 AND {number} != 0"
    return f"IF({needs_fallback}, transform(array({number}), x -> {fallback})[0], string({number}))"
