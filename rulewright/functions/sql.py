"""SQL quoting and general-purpose expression helpers."""

import re
from collections.abc import Iterable, Mapping

# Escape sequences for string literals. An unescaped "${...}" would trigger Spark's variable substitution.
_ESCAPES = (("\\", "\\\\"), ("'", "\\'"), ("${", "$\\{"))


def quote_name(name: str) -> str:
    """Quote an identifier that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    for raw, escaped in _ESCAPES:
        text = text.replace(raw, escaped)
    return f"'{text}'"


def as_literal(expression: str) -> str:
    """Escape and quote the value of `expression` at query time, as `quote_text` does for a Python string."""
    for raw, escaped in _ESCAPES:
        expression = f"replace({expression}, {quote_text(raw)}, {quote_text(escaped)})"
    quote = quote_text("'")
    return f"concat({quote}, {expression}, {quote})"


def template(text: str) -> str:
    """Render `text` at query time, replacing each `{column}` placeholder with that string column's value."""
    parts = re.split(r"\{([a-z_]+)\}", text)
    return (
        "concat("
        + ", ".join(part if i % 2 else quote_text(part) for i, part in enumerate(parts))
        + ")"
    )


def array_expr(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def string_array_expr(values: Iterable[str]) -> str:
    return array_expr(map(quote_text, values))


def struct_expr(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def is_one_of(expression: str, values: Iterable[str]) -> str:
    return f"({expression} IN ({', '.join(map(quote_text, values))}))"


def switch(expression: str, cases: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE expression that selects the entry in `cases` whose key equals the string `expression`."""
    branches = " ".join(
        f"WHEN {quote_text(key)} THEN {value}" for key, value in cases.items()
    )
    return f"CASE {expression} {branches} ELSE {default} END"


def contains_match(text: str, pattern: str) -> str:
    return f"({text} RLIKE {quote_text(pattern)})"


def matches_fully(text: str, pattern: str) -> str:
    """Check whether the entire string matches `pattern`. Unlike `$`, this does not ignore a trailing newline."""
    return contains_match(text, rf"\A(?:{pattern})\z")


def finite_or_null(number: str) -> str:
    """Convert the number to a double, mapping NaN and infinities to null and -0.0 to 0.0."""
    return f"CASE WHEN abs({number}) < double('inf') THEN ({number}) + 0D END"


def unused_name(name: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with `existing_names`, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += "_"
    return name
