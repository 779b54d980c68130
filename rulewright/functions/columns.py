"""Type categories and SQL expressions (value, measure, string representation) for columns of a typed table."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from rulewright.functions import text, times
from rulewright.functions.sql import quote_name, quote_text

_KINDS = (
    ((StringType, CharType, VarcharType, NullType), "string"),
    (IntegralType, "bigint"),
    ((FloatType, DoubleType), "double"),
    (DecimalType, "decimal"),
    (BooleanType, "boolean"),
    ((DateType, TimestampType, TimestampNTZType), "timestamp"),
)


@dataclass(frozen=True)
class SourceColumn:
    """A column in a table's schema. Every property except `kind` returns a SQL expression over that table."""

    name: str
    data_type: DataType

    @property
    def kind(self) -> str:
        return next(
            (kind for types, kind in _KINDS if isinstance(self.data_type, types)),
            "other",
        )

    @property
    def quoted(self) -> str:
        return quote_name(self.name)

    @property
    def value(self) -> str:
        """The canonical value for equality comparisons; null if and only if the value is missing."""
        if self.kind == "double":
            return f"(nanvl(double({self.quoted}), NULL) + 0D)"
        if isinstance(self.data_type, (ArrayType, MapType, StructType)):
            return f"to_json({_canonicalize(self.quoted, self.data_type)})"
        if isinstance(self.data_type, BinaryType):
            return f"hex({self.quoted})"
        return f"string({self.quoted})" if self.kind == "other" else self.quoted

    @property
    def time(self) -> str:
        """A date or timestamp as a TIMESTAMP_NTZ in UTC."""
        if isinstance(self.data_type, TimestampType):
            return times.from_micros(self.micros)
        is_date = isinstance(self.data_type, DateType)
        return f"CAST({self.quoted} AS TIMESTAMP_NTZ)" if is_date else self.quoted

    @property
    def micros(self) -> str:
        """A date or timestamp as microseconds since the Unix epoch."""
        if isinstance(self.data_type, TimestampType):
            return f"unix_micros({self.quoted})"
        if isinstance(self.data_type, DateType):
            return f"(unix_date({self.quoted}) * {times.MICROS_PER_DAY})"
        return times.to_micros(self.quoted)

    @property
    def measure(self) -> str:
        """The value checked by range rules: a number as a double, a boolean as 0 or 1, a string length or a timestamp."""
        if self.kind in ("string", "other"):
            return f"double(length({self.value}))"
        if self.kind == "timestamp":
            return self.time
        return self.value if self.kind == "double" else f"double({self.quoted})"

    @property
    def text_form(self) -> str:
        if self.kind in ("string", "other"):
            return self.value
        if self.kind == "double":
            return text.double_text(self.value)
        if self.kind == "boolean":
            return text.boolean_text(self.quoted)
        if self.kind == "timestamp":
            return text.time_text(self.time)
        # Outside ANSI mode, a plain cast would format small decimals in scientific notation.
        return f"try_cast({self.quoted} AS STRING)"

    @property
    def shape(self) -> str:
        return (text.shape if self.kind in ("string", "other") else text.ascii_shape)(
            self.text_form
        )


def source_columns(schema: StructType) -> dict[str, SourceColumn]:
    """Return the columns keyed by case-sensitive name, in schema order."""
    return {field.name: SourceColumn(field.name, field.dataType) for field in schema}


def _canonicalize(value: str, data_type: DataType, depth: int = 0) -> str:
    """Normalize a nested value so that two values serialize to the same JSON if and only if they are equal."""
    lambda_var = f"item_{depth}"
    if isinstance(data_type, (FloatType, DoubleType)):
        return f"({value} + CAST(0 AS {data_type.simpleString()}))"
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return f"string({value})"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, {lambda_var} -> {_canonicalize(lambda_var, data_type.elementType, depth + 1)})"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return f"sort_array({_canonicalize(f'map_entries({value})', ArrayType(entry_type), depth)})"
    if isinstance(data_type, StructType):
        fields = ", ".join(
            quote_text(field.name)
            + ", "
            + _canonicalize(f"{value}.{quote_name(field.name)}", field.dataType, depth)
            for field in data_type
        )
        return f"IF({value} IS NULL, NULL, named_struct({fields}))"
    return value
