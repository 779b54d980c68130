"""Join a lookup table onto a large, possibly skewed table."""

from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.sources.scratch import materialize, materialize_with_metrics

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Only the most frequent keys are salted; any key beyond this limit has less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 10_000
SALTS_PER_PARTITION = 4

# A stream's hot keys are not known in advance, so every key is spread over this many salt buckets.
STREAM_SALTS = 16

_ROW_AS_TEXT = "string(struct(*))"
_BYTES_PER_FIELD = 16
# The partition id spreads duplicate rows across salts. The hash is independent of row order, so a
# retried task assigns each row the same salt.
_SALT_HASH = f"xxhash64({_ROW_AS_TEXT}, spark_partition_id())"


class Lookup:
    """A lookup table with few rows per key, materialised and sized once for reuse across joins.

    The table is broadcast if it is small enough. Otherwise a salted shuffle join spreads each hot key
    across tasks in proportion to its row count. Joins are null-safe.
    """

    def __init__(
        self, lookup_df: DataFrame, keys: Sequence[str], *, counting: str = "false"
    ):
        """Materialise `lookup_df` and set `counted` to the number of rows matching the SQL predicate `counting`."""
        row_bytes = f"octet_length({_ROW_AS_TEXT}) + {_BYTES_PER_FIELD * len(lookup_df.columns)}"
        self.facts, metrics = materialize_with_metrics(
            lookup_df, size=f"sum({row_bytes})", counted=f"count_if({counting})"
        )
        self.keys = list(keys)
        self.size_bytes = metrics["size"] or 0
        self.counted = metrics["counted"]

    @property
    def is_broadcast(self) -> bool:
        return self.size_bytes <= MAX_BROADCAST_BYTES

    def derive(
        self,
        transform: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] | None = None,
    ) -> "Lookup":
        """Return a filtered or projected copy. The size estimate is reused, so `transform` must not add much data."""
        derived = copy(self)
        derived.facts, derived.keys = transform(self.facts), list(keys or self.keys)
        return derived

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table onto `df`; `how` is inner, left, left_semi or left_anti."""
        if self.is_broadcast:
            return null_safe_join(df, F.broadcast(self.facts), self.keys, how)
        return (
            self._salted_stream_join(df, how)
            if df.isStreaming
            else self._salted_join(df, how)
        )

    def _salted_stream_join(self, df: DataFrame, how: str) -> DataFrame:
        salted_df = df.withColumn(
            "_salt", F.expr(f"pmod({_SALT_HASH}, {STREAM_SALTS})")
        )
        replicated_df = self.facts.withColumn(
            "_salt", F.expr(f"explode(sequence(0, {STREAM_SALTS - 1}))")
        )
        return null_safe_join(
            salted_df, replicated_df, [*self.keys, "_salt"], how
        ).drop("_salt")

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        max_salts = SALTS_PER_PARTITION * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salt_counts = df.groupBy(*self.keys).agg(
            F.expr(f"least(ceil(count(*) / {ROWS_PER_SALT}), {max_salts}) AS _salts")
        )
        hot_keys = materialize(
            salt_counts.filter("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(MAX_HOT_KEYS)
        )

        def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
            joined = null_safe_join(input_df, F.broadcast(hot_keys), self.keys, "left")
            return joined.withColumn("_salt", F.expr(salt_expr)).drop("_salts")

        salted_df = add_salt(df, f"IF(_salts IS NULL, 0, pmod({_SALT_HASH}, _salts))")
        replicated_df = add_salt(
            self.facts, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
        )
        return null_safe_join(
            salted_df, replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `lookup_df` onto `df` with a single-use `Lookup`."""
    return Lookup(lookup_df, keys).attach_to(df, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
