"""Versioned result tables on plain Parquet, with atomic, idempotent writes.

Each write goes to a new numbered directory and is committed once its `_schema.json` exists, so readers
see either the old table or the new one, never a mix. Nothing is overwritten or deleted; versions
older than the latest `-full` snapshot are no longer read and can be left to a retention policy.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulewright.functions.sql import quote_name
from rulewright.sources import files
from rulewright.sources.scratch import new_scratch_path

_VERSION_PATTERN = re.compile(r"(\d{9})-(full|changes)")
_COMMIT_MARKER = "_schema.json"

# At this many live versions, the next upsert compacts the table to keep reads cheap.
MAX_LIVE_VERSIONS = 16


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at `path`. The upsert `keys` identify either one row or a group, such as a day."""

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(self._live_versions())

    def location(self) -> str:
        """Return the immutable Parquet directory of the latest committed version."""
        return files.qualify_path(self.spark, self._live_versions()[-1])

    def read(self) -> DataFrame:
        schemas, keys = self._described_versions()
        return _get_latest_rows(
            [self._scan(path, schema) for path, schema in schemas.items()], keys
        )

    def relation(self) -> str:
        """Return a SQL relation for the rows that `read` currently returns."""
        schemas, keys = self._described_versions()
        scans = [
            f"parquet.{quote_name(files.qualify_path(self.spark, path))}"
            for path in schemas
        ]
        if len(scans) == 1:
            return scans[0]
        columns = ", ".join(map(quote_name, [*schemas.values()][-1].names))
        # An empty partitioned write leaves no file for SQL to infer a schema from.
        non_empty = [
            scan
            for scan, version in zip(scans, schemas.items())
            if self._scan(*version).inputFiles()
        ]
        selects = (
            f"SELECT {columns}, {index} AS _version FROM {scan}"
            for index, scan in enumerate(non_empty or scans)
        )
        rank = f"rank() OVER (PARTITION BY {', '.join(map(quote_name, keys))} ORDER BY _version DESC)"
        return f"(SELECT {columns} FROM (SELECT *, {rank} AS _age FROM ({' UNION ALL '.join(selects)})) WHERE _age = 1)"

    def lacking(self, column: str, values: Sequence) -> list:
        """Return the `values` not yet stored in `column`, which a restarted job still has to process."""
        if not self.exists():
            return list(values)
        existing_df = (
            self.read()
            .filter(F.col(column).isin(list(values)))
            .select(column)
            .distinct()
        )
        existing_values = {value for (value,) in existing_df.collect()}
        return [value for value in values if value not in existing_values]

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with `df` and read the result back."""
        return self._write(df, "full", partition_by)

    def ensure(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it exists; otherwise create it from `build()`."""
        return self.read() if self.exists() else self.replace(build())

    def upsert(self, updates: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Insert or replace the rows for every key in `updates`. This operation is idempotent."""
        if not self.keys:
            raise ValueError(f"{self.path} needs keys for an upsert")
        versions = self._live_versions()
        if len(versions) >= MAX_LIVE_VERSIONS:
            self._write(
                _get_latest_rows([self.read(), updates], self.keys),
                "full",
                partition_by,
            )
        else:
            self._write(updates, "changes" if versions else "full", partition_by)

    def _described_versions(self) -> tuple[dict[str, StructType], list[str]]:
        """Return each live version's schema by path, and the upsert keys from the latest commit."""
        markers = {
            path: json.loads(files.read_text(self.spark, f"{path}/{_COMMIT_MARKER}"))
            for path in self._live_versions()
        }
        if not markers:
            raise FileNotFoundError(f"no finished table in {self.path}")
        schemas = {
            path: StructType.fromJson(marker["schema"])
            for path, marker in markers.items()
        }
        return schemas, [*markers.values()][-1]["keys"]

    def _version_names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def _live_versions(self) -> list[str]:
        """Return the paths of the latest committed snapshot and the changes committed since, oldest first."""
        live_paths = []
        for name in reversed(self._version_names()):
            path = f"{self.path}/{name}"
            if files.exists(self.spark, f"{path}/{_COMMIT_MARKER}"):
                live_paths.insert(0, path)
                if name.endswith("full"):
                    break
        return live_paths

    def _write(
        self, df: DataFrame, version_type: str, partition_by: Sequence[str]
    ) -> DataFrame:
        version_numbers = [
            int(name.partition("-")[0]) for name in self._version_names()
        ]
        path = f"{self.path}/{max(version_numbers, default=0) + 1:09d}-{version_type}"
        df.write.partitionBy(list(partition_by)).parquet(path)
        marker = {"schema": df.schema.jsonValue(), "keys": list(self.keys)}
        files.write_atomically(
            self.spark, f"{path}/{_COMMIT_MARKER}", json.dumps(marker).encode()
        )
        return self._scan(path, df.schema)

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).to(schema.toNullable())


def _get_latest_rows(versions: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest version that contains the key."""
    if len(versions) == 1:
        return versions[0]
    versioned_dfs = [
        df.withColumn("_version", F.lit(index)) for index, df in enumerate(versions)
    ]
    window = Window.partitionBy(*keys).orderBy(F.desc("_version"))
    ranked = reduce(DataFrame.unionByName, versioned_dfs).withColumn(
        "_age", F.rank().over(window)
    )
    return ranked.filter("_age = 1").drop("_version", "_age")


@dataclass(frozen=True)
class Store:
    """A job's output directory, containing its named tables."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Store":
        """Create an empty store under the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, prefix))

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def table(self, name: str, keys: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.spark, self.path(name), keys)

    def claim(self, job_name: str, **inputs: object) -> None:
        """Record a resumable job's input fingerprints, and raise if they differ from an earlier run's.

        DataFrames match if they contain the same rows, regardless of order or partitioning.
        """
        current = {name: _fingerprint(value) for name, value in inputs.items()}
        manifest_path = self.path(f"_{job_name}_inputs.json")
        if not files.exists(self.spark, manifest_path):
            files.write_atomically(
                self.spark, manifest_path, json.dumps(current).encode()
            )
        recorded = json.loads(files.read_text(self.spark, manifest_path))
        if changed := [name for name in current if current[name] != recorded.get(name)]:
            raise ValueError(
                f"{self.folder} holds results for other inputs ({', '.join(changed)}); use a new folder"
            )


def _fingerprint(value: object) -> str:
    if not isinstance(value, DataFrame):
        return repr(value)
    row_count, checksum = value.selectExpr(
        "count(*)", "sum(CAST(xxhash64(string(struct(*))) AS DECIMAL(38)))"
    ).first()
    return f"{row_count} rows, checksum {checksum}"
