"""Shuffle dozens of small records per kilobyte of text without the overhead of one Spark row per record.

A packet is a single row holding all records of one type that a block sends to one group, keyed by `to`.
Records are byte-transposed (stored one byte plane at a time), so the shuffle codec compresses constant
or ascending fields to almost nothing.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rulewright.llm.common.arrays import run_offsets, run_starts

PACKET_SCHEMA = "to bigint, kind string, records binary"
_ARROW_PACKET_SCHEMA = pa.schema(
    {"to": pa.int64(), "kind": pa.string(), "records": pa.binary()}
)


@dataclass(frozen=True)
class RecordType:
    """A named layout for fixed-size records. One shuffle can carry several record types."""

    kind: str
    dtype: np.dtype

    def new(self, size: int, /, **fields: np.ndarray | int) -> np.ndarray:
        records = np.zeros(size, self.dtype)
        for name, values in fields.items():
            records[name] = values
        return records

    def pack(self, records: np.ndarray, group_ids: np.ndarray) -> pa.Table:
        """Pack records into one packet per group; `group_ids` gives each record's destination group."""
        order = np.argsort(group_ids, kind="stable")
        group_ids = group_ids[order].astype(np.int64)
        record_bytes = (
            np.ascontiguousarray(records)
            .view(np.uint8)
            .reshape(-1, self.dtype.itemsize)
            .take(order, axis=0)
        )
        offsets = run_offsets(run_starts(group_ids))
        payloads = [
            record_bytes[start:end].tobytes("F")
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.table(
            [group_ids[offsets[:-1]], [self.kind] * len(payloads), payloads],
            _ARROW_PACKET_SCHEMA,
        )

    def packets_in(self, packets: pa.Table) -> pa.Table:
        return packets.filter(pc.equal(packets["kind"], self.kind)).cast(
            _ARROW_PACKET_SCHEMA
        )

    def unpack(self, packets: pa.Table) -> np.ndarray:
        """Decode all records of this type from the packets."""
        record_size = self.dtype.itemsize
        payloads = [b"", *self.packets_in(packets)["records"].to_pylist()]
        planes = np.concatenate(
            [
                np.frombuffer(payload, np.uint8).reshape(record_size, -1)
                for payload in payloads
            ],
            axis=1,
        )
        return np.ascontiguousarray(planes.T).reshape(-1).view(self.dtype)


def shuffle_and_apply(
    packets: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Group packets by destination and apply `func` to each group."""
    return packets.groupBy("to").applyInArrow(lambda group: func(group), schema)


def group_count(df: DataFrame, total_size: int, group_size: int) -> int:
    """Return the number of groups needed to split `total_size` by `group_size` and keep all cores busy."""
    return max(
        ceil(total_size / group_size),
        2 * df.sparkSession.sparkContext.defaultParallelism,
    )
