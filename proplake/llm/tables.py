"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from proplake.llm.words import mix
from proplake.sources.sinks import output_root


def kept(frame: DataFrame) -> DataFrame:
    """The rows of `frame`, computed once, written as Parquet and read from there.

    A lost executor costs its running tasks only, and later plans know the size.
    """
    spark = frame.sparkSession
    path = f"{output_root(spark)}/tables/{uuid.uuid4()}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


#: Bits of a membership filter: 2 MB, whatever the number of values.
FILTER_BITS = 1 << 24


def bit_places(values: np.ndarray) -> np.ndarray:
    return (mix(values.view(np.uint64)) >> np.uint64(40)).astype(np.int64)


def member_filter(values: DataFrame) -> Broadcast:
    """A filter of fixed size over a single bigint column, for tasks to drop most other values early.

    Tasks hand over the distinct places that their values set, never the values.
    With more values it lets more others pass, so an exact join must follow.
    """

    def places(batches):
        for batch in batches:
            found = np.unique(bit_places(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32))], ["place"])

    bits = np.zeros(FILTER_BITS, bool)
    bits[values.dropna().mapInArrow(places, "place int").distinct().toPandas()["place"].to_numpy(np.int64)] = True
    return values.sparkSession.sparkContext.broadcast(np.packbits(bits))


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the values may be members; never false for a member."""
    at = bit_places(values)
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0


def rows_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is in `ids`; the others go before anything is shuffled."""
    wanted = member_filter(ids.select("doc_id"))

    def chosen(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(wanted.value, batch.column("doc_id").to_numpy(zero_copy_only=False))))

    return rows.where("doc_id is not null").mapInArrow(chosen, rows.schema).join(ids.select("doc_id"), "doc_id", "left_semi")
