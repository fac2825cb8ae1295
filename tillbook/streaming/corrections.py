"""Emit retractions to keep aggregates correct when a later change supersedes an earlier one."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that differ only in these low bits share one state entry, and therefore one Python call.
_NEIGHBOUR_BITS = 7


def build_retraction_stream(
    feed: DataFrame, key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Track the latest version of each key in a change feed and retract superseded versions.

    Each batch emits ``value_columns`` and ``changed_at`` with a ``sign`` of 1 for new versions and
    -1 for the versions they replace, so signed sums can update an aggregate incrementally.
    Duplicate and stale changes emit no rows. Spark's built-in streaming aggregations cannot be used
    because they do not emit the previous value. Only state for the batch's key ranges is read.
    """

    def deduplicate_batches(batches):
        """Keep the latest change per key in each Arrow batch.

        Stateful operators have no partial aggregation, so this reduces hot keys before the shuffle.
        """
        for batch in batches:
            batch = batch.sort_by(
                [("moment", "descending"), ("change_id", "descending")]
            )
            encoded_keys = batch["key"].dictionary_encode().indices.to_numpy()
            yield batch.take(np.unique(encoded_keys, return_index=True)[1])

    def update_state(_group_key, pdf_iter, state):
        previous = json.loads(state.get[0]) if state.exists else {}
        latest = dict(previous)
        for pdf in pdf_iter:
            for _, row_key, *change in pdf.to_numpy().tolist():
                latest[row_key] = max(latest.get(row_key, change), change)
        state.update((json.dumps(latest),))
        changed_keys = [
            row_key for row_key in latest if latest[row_key] != previous.get(row_key)
        ]
        rows = [(*latest[row_key], 1) for row_key in changed_keys]
        rows += [
            (*previous[row_key], -1) for row_key in changed_keys if row_key in previous
        ]
        if rows:
            yield pd.DataFrame(rows, columns=["moment", "change_id", "version", "sign"])

    changes = feed.select(
        F.concat_ws(
            "/", *[F.shiftright(column, _NEIGHBOUR_BITS) for column in key]
        ).alias("near"),
        F.concat_ws("/", *key).alias("key"),
        F.unix_micros("changed_at").alias("moment"),
        "change_id",
        F.to_json(F.struct(*value_columns)).alias("version"),
    )
    output_schema = "moment long, change_id long, version string, sign long"
    return (
        changes.mapInArrow(deduplicate_batches, changes.schema)
        .groupBy("near")
        .applyInPandasWithState(
            update_state, output_schema, "versions string", "append", "NoTimeout"
        )
        .withColumn(
            "version", F.from_json("version", feed.select(*value_columns).schema)
        )
        .select("version.*", F.timestamp_micros("moment").alias("changed_at"), "sign")
    )
