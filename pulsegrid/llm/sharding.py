"""Placement of documents on shards by a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own,
and the shards take turns claiming the first free slot they prefer.  They
end up with equally many slots, and when a shard comes or goes, few slots
change hands.  A document finds its shard by one look into the table.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.columns import free_name

#: A prime; the table is broadcast, so this also bounds what is sent.
SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The place in `shards` of each slot's owner; `slots` must be prime."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and differ")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime and no less than the number of shards")
    next_slot = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    skip = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    owner = [-1] * slots
    free = slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[next_slot[shard]] >= 0:
                next_slot[shard] = (next_slot[shard] + skip[shard]) % slots
            owner[next_slot[shard]] = shard
            free -= 1
    return np.array(owner)


def assign_shards(docs: DataFrame, shards: list[str], id_col: str = "doc_id", text_col: str = "text",
                  out_col: str = "shard", slots: int = SLOTS) -> DataFrame:
    """The documents, all columns unchanged, with the name of their shard.

    Rows with one id share a shard; rows without an id are placed by their
    text.  A column that already has the new name is replaced.
    """
    table = [(slot, shards[owner]) for slot, owner in enumerate(fill_table(shards, slots).tolist())]
    docs = docs.drop(out_col)
    slot = free_name(docs, "_slot")
    lookup = docs.sparkSession.createDataFrame(table, f"{slot} bigint, {out_col} string")
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    return docs.withColumn(slot, F.pmod(key, F.lit(slots))).join(F.broadcast(lookup), slot).drop(slot)
