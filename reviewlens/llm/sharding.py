"""Placing documents on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized table.
Shards take turns claiming their next free slot until the table is full, so all
own almost equally many, and adding or removing a shard moves few slots. A
document's hash names its slot, and a broadcast of the table names the shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.tables import read_table

SLOTS = 65537
SHARDS = 64


def claim_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot; ``slots`` must be prime."""
    if not 0 < len(shards) <= slots or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime number, at least the number of shards")
    position = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 if slots > 2 else 1 for name in shards]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[position[shard]] >= 0:
            position[shard] = (position[shard] + step[shard]) % slots
        owner[position[shard]] = shard
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str] | int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``docs``, all columns, with the ``shard`` (int) of each row.

    Rows are placed by doc_id, so repeated rows share a shard; rows with a null
    doc_id are placed by their text, and those without either share one shard. An
    existing shard column is replaced. An empty table gives no rows. The lookup
    table has ``slots`` rows whatever the size of ``docs``.
    """
    names = [f"shard-{i}" for i in range(shards)] if isinstance(shards, int) else list(shards)
    table = docs.sparkSession.createDataFrame(
        list(enumerate(claim_slots(names, slots))), "table_slot int, shard int")
    docs = docs.drop("shard")
    key = F.when(docs["doc_id"].isNull(), F.xxhash64(docs["text"])).otherwise(F.xxhash64(docs["doc_id"]))
    slot = F.pmod(key, F.lit(slots)).cast("int")
    return docs.join(F.broadcast(table), slot == table["table_slot"]).drop(table["table_slot"])


def document_shards(spark, data_dir: str) -> DataFrame:
    """The shard of every document: doc_id, shard."""
    return assign_shards(read_table(spark, data_dir, "documents")).select("doc_id", "shard")
