"""Join neighbourhoods (lists of node ids) with the quantized vectors of their members.

Neighbourhoods are partitioned into blocks of bounded size. Each quantized vector is shuffled once to every block that
needs it, however many of the block's neighbourhoods reference it, so a hub node is sent at most once per block. For
other nodes this reduces shuffle volume when there are fewer blocks than neighbourhoods referencing them, and never
costs more than one copy per neighbourhood.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import arrays
from staycast.llm.tasks import Columns, map_groups, stored
from staycast.llm.vectors import codes_to_matrix

_CENTRES_PER_SLICE = 512


class Neighbourhoods(NamedTuple):
    """Neighbourhoods in CSR layout: ``places[offsets[i]:offsets[i + 1]]`` indexes centre ``i``'s members in the block."""

    centres: pa.Array
    offsets: np.ndarray
    places: np.ndarray
    fresh: np.ndarray


class VectorBlock:
    """A block of neighbourhoods and the vectors of their distinct members, aligned with ``nodes``."""

    def __init__(self, rows: pa.Table):
        members = (
            rows.select(["node", "scale", "floor", "code"]).drop_null().sort_by("node")
        )
        self.nodes, self.scales, self.floors = (
            members[name].to_numpy() for name in ("node", "scale", "floor")
        )
        self.codes = members["code"].combine_chunks()
        self._matrix = codes_to_matrix(self.codes)
        self._lists = rows.select(["centre", "members"]).drop_null()

    def slices(self) -> Iterator[Neighbourhoods]:
        for batch in self._lists.to_batches(_CENTRES_PER_SLICE):
            members = batch["members"].flatten()
            member_indices = self.nodes.searchsorted(members.field("node").to_numpy())
            is_fresh = members.field("fresh").to_numpy(zero_copy_only=False)
            yield Neighbourhoods(
                batch["centre"],
                arrays.get_list_offsets(batch["members"]),
                member_indices,
                is_fresh,
            )

    def products(self, indices: np.ndarray) -> np.ndarray:
        """Return the pairwise inner products of the vectors at ``indices``.

        Products of quantized codes are exact in double precision, so a pair gets the same score in every block.
        """
        codes = self._matrix[indices].astype(float)
        scales = self.scales[indices]
        return codes @ codes.T * np.outer(scales, scales)


@dataclass(frozen=True)
class BlockPartitioning:
    """Partitioning into ``count`` blocks using Spark's bucketing hash. Scratch tables are written to ``folder``."""

    count: int
    folder: str

    def map(
        self,
        neighbourhoods: DataFrame,
        nodes: DataFrame,
        func: Callable[[VectorBlock], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, producing rows with the given ``schema``.

        ``neighbourhoods`` has the columns ``centre`` and ``members``, an array of (``node``, ``fresh``) structs.
        ``nodes`` has the ``scale``, ``floor`` and ``code`` of every ``node``.
        """
        block_id = F.pmod(F.hash("centre"), F.lit(self.count)).alias("block")
        block_neighbourhoods = stored(
            neighbourhoods.select(block_id, "centre", "members"), self.folder
        )
        block_nodes = block_neighbourhoods.select(
            "block", F.explode("members.node").alias("node")
        ).distinct()
        block_vectors = block_nodes.join(
            nodes.select("node", "scale", "floor", "code"), "node"
        )
        block_rows = block_neighbourhoods.unionByName(
            block_vectors, allowMissingColumns=True
        )
        return map_groups(
            block_rows, "block", lambda rows: func(VectorBlock(rows)), schema
        )
