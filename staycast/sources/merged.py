"""Upserts into plain Parquet, for tables that are updated incrementally instead of rebuilt."""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycast.sources.files import HadoopFileSystem

_LAYERS_DIR = "layers"
_COMMITS_DIR = "_commits"
_CONTENTS = "_contents"

Layers = Mapping[str, int]
"""Mapping of layer name to size in bytes."""


class MergedTable:
    """A merge-on-read table with atomic, idempotent upserts of named batches.

    ``combine`` reduces changes to one row per key. It must accept its own output as further changes, in
    any order. A merge writes only the combined batch as a new layer, so its cost scales with the batch size,
    and readers combine the layers. Whenever ``fan_in`` layers are in the same size tier, they are compacted into
    one. This keeps both the layer count and write amplification logarithmic.

    Layers become visible when an empty commit marker is written, so files that a reader may be using are never
    modified or deleted. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ):
        self.spark = spark
        self.path = path
        self._combine = combine
        self._fan_in = fan_in
        self._files = HadoopFileSystem(spark)

    def deliveries(self) -> list[str]:
        """Return the IDs of the merged batches, oldest first."""
        return [
            unquote(commit.partition("+")[2])
            for commit in self._commits()
            if "+" in commit
        ]

    def read(self) -> DataFrame:
        """Read the latest committed snapshot. Filters on the key are pushed down to the scans of all layers."""
        return self._read(*self._contents())

    def merge(self, batch_id: str, changes_df: DataFrame) -> bool:
        """Insert new keys and update known ones. Returns False if the delivery was merged before."""
        merged_batch_ids = self.deliveries()
        if batch_id in merged_batch_ids:
            return False
        version = self._next_version()
        changes_df = self._combine(changes_df)
        layers = {
            **(self._contents()[0] if merged_batch_ids else {}),
            **self._write_layer(version, changes_df),
        }
        while layers_to_compact := self._crowded_tier(layers):
            layers = self._fold(version, layers, layers_to_compact, changes_df.schema)
        self._commit(f"{version}+{quote(batch_id, safe='')}", layers, changes_df.schema)
        return True

    def compact(self) -> None:
        """Compact the table into a single layer, which can be read without a shuffle."""
        layers, schema = self._contents()
        if len(layers) > 1:
            version = self._next_version()
            self._commit(version, self._fold(version, layers, layers, schema), schema)

    def superseded_folders(self) -> list[str]:
        """Return unreferenced layer directories from committed versions, for a retention policy to expire."""
        committed_versions = set(map(_parse_version, self._commits()))
        active_layers = self._contents()[0] if committed_versions else {}
        candidates = (
            name
            for name in self._files.names_in(f"{self.path}/{_LAYERS_DIR}")
            if _parse_version(name) in committed_versions
        )
        return [self._folder(name) for name in candidates if name not in active_layers]

    def _crowded_tier(self, layers: Layers) -> list[str]:
        tiers = defaultdict(list)
        for name, size in layers.items():
            tiers[int(math.log(size + 1, self._fan_in))].append(name)
        return next(
            (names for names in tiers.values() if len(names) >= self._fan_in), []
        )

    def _fold(
        self,
        version: str,
        layers: Layers,
        layers_to_compact: Collection[str],
        schema: StructType,
    ) -> Layers:
        remaining_layers = {
            name: size for name, size in layers.items() if name not in layers_to_compact
        }
        return {
            **remaining_layers,
            **self._write_layer(version, self._read(layers_to_compact, schema)),
        }

    def _write_layer(self, version: str, df: DataFrame) -> Layers:
        name = f"{version}+{uuid.uuid4().hex[:8]}"
        df.write.parquet(self._folder(name))
        return {name: self._files.size_of(self._folder(name))}

    def _read(self, layers: Collection[str], schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*map(self._folder, layers))
        return self._combine(df) if len(layers) > 1 else df

    def _folder(self, layer: str) -> str:
        return f"{self.path}/{_LAYERS_DIR}/{layer}"

    def _next_version(self) -> str:
        return f"{len(self._commits()):010d}"

    def _commit(self, commit: str, layers: Layers, schema: StructType) -> None:
        manifest = json.dumps({"schema": schema.jsonValue(), "layers": layers})
        self._files.write_line(
            f"{self.path}/{_CONTENTS}/{_parse_version(commit)}.json", manifest
        )
        self._files.write_line(f"{self.path}/{_COMMITS_DIR}/{commit}")

    def _commits(self) -> list[str]:
        return self._files.names_in(f"{self.path}/{_COMMITS_DIR}")

    def _contents(self) -> tuple[Layers, StructType]:
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"nothing has been merged into {self.path}")
        manifest = json.loads(
            self._files.first_line(
                f"{self.path}/{_CONTENTS}/{_parse_version(commits[-1])}.json"
            )
        )
        return manifest["layers"], StructType.fromJson(manifest["schema"])


def _parse_version(name: str) -> str:
    """Extract the version prefix from a commit or layer name."""
    return name.partition("+")[0]
