"""Output tables with idempotent writes that are safe to retry after a failure.

A table is a Parquet directory with one ``batch=N`` partition per write. Each batch is staged under
a hidden name and committed by an atomic rename. Writing the same batch number again is a no-op.
Nothing is ever deleted: superseded batches are archived in ``_replaced``, which Parquet readers
skip.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopsignal.sources.folders import Folder

# Marks a batch that is a full snapshot of the table.
COMPLETE = "_COMPLETE"
REPLACED = "_replaced"

# Lookups push down an IN filter for up to this many keys, and a range filter beyond that.
MAX_KEYS_TO_LIST = 500


class Table:
    """A single-writer table that supports append and overwrite."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        by: Sequence[str] = (),
    ):
        """``by`` lists the partition columns within each batch."""
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.by = list(by)

    def batches(self) -> list[int]:
        """Return the IDs of the active batches, oldest first."""
        batch_ids = self._numbers("batch=*")
        snapshot_id = max(self._complete_numbers(), default=0)
        return [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]

    def next_batch(self) -> int:
        return max(self._numbers("batch=*"), default=-1) + 1

    def read(self) -> DataFrame:
        return self.read_batches(self.batches()).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column."""
        schema = StructType(list(self.schema)).add("batch", "long")
        paths = [self.folder.child(f"batch={batch_id}") for batch_id in batch_ids]
        if not paths:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            # limit(0) lets the optimizer prune joins and unions with this empty relation.
            return self.spark.range(0).select(*nulls).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).select(*schema.names)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        self._commit(rows, batch, complete=False)

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with ``rows``. A failed write leaves the existing data intact."""
        self._commit(rows, batch, complete=True)
        self._retire(set(self._numbers("batch=*")) - set(self.batches()))

    def has_batch(self, batch: int) -> bool:
        return self.folder.has(f"batch={batch}") or self.folder.has(
            f"{REPLACED}/batch={batch}"
        )

    def _commit(self, rows: DataFrame, batch: int | None, complete: bool) -> None:
        batch = self.next_batch() if batch is None else batch
        if self.has_batch(batch):
            return
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        typed_rows = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        typed_rows.write.partitionBy(*self.by).parquet(self.folder.child(staging_dir))
        if complete:
            self.folder.put(f"{staging_dir}/{COMPLETE}-{batch}", "")
        self.folder.rename(staging_dir, f"batch={batch}")

    def _retire(self, batch_ids: Iterable[int]) -> None:
        for batch_id in batch_ids:
            self.folder.make(REPLACED)
            self.folder.rename(f"batch={batch_id}", f"{REPLACED}/batch={batch_id}")

    def _numbers(self, pattern: str) -> list[int]:
        return sorted(
            int(name.removeprefix("batch=")) for name in self.folder.names(pattern)
        )

    def _complete_numbers(self) -> list[int]:
        markers = self.folder.names(f"batch=*/{COMPLETE}-*")
        return [int(marker.removeprefix(f"{COMPLETE}-")) for marker in markers]


class KeyedTable(Table):
    """A merge-on-read table where the row from the latest batch is current for each key.

    An upsert writes only the changed rows, sorted by key so that lookups can skip most pages. Once
    the table reaches ``max_batches``, the next upsert compacts the latest batches into one. An
    older batch is included only when the later ones total at least half its size, so small changes
    never rewrite a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_batches: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_batches = max_batches

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in ``matching``."""
        batch_ids = self.batches()
        rows = self.read_batches(batch_ids)
        if matching is not None and batch_ids:
            rows = with_keys_of(rows, matching, self.keys)
        return (
            self._newest(rows)
            if len(batch_ids) > 1
            else rows.select(*self.schema.names)
        )

    def upsert(self, updates: DataFrame, batch: int | None = None) -> None:
        """Insert or update rows. ``updates`` must contain at most one row per key."""
        batch = self.next_batch() if batch is None else batch
        if self.has_batch(batch):
            return
        if batches_to_compact := self._due_for_folding():
            versioned_updates = updates.select(
                *self.schema.names, F.lit(batch).alias("batch")
            )
            updates = self._newest(
                self.read_batches(batches_to_compact).union(versioned_updates)
            )
        self.append(updates.sortWithinPartitions(*self.keys), batch)
        self._retire(batches_to_compact)

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_batch = F.max("batch").over(Window.partitionBy(*self.keys))
        flagged = versions.withColumn("_is_current", F.col("batch") == latest_batch)
        return flagged.filter("_is_current").select(*self.schema.names)

    def _due_for_folding(self) -> list[int]:
        batch_ids = self.batches()
        batches_to_compact = []
        total_size = 0
        if len(batch_ids) < self.max_batches:
            return []
        for batch_id in reversed(batch_ids):
            size = self.folder.size(f"batch={batch_id}")
            if batches_to_compact and size > 2 * total_size:
                break
            batches_to_compact.append(batch_id)
            total_size += size
        return batches_to_compact


class IdempotentTable(Table):
    """A table that deduplicates writes, using the delivery ID as an idempotency key."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema)
        self.schema = StructType(list(self.schema)).add("delivery", "string")

    def add(self, rows: DataFrame, delivery_id: str) -> DataFrame:
        """Append ``rows`` unless the delivery already exists, and return its stored rows."""
        matches_delivery = F.col("delivery") == delivery_id
        if not self.batches() or self.read().filter(matches_delivery).isEmpty():
            self.append(rows.withColumn("delivery", F.lit(delivery_id)))
        return self.read().filter(matches_delivery)

    def add_next(
        self, build_rows: Callable[[], DataFrame], delivery_id: str
    ) -> int | None:
        """Append a delivery derived from the table's contents, using optimistic concurrency.

        ``build_rows`` must return at least one row. It is called again if another writer commits
        the next batch ID first. Returns the committed ID, or None if the delivery already existed.
        """
        batch = None
        while self.read().filter(F.col("delivery") == delivery_id).isEmpty():
            batch = self.next_batch()
            try:
                self.append(
                    build_rows().withColumn("delivery", F.lit(delivery_id)), batch
                )
            except OSError:
                if not self.has_batch(batch):
                    raise
        return batch


class BatchMetadataLog:
    """Checkpoint metadata for resuming a job, stored as one small JSON file per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def has(self, batch: int) -> bool:
        return self.folder.has(f"{batch:012}.json")

    def last(self) -> dict | None:
        name = self.folder.last("*.json")
        return json.loads(self.folder.get(name)) if name else None

    def add(self, batch: int, metadata: dict) -> dict:
        metadata = metadata | {"batch": batch}
        self.folder.put(f"{batch:012}.json", json.dumps(metadata))
        return metadata


def with_keys_of(
    stored: DataFrame, wanted: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Semi-join ``stored`` with ``wanted``, pushing a filter on the first key down to the scan.

    Set ``unique`` to skip deduplication when the keys in ``wanted`` are already distinct.
    """
    first_key = F.col(keys[0])
    values = [
        row[0] for row in wanted.select(first_key).distinct().take(MAX_KEYS_TO_LIST + 1)
    ]
    if len(values) <= MAX_KEYS_TO_LIST:
        stored = stored.filter(first_key.isin(values))
    else:
        stored = stored.filter(
            first_key.between(*wanted.agg(F.min(first_key), F.max(first_key)).first())
        )
    wanted = wanted.select(*keys)
    return stored.join(wanted if unique else wanted.distinct(), list(keys), "left_semi")
