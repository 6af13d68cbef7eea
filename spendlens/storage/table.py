"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted job can leave a table partially
replaced, and it cannot clear a partition. Here each write goes to a new directory and is committed
by adding a JSON manifest of the table's current directories. Readers see either the old or the new
snapshot. The directories are hidden, so a plain Parquet read fails rather than including
superseded rows. Concurrent writers are not supported.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from spendlens.storage import files
from spendlens.storage.lookup import with_keys, without_keys
from spendlens.storage.scratch import materialize_for_join, scratch_scope

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_PREFIX = "write=v"

# The table's only non-hidden file. A plain Parquet read fails on it, with its name in the error.
_NOTICE_FILE = "READ_WITH_spendlens.Table.txt"

# Writes committed by this process: table path -> write ID -> directories not yet cleaned up.
_process_writes: dict[str, dict[str, set[str]]] = defaultdict(dict)


def has_unmanaged_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains data that was not written as a ``Table``."""
    return any(name != _NOTICE_FILE for name in files.iter_names(spark, path))


class Table:
    """A table at ``path``, optionally partitioned by a low-cardinality date, number or keyword.

    Every write accepts metadata as keyword ``notes``, which are committed with the data and persist
    until a later write changes them. Streams use this to track their last applied batch. Callable
    values are evaluated after the rows are written.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._data = f"{self.path}/_data"

    def version(self) -> int:
        """Return the commit count, by binary search since streams create too many to list."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._version_file(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def stamp(self) -> str | None:
        """Return the current version's unique write ID, or None before the first commit."""
        return self._contents(self.version()).get("write")

    def notes(self) -> dict:
        """Return the current version's metadata."""
        return self._contents(self.version())["notes"]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        return self.read_with_notes(partitions)[0]

    def read_with_notes(
        self, partitions: Iterable | None = None
    ) -> tuple[DataFrame, dict]:
        """Like ``read``, but also return the metadata committed with that snapshot."""
        version = self.version()
        if not version:
            raise FileNotFoundError(f"There is no table at {self.path}")
        manifest = self._contents(version)
        schema = StructType.fromJson(manifest["schema"])
        is_selected = None if partitions is None else self._is_among(partitions)
        folders = [
            f"{self._data}/{folder}"
            for folder in filter(is_selected, manifest["folders"])
        ]
        rows = (
            self.spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*folders)
        )
        return rows.to(schema), manifest["notes"]

    def overwrite(self, rows: DataFrame, **notes) -> None:
        """Replace all rows."""
        self._publish(rows, lambda folder: False, notes)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append rows to the table."""
        self._publish(rows, lambda folder: True, notes)

    def replace_partitions(
        self, rows: DataFrame, partition_values: Iterable, **notes
    ) -> None:
        """Overwrite only the given partitions, clearing those with no new rows."""
        is_replaced = self._is_among(partition_values)
        self._publish(rows, lambda folder: not is_replaced(folder), notes)

    def merge(self, rows: DataFrame, keys: DataFrame, **notes) -> None:
        """Upsert by deleting rows that match ``keys`` on all its columns and inserting ``rows``.

        Matching is null-safe. In a partitioned table, only partitions with deletions are rewritten.
        Including the partition column in ``keys`` avoids the scan needed to find them.
        """
        if not self.exists():
            self.overwrite(rows, **notes)
            return
        with scratch_scope(self.spark):
            if self.partition_by is None:
                self.overwrite(
                    _filter_by_keys_null_safe(
                        without_keys, self.read(), keys
                    ).unionByName(rows),
                    **notes,
                )
                return
            affected_partitions = self.partitions_of(keys)
            retained = _filter_by_keys_null_safe(
                without_keys, self.read(affected_partitions), keys
            )
            self.replace_partitions(
                retained.unionByName(rows), affected_partitions, **notes
            )

    def partitions_of(self, keys: DataFrame) -> list:
        """Return the partitions that may contain rows matching ``keys``."""
        matches = (
            keys
            if self.partition_by in keys.columns
            else _filter_by_keys_null_safe(with_keys, self.read(), keys)
        )
        return [
            row[0] for row in matches.select(self.partition_by).distinct().collect()
        ]

    def superseded(self) -> list[str]:
        """List directories that are no longer referenced, for the storage retention policy.

        Writes for the next version are excluded because they may still be in progress.
        """
        version = self.version()
        referenced = set(self._contents(version)["folders"])
        write_ids = files.list_names(self.spark, self._data)
        past_ids = (
            write_id
            for write_id in write_ids
            if _parse_write_version(write_id) <= version
        )
        folders = (
            folder for write_id in past_ids for folder in self._folders_of(write_id)
        )
        return [
            f"{self._data}/{folder}" for folder in folders if folder not in referenced
        ]

    def clean_up(self, earlier_versions: int = 0) -> None:
        """Remove superseded directories written by this process.

        The last ``earlier_versions`` versions before the current one are retained for active
        readers. Data written by other runs is left to the retention policy.
        """
        version = self.version()
        own_writes = _process_writes[self.path]
        retained_versions = range(max(version - earlier_versions, 1), version + 1)
        referenced = {
            folder for v in retained_versions for folder in self._contents(v)["folders"]
        }
        for write_id, folders in list(own_writes.items()):
            for folder in folders - referenced if folders & referenced else [write_id]:
                files.remove_folder(self.spark, f"{self._data}/{folder}")
            own_writes[write_id] = folders & referenced
            if not own_writes[write_id]:
                del own_writes[write_id]

    def _is_among(self, partition_values: Iterable) -> Callable[[str], bool]:
        names = {
            _NULL_PARTITION if value is None else str(value)
            for value in partition_values
        }
        return lambda folder: folder.rpartition("=")[2] in names

    def _contents(self, version: int) -> dict:
        if not version:
            return {"partition_by": self.partition_by, "folders": [], "notes": {}}
        return json.loads(files.read_text(self.spark, self._version_file(version)))

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010}.json"

    def _folders_of(self, write_id: str) -> list[str]:
        if self.partition_by is None:
            return [write_id]
        return [
            f"{write_id}/{name}"
            for name in files.list_names(self.spark, f"{self._data}/{write_id}")
        ]

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path, partitionBy=self.partition_by)

    def _publish(
        self, rows: DataFrame, should_retain: Callable[[str], bool], notes: dict
    ) -> None:
        version = self.version()
        if not version:
            self._claim_path()
        old_manifest = self._contents(version)
        if old_manifest["partition_by"] != self.partition_by:
            raise ValueError(
                f"Open {self.path} with partition_by={old_manifest['partition_by']!r}"
            )
        write_id = f"{_WRITE_PREFIX}{version + 1}-{uuid.uuid4().hex[:12]}"
        self._write(rows, f"{self._data}/{write_id}")

        retained = list(filter(should_retain, old_manifest["folders"]))
        added = self._folders_of(write_id)
        schema = rows.schema.toNullable().jsonValue()
        if retained:
            old_fields = old_manifest["schema"]["fields"]
            schema["fields"] += [
                field for field in old_fields if field["name"] not in rows.columns
            ]
        notes = {
            name: value() if callable(value) else value for name, value in notes.items()
        }
        new_manifest = {
            "schema": schema,
            "partition_by": self.partition_by,
            "write": write_id,
            "folders": retained + added,
            "notes": old_manifest["notes"] | notes,
        }
        files.create_text(
            self.spark, self._version_file(version + 1), json.dumps(new_manifest)
        )
        _process_writes[self.path][write_id] = set(added)
        log.info("Published version %d of %s", version + 1, self.path)

    def _claim_path(self) -> None:
        if has_unmanaged_data(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} holds other data; choose a new place for the table"
            )
        if not files.exists(self.spark, notice_path := f"{self.path}/{_NOTICE_FILE}"):
            files.create_text(
                self.spark,
                notice_path,
                "The last file in _versions lists the folders.\n",
            )


class BucketedTable(Table):
    """A table hash-bucketed by ``key``, so that updates rewrite only the affected buckets.

    The bucket count is fixed by the first write. It can also be read as a plain ``Table``.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], buckets: int
    ):
        super().__init__(spark, path, partition_by="bucket")
        self.key = key
        self.buckets = self.notes().get("buckets", buckets)

    def partitions_of(self, keys: DataFrame) -> list[int]:
        return [row[0] for row in keys.select(self._bucket()).distinct().collect()]

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.key), lit(self.buckets))

    def _write(self, rows: DataFrame, path: str) -> None:
        super()._write(
            rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket"), path
        )

    def _publish(
        self, rows: DataFrame, should_retain: Callable[[str], bool], notes: dict
    ) -> None:
        super()._publish(rows, should_retain, notes | {"buckets": self.buckets})


def _filter_by_keys_null_safe(
    filter_fn: Callable, rows: DataFrame, keys: DataFrame
) -> DataFrame:
    """Apply ``with_keys`` or ``without_keys`` on a struct key for null-safe matching."""
    join_key = struct(*keys.columns).alias("_key")
    struct_keys = materialize_for_join(
        keys.to(rows.select(*keys.columns).schema).select(join_key)
    )
    return filter_fn(rows.select("*", join_key), struct_keys).drop("_key")


def _parse_write_version(write_id: str) -> int:
    return int(write_id.removeprefix(_WRITE_PREFIX).partition("-")[0])
