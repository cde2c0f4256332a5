"""Versioned job outputs that interrupted or retried runs cannot corrupt.

Every write creates a new numbered version that becomes visible only once it is committed to a
manifest, so readers always see a consistent snapshot. Nothing is overwritten or deleted;
`StoredTable.obsolete_paths` lists what a retention job can remove. Assumes a single writer.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, nullif
from pyspark.sql.types import StructType

from storecast.operators.skew import attach
from storecast.sources.files import list_folder, create_text_file, exists, read_text
from storecast.sources.tables import create_small_dataframe

VERSION = "version"
REPLACED_KEYS = "_replaced_keys"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StoredDocument:
    """A small JSON document versioned as sequentially numbered files. The latest is current."""

    spark: SparkSession
    folder: str

    def read(self, default=None):
        """Return the latest content, or `default` if nothing has been written yet."""
        version = self._last_number()
        return (
            json.loads(read_text(self.spark, self._file(version)))
            if version
            else default
        )

    def write(self, content) -> None:
        """Write `content` as a new version."""
        create_text_file(
            self.spark,
            self._file(self._last_number() + 1),
            json.dumps(content, indent=2),
        )

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:08d}.json"

    def _last_number(self) -> int:
        """Find the latest version by binary search.

        A long-running stream produces too many files to list.
        """

        def has_no_successor(version: int) -> bool:
            return not exists(self.spark, self._file(version + 1))

        upper_bound = 0
        while not has_no_successor(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, (upper_bound + 1) // 2, key=has_no_successor
        )


@dataclass(frozen=True)
class StoredTable:
    """A versioned table under `path` that supports replace, append and upsert by `key`.

    Streams pass a `batch_id` with each write and check `has_batch` after a restart. If the
    first partition column is part of the key, compaction rewrites only the changed partitions.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    max_upserts: int = 32
    appends_per_merge: int = 16

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._manifest()["versions"])

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch of the table's stream has already been committed."""
        return batch_id <= self._manifest().get("batch_id", -1)

    def current_paths(self) -> list[str]:
        """Return the folders that make up the current snapshot."""
        manifest = self._manifest()
        return self._folders(manifest["versions"], manifest["retired"])

    def obsolete_paths(self) -> list[str]:
        """Return the folders of superseded or uncommitted versions and of rewritten partitions."""
        manifest = self._manifest()
        names = {
            name
            for name in list_folder(self.spark, self.path)
            if name.startswith(f"{VERSION}=")
        }
        names -= {f"{VERSION}={version}" for version in manifest["versions"]}
        return sorted(f"{self.path}/{name}" for name in [*names, *manifest["retired"]])

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by key. Later writes don't affect it."""
        manifest = self._manifest()
        if not manifest["versions"]:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        predicate = lit(True) if key_filter is None else key_filter
        df = self._scan(manifest["versions"], schema, manifest["retired"]).filter(
            predicate
        )
        if manifest["upserts"]:
            latest_versions = self._latest_versions(manifest["upserts"], schema).filter(
                predicate
            )
            df = attach(df, latest_versions, self.key)
            df = df.filter(col(VERSION) >= coalesce("latest_version", lit(0)))
        return df.select(schema.names)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return the new snapshot."""
        self._commit(
            df, versions=[self._write(df)], upserts=[], retired=[], n_appends=0
        )
        return self.read()

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df` atomically.

        Uses tiered compaction: every `appends_per_merge` versions in a tier are merged into one
        in the next tier. Both the version count and the rewrites per row stay logarithmic.
        """
        manifest = self._manifest()
        versions = manifest["versions"]
        n_appends = manifest["n_appends"] + 1
        n_retained, tier_writes = len(versions), n_appends
        while tier_writes % self.appends_per_merge == 0:
            n_retained = n_retained - self.appends_per_merge + 1
            tier_writes = tier_writes // self.appends_per_merge
        if versions_to_merge := versions[n_retained:]:
            df = self.laid_out(
                df.unionByName(self._scan(versions_to_merge, df.schema).drop(VERSION))
            )
        versions = [*versions[:n_retained], self._write(df)]
        self._commit(df, batch_id, versions=versions, n_appends=n_appends)

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `df`, replacing all stored rows with matching keys and writing only the delta.

        `keys` extends the replaced set to keys that no longer have rows. The table is compacted
        after `max_upserts` upserts to keep reads cheap. Returns `df` read back from storage.
        """
        manifest = self._manifest()
        version = self._write(df)
        upserts = manifest["upserts"]
        if manifest["versions"]:
            keys_folder = f"{VERSION}={version}"
            if keys is not None:
                keys_folder = f"{keys_folder}/{REPLACED_KEYS}/rows"
                keys.select(*self.key).distinct().write.parquet(
                    f"{self.path}/{keys_folder}"
                )
            upserts = [*upserts, {"version": version, "keys": keys_folder}]
        versions = [*manifest["versions"], version]
        self._commit(df, batch_id, versions=versions, upserts=upserts, n_appends=0)
        if len(upserts) >= self.max_upserts:
            self._compact(df.schema)
        return self._scan([version], df.schema).select(df.columns)

    def _compact(self, schema: StructType) -> None:
        """Compact upserts by rewriting the changed partitions if possible, or the whole table."""
        if not self.partition_by or self.partition_by[0] not in self.key:
            self.replace(self.laid_out(self.read()))
            return
        manifest = self._manifest()
        column = self.partition_by[0]
        value = coalesce(
            nullif(col(column).cast("string"), lit("")), lit(NULL_PARTITION)
        )
        partition = concat(lit(f"{column}="), value)
        changed_df = (
            self._latest_versions(manifest["upserts"], schema)
            .select(partition)
            .distinct()
        )
        changed_partitions = {name for (name,) in changed_df.collect()}

        versions = []
        retired = []
        already_retired = set(manifest["retired"])
        for version in manifest["versions"]:
            paths = self._partitions(version)
            obsolete = [
                p
                for p in paths
                if p in already_retired
                or unquote(p.split("/")[1]) in changed_partitions
            ]
            if len(obsolete) < len(paths):
                versions.append(version)
                retired += obsolete
        df = self.laid_out(self.read(partition.isin(changed_partitions)))
        self._commit(
            df, versions=[*versions, self._write(df)], upserts=[], retired=retired
        )

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance for evenly sized files and sort by key for data skipping on range reads."""
        rebalanced_df = df.hint("rebalance", *self.partition_by)
        sort_columns = list(dict.fromkeys([*self.partition_by, *self.key]))
        return (
            rebalanced_df.sortWithinPartitions(*sort_columns)
            if sort_columns
            else rebalanced_df
        )

    @property
    def _manifests(self) -> StoredDocument:
        return StoredDocument(self.spark, f"{self.path}/_manifest")

    def _manifest(self) -> dict:
        defaults = {"versions": [], "upserts": [], "retired": [], "n_appends": 0}
        return defaults | self._manifests.read({})

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION}={version}"

    def _partitions(self, version: int) -> list[str]:
        names = list_folder(self.spark, self._folder(version))
        return [f"{VERSION}={version}/{name}" for name in names if "=" in name]

    def _folders(self, versions: list[int], retired: Sequence[str]) -> list[str]:
        """Return each version's folder, or its active partition folders if any are retired."""
        retired_paths, folders = set(retired), []
        partially_retired = {name.split("/")[0] for name in retired_paths}
        for version in versions:
            folder = f"{VERSION}={version}"
            folders += (
                self._partitions(version) if folder in partially_retired else [folder]
            )
        return [f"{self.path}/{name}" for name in folders if name not in retired_paths]

    def _scan(
        self, versions: list[int], schema: StructType, retired: Sequence[str] = ()
    ) -> DataFrame:
        versioned_schema = StructType(list(schema)).add(VERSION, "integer")
        if self.partition_by and not any(map(self._partitions, versions)):
            # An empty write creates no partition folders, so partition discovery finds no columns.
            return create_small_dataframe(self.spark, [], versioned_schema.toDDL())
        reader = self.spark.read.format(self.file_format).schema(versioned_schema)
        folders = self._folders(versions, retired)
        return reader.options(basePath=self.path, **self.options).load(folders)

    def _write(self, df: DataFrame) -> int:
        version = max(self._manifest()["versions"], default=0) + 1
        while exists(self.spark, self._folder(version)):
            version += 1
        writer = df.write.format(self.file_format).options(**self.options)
        writer.partitionBy(*self.partition_by).save(self._folder(version))
        return version

    def _commit(self, df: DataFrame, batch_id: int | None = None, **changes) -> None:
        manifest = self._manifest() | changes | {"schema": df.schema.jsonValue()}
        if batch_id is not None:
            manifest["batch_id"] = batch_id
        self._manifests.write(manifest)

    def _latest_versions(self, upserts: list[dict], schema: StructType) -> DataFrame:
        """Return the latest version for each upserted key."""
        reader = self.spark.read.schema(StructType([schema[name] for name in self.key]))
        implicit_key_versions = [
            upsert["version"]
            for upsert in upserts
            if REPLACED_KEYS not in upsert["keys"]
        ]
        key_dfs = [
            reader.parquet(f"{self.path}/{upsert['keys']}").select(
                *self.key, lit(upsert["version"]).alias(VERSION)
            )
            for upsert in upserts
            if upsert["version"] not in implicit_key_versions
        ]
        if implicit_key_versions:
            key_dfs.append(
                self._scan(implicit_key_versions, schema).select(*self.key, VERSION)
            )
        upserted_keys = reduce(DataFrame.unionByName, key_dfs)
        return upserted_keys.groupBy(*self.key).agg(
            F.max(VERSION).alias("latest_version")
        )
