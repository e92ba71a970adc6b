"""Versioned, file-based tables with atomic commits.

Overwriting a Parquet folder empties it first, so a failed job would leave nothing to read. Here
every write goes to a new folder, and a small numbered JSON manifest then lists the folders that
make up the table::

    <root>/<table>/<random name>/part-*.parquet
    <root>/<table>/_versions/00000001.json

This module never deletes data, so a query that started on an older version can still finish;
``expired_folders`` lists what a retention job may remove. Each table supports one writer at a time.
"""

import json
import logging
import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rotunda.operators.joins import skew_join
from rotunda.operators.screening import REJECT_REASON, is_rejected
from rotunda.sinks.folders import Location
from rotunda.sinks.scratch import prevent_broadcast_if_large, new_scratch_folder

log = logging.getLogger(__name__)

# Every append or patch adds a layer to read, so the newest layers are compacted at this count.
MAX_LAYERS = 16
# Compaction skips older layers that are this many times larger, which keeps small loads from
# rewriting a large table.
SIZE_STEP = 4

_VALIDATION_STATUSES = ("accepted", "rejected")
_BUCKET_COLUMN = "key_bucket"
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*", re.ASCII)


@dataclass(frozen=True)
class DataFiles:
    """Metadata for written data: its folders relative to the warehouse root, and read settings.

    With ``bucket_by``, rows are hash-partitioned on those columns into ``buckets`` subfolders.
    """

    folders: list[str]
    schema: dict
    row_count: int
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int = 0


@dataclass(frozen=True)
class Layer:
    """A set of table rows. In a keyed table, it supersedes earlier rows whose key is in ``keys``."""

    rows: DataFiles
    keys: DataFiles


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. ``label`` identifies the run or batch that wrote it."""

    number: int = 0
    layers: Sequence[Layer] = ()
    label: str | None = None
    key: Sequence[str] = ()

    @classmethod
    def from_json(cls, text: str) -> "Version":
        manifest = json.loads(text)
        layers = [
            Layer(DataFiles(**layer["rows"]), DataFiles(**layer["keys"]))
            for layer in manifest["layers"]
        ]
        return cls(
            manifest["number"], layers, manifest["label"], tuple(manifest["key"])
        )

    def folders(self) -> list[str]:
        file_sets = (
            files for layer in self.layers for files in (layer.rows, layer.keys)
        )
        return list(
            dict.fromkeys(folder for files in file_sets for folder in files.folders)
        )


class Warehouse:
    """Manages the tables under ``root``, which defaults to a new folder in shared scratch space.

    ``replace``, ``append`` and ``patch`` accept a DataFrame or already written ``DataFiles``. Given
    a ``label``, they are a no-op if the table's current version has that label, so a retried run
    or micro-batch is applied exactly once.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or new_scratch_folder(spark))

    def exists(self, table: str) -> bool:
        return self._version_file(table, 1).exists()

    def has_label(self, table: str, label: str | None) -> bool:
        """Return whether the run or batch with this label wrote the table's current version."""
        return label is not None and self._current(table).label == label

    def read(self, table: str) -> DataFrame:
        version = self._existing(table)
        return self._visible_rows(version.layers, version.key)

    def read_key(self, table: str, key: Mapping[str, str]) -> DataFrame:
        """Look up the rows for one value of the key that the table is bucketed and patched by.

        Scans only one bucket of one layer and needs no join.
        """
        version, latest_layer = self._existing(table), 0
        if len(version.layers) > 1:
            if set(key) != set(version.key):
                raise ValueError(
                    f"{table} is kept by the key {version.key}, not by {tuple(key)}"
                )
            layer_keys = self._numbered(
                [layer.keys for layer in version.layers[1:]], version.key, 1
            )
            latest_layer = (
                layer_keys.filter(_matches_key(key)).agg(F.max("_layer")).first()[0]
                or 0
            )
        return self.load(version.layers[latest_layer].rows, key)

    def folders(self, table: str) -> list[str]:
        """Return the folders referenced by the current version, excluding historical ones."""
        return [(self.root / folder).uri for folder in self._current(table).folders()]

    def expired_folders(self, keep_versions: int) -> list[str]:
        """Return data folders used only by versions older than each table's last ``keep_versions``.

        A folder that no version references may belong to a running job, so it is never listed.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        old_folders, retained_folders = set(), set()
        for table in filter(_TABLE_NAME_PATTERN.fullmatch, self.root.children()):
            latest = self._current(table).number
            for number in range(1, latest + 1):
                version = Version.from_json(
                    self._version_file(table, number).read_text()
                )
                (
                    retained_folders if number > latest - keep_versions else old_folders
                ).update(version.folders())
        expired = (
            self.root / folder for folder in sorted(old_folders - retained_folders)
        )
        return [folder.uri for folder in expired if folder.exists()]

    def replace(
        self, table: str, data: DataFrame | DataFiles, label: str | None = None
    ) -> DataFrame:
        """Overwrite the table's rows and schema, and return the table as stored."""
        current = self._current(table)
        if label is not None and current.label == label:
            return self.read(table)
        files = self._written(table, data)
        self._publish(table, Version(current.number + 1, [Layer(files, files)], label))
        return self.load(files)

    def append(
        self, table: str, data: DataFrame | DataFiles, label: str | None = None
    ) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self.patch(table, data, (), label)

    def patch(
        self,
        table: str,
        data: DataFrame | DataFiles,
        key: Sequence[str],
        label: str | None = None,
        *,
        covering: DataFiles | None = None,
        compact: bool = True,
    ) -> None:
        """Upsert by key: replace all stored rows for the affected keys without rewriting the rest.

        The affected keys are those in ``data``. To also delete keys that have no new rows, pass
        all affected keys in ``covering``. Without key columns this is a plain append.
        If ``compact`` is false, layers are never merged, only dropped once fully superseded.
        """
        current, key = self._current(table), tuple(key)
        if label is not None and current.label == label:
            return
        if len(current.layers) > 1 and key != current.key:
            raise ValueError(f"{table} is kept by the key {current.key}, not by {key}")
        files = self._written(table, data)
        layers = [*current.layers, Layer(files, covering or files)]
        _check_same_columns(table, layers[0].rows, files)
        if layers[-1].keys.row_count or not current.layers:
            if len(layers) >= MAX_LAYERS and compact:
                layers = self._merge_newest(table, layers, key)
            elif len(layers) >= MAX_LAYERS:
                layers = self._live(layers, key)
            self._publish(table, Version(current.number + 1, layers, label, key))

    def write(
        self,
        table: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> DataFiles:
        """Stage rows in a new folder of the table. Readers do not see them until they are committed."""
        folder = self._new_folder(table)
        observation = Observation()
        options = dict(options or {})
        output_df, partition_cols, layout = self._lay_out(
            df, [], partition_by, bucket_by
        )
        writer = output_df.observe(
            observation, F.count("*").alias("rows")
        ).write.options(**options)
        writer.save(
            (self.root / folder).uri, format, partitionBy=partition_cols or None
        )
        row_count = observation.get["rows"]
        log.info("%s: wrote %d rows", table, row_count)
        return DataFiles(
            [folder], df.schema.jsonValue(), row_count, format, options, **layout
        )

    def write_screened(
        self,
        table: str,
        df: DataFrame,
        rejected_only_cols: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> tuple[DataFiles, DataFiles]:
        """Write validated rows in one pass, and return the accepted and the rejected files."""
        folder = self._new_folder(table)
        observation = Observation()
        status = F.when(is_rejected(), "rejected").otherwise("accepted")
        count_exprs = [
            F.count_if(status == name).alias(name) for name in _VALIDATION_STATUSES
        ]
        status_df = df.withColumn("verdict", status)
        output_df, partition_cols, layout = self._lay_out(
            status_df, ["verdict"], partition_by, bucket_by
        )
        writer = output_df.observe(observation, *count_exprs).write.partitionBy(
            *partition_cols
        )
        writer.parquet((self.root / folder).uri)
        row_counts = observation.get
        level = logging.WARNING if row_counts["rejected"] else logging.INFO
        log.log(
            level,
            "%s: wrote %d rows, rejected %d",
            table,
            *map(row_counts.get, _VALIDATION_STATUSES),
        )

        def get_status_files(name: str, schema: StructType) -> DataFiles:
            folders = [f"{folder}/verdict={name}"] if row_counts[name] else []
            return DataFiles(folders, schema.jsonValue(), row_counts[name], **layout)

        accepted = get_status_files(
            "accepted", df.drop(REJECT_REASON, *rejected_only_cols).schema
        )
        return accepted, get_status_files("rejected", df.schema)

    def load(self, files: DataFiles, key: Mapping[str, str] | None = None) -> DataFrame:
        """Read staged or committed data files, optionally filtered to the values in ``key``."""
        schema = StructType.fromJson(files.schema)
        reader = (
            self.spark.read.format(files.format).options(**files.options).schema(schema)
        )
        df = reader.load(self._uris(files))
        if key and _BUCKET_COLUMN in df.columns and set(files.bucket_by) <= set(key):
            values = [
                F.lit(key[name]).cast(schema[name].dataType) for name in files.bucket_by
            ]
            df = df.filter(F.col(_BUCKET_COLUMN) == _bucket_id(values, files.buckets))
        df = (
            df.filter(_matches_key(key))
            if key
            else prevent_broadcast_if_large(df, files.row_count)
        )
        # Spark appends partition columns at the end, so restore the original schema.
        return df.select(*schema.names) if files.partition_by or files.bucket_by else df

    def _lay_out(
        self,
        df: DataFrame,
        leading_cols: list[str],
        partition_by: Sequence[str],
        bucket_by: Sequence[str],
    ) -> tuple[DataFrame, list[str], dict]:
        """Return the DataFrame to write, its partition columns and the layout metadata.

        Partitioning by a high-cardinality key would create too many small folders, so keys are
        hashed into as many buckets as there are shuffle partitions, and sorted within each bucket.
        """
        partition_cols = [*leading_cols, *partition_by]
        layout = {"partition_by": partition_by}
        if not bucket_by:
            return df, partition_cols, layout
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.withColumn(_BUCKET_COLUMN, _bucket_id(bucket_by, buckets)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        df = df.sortWithinPartitions(*partition_cols, _BUCKET_COLUMN, *bucket_by)
        return (
            df,
            [*partition_cols, _BUCKET_COLUMN],
            layout | {"bucket_by": bucket_by, "buckets": buckets},
        )

    def _visible_rows(self, layers: Sequence[Layer], key: Sequence[str]) -> DataFrame:
        """Merge layers on read, dropping rows whose key is superseded by a later layer."""
        if len(layers) == 1:
            return self.load(layers[0].rows)
        df = self._numbered([layer.rows for layer in layers], ["*"], start=0)
        if key:
            layer_keys = self._numbered(
                [layer.keys for layer in layers[1:]], key, start=1
            )
            latest_layers = layer_keys.groupBy(*key).agg(F.max("_layer").alias("_top"))
            df = skew_join(df, latest_layers, key, "left", match_nulls=True)
            df = df.filter(F.col("_layer") >= F.coalesce("_top", F.lit(0)))
        return df.drop("_layer", "_top")

    def _numbered(
        self, file_sets: Sequence[DataFiles], columns: Sequence[str], start: int
    ) -> DataFrame:
        layer_dfs = [
            self.load(files).select(*columns, F.lit(number).alias("_layer"))
            for number, files in enumerate(file_sets, start)
        ]
        row_count = sum(files.row_count for files in file_sets)
        return prevent_broadcast_if_large(
            reduce(DataFrame.unionByName, layer_dfs), row_count
        )

    def _live(self, layers: list[Layer], key: Sequence[str]) -> list[Layer]:
        layer_keys = self._numbered([layer.keys for layer in layers[1:]], key, start=1)
        live_layers = (
            layer_keys.groupBy(*key)
            .agg(F.max("_layer").alias("top"))
            .select("top")
            .distinct()
        )
        return [
            layers[0],
            *(layers[number] for (number,) in sorted(live_layers.collect())),
        ]

    def _merge_newest(
        self, table: str, layers: list[Layer], key: Sequence[str]
    ) -> list[Layer]:
        sizes = [max(layer.rows.row_count, layer.keys.row_count) for layer in layers]
        merge_start = len(layers) - 2
        while merge_start and sizes[merge_start - 1] <= SIZE_STEP * sum(
            sizes[merge_start:]
        ):
            merge_start -= 1
        merged_df = self._visible_rows(layers[merge_start:], key)
        row_files = key_files = self.write(
            table, merged_df, partition_by=layers[merge_start].rows.partition_by
        )
        if merge_start and key:
            layer_keys = self._numbered(
                [layer.keys for layer in layers[merge_start:]], key, start=merge_start
            )
            key_files = self.write(table, layer_keys.select(*key).distinct())
        return [*layers[:merge_start], Layer(row_files, key_files)]

    def _written(self, table: str, data: DataFrame | DataFiles) -> DataFiles:
        return data if isinstance(data, DataFiles) else self.write(table, data)

    def _uris(self, files: DataFiles) -> list[str]:
        return [(self.root / folder).uri for folder in files.folders]

    def _new_folder(self, table: str) -> str:
        return f"{_validate_table_name(table)}/{uuid4().hex}"

    def _version_file(self, table: str, number: int) -> Location:
        return self.root / f"{_validate_table_name(table)}/_versions/{number:08d}.json"

    def _existing(self, table: str) -> Version:
        version = self._current(table)
        if not version.layers:
            raise LookupError(f"there is no table {table} in {self.root.uri}")
        return version

    def _current(self, table: str) -> Version:
        """Return the latest version. Numbers have no gaps, so binary search avoids a file listing."""
        low, high = 0, 1
        while self._version_file(table, high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._version_file(table, mid).exists():
                low = mid
            else:
                high = mid
        if not low:
            return Version()
        return Version.from_json(self._version_file(table, low).read_text())

    def _publish(self, table: str, version: Version) -> None:
        self._version_file(table, version.number).create_text(
            json.dumps(asdict(version))
        )


def _bucket_id(key: Sequence[Column | str], buckets: int) -> Column:
    return F.pmod(F.hash(*key), F.lit(buckets))


def _matches_key(key: Mapping[str, str]) -> Column:
    return reduce(operator.and_, (F.col(name) == value for name, value in key.items()))


def _validate_table_name(table: str) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(f"{table!r} is not a table name")
    return table


def _check_same_columns(
    table: str, stored_files: DataFiles, new_files: DataFiles
) -> None:
    stored_cols, new_cols = (
        sorted(column.simpleString() for column in StructType.fromJson(files.schema))
        for files in (stored_files, new_files)
    )
    if stored_cols != new_cols:
        raise ValueError(
            f"{table} has the columns {stored_cols}, but the new rows have {new_cols}"
        )
