"""Parquet dataset storage, optionally partitioned by one column.

Month columns are stored in the data files. Partition directories such as `period=2025-01` only
duplicate that value.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.schemas import TIME
from farelake.sizing import MAX_SCAN_BYTES, lean_writes
from farelake.sources.frames import create_local_df
from farelake.sources.paths import SUCCESS_MARKER, LakePath

Partition = str | None
"""A partition value, as cast to a string by Spark."""

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNCOMMITTED_FOLDER = "_temporary"
_OLD_PARTS = "_old_parts.json"
_PERIOD = "period"
_START_OF_PERIOD = "-01 00:00:00"

# Each task writes one file per partition it has rows for. Up to this many partitions, the extra
# files are cheaper than another shuffle to group the rows by partition.
_FILES_PER_TASK = 8

# Hex IDs dominate row size. Snappy cannot compress them, while Zstandard halves their size.
# Parquet v2 pages store ID lengths separately from the values and delta-encode timestamps.
_ID_COMPRESSION = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

_swap_lock = Lock()


class MissingDatasetError(FileNotFoundError):
    """Raised when a required dataset has not been written by an upstream job."""


def partition_values(df: DataFrame, partition_col: Column) -> list[Partition]:
    """Collect the distinct partition values as strings, one per partition directory."""
    distinct_df = df.select(partition_col.alias("value")).distinct()
    return [
        row.value
        for row in distinct_df.selectExpr("CAST(value AS STRING) AS value").collect()
    ]


def in_months(month: Column, months: Collection[Partition]) -> Column:
    """Build a null-safe predicate that matches `month` against the given partition values."""
    month_literals = [
        F.expr(f"TIMESTAMP_NTZ '{value}'") for value in months if value is not None
    ]
    return month.isin(month_literals) | (month.isNull() & F.lit(None in months))


def repartition_for_write(
    df: DataFrame, column: str, partitions: Collection[Partition]
) -> DataFrame:
    """Rebalance by `column` when writing to many partitions, to avoid small files.

    Rebalancing assigns a small partition to one task and splits a large one across many.
    """
    return df.hint("rebalance", column) if len(partitions) > _FILES_PER_TASK else df


@dataclass(frozen=True)
class Dataset:
    """A Parquet dataset that leaves existing data intact until the new data is fully written.

    A failed write therefore leaves the dataset readable, and new rows can be derived from
    existing ones. Concurrent writers are not supported.
    """

    folder: LakePath
    schema: StructType
    partition_by: str | None = None
    id_column: str | None = None

    def exists(self) -> bool:
        self._finish_swap()
        return bool(self.folder.visible_names()) or self._finish_replacement()

    def partitions(self) -> dict[Partition, str]:
        """Map each stored partition value to its directory name."""
        self._finish_swap()
        key = self._folder_keys[0]
        suffix = _START_OF_PERIOD if key == _PERIOD else ""
        folders = _partition_folders(self.folder, key)
        return {
            None if value == _NULL_PARTITION else value + suffix: folders[value]
            for value in folders
        }

    def parts_of(self, df: DataFrame) -> list[LakePath]:
        """Return the part files `df` was read from, using the encoded paths in its `part` column."""
        depth = len(self._folder_keys) + 1
        paths = sorted(partition_values(df, F.col("part")))
        return [
            self.folder / unquote("/".join(path.split("/")[-depth:])) for path in paths
        ]

    def within(self, name: str) -> "Dataset":
        """Return the partition directory `name` as a dataset that can be written independently.

        Its files must contain every column, as they do in month partitions.
        """
        return Dataset(self.folder / name, self.schema, id_column=self.id_column)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the dataset, listing and scanning only `partitions` if given."""
        if not self.exists():
            raise MissingDatasetError(f"nothing is stored at {self.folder}")
        return self.scan(self._folders_of(partitions))

    def read_or_empty(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the dataset does not exist."""
        return self.scan(self._folders_of(partitions) if self.exists() else [])

    def read_as_stored(self) -> DataFrame:
        """Read using the files' merged schema, without partition discovery."""
        self._finish_swap()
        reader = self.folder.spark.read.options(
            mergeSchema=True, recursiveFileLookup=True
        )
        return reader.parquet(self.folder.literal_glob)

    def scan(self, paths: Collection[LakePath]) -> DataFrame:
        """Read the given files or directories of this dataset."""
        if not paths:
            return self.empty()
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.uri
        )
        df = reader.parquet(*[path.literal_glob for path in paths])
        return df.selectExpr(*self.schema.names) if self.partition_by else df

    def empty(self) -> DataFrame:
        return create_local_df(self.folder.spark, [], self.schema)

    def append(self, df: DataFrame, partitions: Collection[Partition] = ()) -> None:
        """Append `df`. Pass its `partitions` if the rows are not already clustered by partition."""
        self._finish_replacement()
        # Otherwise Spark would commit a failed job's leftover task output along with this job's.
        if (self.folder / _UNCOMMITTED_FOLDER).exists():
            self.folder.retire_children([_UNCOMMITTED_FOLDER])
        self._write(
            repartition_for_write(df, self.partition_by, partitions),
            self.folder,
            "append",
        )
        self._keep_readable()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire dataset with `df`, without a shuffle."""
        if self.partition_by:
            self.replace_partitions(df, self.partitions(), gather=False)
            return
        self._finish_replacement()
        self._successor.retire()
        self._write(df, self._successor, "errorifexists")
        (self._successor / SUCCESS_MARKER).touch()
        self.folder.retire()
        self._finish_replacement()

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition], gather: bool = True
    ) -> None:
        """Overwrite only `partitions` with `df`. Every row must belong to one of them.

        Set `gather=False` to skip rebalancing if the rows are already clustered by partition.
        """
        if gather:
            df = repartition_for_write(df, self.partition_by, partitions)
        with self.overwriting(partitions):
            self._write(df, self.folder, "overwrite")
        self._keep_readable()

    def replace_parts(self, df: DataFrame, part_files: Collection[LakePath]) -> None:
        """Replace `part_files` with `df`, preserving the other files in their partitions.

        Once the new files are staged, the swap is recorded so that the next reader can complete
        it after a crash.
        """
        self._finish_swap()
        self._new_parts.retire()
        self._write(df, self._new_parts, "errorifexists")
        relative_paths = [
            part.uri.removeprefix(f"{self.folder.uri}/") for part in part_files
        ]
        (self._new_parts / _OLD_PARTS).write_text(json.dumps(relative_paths))
        self._finish_swap()

    @contextmanager
    def overwriting(self, partitions: Collection[Partition]) -> Iterator[None]:
        """Wrap a dynamic overwrite of `partitions` and soft-delete any that receive no rows.

        Spark only overwrites partitions that receive rows, leaving stale files in the rest.
        """
        old_files = {folder: folder.names() for folder in self._folders_of(partitions)}
        yield
        stale_folders = [
            folder.name
            for folder, names in old_files.items()
            if folder.names() == names
        ]
        self.folder.retire_children(stale_folders)

    def retire_partitions(self, partitions: Collection[Partition]) -> None:
        """Soft-delete entire partitions without rewriting any data."""
        if folders := self._folders_of(partitions):
            self.folder.retire_children([folder.name for folder in folders])
            self._keep_readable()

    def retire(self) -> None:
        """Soft-delete the entire dataset, if it exists."""
        self._successor.retire()
        self._new_parts.retire()
        self.folder.retire()

    @property
    def _folder_keys(self) -> list[str]:
        if not self.partition_by:
            return []
        return [
            (
                _PERIOD
                if self.schema[self.partition_by].dataType == TIME
                else self.partition_by
            )
        ]

    @property
    def _successor(self) -> LakePath:
        return self.folder.parent / f"_next-{self.folder.name}"

    def _finish_replacement(self) -> bool:
        """Complete the final rename of `replace` if it is pending, for example after a crash."""
        is_pending = not self.folder.exists() and self._successor.is_complete()
        if is_pending:
            self._successor.move_to(self.folder)
        return is_pending

    @property
    def _new_parts(self) -> LakePath:
        return self.folder.parent / f"_parts-{self.folder.name}"

    def _finish_swap(self) -> None:
        """Complete any pending renames from `replace_parts`."""
        staging_path = self._new_parts
        with _swap_lock:
            if not (staging_path / _OLD_PARTS).exists():
                return
            for folder in staging_path.visible_names():
                for name in (staging_path / folder).visible_names():
                    (staging_path / folder / name).move_to(self.folder / folder / name)
            old_parts, stale_paths = (
                set(json.loads((staging_path / _OLD_PARTS).read_text())),
                [],
            )
            for folder in {part.partition("/")[0] for part in old_parts} & set(
                self.folder.names()
            ):
                current_parts = {
                    f"{folder}/{name}"
                    for name in (self.folder / folder).visible_names()
                }
                stale_paths += (
                    [folder]
                    if current_parts <= old_parts
                    else current_parts & old_parts
                )
            self.folder.retire_children(stale_paths)
            self._keep_readable()
            staging_path.retire()

    def _folders_of(self, partitions: Collection[Partition] | None) -> list[LakePath]:
        if partitions is None:
            return [self.folder]
        requested = set(partitions)
        return [
            self.folder / name
            for value, name in self.partitions().items()
            if value in requested
        ]

    def _write(self, df: DataFrame, folder: LakePath, mode: str) -> None:
        columns = list(self.schema.names)
        partition_keys = self._folder_keys
        if _PERIOD in partition_keys:
            columns.append(
                f"replace(string({self.partition_by}), '{_START_OF_PERIOD}') {_PERIOD}"
            )
        writer = df.selectExpr(*columns).write.mode(mode)
        if partition_keys:
            writer.partitionBy(*partition_keys).option(
                "partitionOverwriteMode", "dynamic"
            )
        if self.id_column:
            writer.option(f"parquet.enable.dictionary#{self.id_column}", False)
            writer.options(**_ID_COMPRESSION)
        with lean_writes(folder.spark):
            writer.option("parquet.block.size", MAX_SCAN_BYTES).parquet(folder.uri)

    def _keep_readable(self) -> None:
        """Keep an empty placeholder file while there are no partitions, to preserve the schema."""
        if not self.partition_by:
            return
        names = self.folder.visible_names()
        placeholders = [name for name in names if name.startswith("part-")]
        if not names:
            self.empty().write.mode("append").parquet(self.folder.uri)
        elif placeholders != names:
            self.folder.retire_children(placeholders)


class FileContributionsDataset(Dataset):
    """Each source file's monthly contributions, partitioned by month and then by source file.

    Writing one file's rows does not rewrite any others, and reading a month scans only that month.
    """

    def __init__(self, folder: LakePath, schema: StructType):
        super().__init__(folder, schema, "month")

    def replace_files(
        self,
        df: DataFrame,
        files: Collection[str],
        months: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite the contributions of `files` with `df`, optionally limited to `months`."""
        old_parts = {
            folder: self._parts(folder)
            for _, folder in self._file_folders(files, months)
        }
        # The output is many small files, so repartition by core count rather than data size.
        num_cores = self.folder.spark.sparkContext.defaultParallelism
        self._write(
            df.repartition(num_cores, "month", "source_file"), self.folder, "overwrite"
        )
        self._empty(
            [
                folder
                for folder, parts in old_parts.items()
                if self._parts(folder) == parts
            ]
        )

    def remove_files(self, files: Collection[str]) -> bool:
        """Remove the contributions of `files`. Return False if there were none."""
        return self._empty([folder for _, folder in self._file_folders(files)])

    def months_of(self, files: Collection[str]) -> list[Partition]:
        """Return the months that `files` have ever contributed to, without scanning any data.

        Emptied directories are kept so that a restarted job can still find the affected months.
        """
        return list({month for month, _ in self._file_folders(files)})

    @property
    def _folder_keys(self) -> list[str]:
        return [_PERIOD, "source_file"]

    def _file_folders(
        self, files: Collection[str], months: Collection[Partition] | None = None
    ) -> Iterator[tuple[Partition, str]]:
        for month, month_dir in self.partitions().items():
            if months is None or month in months:
                file_dirs = _partition_folders(self.folder / month_dir, "source_file")
                yield from (
                    (month, f"{month_dir}/{file_dirs[name]}")
                    for name in file_dirs.keys() & files
                )

    def _parts(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in (self.folder / folder).visible_names()]

    def _empty(self, folders: list[str]) -> bool:
        parts = [part for folder in folders for part in self._parts(folder)]
        self.folder.retire_children(parts)
        return bool(parts)


def _partition_folders(folder: LakePath, key: str) -> dict[str, str]:
    """Map each decoded partition value to its `key=value` subdirectory name."""
    names = [name for name in folder.names() if name.startswith(f"{key}=")]
    return {unquote(name.removeprefix(f"{key}=")): name for name in names}
