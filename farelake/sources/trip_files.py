"""Discover, validate and read delivered trip files.

A trip file is either a single Parquet file or, for large deliveries, a directory of part files that
follows the same naming convention and has Spark's `_SUCCESS` marker. Its base name is used as
`source_file`, so lineage and IDs remain stable if the lake is relocated.

Each file is read with its own schema and then conformed to the current one.
"""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.operators.conform import conform_to_schema, conform_and_union
from farelake.overlap import run_concurrently
from farelake.schemas import RAW_TRIP_SCHEMA, TRIP_SCHEMA, TRIP_FILE_PATTERN
from farelake.sources.frames import create_local_df
from farelake.sources.paths import LakePath

_PARQUET_SIGNATURE = b"PAR1"

# Moving a file preserves its modification time, and by default a file stream silently skips files
# that are over a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Spark errors that indicate a bad input file rather than a cluster failure.
_FILE_ERROR_PATTERN = re.compile(
    r"\[(FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|UNABLE_TO_INFER_SCHEMA|CANNOT_MERGE_|PARQUET_"
    r"|COLUMN_ALREADY_EXISTS|DATATYPE_MISMATCH).*|URISyntaxException.*"
)


class UnreadableFileError(ValueError):
    """Raised when a required file is corrupt or is not a valid trip file."""


@dataclass
class FilesBySchema:
    """Readable files grouped by schema, plus an error message for each unreadable file."""

    files: dict[StructType, list[str]] = field(
        default_factory=lambda: defaultdict(list)
    )
    faults: dict[str, str] = field(default_factory=dict)

    @property
    def readable(self) -> list[str]:
        return sorted(name for names in self.files.values() for name in names)


@dataclass(frozen=True)
class TripFolder:
    """A directory of trip files, selected by the case-sensitive glob `pattern`."""

    path: LakePath
    pattern: str = TRIP_FILE_PATTERN

    def matching(self) -> list[str]:
        """List names matching the pattern, including directories that are still being written."""
        return [name for name in self.path.names() if fnmatchcase(name, self.pattern)]

    def complete(self, names: Collection[str]) -> list[str]:
        """Filter `names` to fully written files."""
        return [name for name in names if (self.path / name).is_complete()]

    def names(self) -> list[str]:
        return self.complete(self.matching())

    def part_count(self, name: str) -> int:
        """Count the physical files that make up a trip file."""
        file_path = self.path / name
        return 1 if file_path.is_file() else len(file_path.visible_names())

    def examine(self, names: Collection[str], thorough: bool = False) -> FilesBySchema:
        """Validate files and group them by schema, reading only footers unless `thorough` is set.

        Files with compatible schemas are checked in one job. Failing groups are bisected
        recursively to separate incompatible schemas and isolate unreadable files.
        """
        names = sorted(names)
        try:
            return (
                FilesBySchema({self._joint_layout(names, thorough): names})
                if names
                else FilesBySchema()
            )
        except (PySparkException, Py4JJavaError) as error:
            error_match = _FILE_ERROR_PATTERN.search(str(error))
            if not error_match:
                raise
        if len(names) == 1:
            return FilesBySchema(faults={names[0]: error_match[0]})
        mid, merged = len(names) // 2, FilesBySchema()
        tasks = [
            partial(self.examine, half, thorough) for half in (names[:mid], names[mid:])
        ]
        for result in run_concurrently(self.path.spark, *tasks):
            merged.faults |= result.faults
            for file_schema, group in result.files.items():
                merged.files[file_schema] += group
        return merged

    def read(self, names: Collection[str] | None = None) -> DataFrame:
        """Read the named files (all by default), matching column names case-insensitively."""
        return conform_and_union(
            self.read_by_layout(self.names() if names is None else names),
            RAW_TRIP_SCHEMA,
        )

    def read_examined(self, files_by_schema: FilesBySchema) -> DataFrame:
        """Like `read`, but for the files that `examine` found readable."""
        return conform_and_union(self._scans(files_by_schema), RAW_TRIP_SCHEMA)

    def read_everything(self) -> DataFrame:
        """Read every readable Parquet file in the directory, regardless of file name."""
        names = [name for name in self.path.names() if self._may_hold_parquet(name)]
        return self.read_examined(self.examine(names))

    def read_by_layout(self, names: Collection[str]) -> list[DataFrame]:
        """Read the named files with their source schemas, returning one DataFrame per schema."""
        files_by_schema = self.examine(names)
        if files_by_schema.faults:
            raise UnreadableFileError(
                "; ".join(map(": ".join, files_by_schema.faults.items()))
            )
        return self._scans(files_by_schema)

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the `source_file` of each new physical file without opening it.

        The stream may include names that do not match the pattern. Hadoop globs fail if any name
        in the directory contains a colon, so a glob is only used to reach names that Spark would
        skip as hidden.
        """
        reader = self.path.spark.readStream.format("binaryFile").schema(
            _FILE_LISTING_SCHEMA
        )
        reader.options(
            recursiveFileLookup=True,
            maxFileAge=_UNLIMITED_FILE_AGE,
            ignoreMissingFiles=True,
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        glob_suffix = "" if self.pattern[0].isalnum() else f"/{self.pattern}"
        listing_df = reader.load(self.path.literal_glob + glob_suffix)
        return self._with_source_file(listing_df).select("source_file")

    def _joint_layout(self, names: list[str], thorough: bool) -> StructType:
        df = self._open(self.path.spark.read.option("mergeSchema", True), names)
        conformed_df = conform_to_schema(df, TRIP_SCHEMA)
        if thorough:
            conformed_df.write.format("noop").mode("append").save()
        return StructType(
            [column for column in df.schema if column.name.lower() != "source_file"]
        )

    def _may_hold_parquet(self, name: str) -> bool:
        entry = self.path / name
        if not entry.is_file():
            return bool(entry.visible_names())
        return ":" in name or entry.starts_with(_PARQUET_SIGNATURE)

    def _scans(self, files_by_schema: FilesBySchema) -> list[DataFrame]:
        dfs = [
            self._with_source_file(
                self._open(self.path.spark.read.schema(file_schema), names)
            )
            for file_schema, names in files_by_schema.files.items()
        ]
        return dfs or [create_local_df(self.path.spark, [], RAW_TRIP_SCHEMA)]

    def _open(self, reader: DataFrameReader, names: list[str]) -> DataFrame:
        """Read with globbing disabled, because even an escaped glob cannot contain a colon."""
        literal_reader = reader.options(recursiveFileLookup=True, __globPaths__=False)
        return literal_reader.parquet(*[(self.path / name).uri for name in names])

    def _with_source_file(self, df: DataFrame) -> DataFrame:
        """Add `source_file`, the decoded segment after this directory in each row's file path."""
        path = F.col("_metadata.file_path")
        name = F.col("source_file")
        prefix = f"{self.path.encoded_path.removesuffix('/')}/"
        relative_path = F.substr(path, F.instr(path, prefix) + len(prefix))
        encoded = F.substring_index(relative_path, "/", 1).alias("source_file")
        # Escape "+", which is literal in a path but which url_decode would convert to a space.
        decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
        return df.select("*", encoded).withColumn(
            "source_file", F.when(name.contains("%"), decoded).otherwise(name)
        )


def preview_file(df: DataFrame, file_name: str, num_rows: int = 5) -> DataFrame:
    """Return up to `num_rows` arbitrary, unmodified rows from a file to confirm it is readable."""
    return df.filter(F.col("source_file") == file_name).limit(num_rows)
