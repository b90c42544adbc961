"""Versioned output tables with atomic replacement.

Overwriting a directory deletes the old data before the new data exists, so a failed job leaves
no table. Instead, each write goes to a new directory, such as `<root>/<table>/v000001`, and is
committed once Spark writes the `_SUCCESS` marker. Readers use the latest committed version. By
default nothing is deleted; `superseded` lists the versions a retention policy may expire.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelscore.session import map_concurrently
from reelscore.sources.folders import list_names, path_exists, resolve_path
from reelscore.sources.scratch import new_scratch_path

VERSION_PATTERN = re.compile(r"v(\d+)")

# RFC 4180 with a header. Null is an empty field and the empty string is "".
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {"parquet": {}, "csv": CSV_DIALECT}
# Spark reads "" as null by default, so set `nullValue` to a sentinel that never occurs in the data.
READ_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex},
}


class TableStore:
    """A directory of named, versioned tables. `root` defaults to a scratch path.

    With `keep_versions`, an instance deletes a version it wrote once it has written that many
    newer ones. The minimum is two, since readers may still be using the previous version.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, keep_versions: int = 0
    ):
        if keep_versions < 0 or keep_versions == 1:
            raise ValueError("keep_versions must be at least 2, or 0 to keep all")
        self.spark = spark
        self.root = root or new_scratch_path(spark)
        self.keep_versions = keep_versions
        self._written: dict[str, list[int]] = defaultdict(list)

    def path(self, name: str) -> str:
        """Return the path of `name` under the store root."""
        return f"{self.root}/{name}"

    def section(self, name: str) -> "TableStore":
        """Return a store rooted in a subdirectory, for grouping related tables."""
        return TableStore(self.spark, self.path(name), self.keep_versions)

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self.current_version(name) is not None

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write `df` as a new table version and return a DataFrame that reads it.

        The new version number is higher than any left uncommitted by an interrupted run.
        """
        version = max(self._numbers(name), default=0) + 1
        writer = (df.coalesce(1) if df.isLocal() else df).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.save(
            self._folder(name, version), file_format, **WRITE_OPTIONS[file_format]
        )
        own_versions = self._written[name]
        own_versions.append(version)
        while 0 < self.keep_versions < len(own_versions):
            file_system, expired = resolve_path(
                self.spark, self._folder(name, own_versions.pop(0))
            )
            file_system.delete(expired, True)
        return self._load(self._folder(name, version), file_format, df.schema)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish independent tables concurrently."""
        published = map_concurrently(
            self.spark, lambda item: self.publish(*item), tables.items()
        )
        return dict(zip(tables, published))

    def read(
        self, name: str, file_format: str = "parquet", schema: StructType | None = None
    ) -> DataFrame:
        """Read the latest committed version. CSV needs a `schema` to restore column types."""
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"no table has been published at {self.path(name)}")
        return self._load(f"{self.path(name)}/{version}", file_format, schema)

    def current_version(self, name: str) -> str | None:
        """Return the name of the latest committed version, if any, for use with `read_version`."""
        for version in reversed(self._numbers(name)):
            if path_exists(self.spark, f"{self._folder(name, version)}/_SUCCESS"):
                return _version_name(version)
        return None

    def read_version(self, name: str, version: str) -> DataFrame:
        """Read a specific committed version of a Parquet table."""
        return self._load(f"{self.path(name)}/{version}", "parquet", None)

    def superseded(self, name: str) -> list[str]:
        """List the directories of versions older than the current one."""
        current = int((self.current_version(name) or "v0")[1:])
        return [
            self._folder(name, version)
            for version in self._numbers(name)
            if version < current
        ]

    def _folder(self, name: str, version: int) -> str:
        return f"{self.path(name)}/{_version_name(version)}"

    def _numbers(self, name: str) -> list[int]:
        matches = map(
            VERSION_PATTERN.fullmatch, list_names(self.spark, self.path(name))
        )
        return sorted(int(match[1]) for match in matches if match)

    def _load(
        self, path: str, file_format: str, schema: StructType | None
    ) -> DataFrame:
        return self.spark.read.load(
            path, file_format, schema, **READ_OPTIONS[file_format]
        )


def _version_name(version: int) -> str:
    return f"v{version:06d}"
