"""Parquet tables with atomic append and replace, so readers never see a partial write.

Each write goes to a hidden directory and is committed by renaming it to a numbered one::

    posts/0000000/0000000000.1_replace_120000_import/
    posts/0000000/0000000001.0_append_57_collect.0/

The name encodes the commit order, write mode, row count and tag. A table consists of its last ``replace``
and all subsequent appends. A replace is committed as a new version under the sequence number of the last append
it read, so one job can rewrite a table while another keeps appending to it. Two concurrent appends or two
concurrent replaces conflict. A write whose tag is already committed is skipped, so retries are idempotent.

Files are never overwritten. A job that repeatedly replaces a table deletes its own parts once they are two versions
old; parts from other runs are retained. Like Spark's streaming checkpoints, this requires atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdtopics.sources import files
from crowdtopics.sources.scratch import measure

_NUMBER_WIDTH = 10
# Each parent directory covers 1,000 sequence numbers, so an append only needs to list one of them.
_DIR_PREFIX_WIDTH = _NUMBER_WIDTH - 3
_PART_PATTERN = (
    "[0-9]" * _DIR_PREFIX_WIDTH
    + "/"
    + "[0-9]" * _NUMBER_WIDTH
    + ".*_{append,replace}_*"
)


class Part(NamedTuple):
    """Metadata for one committed write. Appends have version 0."""

    number: int
    version: int
    n_rows: int
    tag: str

    @classmethod
    def from_name(cls, name: str) -> Part:
        commit_order, _, n_rows, tag = name.split("_", 3)
        return cls(*map(int, commit_order.split(".")), int(n_rows), tag)

    @property
    def replaces(self) -> bool:
        return self.version > 0

    @property
    def prefix(self) -> str:
        padded_number = f"{self.number:0{_NUMBER_WIDTH}d}"
        return f"{padded_number[:_DIR_PREFIX_WIDTH]}/{padded_number}"

    @property
    def name(self) -> str:
        return f"{self.prefix}.{self.version}_{'replace' if self.replaces else 'append'}_{self.n_rows}_{self.tag}"


class ConcurrentWriteError(RuntimeError):
    """Raised when a write would conflict with or undo another job's commit."""


class Table:
    """A table snapshot taken on first access, plus any later writes made through this instance.

    If ``schema`` is given, writes are projected to its columns and a table with no commits reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self._written_here: set[Part] = set()

    @cached_property
    def parts(self) -> dict[str, Part]:
        """All committed parts, keyed by tag, oldest first."""
        return {part.tag: part for part in self._list(_PART_PATTERN)}

    def current_parts(self) -> list[Part]:
        """Return the parts that make up the table's current contents."""
        return _parts_since_last_replace(list(self.parts.values()))

    def folder(self, part: Part) -> str:
        """Return the directory containing a part's data files."""
        return f"{self.path}/{part.name}"

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self.read_parts(self.current_parts())

    def read_before(self, tag: str) -> DataFrame:
        """Read the table as it was before the write with this tag, whether or not that write has committed."""
        earlier_parts = takewhile(lambda part: part.tag != tag, self.parts.values())
        return self.read_parts(_parts_since_last_replace(list(earlier_parts)))

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts into one DataFrame."""
        reader = self.spark.read.format(self.file_format)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        elif not parts:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return reader.load([self.folder(part) for part in parts])

    def append(self, df: DataFrame, tag: str | None = None) -> Part:
        """Append ``df``, unless a write with this tag is already committed."""
        return self._write(df, tag, replaces=False, verify=False)

    def replace(
        self, df: DataFrame, tag: str | None = None, verify: bool = False
    ) -> Part:
        """Replace the data in this instance's snapshot with ``df``, unless a write with this tag is already committed.

        If ``verify`` is set, the files are read back to check the row count before committing.
        """
        return self._write(df, tag, replaces=True, verify=verify)

    def _write(
        self, df: DataFrame, tag: str | None, replaces: bool, verify: bool
    ) -> Part:
        if tag in self.parts:
            return self.parts[tag]
        attempt_id = uuid.uuid4().hex
        pending_path = f"{self.path}/_pending/{attempt_id}"
        try:
            last_part = next(reversed(self.parts.values()), Part(0, 0, 0, ""))
            commit_order = (
                (last_part.number, last_part.version + 1)
                if replaces
                else (last_part.number + 1, 0)
            )
            part = Part(
                *commit_order, self._save(df, pending_path, verify), tag or attempt_id
            )
            if self._rivals(part):
                raise ConcurrentWriteError(
                    f"{self.path} was changed by another job; run this one again"
                )
        except Exception:
            files.remove(self.spark, pending_path)
            raise
        files.rename_atomically(self.spark, pending_path, self.folder(part))
        self.parts[part.tag] = part
        self._written_here.add(part)
        if replaces:
            self._remove_own_old_versions()
        return part

    def _list(self, pattern: str) -> list[Part]:
        return sorted(
            map(
                Part.from_name,
                files.list_matching_names(self.spark, self.path, pattern),
            )
        )

    def _rivals(self, part: Part) -> list[Part]:
        """Return the parts committed by other jobs that conflict with ``part``."""
        if not part.replaces:
            return self._list(f"{part.prefix}.*")
        concurrent_parts = (
            other
            for other in self._list(_PART_PATTERN)
            if self.parts.get(other.tag) != other
        )
        return [
            other
            for other in concurrent_parts
            if other.replaces or other.number <= part.number
        ]

    def _save(self, df: DataFrame, output_path: str, verify: bool) -> int:
        """Write ``df`` to a new directory and return the row count."""
        if self.schema is not None:
            df = df.select(*self.schema.names)
        df, observation = measure(df, n_rows=F.count("*"))
        df.write.format(self.file_format).save(output_path)
        n_rows = observation.get["n_rows"]
        if verify:
            n_read = (
                self.spark.read.format(self.file_format)
                .schema(df.schema)
                .load(output_path)
                .count()
            )
            if n_read != n_rows:
                raise OSError(
                    f"wrote {n_rows} rows to {output_path} but read {n_read} back"
                )
        return n_rows

    def _remove_own_old_versions(self) -> None:
        """Delete old parts written by this instance, retaining the previous version for active readers and retries."""
        earlier_parts = list(self.parts.values())[:-1]
        for part in self._written_here.intersection(earlier_parts).difference(
            _parts_since_last_replace(earlier_parts)
        ):
            files.remove(self.spark, self.folder(part))
            self._written_here.remove(part)
            del self.parts[part.tag]


def _parts_since_last_replace(parts: list[Part]) -> list[Part]:
    return parts[
        max((index for index, part in enumerate(parts) if part.replaces), default=0) :
    ]


def publish(df: DataFrame, path: str, verify: bool = False) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a DataFrame backed by the published files."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df, verify=verify)
    return table.read()
