"""A Parquet-backed table that keeps the latest row per key and supports upserts."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayscope.operators.upserts import upsert_latest, get_latest_per_key
from stayscope.storage import Location

_COMMITTED = "_COMMITTED"
_FULL, _CHANGES = "full", "changes"
# A part is compacted only once the newer parts add up to at least this fraction of its size.
FULL_REWRITE_RATIO = 0.5


def _get_write_range(part: str) -> range:
    """Return the sequence numbers of the writes that a part covers, ending with its own."""
    sequence_no, part_type, *start = part.split("-")
    return range(
        0 if part_type == _FULL else int(start[0] if start else sequence_no),
        int(sequence_no) + 1,
    )


class KeyedTable:
    """A merge-on-read table: a full snapshot plus later changes, each in a numbered subfolder.

    An upsert writes only its own rows. Above ``compact_after`` parts, the newest are compacted. A
    large part is included only once the changes are of comparable size, so cost scales with batch
    size rather than table size. A part is visible only once its commit marker exists, so an
    interrupted write leaves the previous state readable. The row with the highest ``version``
    columns is kept regardless of arrival order, which makes replays and late batches safe.

    Concurrent writers are not supported. This class never deletes data; see ``superseded``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: str,
        version: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key = key
        self._version = version
        self._compact_after = compact_after

    def exists(self) -> bool:
        return bool(self._current_parts())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._combine(self._current_parts())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._marker(self._write(df, _FULL)).touch()

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and replace older rows. Keys in ``df`` may be duplicated but not null."""
        part = self._write(get_latest_per_key(df, self._key, self._version), _CHANGES)
        if not self._load([part]).isEmpty():
            self._marker(part).touch()
            self._compact()

    def superseded(self) -> list[str]:
        """Return the folders that are no longer read and that a retention policy may delete."""
        current_parts = self._current_parts()
        older_parts = (
            part for part in self._parts() if part < max(current_parts, default="")
        )
        return [
            f"{self._folder}/{part}"
            for part in older_parts
            if part not in current_parts
        ]

    def _compact(self) -> None:
        parts = self._current_parts()
        if len(parts) <= max(self._compact_after, 1):
            return
        sizes = [
            Location(self._spark, f"{self._folder}/{part}").size() for part in parts
        ]
        eligible_indices = (
            i
            for i, size in enumerate(sizes)
            if sum(sizes[:i]) >= FULL_REWRITE_RATIO * size
        )
        to_merge = parts[: max(eligible_indices, default=1) + 1]
        part_type = (
            _FULL
            if to_merge == parts
            else f"{_CHANGES}-{_get_write_range(to_merge[-1]).start}"
        )
        self._marker(self._write(self._combine(to_merge), part_type)).touch()

    def _combine(self, parts: list[str]) -> DataFrame:
        """Return the latest row per key across ``parts``.

        The last part is the oldest, and usually by far the largest.
        """
        if len(parts) <= 1:
            return self._load(parts)
        changes = self._load(parts[:-1])
        if len(parts) > 2:
            changes = get_latest_per_key(changes, self._key, self._version)
        return upsert_latest(self._load(parts[-1:]), changes, self._key, self._version)

    def _parts(self) -> list[str]:
        names = Location(self._spark, self._folder).children()
        return [
            name
            for name in names
            if re.fullmatch(rf"\d+-({_FULL}|{_CHANGES}(-\d+)?)", name)
        ]

    def _marker(self, part: str) -> Location:
        return Location(self._spark, f"{self._folder}/{part}/{_COMMITTED}")

    def _current_parts(self) -> list[str]:
        """Return the committed parts that have not been superseded, newest first."""
        current = []
        for part in reversed(self._parts()):
            is_superseded = current and _get_write_range(part)[-1] in _get_write_range(
                current[-1]
            )
            if not is_superseded and self._marker(part).exists():
                current.append(part)
        return current

    def _load(self, parts: list[str]) -> DataFrame:
        paths = [f"{self._folder}/{part}" for part in parts]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, part_type: str) -> str:
        sequence_no = max(
            (_get_write_range(part).stop for part in self._parts()), default=1
        )
        part = f"{sequence_no:010d}-{part_type}"
        df.write.parquet(f"{self._folder}/{part}")
        return part
