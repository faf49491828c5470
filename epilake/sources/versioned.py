"""A versioned Parquet table that writes each update to a new folder.

Overwriting in place deletes the old data before the new data is committed. Instead, each version
has its own folder and is committed only once its ``_version.json`` is written, so a failed update
leaves the table unchanged. That file also records which changes have been applied, which makes
redelivery idempotent. Only one writer may run at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epilake.sources import files

_METADATA_FILE = "_version.json"

# (folder name, appended row count before merging)
Part = tuple[str, int]


@dataclass(frozen=True)
class _Version:
    """Version metadata. The data is the union of ``parts``; this version wrote the last one."""

    number: int = 0
    schema: Mapping | None = None
    applied: Mapping[str, int] = field(default_factory=dict)
    parts: Sequence[Part] = ()


class VersionedTable:
    """A versioned table stored under ``path``.

    A writer deletes the superseded folders that it created, but retains the previous version for
    active readers. Folders from earlier runs are left to the storage retention policy;
    ``superseded`` lists them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: dict[str, files.ManagedFolder] = {}

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        current = self._current()
        if not current.parts:
            raise FileNotFoundError(f"{self.path} holds no complete version")
        return self._rows(current, current.parts)

    def update(
        self,
        source_id: str,
        transform: Callable[[DataFrame | None], DataFrame],
        batch_id: int = 0,
    ) -> bool:
        """Apply ``transform`` to the current data (None for a new table) and commit the result.

        ``source_id`` identifies a download or stream, and ``batch_id`` is the stream's batch
        sequence number. If the batch has already been applied, do nothing and return False.
        """
        current = self._current()
        if is_new := current.applied.get(source_id, -1) < batch_id:
            df = transform(
                self._rows(current, current.parts) if current.parts else None
            )
            self._commit(current, {source_id: batch_id}, [], df, size=0)
        return is_new

    def append(
        self,
        source_id: str,
        df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        batch_id: int = 0,
    ) -> bool:
        """Like ``update``, but append ``df`` without a full rewrite. Readers must apply ``merge``.

        The new rows are compacted with the latest parts that are at most twice their size. This
        keeps both the rewrites per row and the number of parts logarithmic.
        """
        current = self._current()
        if is_new := current.applied.get(source_id, -1) < batch_id:
            retained_parts = list(current.parts)
            size = df.count()
            while retained_parts and retained_parts[-1][1] <= 2 * size:
                size += retained_parts[-1][1]
                df = df.unionByName(self._rows(current, [retained_parts.pop()]))
            self._commit(
                current, {source_id: batch_id}, retained_parts, merge(df), size
            )
        return is_new

    def superseded(self) -> list[str]:
        """Return the paths of older folders that the current version doesn't reference."""
        used = [name for name, _ in self._current().parts]
        names = files.list_names(self.spark, self.path)
        unused = [
            name
            for name in names
            if name not in used and "v" < name < max(used, default="")
        ]
        return [f"{self.path}/{name}" for name in unused]

    def _commit(
        self,
        current: _Version,
        applied: dict,
        retained_parts: list[Part],
        df: DataFrame,
        size: int,
    ) -> None:
        folder = files.ManagedFolder(
            self.spark, f"{self.path}/v{current.number + 1:010d}"
        )
        df.write.parquet(folder.path)
        parts = [*retained_parts, (folder.path.rpartition("/")[2], size)]
        schema = df.schema.jsonValue()
        version = _Version(current.number + 1, schema, current.applied | applied, parts)
        files.create_json(
            self.spark, f"{folder.path}/{_METADATA_FILE}", asdict(version)
        )

        self._written[parts[-1][0]] = folder
        for name in self._written.keys() - dict([*current.parts, *parts]):
            self._written.pop(name).discard()

    def _current(self) -> _Version:
        for name in reversed(files.list_names(self.spark, self.path)):
            if files.exists(
                self.spark, meta_path := f"{self.path}/{name}/{_METADATA_FILE}"
            ):
                return _Version(
                    **{"parts": [(name, 0)], **files.read_json(self.spark, meta_path)}
                )
        return _Version()

    def _rows(self, version: _Version, parts: Sequence[Part]) -> DataFrame:
        folders = [f"{self.path}/{name}" for name, _ in parts]
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *folders
        )
