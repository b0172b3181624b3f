"""State persisted between consecutive batches of a long-running job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens import files

_METADATA_FILE = "_NOTE"


@dataclass(frozen=True)
class Handover:
    """Stores state rows and short metadata entries for each numbered batch, such as a micro-batch.

    Batches alternate between two directories, so a batch retried after a failure can still read
    the previous batch's state, and storage use stays constant.
    """

    spark: SparkSession
    path: str

    def leave(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as the batch's state and read it back.

        Overwrites any state and metadata from ``batch_id`` or ``batch_id - 2``.
        """
        df.write.parquet(self._folder(batch_id), mode="overwrite")
        return self.read(df.schema, batch_id)

    def read(self, schema: StructType, batch_id: int) -> DataFrame:
        """Read the state of one of the two most recent batches."""
        return self.spark.read.schema(schema).parquet(self._folder(batch_id))

    def added_to(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Union ``df`` with the previous batch's state, if any, read with the same schema."""
        return df.unionByName(self.read(df.schema, batch_id - 1)) if batch_id else df

    def note(self, batch_id: int, text: str) -> None:
        """Add a metadata entry to a batch. Unlike writing state rows, this is atomic."""
        files.touch(
            self.spark, f"{self._folder(batch_id)}/{_METADATA_FILE} {batch_id} {text}"
        )

    def notes(self, batch_id: int) -> list[str]:
        """Return the sorted metadata entries of one of the two most recent batches."""
        return [
            text for entry_batch_id, text in self._notes() if entry_batch_id == batch_id
        ]

    def newest_step(self) -> int:
        """Return the ID of the latest batch with a metadata entry, or -1 if there is none."""
        return max((batch_id for batch_id, _ in self._notes()), default=-1)

    def _notes(self) -> list[tuple[int, str]]:
        file_names = [
            name
            for parity in (0, 1)
            for name in files.list_dir(self.spark, self._folder(parity))
        ]
        entries = [
            name.split(" ", 2) for name in file_names if name.startswith(_METADATA_FILE)
        ]
        return [(int(batch_id), text) for _, batch_id, text in entries]

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{'odd' if batch_id % 2 else 'even'}"
