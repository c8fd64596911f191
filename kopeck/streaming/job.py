"""Base class for streaming jobs: storage layout, query lifecycle and checkpoint recovery."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kopeck.session import overridden
from kopeck.sources import files


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in ``folder`` and resumes from them on restart."""

    spark: SparkSession
    folder: str

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries in the background.

        Trigger every ``interval`` (e.g. ``"5 minutes"``) if given; otherwise process the available data and stop.
        """
        files.make_folder(self.spark, self.table_path)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with overridden(stream.sparkSession, self._settings()):
            return [
                writer.option(
                    "checkpointLocation", files.join(self.folder, "checkpoints", name)
                )
                .trigger(**trigger)
                .start()
                for name, writer in self._writers(stream).items()
            ]

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """Call :meth:`start`, block until all queries terminate or one fails, and return the output table."""
        queries = self.start(stream, interval)
        try:
            while not all([query.awaitTermination(timeout=5) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.read()

    @property
    def table_path(self) -> str:
        """Path of the job's output table."""
        return files.join(self.folder, "table")

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers by name, configured except for checkpoint location and trigger."""

    def _settings(self) -> dict[str, str]:
        """Return the session config overrides to apply when starting the queries."""
        return {}
