"""The stored account table that the change feed is merged into."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopeck.operators.ownership import (
    accounts_as_initial_updates,
    merge_account_updates,
)
from kopeck.sources import files, schemas
from kopeck.sources.tables import read_parquet


@dataclass(frozen=True)
class AccountTable:
    """Accounts stored under ``folder`` as versioned Parquet snapshots. Supports one writer at a time.

    Each change writes a new snapshot, which becomes visible only once complete. Readers therefore never see a
    partial merge, and an interrupted merge leaves the table unchanged. Older snapshots are left for the storage
    retention policy to expire.
    """

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return self._current_version() > 0

    def start_from(self, accounts: DataFrame) -> None:
        """Initialise the table from ``accounts``, deduplicated by id, with no updates applied."""
        self._commit(accounts_as_initial_updates(accounts))

    def merge(self, updates: DataFrame) -> None:
        """Upsert and delete accounts. Updates may arrive out of order, across batches or more than once."""
        self._commit(merge_account_updates(self._states(), updates))

    def read(self) -> DataFrame:
        """Return the non-deleted accounts, each with the id of its last update."""
        existing = self._states().where(~F.col("is_deleted"))
        return existing.select(
            *schemas.ACCOUNTS.names, F.col("update_id").alias("last_update_id")
        )

    def _states(self) -> DataFrame:
        version = self._current_version()
        if not version:
            raise FileNotFoundError(f"no account table in {self.folder}")
        return read_parquet(
            self.spark, self._path(version), schemas.TABLES["account_updates"]
        )

    def _commit(self, snapshot: DataFrame) -> None:
        writer = snapshot.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._path(self._current_version() + 1))

    def _current_version(self) -> int:
        versions = [
            int(name[1:])
            for name in files.list_folder(self.spark, self.folder)
            if re.fullmatch(r"v\d+", name)
        ]
        for version in sorted(versions, reverse=True):
            if files.exists(self.spark, files.join(self._path(version), "_SUCCESS")):
                return version
        return 0

    def _path(self, version: int) -> str:
        return files.join(self.folder, f"v{version:06d}")
