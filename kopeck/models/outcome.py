"""Result type shared by the models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ModelResult:
    """Model predictions (``rows``) and evaluation metrics (``quality``). A metric is ``None`` if it has no data."""

    rows: DataFrame
    quality: dict[str, float | None]
