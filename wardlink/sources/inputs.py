"""Detect a job's input format and open its source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlink.sources import storage
from wardlink.sources.delivery import open_delivery
from wardlink.sources.schemas import CORE_TABLES
from wardlink.sources.tables import Sources


def open_sources(
    spark: SparkSession,
    input_root: str,
    classes: DataFrame | None = None,
    required: Sequence[str] = CORE_TABLES,
) -> Sources:
    """Open the Parquet tables or CSV delivery under `input_root`; `classes` overrides its disease classes.

    Fails fast if a CSV delivery is missing any of the `required` core tables.
    """
    if not storage.glob(spark, storage.join(storage.literal(input_root), "*.parquet")):
        return open_delivery(
            spark, input_root, disease_classes=classes, required=required
        )
    sources = Sources.from_parquet(spark, input_root)
    return sources if classes is None else sources.replace(disease_classes=classes)
