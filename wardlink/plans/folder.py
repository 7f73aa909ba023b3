"""The output folder of a build: published tables, typed stage tables and checkpoints.

    <root>/<table>_<mode>.csv.gz/           published tables
    <root>/stages_<mode>/<table>.parquet/   typed tables read by downstream stages and resumed runs
    <root>/stages_<mode>/run.json           id and planned stages of the run that owns the folder
    <root>/stages_<mode>/<stage>.json       checkpoint, written once all of a stage's tables are complete

Each new run gets a new id. This invalidates all earlier checkpoints without deleting anything, so tables
from an older or interrupted run are never read.
"""

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlink.errors import ConfigurationError, MissingInputError
from wardlink.sources import storage
from wardlink.sources.csv_files import csv_path, read_csv, read_header, write_csv
from wardlink.sources.schemas import Columns
from wardlink.sources.scratch import create_scratch_folder
from wardlink.sources.tables import empty_table, table_path, write_table

MODES = ("full", "debug")


class BuildFolder:
    """Manages the files of one build mode under an output root, which defaults to a scratch folder."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, mode: str = "full"
    ):
        if mode not in MODES:
            raise ConfigurationError(
                f"Mode must be one of {', '.join(MODES)}, not '{mode}'."
            )
        self.spark = spark
        self.root = str(root or create_scratch_folder(spark))
        self.mode = mode
        self._stage_root = storage.join(self.root, f"stages_{mode}")
        self._tables: dict[str, DataFrame] = {}
        self._run_id = uuid.uuid4().hex

    def begin(self, stages: Sequence[str]) -> None:
        """Start a new run of `stages` in this folder. Pass an empty sequence if stages will be run individually."""
        self._run_id = uuid.uuid4().hex
        self._write_record("run", {"run_id": self._run_id, "stages": stages})

    def take_over(self) -> list[str] | None:
        """Resume the folder's latest run and return its planned stages, or None if there is no previous run."""
        run = self._read_record("run")
        if not run:
            return None
        self._run_id = run["run_id"]
        return run["stages"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise MissingInputError(
                f"Stage table '{name}' is missing from {self._stage_root}; run its stage first."
            )
        return self._tables[name]

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a typed stage table and return a DataFrame backed by the written files."""
        self._tables[name] = write_table(df, self._stage_root, name)
        return self._tables[name]

    def publish(self, name: str, df: DataFrame) -> None:
        """Publish a table as CSV."""
        write_csv(df, self.root, f"{name}_{self.mode}")

    def read_published(self, name: str, columns: Columns) -> DataFrame:
        """Read the requested columns of a published table with the given types."""
        return read_csv(self.spark, storage.literal(self.published_path(name)), columns)

    def retract(self, name: str) -> None:
        """Truncate a published table from an earlier run that this run will not overwrite."""
        files = storage.list_data_files(
            self.spark, storage.literal(self.published_path(name))
        )
        header = read_header(self.spark, min(files)) if files else ()
        if header:
            self.publish(name, empty_table(self.spark, dict.fromkeys(header, "string")))

    def retract_saved(self, name: str) -> None:
        """Truncate a stale stage table. Tables whose write never completed expose no rows and are skipped."""
        path = storage.literal(table_path(self._stage_root, name))
        if storage.glob(self.spark, storage.join(path, "*.parquet")):
            saved_table = self.spark.read.parquet(path)
            if not saved_table.isEmpty():
                write_table(
                    empty_table(self.spark, dict(saved_table.dtypes)),
                    self._stage_root,
                    name,
                )

    def record(
        self, stage: str, tables: Sequence[str], counts: Mapping[str, float]
    ) -> None:
        """Write the checkpoint for a completed stage, including its table schemas and reported counts."""
        schemas = {name: self._tables[name].schema.jsonValue() for name in tables}
        self._write_record(
            stage, {"run_id": self._run_id, "counts": counts, "tables": schemas}
        )

    def restore(self, stage: str, published: Sequence[str]) -> dict[str, float] | None:
        """Reload a completed stage's typed tables and return its counts, or None if the stage needs to run."""
        checkpoint = self._read_record(stage)
        if checkpoint is None or checkpoint["run_id"] != self._run_id:
            return None
        paths = {
            name: table_path(self._stage_root, name) for name in checkpoint["tables"]
        }
        outputs = [*paths.values(), *map(self.published_path, published)]
        if not all(storage.exists(self.spark, path) for path in outputs):
            return None
        for name, schema in checkpoint["tables"].items():
            reader = self.spark.read.schema(StructType.fromJson(schema))
            self._tables[name] = reader.parquet(storage.literal(paths[name]))
        return checkpoint["counts"]

    def reopen(self, stage: str) -> None:
        """Invalidate a stage's checkpoint before its tables are overwritten."""
        if self._read_record(stage) is not None:
            self._write_record(stage, {"run_id": None})

    def published_path(self, name: str) -> str:
        """Return the path of a published table for this mode."""
        return csv_path(self.root, f"{name}_{self.mode}")

    def _read_record(self, name: str) -> dict | None:
        return storage.read_json(
            self.spark, storage.join(self._stage_root, f"{name}.json")
        )

    def _write_record(self, name: str, record: dict) -> None:
        storage.write_line(
            self.spark,
            storage.join(self._stage_root, f"{name}.json"),
            json.dumps(record),
        )
