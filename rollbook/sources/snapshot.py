"""A streaming output that is fully overwritten after each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook import filesystem
from rollbook.operators.columns import conform_to_schema, create_local_dataframe
from rollbook.sources.csv_files import read_export, write_csv
from rollbook.sources.outputs import write_parquet

_BUFFER_DIRS = ("even", "odd")


class Snapshot:
    """A double-buffered output (Parquet, or CSV with a header) whose latest version stays readable during a write.

    Writes alternate between the same two directories, even across stream restarts. Each directory has a sidecar marker
    file that holds its batch ID and is empty while a write is in progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        as_csv: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.as_csv = as_csv

    def read(self) -> DataFrame:
        """Read the latest snapshot. The result stays readable until the second subsequent publish overwrites it."""
        batch_id, buffer_dir = self._latest()
        if batch_id < 0:
            return create_local_dataframe(self.spark, [], self.schema)
        if self.as_csv:
            return read_export(self.spark, f"{self.path}/{buffer_dir}", self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{buffer_dir}")

    def exists(self) -> bool:
        return self._latest()[0] >= 0

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Replace the snapshot with `df`, which may be derived from `read()`. Replaying a batch is a no-op."""
        latest_batch_id, buffer_dir = self._latest()
        if batch_id <= latest_batch_id:
            return
        folder = f"{self.path}/{_BUFFER_DIRS[1 - _BUFFER_DIRS.index(buffer_dir)]}"
        filesystem.write_text(self.spark, f"{folder}.batch", "")
        (write_csv if self.as_csv else write_parquet)(
            conform_to_schema(df, self.schema), folder
        )
        filesystem.write_text(self.spark, f"{folder}.batch", f"{batch_id}\n")

    def _latest(self) -> tuple[int, str]:
        """Return the latest committed batch ID (-1 if there is none) and its buffer directory."""

        def read_batch_id(buffer_dir: str) -> int:
            marker_path = f"{self.path}/{buffer_dir}.batch"
            text = (
                filesystem.read_text(self.spark, marker_path)
                if filesystem.exists(self.spark, marker_path)
                else ""
            )
            return int(text) if text.endswith("\n") else -1

        return max(
            (read_batch_id(buffer_dir), buffer_dir) for buffer_dir in _BUFFER_DIRS
        )
