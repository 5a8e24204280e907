"""Persisted batch job outputs consumed by downstream jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterwatt.functions.numbers import nan_to_null
from quarterwatt.storage import paths
from quarterwatt.storage.outputs import is_complete, read_csv, require_output, write_csv

# Default date for invoices and reports. Fixed so that results never depend on the system clock.
RUN_DATE = date(2025, 5, 2)


@dataclass(frozen=True)
class CsvOutput:
    """A CSV output at ``<output_dir>/<job>/<name>`` with an explicit schema."""

    job: str
    name: str
    schema: str

    def write(self, df: DataFrame, output_dir: str) -> DataFrame:
        """Overwrite the output and read it back as downstream jobs will see it."""
        write_csv(
            df.select(*StructType.fromDDL(self.schema).names), self._folder(output_dir)
        )
        return self.read(df.sparkSession, output_dir)

    def is_stored(self, spark: SparkSession, output_dir: str) -> bool:
        """Return whether the output has been fully written."""
        return is_complete(spark, self._folder(output_dir))

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the output, replacing null and NaN values in kW columns with 0."""
        path = self._folder(output_dir)
        require_output(spark, path, self.job)
        df = read_csv(spark, path, self.schema)
        power_cols = [name for name in df.columns if name.endswith("_kw")]
        return df.withColumns(
            {name: F.zeroifnull(nan_to_null(name)) for name in power_cols}
        )

    def _folder(self, output_dir: str) -> str:
        return paths.join(output_dir, self.job, self.name)


ASSET_FORECAST = CsvOutput(
    "forecast",
    "asset_forecast",
    "delivery_start timestamp_ntz, asset_id string, value_kw double",
)

ASSET_INFEED = CsvOutput(
    "infeed",
    "asset_infeed",
    """asset_id string, asset_type string, delivery_start timestamp_ntz, forecast_kw double,
    measured_kw double, best_of_infeed_kw double, data_source string""",
)
