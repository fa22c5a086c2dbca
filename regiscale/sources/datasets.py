"""Published datasets: labelled facts partitioned by country, so that each directory can be distributed separately."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale.functions.codes import encode_partition_value
from regiscale.sources.files import AtomicPath, repartition_for_write, scan_by_file_size

DATASET_SCHEMA = (
    "country string, resolution string, region_code string, var_name string, var_unit string, family string, "
    "year int, climate_experiment string, pathway string, value double, confidence_level_id int"
)
_EDITION_PREFIX = "edition-"
_COUNTRIES_FILE = "_countries.json"


class CountryDatasets:
    """Reads and publishes the datasets stored under ``<folder>/edition-<number>/dataset=<country>``.

    Publishing is append-only: each call adds an edition. Each country is read from the latest edition that covers it,
    so republishing one country leaves the files of all other countries unchanged.
    """

    def __init__(self, folder: AtomicPath):
        self._folder = folder

    def next_edition(self) -> str:
        editions = self._editions()
        return f"{_EDITION_PREFIX}{int(editions[-1].removeprefix(_EDITION_PREFIX)) + 1 if editions else 1:06d}"

    def publish(
        self,
        edition: str,
        labelled_df: DataFrame,
        countries: Sequence[str] | None = None,
    ) -> None:
        """Publish an edition that covers ``countries`` (all by default)."""
        df = (
            labelled_df
            if countries is None
            else labelled_df.filter(F.col("country").isin(list(countries)))
        )
        partitioned_df = repartition_for_write(
            df.withColumn("dataset", encode_partition_value(F.col("country"))),
            ["dataset"],
        )

        def write_edition(temp_dir: AtomicPath) -> None:
            partitioned_df.write.partitionBy("dataset").parquet(temp_dir.path)
            (temp_dir / _COUNTRIES_FILE).write_json(
                None if countries is None else list(countries)
            )

        (self._folder / edition).publish(write_edition)

    def read(self, country: str | None = None) -> DataFrame:
        """Read the latest published rows for ``country``, or for all countries by default."""
        latest_df = self._folder.spark.read.schema(DATASET_SCHEMA).parquet()
        seen_countries: list[str] = []
        for edition in reversed(self._editions()):
            edition_df = scan_by_file_size(
                (self._folder / edition).read_table(f"{DATASET_SCHEMA}, dataset string")
            )
            if country is not None:
                edition_df = edition_df.filter(
                    F.col("dataset") == encode_partition_value(F.lit(country))
                )
            latest_df = latest_df.unionByName(
                edition_df.filter(~F.col("country").isin(seen_countries)).drop(
                    "dataset"
                )
            )
            edition_countries = (self._folder / edition / _COUNTRIES_FILE).read_json()
            if edition_countries is None:
                break
            seen_countries += edition_countries
        return latest_df

    def _editions(self) -> list[str]:
        return [
            name for name in self._folder.children() if name.startswith(_EDITION_PREFIX)
        ]
