"""Maintain the latest population estimate per area and year from published census releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epipanel.operators.keys import max_row_per_key
from epipanel.plans.areas import population_by_year
from epipanel.runtime import materialize
from epipanel.sources.csv_files import read_population_csv
from epipanel.sources.stored_table import LoadId, PartitionedTable, content_checksum
from epipanel.sources.tables import Inputs, read_table

_SCHEMA = "state_full string, state string, year int, release int, population double"


def population_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table maintained by ``load_census_release``."""

    def get_latest_estimates(df: DataFrame) -> DataFrame:
        return max_row_per_key(
            df, ["state_full", "year"], ["release", "population", "state"]
        )

    return PartitionedTable(spark, path, _SCHEMA, "year", get_latest_estimates)


def load_census_release(
    spark: SparkSession, census_csv: str, release: int, lookups: str, output: str
) -> DataFrame:
    """Merge a census release into the population table at ``output`` and return the table.

    Year columns are detected from the header, and unrelated columns are ignored. Only areas in the ``lookups`` code
    tables are kept. Releases revise earlier years, so the latest release covering a year takes precedence, even if its
    value is null. Duplicate rows resolve to the largest value. Loads are therefore idempotent and order-independent.
    """
    estimates = read_population_csv(spark, census_csv)
    inputs = Inputs(
        lambda name: (
            estimates
            if name == "population_estimates"
            else read_table(spark, lookups, name)
        )
    )
    release_df = materialize(
        population_by_year(inputs).withColumn("release", lit(release))
    )
    table = population_table(spark, output)
    table.merge(
        LoadId(
            f"release_{release}",
            release_df.select(content_checksum(release_df)).first()[0],
        ),
        release_df,
    )
    return table.read()
