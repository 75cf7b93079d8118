"""Bootstrap the input folder for a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.operators.relational import literal_table
from funnelhouse.sources.schemas import STAGE_TABLES
from funnelhouse.sources.tables import InputFolder
from funnelhouse.warehouse.rates import initial_rates


def create_missing_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Create empty staging tables and initial exchange rates in `folder` if they are missing.

    Existing tables are left unchanged. Returns one row per table with table_name and was_created.
    """
    inputs = InputFolder(spark, folder)
    tables = {
        name: literal_table(spark, schema, []) for name, schema in STAGE_TABLES.items()
    }
    tables["currency_rates"] = initial_rates(spark)
    is_missing = {name: name not in inputs for name in tables}
    for name, df in tables.items():
        if is_missing[name]:
            df.write.parquet(inputs.path(name))
    schema = {"table_name": "string", "was_created": "boolean"}
    return literal_table(spark, schema, is_missing.items())
