"""Read the manually maintained master data files: locations and products as CSV, meal plans as YAML."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode_outer, try_element_at, udf, when
from pyspark.sql.types import BooleanType, DataType, DecimalType, StringType

from tillproof.functions.numbers import money, whole_number
from tillproof.functions.text import blank_to_null
from tillproof.sources.csv_files import with_csv_records
from tillproof.sources.landing import read_landed_files
from tillproof.sources.schemas import MASTER_TABLES
from tillproof.sources.tables import Data, parquet_path

MASTER_FILES = "master_files"
MASTER_FILE_NAMES = {
    "locations": "locations.csv",
    "products": "products.csv",
    "meal_plans": "meal_plans.yaml",
}


def read_master_files(spark: SparkSession, data: Data) -> DataFrame:
    """Read the ``file_name`` and ``content`` of every master file."""
    if not isinstance(data, Mapping) and (
        path := parquet_path(spark, data, MASTER_FILES)
    ):
        return spark.read.schema("file_name string, content string").parquet(path)
    return read_landed_files(spark, data, MASTER_FILES).select("file_name", "content")


def parse_master(files_df: DataFrame, master: str) -> DataFrame:
    """Parse a master file using its declared schema, adding a 1-based ``record_no``.

    Empty fields and values that cannot be cast become null. 'None' and 'NA' are kept as strings.
    """
    schema = MASTER_TABLES[master]
    master_file_df = files_df.filter(col("file_name") == MASTER_FILE_NAMES[master])
    if MASTER_FILE_NAMES[master].endswith(".csv"):
        parsed_df = with_csv_records(
            master_file_df, {name: name for name in schema.names}, marks_as_null=False
        )
        text_cols = {name: blank_to_null(col("record")[name]) for name in schema.names}
    else:
        parsed_df = master_file_df.withColumn(
            "records", _yaml_records(col("content"), master)
        )
        text_cols = {name: try_element_at("record", lit(name)) for name in schema.names}
    return (
        parsed_df.select(posexplode_outer("records").alias("position", "record"))
        .dropna(subset="position")
        .select(
            *(
                _cast_text(text_cols[field.name], field.dataType).alias(field.name)
                for field in schema
            ),
            (col("position") + 1).alias("record_no"),
        )
    )


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, BooleanType):
        return when(text.rlike(r"(?i)^ *(true|false) *\z"), text.try_cast(data_type))
    return (
        money(text) if isinstance(data_type, DecimalType) else whole_number(text)
    ).try_cast(data_type)


def _yaml_records(content: Column, list_key: str) -> Column:
    """Parse the YAML mappings listed under ``list_key``, keeping scalars as their original strings."""
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "reading YAML masters needs PyYAML: install tillproof[yaml]"
        ) from error

    @udf("array<map<string, string>>", useArrow=False)
    def parse(text: str) -> list[dict[str, str]]:
        loader = yaml.SafeLoader(text)
        # By default, YAML parses 04:00:00 as a number of seconds and 010 as octal.
        string_tags = [
            f"tag:yaml.org,2002:{name}"
            for name in ("bool", "int", "float", "timestamp")
        ]
        loader.yaml_constructors = {
            **loader.yaml_constructors,
            **dict.fromkeys(string_tags, yaml.SafeLoader.construct_scalar),
        }
        document = loader.get_single_data()
        entries = document.get(list_key) if isinstance(document, dict) else None
        return [
            (
                {
                    str(key): value
                    for key, value in entry.items()
                    if isinstance(value, str)
                }
                if isinstance(entry, dict)
                else {}
            )
            for entry in (entries if isinstance(entries, list) else [])
        ]

    return parse(content)
