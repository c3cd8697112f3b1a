"""Reading the migration's input tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marquee.sources import schemas
from marquee.sources.csv_files import csv_load, csv_load_headerless

INPUT_TABLES = (
    "ticket_sales", "extra_contacts", "crm_contacts", "show_list",
    "crm_campaigns", "crm_tickets", "label_rules",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; projection and filters reach the scan.

    The ticket export is read with its declared schema, never an inferred one.
    """
    reader = spark.read.schema(schemas.RAW_SALES_SCHEMA) if name == "ticket_sales" else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class MigrationInputs:
    """The raw inputs of one migration run, as lazily read DataFrames."""

    ticket_sales: DataFrame
    extra_contacts: DataFrame
    crm_contacts: DataFrame
    show_list: DataFrame
    crm_campaigns: DataFrame
    crm_tickets: DataFrame
    label_rules: DataFrame
    crm_opportunities: DataFrame | None = None
    hand_patches: DataFrame | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "MigrationInputs":
        return cls(**{t: read_table(spark, data_dir, t) for t in INPUT_TABLES})

    @classmethod
    def from_csv(cls, spark: SparkSession, data_dir: str) -> "MigrationInputs":
        """Read the inputs as the CSV files the ticketing system, people and the CRM hand over.

        Files are ``{name}.csv`` in ``data_dir``, bound by position to the
        declared schemas; the extra contact list has no header line.  The CRM's
        returned orders (``crm_opportunities.csv``) and ``hand_patches.csv`` are
        read when present.
        """
        base = data_dir.rstrip("/")
        declared = {
            "ticket_sales": schemas.RAW_SALES_SCHEMA,
            "crm_contacts": schemas.CRM_CONTACTS_SCHEMA,
            "show_list": schemas.SHOW_LIST_SCHEMA,
            "crm_campaigns": schemas.CRM_CAMPAIGNS_SCHEMA,
            "crm_tickets": schemas.CRM_TICKETS_SCHEMA,
            "label_rules": schemas.LABEL_RULES_SCHEMA,
        }
        tables = {name: csv_load(spark, f"{base}/{name}.csv", schema) for name, schema in declared.items()}
        tables["extra_contacts"] = csv_load_headerless(
            spark, f"{base}/extra_contacts.csv", schemas.EXTRA_CONTACTS_SCHEMA
        )
        optional = {
            "crm_opportunities": schemas.CRM_OPPORTUNITIES_SCHEMA,
            "hand_patches": schemas.HAND_PATCHES_SCHEMA,
        }
        for name, schema in optional.items():
            try:
                tables[name] = csv_load(spark, f"{base}/{name}.csv", schema)
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
        return cls(**tables)

    def with_crm_opportunities(self, df: DataFrame) -> "MigrationInputs":
        fields = {k: getattr(self, k) for k in self.__dataclass_fields__}
        fields["crm_opportunities"] = df
        return MigrationInputs(**fields)
