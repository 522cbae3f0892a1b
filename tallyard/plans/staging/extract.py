"""Run a single catalog query and write its rows to storage without modifying any staging table."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.batch import LINEAGE_COLUMNS, Batch
from tallyard.catalog import CRM, WAREHOUSE, Definition
from tallyard.filesystem import FileSystem
from tallyard.operators import conform
from tallyard.sinks.table import SMALL_DICTIONARY_OPTIONS
from tallyard.sources.crm import CrmExport
from tallyard.sources.warehouse import FileWarehouse

# Extracted rows are unsorted, so column statistics would not help readers skip files.
_WRITE_OPTIONS = {
    **SMALL_DICTIONARY_OPTIONS,
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}


class Source(Protocol):
    """A data source that catalog queries can run against."""

    def extract(self, definition: Definition, batch: Batch) -> DataFrame: ...


Sources = Mapping[str, Source]


def create_file_sources(
    spark: SparkSession, data_dir: str, **tables: DataFrame
) -> dict[str, Source]:
    """Create warehouse and CRM sources from ``data_dir``. ``tables`` override warehouse tables."""
    return {
        WAREHOUSE: FileWarehouse(spark, data_dir, tables),
        CRM: CrmExport(spark, data_dir),
    }


@dataclass(frozen=True)
class ExtractResult:
    """The location, schema and row counts of a completed extract.

    The rows are on shared storage, partitioned by ``verdict``. Unreadable records are quarantined
    but excluded from ``rows_queried``, since they are not part of the query result.
    """

    folder: str
    schema: StructType
    staged_columns: list[str]
    rows_queried: int
    rows_accepted: int
    rows_quarantined: int
    capped_values: int

    @property
    def staged_schema(self) -> StructType:
        return StructType([self.schema[name] for name in self.staged_columns])

    @property
    def accepted_folder(self) -> str | None:
        return f"{self.folder}/verdict=accepted" if self.rows_accepted else None

    @property
    def rejected_folder(self) -> str | None:
        return f"{self.folder}/verdict=rejected" if self.rows_quarantined else None

    def to_json(self) -> str:
        return json.dumps({**asdict(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> ExtractResult:
        fields = json.loads(text)
        return cls(**{**fields, "schema": StructType.fromJson(fields["schema"])})


def run_extract(
    source: Source, definition: Definition, batch: Batch, folder: str
) -> ExtractResult:
    """Extract, normalise, validate, count and write in a single pass over the query's result.

    Duplicate CRM records are written to a temporary partition, enriched with their payloads and
    then appended to the rejected partition.
    """
    layout = definition.layout
    validated = batch.stamp(conform.screen(source.extract(definition, batch), layout))
    reason = F.col("reject_reason")
    needs_payload = F.lit(isinstance(source, CrmExport)) & (reason == conform.DUPLICATE)
    observation = Observation()
    observed = validated.observe(
        observation,
        F.count_if(~reason.eqNullSafe("unreadable")).alias("rows_queried"),
        F.count_if(reason.isNull()).alias("rows_accepted"),
        F.count(reason).alias("rows_quarantined"),
        F.coalesce(F.sum("capped_values"), F.lit(0)).alias("capped_values"),
        F.count_if(needs_payload).alias("set_aside"),
    )
    verdict = (
        F.when(reason.isNull(), "accepted")
        .when(needs_payload, "aside")
        .otherwise("rejected")
    )
    writer = observed.withColumn("verdict", verdict).write.options(**_WRITE_OPTIONS)
    writer.partitionBy("verdict").parquet(folder)
    counts = observation.get
    if counts.pop("set_aside"):
        spark = validated.sparkSession
        duplicates_path = f"{folder}/verdict=aside"
        duplicates = spark.read.schema(validated.schema).parquet(duplicates_path)
        enriched = source.with_payloads(duplicates, definition)
        enriched.write.mode("append").parquet(f"{folder}/verdict=rejected")
        FileSystem(spark, duplicates_path).remove_on_exit(duplicates_path)
    return ExtractResult(
        folder, validated.schema, [*layout.names, *LINEAGE_COLUMNS], **counts
    )
