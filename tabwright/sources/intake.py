"""Split ingested data into valid typed rows and quarantined rows in a single write. The result is an intake.

Parsers return every input row with a ``STATUS``, plus ``RAW_TEXT`` for rejected rows or typed fields for valid rows.
One partitioned write then stores each category as its own Parquet table, which avoids reparsing and caching.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STATUS = "intake_status"
RAW_TEXT = "raw_text"
OK = "ok"

# Header lines are retained so that every input file is accounted for.
HEADER_OK = "header_ok"
HEADER_MISMATCH = "header_mismatch"

PARTITION_COLUMN = "intake"


def is_valid() -> Column:
    return F.col(STATUS) == OK


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(is_valid()).drop(STATUS, RAW_TEXT)


def get_rejected_rows(parsed_df: DataFrame, record_schema: StructType) -> DataFrame:
    """Return the source metadata, rejection reason and raw text of each invalid row."""
    return parsed_df.filter(~is_valid()).drop(*record_schema.names)


@dataclass(frozen=True)
class Intake:
    """Ingested data, partitioned into ``intake=sound``, ``intake=quarantine`` and, for CSV, ``intake=header``."""

    rows: DataFrame
    fields: StructType

    def _part(self, partition: str) -> DataFrame:
        return self.rows.filter(F.col(PARTITION_COLUMN) == partition).drop(
            PARTITION_COLUMN
        )

    def sound(self) -> DataFrame:
        return self._part("sound").drop(STATUS, RAW_TEXT)

    def quarantine(self) -> DataFrame:
        return get_rejected_rows(self._part("quarantine"), self.fields)

    def header_mismatches(self) -> DataFrame:
        return get_rejected_rows(
            self._part("header").filter(F.col(STATUS) == HEADER_MISMATCH), self.fields
        )

    def data_rows(self) -> DataFrame:
        """Return both valid and quarantined rows, excluding headers."""
        return self.rows.filter(F.col(PARTITION_COLUMN) != "header").drop(
            PARTITION_COLUMN
        )


def read_intake(
    spark: SparkSession, path: str, parsed_schema: StructType, record_schema: StructType
) -> Intake:
    return Intake(
        spark.read.schema(
            StructType(list(parsed_schema)).add(PARTITION_COLUMN, "string")
        ).parquet(path),
        record_schema,
    )


def write_intake(parsed_df: DataFrame, record_schema: StructType, path: str) -> Intake:
    """Write parsed rows as partitioned Parquet, overwriting existing output."""
    partition = F.when(is_valid(), "sound").when(
        F.col(STATUS).isin(HEADER_OK, HEADER_MISMATCH), "header"
    )
    parsed_df.withColumn(
        PARTITION_COLUMN, partition.otherwise("quarantine")
    ).write.partitionBy(PARTITION_COLUMN).parquet(path, mode="overwrite")
    return read_intake(parsed_df.sparkSession, path, parsed_df.schema, record_schema)
