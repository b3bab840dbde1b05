"""Spark-native warehouse backends: a folder of Parquet tables, or tables in the Spark catalog."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aulario.folders import Folder
from aulario.functions.labels import (
    PERIOD,
    period,
    with_label_partition_pruning,
    with_period,
)
from aulario.model.star import StarSchema
from aulario.operators.columns import conform_to_schema
from aulario.schema import FACTS, LABEL, TABLES, Table
from aulario.warehouse.parquet_table import PARTITION, ParquetTable


class Warehouse(ABC):
    """Storage for the three tables. Key validation is left to ``loading.load_star``."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Return the stored rows of ``table``."""

    @abstractmethod
    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, matching columns by name. Missing columns are stored as null."""

    def star(self) -> StarSchema:
        return StarSchema(*[self.read(table) for table in TABLES])

    def register_views(self) -> None:
        """Register each table as a temporary view under its unqualified name."""
        for table in TABLES:
            self.read(table).createOrReplaceTempView(table.name)


class ParquetWarehouse(Warehouse):
    """Parquet tables under one folder, with the facts partitioned by school year."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.tables = {
            table: ParquetTable(
                spark,
                f"{path}/{table.name}",
                table.schema,
                partition=period(col(LABEL)) if table is FACTS else None,
            )
            for table in TABLES
        }

    def exists(self) -> bool:
        return any(table.exists() for table in self.tables.values())

    def read(self, table: Table) -> DataFrame:
        df = self.tables[table].read_with_partition()
        return (
            with_label_partition_pruning(df, PARTITION)
            if PARTITION in df.columns
            else df
        )

    def append(self, table: Table, df: DataFrame) -> None:
        self.tables[table].append(df)


class CatalogWarehouse(Warehouse):
    """Tables in a database of the Spark catalog, which enforces column types and lengths.

    Any SQL client of the catalog can read them. The database and its tables are created if they
    do not exist, over any files already at ``path``. The facts are partitioned by an additional
    column, ``period`` (see ``functions.labels``).
    """

    def __init__(self, spark: SparkSession, database: str, path: str) -> None:
        self._spark = spark
        self._database = database
        path = Folder(spark, path).qualified_path()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) {_location_clause(path)}",
            [database],
        )
        for table in TABLES:
            if not spark.catalog.tableExists(self.name_of(table)):
                self._create(table, f"{path}/{table.name}")

    @classmethod
    def publish(cls, star: StarSchema, database: str, path: str) -> CatalogWarehouse:
        """Write the tables to a new ``path``, parent tables first, and point the catalog at them.

        The catalog is updated only after all three are written, so ``star`` may read from the
        tables it replaces. Their files are left in place.
        """
        spark = star.facts.sparkSession
        for name in filter(
            spark.catalog.tableExists, (f"{database}.{t.name}" for t in TABLES)
        ):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} isn't external, so replacing it would delete its files"
                )
        path = Folder(spark, path).qualified_path()
        for table, df in zip(TABLES, star):
            df = conform_to_schema(df, table.types)
            writer = (
                with_period(df).write.partitionBy(PERIOD)
                if table is FACTS
                else df.write
            )
            writer.parquet(f"{path}/{table.name}")
        for table in reversed(TABLES):
            spark.sql(
                "DROP TABLE IF EXISTS IDENTIFIER(?)", [f"{database}.{table.name}"]
            )
        return cls(spark, database, path)

    def name_of(self, table: Table) -> str:
        return f"{self._database}.{table.name}"

    def declared_types(self, table: Table) -> dict[str, str]:
        """Return the column names and types of ``table`` as declared in the catalog."""
        columns = self._spark.sql("DESCRIBE TABLE IDENTIFIER(?)", [self.name_of(table)])
        return {
            name: dtype for name, dtype, _ in columns.collect() if name in table.columns
        }

    def read(self, table: Table) -> DataFrame:
        df = self._spark.table(self.name_of(table))
        return with_label_partition_pruning(df) if table is FACTS else df

    def append(self, table: Table, df: DataFrame) -> None:
        df = conform_to_schema(df, table.types)
        (with_period(df) if table is FACTS else df).write.insertInto(
            self.name_of(table)
        )

    def _create(self, table: Table, folder: str) -> None:
        columns = ", ".join(f"{name} {dtype}" for name, dtype in table.columns.items())
        partition_clause = f"PARTITIONED BY ({PERIOD} string)" if table is FACTS else ""
        self._spark.sql(
            f"CREATE TABLE IDENTIFIER(?) ({columns}) USING parquet {partition_clause} {_location_clause(folder)}",
            [self.name_of(table)],
        )
        if partition_clause and Folder(self._spark, folder).names():
            self._spark.catalog.recoverPartitions(self.name_of(table))


def _location_clause(path: str) -> str:
    return "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
