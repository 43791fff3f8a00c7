"""Reading and writing tables of an external keyed store (Cassandra).

The connector must be on the classpath. A write replaces the row of an equal
key, so a batch that runs again changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

FORMAT = "org.apache.spark.sql.cassandra"


@dataclass(frozen=True)
class KeyedStore:
    """Where a store listens, the keyspace that holds the tables, and further connector options."""

    host: str
    keyspace: str
    port: int = 9042
    options: dict[str, str] = field(default_factory=dict)

    def table_options(self, table: str) -> dict[str, str]:
        return {"spark.cassandra.connection.host": self.host, "spark.cassandra.connection.port": str(self.port),
                "keyspace": self.keyspace, "table": table, **self.options}


def read_keyed_table(spark: SparkSession, store: KeyedStore, table: str) -> DataFrame:
    return spark.read.format(FORMAT).options(**store.table_options(table)).load()


def write_keyed_table(rows: DataFrame, store: KeyedStore, table: str) -> None:
    """Upsert rows by the table's key; give one row per key, as the order of writes is open."""
    rows.write.format(FORMAT).options(**store.table_options(table)).mode("append").save()
