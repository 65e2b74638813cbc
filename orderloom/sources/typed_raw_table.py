"""The raw table as a catalog table with text length limits and a default ingestion timestamp."""

from pyspark.sql import DataFrame

from orderloom.functions.text import has_overlong_text
from orderloom.schema import RAW_COLUMNS, RAW_SCHEMA, TEXT_LIMITS
from orderloom.sources.warehouse import Namespace


class TypedRawTable:
    """A table of the fourteen raw columns with ``VARCHAR`` limits, plus a quarantine table for rejected rows."""

    def __init__(self, namespace: Namespace, name: str = "orders") -> None:
        self.namespace = namespace
        self.name = name
        self.refused_name = f"{name}_refused"

    def create(self) -> None:
        """Create the namespace and both tables if they do not exist. Existing rows are preserved."""
        self.namespace.create()
        self.namespace.create_table(self.name, _column_definitions(TEXT_LIMITS))
        self.namespace.create_table(self.refused_name, _column_definitions({}))

    def load(self, rows: DataFrame) -> None:
        """Append raw rows. If the ``ingested_at`` column is missing, it defaults to the write time.

        One overlong value would fail the whole insert, so such rows are quarantined instead. The
        table itself truncates values that exceed the limit only by trailing spaces.
        """
        self._insert(self.refused_name, rows.where(has_overlong_text()))
        self._insert(self.name, rows.where(~has_overlong_text()))

    def read(self) -> DataFrame:
        """Return the accepted rows."""
        return self.namespace.read(self.name)

    def refused(self) -> DataFrame:
        """Return the quarantined rows, with their text untruncated."""
        return self.namespace.read(self.refused_name)

    def _insert(self, table: str, rows: DataFrame) -> None:
        columns = ", ".join(name for name in RAW_COLUMNS if name in rows.columns)
        statement = f"INSERT INTO {self.namespace.qualify(table)} ({columns}) SELECT {columns} FROM {{rows}}"
        self.namespace.spark.sql(statement, rows=rows)


def _column_definitions(limits: dict[str, int]) -> str:
    types = {field.name: field.dataType.simpleString() for field in RAW_SCHEMA}
    types |= {name: f"varchar({limit})" for name, limit in limits.items()}
    types["ingested_at"] += " DEFAULT current_timestamp()"
    return ", ".join(f"{name} {definition}" for name, definition in types.items())
