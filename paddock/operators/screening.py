"""Split a job's input into valid rows and rejected rows with a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


class RowValidator:
    """Validate rows against named SQL rejection conditions. The first match is the row's rejection reason."""

    def __init__(self, **reject_conditions: str):
        self.faults = reject_conditions

    def passed(self, df: DataFrame) -> DataFrame:
        return df.filter(
            " AND ".join(f"NOT ({condition})" for condition in self.faults.values())
        )

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail validation, with a ``reason`` column."""
        cases = " ".join(
            f"WHEN {condition} THEN '{name}'" for name, condition in self.faults.items()
        )
        invalid_rows = df.filter(
            " OR ".join(f"({condition})" for condition in self.faults.values())
        )
        return invalid_rows.withColumn("reason", expr(f"CASE {cases} END"))
