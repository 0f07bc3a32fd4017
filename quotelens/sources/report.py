"""Row count and schema of a loaded table, without a pass of their own.

The schema is fixed by the reader and known at once. Rows are counted while the
first job that reads the whole loaded frame runs.
"""

from __future__ import annotations

import logging
import threading
from dataclasses import dataclass, field

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("quotelens.load")


@dataclass
class LoadReport:
    """What a loader read: its schema, and its row count."""

    name: str
    schema: T.StructType
    counted: Observation = field(repr=False)

    @property
    def row_count(self) -> int:
        """The rows read by the first job on the loaded frame; waits until one has run."""
        return int(self.counted.get["rows"])

    def describe(self) -> str:
        return f"{self.name}: {self.row_count} rows, schema {self.schema.simpleString()}"

    def announce(self) -> None:
        """Log the row count and the schema as soon as the frame has been read, without waiting for it."""

        def wait() -> None:
            try:
                log.warning("loaded %s", self.describe())
            except (Py4JError, OSError):
                log.info("%s was not read before the session ended", self.name)

        threading.Thread(target=wait, name=f"load-{self.name}", daemon=True).start()


def report_load(df: DataFrame, name: str) -> tuple[DataFrame, LoadReport]:
    log.info("loading %s with schema %s", name, df.schema.simpleString())
    counted = Observation()
    return df.observe(counted, F.count(F.lit(1)).alias("rows")), LoadReport(name, df.schema, counted)
