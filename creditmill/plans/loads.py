"""Row counts collected during a write, so that auditing a load needs no extra pass over the source."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from creditmill.operators.ingestion import Batch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of the rows written and the non-loan rows discarded in one run."""

    batch_id: str
    written_rows: int
    discarded_rows: int = 0

    def logged(self, target: str) -> "LoadReport":
        log.info(
            "Batch %s wrote %d rows to %s and discarded %d.",
            self.batch_id,
            self.written_rows,
            target,
            self.discarded_rows,
        )
        return self


class CountedLoad:
    """A load whose `rows` are filtered by `keep` and counted by the action that writes them.

    Pass a DataFrame that needs no further shuffle: Spark counts final-stage tasks exactly once, but counts
    earlier-stage tasks again whenever a lost executor's output has to be recomputed.
    """

    def __init__(self, df: DataFrame, batch: Batch, keep: Column | None = None):
        keep = F.lit(True) if keep is None else keep
        self._batch = batch
        self._counts = Observation()
        observed_df = df.observe(
            self._counts, F.count("*").alias("read"), F.count_if(keep).alias("kept")
        )
        self.rows = observed_df.filter(keep)

    def report(self) -> LoadReport:
        """Return the row counts. Call this only after `rows` have been written, as it blocks until then."""
        counts = self._counts.get
        return LoadReport(
            self._batch.id, counts["kept"], counts["read"] - counts["kept"]
        )
