"""Landing zone for raw responses, the source of truth from which every table can be rebuilt."""

import re

from pyspark.sql import DataFrame

from barflow.operators.responses import RoutedResponses
from barflow.schemas import RESPONSES
from barflow.sources.folders import Folder

# Fail fast on corrupt files: skipping them would silently drop responses.
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
    "recursiveFileLookup": True,
}


class Landing:
    """A folder of JSON Lines files, one line per response, with a subfolder per named run.

    ``compression``, such as ``gzip``, applies to new files. Reads support any mix of codecs.
    """

    def __init__(self, folder: Folder, compression: str = "none"):
        self._folder = folder
        self._compression = compression

    def has(self, run: str) -> bool:
        """Return whether the run's folder exists."""
        return self._run_folder(run).exists()

    def begin(self, run: str) -> None:
        """Create the folder for a new run, so that it is readable even if no responses are written."""
        self._run_folder(run).create()

    def write(self, responses: DataFrame, run: str) -> None:
        """Append responses to a run. They become visible only on job success, exactly once despite task retries."""
        writer = responses.selectExpr(*RESPONSES.names).write.options(**_JSON_OPTIONS)
        writer.mode("append").json(
            self._run_folder(run).path, compression=self._compression
        )

    def read(self, run: str | None = None) -> DataFrame:
        """Read the responses of one run, or of all runs if ``run`` is ``None``."""
        folder = self._folder if run is None else self._run_folder(run)
        return (
            folder.spark.read.schema(RESPONSES)
            .options(**_JSON_OPTIONS)
            .json(folder.path)
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the responses from all runs."""
        return (
            self._folder.spark.readStream.schema(RESPONSES)
            .options(**_JSON_OPTIONS)
            .json(self._folder.path)
        )

    def _run_folder(self, run: str) -> Folder:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run):
            raise ValueError(
                f"a run's name must be letters, digits, dots and dashes, not {run!r}"
            )
        return self._folder / run


def write_by_outcome(classified_df: DataFrame, folder: Folder) -> RoutedResponses:
    """Write classified responses to the ``outcome=successful`` and ``outcome=failed`` partitions in one pass."""
    outcome_df = classified_df.selectExpr(
        "*", "if(error_kind IS NULL, 'successful', 'failed') AS outcome"
    )
    outcome_df.write.mode("append").partitionBy("outcome").parquet(folder.path)
    written_df = folder.spark.read.schema(outcome_df.schema).parquet(folder.path)
    return RoutedResponses(
        *(
            written_df.filter(f"outcome = '{outcome}'").drop("outcome")
            for outcome in RoutedResponses._fields
        )
    )
