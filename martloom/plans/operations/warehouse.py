"""Resumable refresh of multiple domains."""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from martloom.plans.domain import Domain
from martloom.plans.finance.models import Finance
from martloom.plans.general.models import General
from martloom.plans.refresh import store_marts
from martloom.plans.workforce.models import Workforce
from martloom.sources.files import Folder, Journal
from martloom.sources.raw import table_file_name
from martloom.sources.scratch import releasing_scratch
from martloom.sources.store import Store, Version

DOMAINS: dict[str, type[Domain]] = {
    domain.name: domain for domain in (General, Workforce, Finance)
}


class _StopRequested(Exception):
    """Raised to stop the run once the ``stop_after`` mart has been stored."""


class _RefreshRun:
    """A single refresh attempt, with access to the checkpoints of earlier attempts at the same refresh.

    A refresh is identified by the number of its first run. A run resumes the previous run's refresh
    if that run had the same request and did not finish.
    """

    def __init__(self, spark: SparkSession, output_root: str, request: dict[str, Any]):
        self._folder = Folder(spark, output_root)
        run_journal = Journal(self._folder, "runs")
        self.number = run_journal.last_number() + 1
        self.refresh = self.number
        if self.number > 1 and not self._folder.exists(
            self._file(self.number - 1, "finished")
        ):
            previous_run = run_journal.read(self.number - 1)
            self.refresh = (
                previous_run["refresh"]
                if previous_run["request"] == request
                else self.number
            )
        run_journal.add(self.number, {"refresh": self.refresh, "request": request})

    @staticmethod
    def _file(run_number: int, step: str) -> str:
        return f"progress/{run_number}/{step}.json"

    def record(self, step: str, checkpoint: Any = None) -> None:
        self._folder.create_json(self._file(self.number, step), checkpoint)

    def recorded_earlier(self, step: str) -> list[Any]:
        paths = [
            self._file(run_number, step)
            for run_number in range(self.refresh, self.number)
        ]
        return [
            self._folder.read_json(path) for path in paths if self._folder.exists(path)
        ]


def _refresh_domain_if_pending(
    run: _RefreshRun,
    domain: Domain,
    version: Version,
    input_folder: Folder,
    stop_after: str | None,
) -> None:
    input_fingerprints = {
        feed: [*input_folder.extent(table_file_name(feed)), *version.folders(feed)]
        for feed in domain.feeds
    }
    reusable_marts = {
        mart: checkpoint["table"]
        for mart in domain.marts()
        for checkpoint in run.recorded_earlier(mart)
        if checkpoint["inputs"] == input_fingerprints
    }

    def on_stored(mart: str) -> None:
        run.record(mart, {"inputs": input_fingerprints, "table": version.tables[mart]})
        if mart == stop_after:
            raise _StopRequested

    version.tables.update(reusable_marts)
    store_marts(domain, version, reusable_marts, on_stored)
    version.publish(refresh=run.refresh, run=run.number)


def refresh_warehouse(
    spark: SparkSession,
    domains: Sequence[str],
    data_dir: str,
    output_root: str,
    as_of: date,
    stop_after: str | None = None,
) -> bool:
    """Refresh ``domains`` in order, each into its own directory under ``output_root``.

    After a failure, or a planned stop once the ``stop_after`` mart is stored, repeating the call
    resumes the refresh: published domains are skipped, and marts stored for an unpublished domain are
    reused as long as its raw tables have not changed. Returns whether the refresh is complete.
    """
    domain_classes = [DOMAINS[name] for name in domains]
    input_folder = Folder(spark, data_dir)
    run = _RefreshRun(
        spark,
        output_root,
        {
            "domains": list(domains),
            "input": input_folder.uri,
            "as_of": as_of.isoformat(),
        },
    )
    try:
        for domain_cls in domain_classes:
            version = Store(spark, f"{output_root}/{domain_cls.name}").current()
            if version.notes.get("refresh") != run.refresh:
                with releasing_scratch(spark):
                    _refresh_domain_if_pending(
                        run,
                        domain_cls.from_store(version, data_dir, as_of),
                        version,
                        input_folder,
                        stop_after,
                    )
    except _StopRequested:
        return False
    run.record("finished")
    return True
