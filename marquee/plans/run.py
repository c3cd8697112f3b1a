"""A migration run: the stages chained, staged to Parquet and resumable.

Each stage is computed at most once per run, written under the run's work
folder with a commit marker and read back, so later stages start from staged
files rather than re-deriving them.  A run opened with ``resume=True`` on the
same work folder reuses every committed stage and recomputes only the rest,
which is how a stopped migration continues.  Runs with a named work folder
record their inputs and configuration, and the folder is refused to a run over
others; a rerun without ``resume`` overwrites only its own stage folders.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import MigrationConfig
from marquee.plans import campaigns, contacts, loading, orders
from marquee.sources.staging import commit_stage, new_work_dir, read_staged, table_fingerprint
from marquee.sources.tables import MigrationInputs

log = logging.getLogger(__name__)


class MigrationRun:
    """Stages of one migration over one set of inputs."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: MigrationInputs,
        work_dir: str | None = None,
        resume: bool = False,
        config: MigrationConfig | None = None,
    ):
        self.spark = spark
        self.inputs = inputs
        self.work_dir = (work_dir or new_work_dir(spark, "migration")).rstrip("/")
        self.resume = resume
        self._named = work_dir is not None
        self._recorded: MigrationInputs | None = None
        self.config = config or MigrationConfig()
        self._stages: dict[str, DataFrame] = {}
        self._facts: dict[bool, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, **kwargs) -> "MigrationRun":
        return cls(spark, MigrationInputs.from_parquet(spark, data_dir), **kwargs)

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def _record_inputs(self) -> None:
        """Record what the run works on; stop if finished stages were made from something else."""
        self._recorded = self.inputs
        tables = {name: getattr(self.inputs, name) for name in self.inputs.__dataclass_fields__}
        marks = [table_fingerprint(df).withColumn("name", F.lit(name)) for name, df in tables.items() if df is not None]
        found = {row.name: row.fingerprint for row in reduce(DataFrame.unionByName, marks).collect()}
        found["configuration"] = repr(self.config)
        before = read_staged(self.spark, self.path("inputs"))
        before = {} if before is None else {row.name: row.fingerprint for row in before.collect()}
        changed = sorted(name for name in found if before.get(name, found[name]) != found[name])
        if changed:
            raise ValueError(f"{self.work_dir} holds stages made from other inputs: {', '.join(changed)}; use another folder")
        if found.keys() - before.keys():
            rows = self.spark.createDataFrame(sorted((before | found).items()), "name string, fingerprint string")
            commit_stage(rows, self.path("inputs"))

    def stage(self, name: str, build: Callable[[], DataFrame], partition_by=None) -> DataFrame:
        """The staged output of ``name``, computed and committed on first use."""
        if name not in self._stages:
            if self._named and self._recorded is not self.inputs:
                self._record_inputs()
            df = read_staged(self.spark, self.path(name)) if self.resume else None
            if df is None:
                started = time.monotonic()
                df = commit_stage(build(), self.path(name), partition_by)
                log.info("stage %s staged in %.2fs", name, time.monotonic() - started)
            self._stages[name] = df
        return self._stages[name]

    def committed(self) -> list[str]:
        return sorted(self._stages)

    # Stage 1: load and clean -------------------------------------------------
    def validated(self) -> DataFrame:
        """Every judged line, staged in two partitions: ``status=accepted`` and the quarantine."""
        return self.stage(
            "validated",
            lambda: loading.with_status(loading.validate_sales(self.inputs.ticket_sales)),
            partition_by=["status"],
        )

    def loaded(self) -> DataFrame:
        return loading.accepted_rows(self.validated().filter(F.col("status") == "accepted"))

    def rejects(self, keep_text: bool = False) -> DataFrame:
        quarantine = self.validated().filter(F.col("status") == "rejected")
        return loading.rejected_rows(quarantine, keep_text=keep_text)

    def cleaned(self) -> DataFrame:
        return self.stage("cleaned", lambda: loading.clean_sales(self.loaded(), self.inputs.label_rules))

    def facts(self, with_class: bool = False) -> DataFrame:
        """Every export line with typed helper columns (not staged: a narrow projection)."""
        if with_class not in self._facts:
            rules = self.inputs.label_rules if with_class else None
            self._facts[with_class] = loading.sales_facts(self.inputs.ticket_sales, rules)
        return self._facts[with_class]

    # Stage 2: contacts -------------------------------------------------------
    def golden_contacts(self) -> DataFrame:
        return self.stage("golden_contacts", lambda: contacts.golden_contacts(self.facts()))

    def extra_contacts(self) -> DataFrame:
        return contacts.dedupe_extra_contacts(contacts.fill_placeholder_names(self.inputs.extra_contacts))

    def merged_contacts(self) -> DataFrame:
        return self.stage(
            "merged_contacts",
            lambda: contacts.merge_extra_contacts(self.golden_contacts(), self.extra_contacts()),
        )

    def contacts_with_ids(self) -> DataFrame:
        return self.stage(
            "contacts_with_ids",
            lambda: contacts.attach_crm_contact_ids(self.merged_contacts(), self.inputs.crm_contacts),
        )

    def linked_sales(self) -> DataFrame:
        return self.stage(
            "linked_sales",
            lambda: contacts.link_contacts_to_sales(self.facts(), self.contacts_with_ids()),
        )

    # Stage 3: campaigns ------------------------------------------------------
    def event_keys(self) -> DataFrame:
        return self.stage("event_keys", lambda: campaigns.rekey_events(self.facts()))

    def rekeyed_lines(self) -> DataFrame:
        """Every line with its new event number and the legacy one."""
        return self.stage("rekeyed_lines", lambda: campaigns.rekey_lines(self.facts(), self.event_keys()))

    def show_rows(self) -> DataFrame:
        return self.stage(
            "show_rows",
            lambda: campaigns.show_campaigns(
                self.inputs.show_list, self.event_keys(), self.inputs.crm_campaigns
            ),
        )

    def campaign_lookup(self) -> DataFrame:
        return self.stage(
            "campaign_lookup",
            lambda: campaigns.fix_campaign_dates(self.inputs.crm_campaigns, self.inputs.show_list),
        )

    def sales_campaigns(self) -> DataFrame:
        return self.stage(
            "sales_campaigns",
            lambda: campaigns.stamp_sales(self.facts(), self.event_keys(), self.show_rows()),
        )

    # Stage 4: opportunities --------------------------------------------------
    def line_links(self) -> DataFrame:
        """Every line with contact, CRM IDs, event, campaign and order facts (one shuffle join)."""
        return self.stage(
            "line_links",
            lambda: orders.line_links(
                self.facts(with_class=True), self.contacts_with_ids(), self.event_keys(), self.show_rows()
            ),
        )

    def order_lines(self) -> DataFrame:
        """Every line with its contact, account, campaign, legacy order, amount and class."""
        return orders.order_lines(self.line_links())

    def opportunities(self) -> DataFrame:
        return self.stage(
            "opportunities",
            lambda: orders.build_opportunities(self.order_lines(), self.config),
        )

    def linked_opportunities(self) -> DataFrame:
        if self.inputs.crm_opportunities is None:
            raise ValueError("the CRM's returned opportunity file is needed to link opportunities")
        return self.stage(
            "linked_opportunities",
            lambda: orders.attach_opportunity_ids(
                self.opportunities(), self.inputs.crm_opportunities, self.config.account_remap
            ),
        )

    def unlinked_opportunities(self) -> DataFrame:
        """Report: opportunities the CRM returned no ID for."""
        return self.stage(
            "unlinked_opportunities",
            lambda: orders.unresolved_ids(self.linked_opportunities(), ["opportunity_id"]),
        )

    def sales_opportunities(self) -> DataFrame:
        return self.stage(
            "sales_opportunities",
            lambda: orders.link_lines_to_opportunities(
                self.line_links(), self.linked_opportunities(), self.config.account_remap,
                keep=orders.TICKET_SOURCE_COLUMNS,
            ),
        )

    # Stage 5: tickets --------------------------------------------------------
    def tickets(self) -> DataFrame:
        """Ticket records: a projection of the staged lines with opportunity links."""
        return orders.build_tickets(self.sales_opportunities())

    # Whole pipeline ----------------------------------------------------------
    STAGES = (
        "validated", "golden_contacts", "merged_contacts", "contacts_with_ids", "event_keys", "show_rows",
        "campaign_lookup", "line_links", "opportunities", "linked_opportunities", "unlinked_opportunities",
        "sales_opportunities",
    )

    def run_through(self, last: str) -> list[str]:
        """Stage everything up to and including ``last``, in pipeline order."""
        if last not in self.STAGES:
            raise ValueError(f"unknown stage {last!r}")
        done = []
        for name in self.STAGES:
            getattr(self, name)()
            done.append(name)
            if name == last:
                break
        return done

    def run_all(self) -> list[str]:
        return self.run_through(self.STAGES[-1])

    def staged(self, name: str) -> DataFrame:
        return self._stages[name]

    def export_path(self, name: str) -> str:
        return f"{self.work_dir}/exports/{name}"

