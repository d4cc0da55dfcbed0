"""Jobs that say who loads a database, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators import attribution, running, shapes
from loadledger.operators.scrapes import load_increase
from loadledger.operators.summary import name_rollup, workload_totals
from loadledger.plans.common import FLEET_SCOPE, facts, fleet_facts
from loadledger.schema import DEFAULT_CAP
from loadledger.session import work_dir
from loadledger.sources.catalog import publish_table
from loadledger.sources.tables import read_scrapes, read_statement_log

FLEET_LOAD_NAME = "fleet_load"


def load_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server, minute and workload, how many statements ran on average, to
    see who loaded a database during an incident."""
    return running.load_timeline(running.running_statements(read_statement_log(spark, tables_dir)))


def concurrency_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server and day, the moment when most statements ran at once and the
    workloads they belonged to, to explain pile-ups."""
    return running.concurrency_peaks(running.running_statements(read_statement_log(spark, tables_dir)))


def untagged_load_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workload's load with the untagged statements that look like its own."""
    return attribution.untagged_load(read_statement_log(spark, tables_dir))


def generated_name_families(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per server and load of the component, families of names that differ only
    in numbers, such as one name for each session, and the name slots they use up."""
    inside, _, _ = fleet_facts(spark, tables_dir)
    return attribution.name_families(inside, FLEET_SCOPE, cap)


def fleet_load_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which workloads load the whole fleet: servers with a statement log and
    servers known only from polled summaries, published as the table ``fleet_load``."""
    logged = read_statement_log(spark, tables_dir).select("instance_id")
    load = attribution.whole_fleet_load(facts(spark, tables_dir), logged, load_increase(read_scrapes(spark, tables_dir)))
    return publish_table(load, FLEET_LOAD_NAME, work_dir(spark, "published") + "/fleet_load")


def wasted_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement shapes that read many rows but return or change few, the sign
    of a missing index, with the workloads that run them."""
    return shapes.wasted_reads(read_statement_log(spark, tables_dir))


def statement_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each statement shape costs per execution on a day and cost before,
    to find those that a release or a lost index made slower."""
    return shapes.statement_regressions(read_statement_log(spark, tables_dir))


def table_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which workloads read and write which tables, to know whom to ask before changing one."""
    return shapes.table_access(read_statement_log(spark, tables_dir))


def workload_interference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Noisy neighbours: whose statements take longer while which other workload runs."""
    return running.interference(running.running_statements(read_statement_log(spark, tables_dir)))


def workload_name_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load by service, team and handler, as the parts of workload names tell."""
    return name_rollup(workload_totals(facts(spark, tables_dir)))
