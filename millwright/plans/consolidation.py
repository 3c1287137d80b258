"""Consolidate the machine, compressor and pump facts into one labelled feature table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from millwright.feeds import pumps
from millwright.feeds.feed import Feed
from millwright.feeds.history import UNIFIED_FEEDS
from millwright.operators.keyed import join_lookup
from millwright.operators.slices import assign_row_numbers
from millwright.operators.unions import union_by_name
from millwright.plans.loading import CompressorLoad, MachineLoad, PumpLoad
from millwright.plans.table_loads import load_tables
from millwright.session import run_concurrently
from millwright.sources.files import list_table_files
from millwright.sources.inputs import input_path, read_input_files, read_inputs
from millwright.warehouse.calendar import add_hours
from millwright.warehouse.deliveries import batch_of, direct_batch_of, next_delivery
from millwright.warehouse.equipment import PUMP, with_equipment_keys
from millwright.warehouse.quarantine import quarantine_rows
from millwright.warehouse.schema import (
    DIM_EQUIPMENT,
    DIM_FAILURE_TYPE,
    FACT_FLEET_EVENTS,
    FACT_TRUCK,
    FACT_UNIFIED,
    QUARANTINE,
    Table,
)
from millwright.warehouse.star import import_history, seed_equipment, seed_failure_types
from millwright.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Load timestamp for trial appends to the history, fixed so that runs are comparable.
TRIAL_LOAD_TIME = datetime(2027, 1, 1)


@dataclass(frozen=True)
class Reconciliation:
    """Source, unified and quarantined row counts for one source fact table, taken from the stored tables."""

    table: str
    facts: int
    unified: int
    quarantined: int

    @property
    def matches(self) -> bool:
        """Whether the unified and quarantined counts add up to the source count."""
        return self.facts == self.unified + self.quarantined


def consolidate(
    warehouse: Warehouse, drop_sources: bool = False
) -> list[Reconciliation]:
    """Migrate pending source facts to the unified table, and raise if the row counts do not reconcile.

    Truck facts are kept separately as ``fact_fleet_events``. With ``drop_sources``, the other source fact
    tables and the failure type dimension are dropped once the counts match.
    """
    if warehouse.has(FACT_TRUCK):
        warehouse.create(FACT_FLEET_EVENTS)
    warehouse.create(FACT_UNIFIED)
    steps = (add_hours, seed_failure_types, seed_equipment, _migrate_new_facts)
    *_, migrations = run_concurrently(
        warehouse.spark, *[partial(step, warehouse) for step in steps]
    )

    batch_counts = {
        m.batch: m.labelled + m.unlabelled for m in migrations if m.is_whole
    }
    checks = [
        partial(_reconcile, warehouse, feed.fact, batch_counts)
        for feed in UNIFIED_FEEDS
    ]
    reconciliations = run_concurrently(warehouse.spark, *checks)
    log.info("%s", reconciliations)
    if not all(reconciliation.matches for reconciliation in reconciliations):
        raise RuntimeError(
            f"The unified table does not account for every source fact: {reconciliations}"
        )
    if drop_sources:
        warehouse.drop(*[feed.fact for feed in UNIFIED_FEEDS], DIM_FAILURE_TYPE)
    return reconciliations


@dataclass(frozen=True)
class _Migration:
    """One delivery's facts that are pending migration to the unified table."""

    feed: Feed
    batch: str
    facts: DataFrame
    labelled: int
    unlabelled: int
    # The lowest labelled fact id if those ids are contiguous, otherwise None.
    gapless_from: int | None
    # Whether ``facts`` includes every row stored for the delivery.
    is_whole: bool

    @classmethod
    def of(cls, warehouse: Warehouse, feed: Feed, delivery: str) -> "_Migration":
        facts = warehouse.read_batches(feed.fact, [delivery])
        direct_batch = direct_batch_of(feed.fact, delivery)
        is_whole = direct_batch not in warehouse.batches(FACT_UNIFIED)
        if not is_whole:
            # A direct append already loaded all of this delivery's rows for the units registered at the time.
            loaded_units = (
                warehouse.read_batches(FACT_UNIFIED, [direct_batch])
                .select("equipment_key")
                .distinct()
            )
            facts = join_lookup(facts, loaded_units, ["equipment_key"], "left_anti")
        labelled_id = when(_has_label(feed), col("measurement_id"))
        total, labelled, low, high = facts.agg(
            count("*"), *[f(labelled_id) for f in (count, F.min, F.max)]
        ).first()
        gapless_from = low if labelled and high - low + 1 == labelled else None
        return cls(
            feed,
            batch_of(feed.fact, delivery),
            facts,
            labelled,
            total - labelled,
            gapless_from,
            is_whole,
        )

    def unified_rows(self, warehouse: Warehouse, first_id: int) -> DataFrame:
        """Quarantine unlabelled facts and return the rest as unified rows with sequential ids from ``first_id``."""
        has_label = _has_label(self.feed)
        if self.unlabelled:
            unlabelled_df = self.facts.where(~has_label)
            quarantine_rows(
                warehouse,
                unlabelled_df,
                self.feed.fact.name,
                lit("missing_label"),
                self.batch,
            )
        labelled_df = self.facts.where(has_label).withColumnRenamed(
            "measurement_id", "fact_id"
        )
        unified_df = self.feed.unify(
            labelled_df, keep=("fact_id", "equipment_key", "time_key")
        )
        if self.gapless_from is None:
            return assign_row_numbers(
                unified_df, ["fact_id"], "measurement_id", first_id, self.labelled
            )
        # The ids are contiguous, so offset them to avoid a shuffle.
        return unified_df.withColumn(
            "measurement_id", col("fact_id") + (first_id - self.gapless_from)
        )


def _has_label(feed: Feed) -> Column:
    return feed.unified_columns()["label_binary"].isNotNull()


def _migrate_new_facts(warehouse: Warehouse) -> list[_Migration]:
    """Prepare pending deliveries concurrently, then write them in order so that an interruption leaves no id gaps."""
    migrated_batches = set(warehouse.batches(FACT_UNIFIED))
    deliveries = [
        (feed, name) for feed in UNIFIED_FEEDS for name in warehouse.batches(feed.fact)
    ]
    pending = [
        (feed, name)
        for feed, name in deliveries
        if batch_of(feed.fact, name) not in migrated_batches
    ]
    migrations = run_concurrently(
        warehouse.spark, *[partial(_Migration.of, warehouse, *args) for args in pending]
    )
    first_ids = accumulate(
        (m.labelled for m in migrations),
        initial=warehouse.highest_key(FACT_UNIFIED) + 1,
    )
    steps = [
        partial(m.unified_rows, warehouse, first_id)
        for m, first_id in zip(migrations, first_ids, strict=False)
    ]
    for migration, unified_df in zip(
        migrations, run_concurrently(warehouse.spark, *steps), strict=True
    ):
        warehouse.append(FACT_UNIFIED, unified_df, migration.batch)
    return migrations


def _reconcile(
    warehouse: Warehouse, fact: Table, counted: Mapping[str, int]
) -> Reconciliation:
    """Count a fact table's source, unified and quarantined rows.

    Stored batches are immutable, so the per-batch counts that this run collected in ``counted`` are reused.
    """
    deliveries = warehouse.batches(fact)
    batches = {
        get_batch(fact, delivery)
        for delivery in deliveries
        for get_batch in (batch_of, direct_batch_of)
    }
    unified, quarantined = (
        warehouse.read_batches(table, batches).count()
        for table in (FACT_UNIFIED, QUARANTINE)
    )
    fact_count = sum(
        counted.get(batch_of(fact, delivery), 0) for delivery in deliveries
    )
    if uncounted := [
        delivery for delivery in deliveries if batch_of(fact, delivery) not in counted
    ]:
        fact_count += warehouse.read_batches(fact, uncounted).count()
    return Reconciliation(fact.name, fact_count, unified, quarantined)


def consolidate_readings(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    drop_sources: bool = False,
) -> DataFrame:
    """Load the machine, compressor and pump feeds, consolidate them, and return the unified table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    load_tables(warehouse, data_dir, [MachineLoad, CompressorLoad, PumpLoad])
    consolidate(warehouse, drop_sources)
    return warehouse.read(FACT_UNIFIED).drop("ingested_at")


def append_pump_readings(
    warehouse: Warehouse, readings: DataFrame, delivery: str
) -> DataFrame:
    """Append valid readings from registered pumps directly to the unified table, and return the stored batch.

    The delivery remains pending for a regular load, after which consolidation adds only the rows skipped here.
    """
    batch = direct_batch_of(pumps.FEED.fact, delivery)
    if batch not in warehouse.batches(FACT_UNIFIED):
        first_id = warehouse.highest_key(FACT_UNIFIED) + 1
        keyed_df = with_equipment_keys(readings, warehouse.read(DIM_EQUIPMENT), PUMP)
        is_loadable = pumps.is_valid_reading() & col("equipment_key").isNotNull()
        timed_df = PumpLoad(warehouse, keyed_df, delivery).on_invented_clock(
            is_loadable, pumps.CLOCK_STEP, first_id
        )
        facts = timed_df.withColumns(pumps.FEED.fact_columns())
        unified_df = pumps.FEED.unify(
            facts, keep=("measurement_id", "equipment_key", "time_key")
        )
        written_count = warehouse.append(
            FACT_UNIFIED, FACT_UNIFIED.refuse_missing(unified_df), batch
        )
        log.info(
            "Appended %d pump readings and skipped %d",
            written_count,
            readings.count() - written_count,
        )
    return warehouse.read_batches(FACT_UNIFIED, [batch])


def append_to_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the pump feed to the unified table (by default, a copy of the history) and return the new rows."""
    if warehouse is None:
        registry, history = read_inputs(
            spark, data_dir, "equipment_registry", "sensor_history"
        )
        warehouse = import_history(
            Warehouse.temporary(spark, TRIAL_LOAD_TIME), registry, history
        )
    files = list_table_files(spark, input_path(data_dir, pumps.FEED.name))
    appended_dfs = [warehouse.read_batches(FACT_UNIFIED, [])]
    while delivery := next_delivery(warehouse, pumps.FEED.fact, files, direct=True):
        readings = read_input_files(spark, data_dir, pumps.FEED.name, delivery.paths)
        appended_dfs.append(append_pump_readings(warehouse, readings, delivery.name))
    return union_by_name(appended_dfs)
