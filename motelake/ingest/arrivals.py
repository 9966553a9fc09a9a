"""Idempotent, exactly-once loading of parsed arrivals, regardless of delivery order or redelivery.

A ledger table records the ``arrival_id`` of every loaded row with its load ID. The ledger is written first, and its
entries count as committed once the readings table has that load ID as its commit marker. A failure in between loses no
data, and a restored store still knows which arrivals it contains. Only one job at a time may load arrivals into a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motelake.functions.clock import from_micros
from motelake.rollups.hourly import backfill_hourly
from motelake.schema import BIGINT, TIMESTAMP, make_schema
from motelake.session import run_concurrently
from motelake.store import Mark, SensorStore, Table

LEDGER_TABLE = "loaded_arrivals"
LEDGER_SCHEMA = make_schema(
    arrival_id=BIGINT, arrived_at=TIMESTAMP, time=TIMESTAMP, load=BIGINT
)

# This marker holds the ID of the last load started (ledger), committed (readings) or backfilled (rollup).
_LOAD_MARKER_KEY = "arrival-loads"


def load_arrivals(store: SensorStore, arrivals: DataFrame) -> None:
    """Append the ``arrivals`` not yet in the store. The ledger lookup is limited to their arrival time range."""
    ledger = _get_ledger_table(store)
    committed_load_id = _get_last_load_id(store.readings)
    if _get_last_load_id(ledger) > committed_load_id:
        uncommitted_partitions = ledger.folders_touched_by(
            ledger.read().filter(F.col("load") > committed_load_id)
        )
        ledger.replace(
            uncommitted_partitions,
            ledger.read(uncommitted_partitions).filter(
                F.col("load") <= committed_load_id
            ),
        )

    existing_entries = _read_ledger_range(ledger, arrivals)
    mark = Mark(_LOAD_MARKER_KEY, _get_last_load_id(ledger) + 1)
    new_arrivals = arrivals.join(existing_entries, "arrival_id", "left_anti")
    new_entries = new_arrivals.select(
        "arrival_id",
        "arrived_at",
        "time",
        F.lit(mark.position).cast("bigint").alias("load"),
    )
    _, written_partitions = run_concurrently(
        store.spark,
        lambda: ledger.append(new_entries, mark),
        lambda: store.readings.write(store.fitted(new_arrivals)),
    )
    store.readings.publish(written_partitions, mark=mark)


def filter_pending_backfill(store: SensorStore, arrivals: DataFrame) -> DataFrame:
    """Return the stored ``arrivals`` that were loaded after the last :func:`backfill_arrivals` run."""
    pending_entries = _read_ledger_range(_get_ledger_table(store), arrivals).filter(
        F.col("load") > _get_last_load_id(store.hourly)
    )
    return arrivals.join(pending_entries, "arrival_id", "left_semi")


def backfill_arrivals(store: SensorStore) -> None:
    """Recompute the rollup for every hour that received arrivals since the last call, however late they arrived."""
    backfilled_load_id = _get_last_load_id(store.hourly)
    committed_load_id = _get_last_load_id(store.readings)
    if committed_load_id > backfilled_load_id:
        backfill_hourly(
            store,
            _get_ledger_table(store).read().filter(F.col("load") > backfilled_load_id),
            Mark(_LOAD_MARKER_KEY, committed_load_id),
        )


def _get_ledger_table(store: SensorStore) -> Table:
    return store.side_table(LEDGER_TABLE, LEDGER_SCHEMA, "arrived_at")


def _read_ledger_range(ledger: Table, arrivals: DataFrame) -> DataFrame:
    """Read the ledger entries between the minimum and maximum ``arrived_at`` of ``arrivals``, inclusive."""
    min_micros, max_micros = arrivals.agg(
        F.unix_micros(F.min("arrived_at")), F.unix_micros(F.max("arrived_at"))
    ).first()
    return (
        ledger.read([])
        if min_micros is None
        else ledger.scan(from_micros(min_micros), from_micros(max_micros + 1))
    )


def _get_last_load_id(table: Table) -> int:
    return table.listing().marks.get(_LOAD_MARKER_KEY, 0)
