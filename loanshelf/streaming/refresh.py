"""The refresh cycle as a restartable stream of trigger times.

Each trigger is a small file holding one cycle time ``as_of``; a scheduler
(or :func:`write_triggers`) drops one per cycle into the trigger folder. A
micro-batch takes all triggers that wait and works through them in order of
their cycle time, whatever the times or names of their files: it lands the
source tables and runs the committed refresh cycle for each. The snapshot
store carries the state between cycles; the stream checkpoint records which
triggers are done. A trigger whose time is not
newer than the last committed cycle is skipped, so a micro-batch replayed
after a failure between the store commit and the checkpoint commit does
nothing, and a restart neither repeats nor skips a cycle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanshelf.functions.times import local_time
from loanshelf.plans.refresh import is_due, refresh_cycle
from loanshelf.sources.store import SnapshotStore
from loanshelf.sources.tables import landed_circulation

TRIGGER_SCHEMA = "as_of timestamp_ntz"


def write_triggers(spark: SparkSession, trigger_dir: str, times: list[dt.datetime]) -> None:
    """Drop one trigger file per cycle time into ``trigger_dir``, in time order."""
    for as_of in sorted(times):
        (spark.range(1).select(local_time(as_of).alias("as_of")).coalesce(1)
         .write.mode("append").parquet(trigger_dir))


def start_refresh_stream(spark: SparkSession, trigger_dir: str, source_folder: str, store: SnapshotStore,
                         work_dir: str, checkpoint: str, available_now: bool = True,
                         send_updates: bool = False, initial_import: bool = False,
                         after_cycle: Callable[[], object] | None = None) -> StreamingQuery:
    """Start the stream; each trigger runs one committed cycle against ``store``.

    ``after_cycle`` runs after every trigger, a skipped one included, so that
    what a stopped run left undone (messages to send) is done after a restart.
    """
    triggers = spark.readStream.schema(TRIGGER_SCHEMA).parquet(trigger_dir)

    def run_cycles(batch: DataFrame, batch_id: int) -> None:
        # One row per waiting cycle: a handful of times.
        for row in batch.distinct().orderBy("as_of").collect():
            as_of = row["as_of"]
            if is_due(store, as_of):
                with landed_circulation(spark, source_folder) as sources:
                    refresh_cycle(store, sources, as_of, send_updates=send_updates, initial_import=initial_import)
            if after_cycle is not None:
                after_cycle()

    writer = triggers.writeStream.foreachBatch(run_cycles).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 minutes")
    return writer.start()
