"""Reports over the delivery log of earlier upload runs.

The log has one line per request attempt; lines can be logged twice and
arrive out of time order. Every report first reduces the log to one row per
``(run_id, batch_no)`` with aggregates that ignore repeated lines (distinct
attempt counts, maxima, ``bool_or``), so no separate de-duplication pass or
ordering is needed and each aggregate combines map-side.

``fold`` keeps that state in a table with one row per run and batch. States merge in any
order and a repeated portion changes nothing, so the log can be folded in as it grows.
All reports also read the folded table in place of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Planned batch numbers are generated in chunks of this many per row, so a
# run with millions of planned batches spreads over many tasks.
PLAN_CHUNK = 10_000


STATE_COLUMNS = ("run_id", "batch_no", "n_batches", "n_records", "attempt_nos", "delivered", "first_ok",
                 "final_status", "final_detail", "first_sent_at", "last_sent_at")


def batch_states(log: DataFrame) -> DataFrame:
    """The state of each batch from its log lines."""
    return _merged(log.select(
        "run_id", "batch_no", "n_batches", "n_records", F.array("attempt").alias("attempt_nos"), F.col("ok").alias("delivered"),
        F.when(F.col("attempt") == 1, F.col("ok")).alias("first_ok"), F.col("status").alias("final_status"),
        F.col("detail").alias("final_detail"), F.col("sent_at").alias("first_sent_at"), F.col("sent_at").alias("last_sent_at")))


def _merged(states: DataFrame) -> DataFrame:
    """One state per batch from any number of partial ones."""
    last = F.max(F.struct(F.array_max("attempt_nos").alias("attempt"), F.col("final_status").alias("status"), F.col("final_detail").alias("detail")))
    return states.groupBy("run_id", "batch_no").agg(
        F.max("n_batches").alias("n_batches"), F.max("n_records").alias("n_records"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("attempt_nos")))).alias("attempt_nos"),
        F.bool_or("delivered").alias("delivered"), F.bool_or("first_ok").alias("first_ok"), last.alias("last"),
        F.min("first_sent_at").alias("first_sent_at"), F.max("last_sent_at").alias("last_sent_at"),
    ).withColumns({"final_status": F.col("last.status"), "final_detail": F.col("last.detail")}).select(*STATE_COLUMNS)


def fold(table: DataFrame | None, log: DataFrame) -> DataFrame:
    """``table`` with the lines of ``log`` folded in; the lines that it already holds need not be read again."""
    states = batch_states(log)
    return states if table is None else _merged(table.select(*STATE_COLUMNS).unionByName(states))


def per_batch(log: DataFrame) -> DataFrame:
    """One row per logged ``(run_id, batch_no)`` with its attempt history, from the log or its folded table."""
    if "attempt_nos" in log.columns:
        return log.select(
            "run_id", "batch_no", F.size("attempt_nos").alias("attempts"), "delivered", F.coalesce("first_ok", F.lit(False)).alias("ok_first"),
            F.array_max("attempt_nos").alias("final_attempt"), F.struct(F.col("final_status").alias("status"), F.col("final_detail").alias("detail")).alias("final"),
            "n_records", "n_batches", "first_sent_at", "last_sent_at")
    return log.groupBy("run_id", "batch_no").agg(
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.bool_or("ok").alias("delivered"),
        F.bool_or((F.col("attempt") == 1) & F.col("ok")).alias("ok_first"),
        F.max("attempt").alias("final_attempt"),
        F.max_by(F.struct("status", "detail"), "attempt").alias("final"),
        F.max("n_records").alias("n_records"),
        F.max("n_batches").alias("n_batches"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )


def batch_outcomes(log: DataFrame) -> DataFrame:
    b = per_batch(log)
    return b.select(
        "run_id", "batch_no", "attempts", "delivered", "final_attempt",
        F.col("final.status").alias("final_status"), "first_sent_at", "last_sent_at",
    )


def run_report(log: DataFrame) -> DataFrame:
    """Per run: delivered, recovered, failed and never-sent batches and records."""
    b = per_batch(log)
    recovered = F.col("delivered") & ~F.col("ok_first")
    failed = ~F.col("delivered")
    zero = F.lit(0).cast("long")
    runs = b.groupBy("run_id").agg(
        F.max("n_batches").alias("n_batches"),
        F.count_if("delivered").alias("batches_delivered"),
        F.coalesce(F.sum(F.when(F.col("delivered"), F.col("n_records"))), zero).alias("records_delivered"),
        F.count_if(recovered).alias("batches_recovered"),
        F.coalesce(F.sum(F.when(recovered, F.col("n_records"))), zero).alias("records_recovered"),
        F.count_if(failed).alias("batches_failed"),
        F.coalesce(F.sum(F.when(failed, F.col("n_records"))), zero).alias("records_failed"),
        F.count(F.lit(1)).alias("_logged"),
    )
    return runs.select(
        "run_id", "n_batches", "batches_delivered", "records_delivered", "batches_recovered",
        "records_recovered", "batches_failed", "records_failed",
        (F.col("n_batches") - F.col("_logged")).alias("batches_unsent"),
        ((F.col("batches_failed") == 0) & (F.col("n_batches") - F.col("_logged") == 0)).alias("complete"),
    )


def logged_dead_letters(log: DataFrame) -> DataFrame:
    """Batches logged for two or more attempts, none of them ok."""
    b = per_batch(log).where((F.col("attempts") >= 2) & ~F.col("delivered"))
    return b.select("run_id", "batch_no", "n_records",
                    F.col("final.status").alias("final_status"),
                    F.col("final.detail").alias("final_detail"))


def planned_batches(log: DataFrame, chunk: int = PLAN_CHUNK) -> DataFrame:
    """``(run_id, batch_no)`` for batch numbers 1..n_batches of every run."""
    runs = log.groupBy("run_id").agg(F.max("n_batches").alias("n_batches")).where(F.col("n_batches") >= 1)
    chunks = runs.select(
        "run_id", "n_batches",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_batches") - 1) / chunk).cast("long")))
        .alias("chunk"),
    ).repartition("run_id", "chunk")
    lo = F.col("chunk") * chunk + 1
    hi = F.least(F.col("n_batches"), (F.col("chunk") + 1) * chunk)
    return chunks.select("run_id", F.explode(F.sequence(lo, hi)).alias("batch_no"))


def resume_plan(log: DataFrame) -> DataFrame:
    """Planned batches not yet delivered, with attempts so far and the last status."""
    b = per_batch(log)
    pending = planned_batches(log).join(b.where("delivered").select("run_id", "batch_no"),
                                        ["run_id", "batch_no"], "left_anti")
    tried = b.select("run_id", "batch_no", "attempts", F.col("final.status").alias("last_status"))
    return pending.join(tried, ["run_id", "batch_no"], "left").select(
        "run_id", "batch_no",
        F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
        "last_status",
    )
