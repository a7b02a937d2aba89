"""Delivering payloads to the destination API, with a ledger of every attempt.

Sending is the one step that runs Python per row: each request is network
I/O. Payloads are stored before any request, in slices of some thousand
batches with files of their own. A send pass takes one slice after the other:
it reads the slice, posts each batch (``senders`` threads of a task share one
pace, see ``pacing``) and appends one ledger row per request. Writing the
ledger is the only action over a slice, so every batch is sent once per pass; a
task retried after an executor loss may resend the batches of its slice
(delivery is at least once). Later passes read the stored ledger, so a stop
between passes loses nothing.

Tables of several runs have a column ``run_id``; a batch is then known by run
and number. A request refused only because too many came (status 429) is sent
again until it is taken where the settings say so; it gets a ledger row with
attempt 0 each time.

Transports are objects with ``check()`` (run on the driver before sending)
and ``send(batch_no, attempt, payload) -> (status, body)``, which raises when
the request itself fails. A third value may state the seconds to wait after a
429. A transport with ``now()`` and ``sleep_until(moment)`` is its own clock.
``HttpTransport`` posts to ``{base_url}/users/track``.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import os
import sys
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from email.utils import parsedate_to_datetime
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilesync.config import DeliveryConfig
from profilesync.operators import pacing
from profilesync.session import new_run_dir
from profilesync.sources.sinks import path_exists

SUCCESS_STATUS = 201
TOO_MANY_REQUESTS = 429

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_no", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("detail", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("first_record", T.LongType()),
    T.StructField("wait_seconds", T.DoubleType()),
    T.StructField("slice", T.IntegerType()),
])
LEDGER_COLUMNS = ("batch_no", "attempt", "n_records", "ok", "status", "detail")
#: The columns of the ledger that a request fills in.
ANSWER = pa.schema([("attempt", pa.int32()), ("ok", pa.bool_()), ("status", pa.int32()), ("detail", pa.string()),
                    ("sent_at", pa.timestamp("us")), ("wait_seconds", pa.float64())])


class _NoRedirects(urllib.request.HTTPRedirectHandler):
    """Reports a redirect as the response, so that the token never goes to another host."""

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        return None


class HttpTransport:
    """POST JSON payloads with a bearer token read from the environment.

    The token is read where the request is made (on the executor), never
    from data; ``check()`` verifies on the driver that it is set.
    """

    def __init__(self, base_url: str, token_env: str = "PROFILESYNC_API_KEY",
                 timeout_seconds: float = 30.0, path: str = "/users/track"):
        if not base_url:
            raise ValueError("base_url is required")
        self.url = base_url.rstrip("/") + path
        self.token_env = token_env
        self.timeout_seconds = timeout_seconds

    def check(self) -> None:
        if not os.environ.get(self.token_env):
            raise ValueError(f"API key missing: set {self.token_env}")

    def send(self, batch_no: int, attempt: int, payload: str) -> tuple[int, str, float | None]:
        token = os.environ.get(self.token_env, "")
        req = urllib.request.Request(
            self.url, data=payload.encode("utf-8"), method="POST",
            headers={"Content-Type": "application/json", "Authorization": f"Bearer {token}"},
        )
        try:
            with urllib.request.build_opener(_NoRedirects).open(req, timeout=self.timeout_seconds) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace"), stated_wait(e.headers.get("Retry-After"))


def stated_wait(retry_after: str | None) -> float | None:
    """Seconds from a ``Retry-After`` header, which holds seconds or a date; None without a valid one."""
    text = (retry_after or "").strip()
    if text.isdecimal():
        return float(text)
    try:
        moment = parsedate_to_datetime(text)
    except ValueError:
        return None
    return max(0.0, moment.timestamp() - pacing.RealTime.now())


def _ship_by_value(obj) -> None:
    """Let executors unpickle ``obj``'s module and those of the senders without installing them."""
    for name in {__name__, pacing.__name__, type(obj).__module__}:
        module = sys.modules.get(name)
        if module is not None and name not in ("builtins", "__main__"):
            cloudpickle.register_pickle_by_value(module)


def batch_keys(table: DataFrame) -> list[str]:
    """The columns that name a batch in ``table``."""
    return [c for c in ("run_id", "batch_no") if c in table.columns]


def _sender(transport, senders: int, gap: float, resend_limited: bool, not_before: float, ledger_columns: list[str]):
    """Posts the payloads of a task's rows; the other columns go to the ledger."""

    def requests(pacer: pacing.Pacer, row: dict) -> list[dict]:
        """The ledger rows of one batch."""
        payload, out = row.pop("payload"), []
        while True:
            moment = pacer.start()
            try:
                status, body, *wait = transport.send(int(row["batch_no"]), int(row["attempt"]), payload)
            except Exception as e:
                status, body, wait = None, f"{type(e).__name__}: {e}", []
            wait = wait[0] if wait else None
            limited = status == TOO_MANY_REQUESTS
            if limited and (gap > 0 or resend_limited):
                pacer.refused(wait)
            else:
                pacer.taken()
            resend = limited and resend_limited
            out.append(row | {
                "attempt": 0 if resend else row["attempt"], "ok": status == SUCCESS_STATUS, "status": status, "detail": body,
                "sent_at": _dt.datetime.fromtimestamp(moment, _dt.timezone.utc).replace(tzinfo=None), "wait_seconds": wait})
            if not resend:
                return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clock = transport if hasattr(transport, "sleep_until") else pacing.RealTime
        pacer = pacing.Pacer(gap, clock, not_before)
        with ThreadPoolExecutor(senders) as pool:
            send_all = pool.map if senders > 1 else map
            for batch in batches:
                out = list(chain.from_iterable(send_all(lambda row: requests(pacer, row), batch.to_pylist())))
                fields = [ANSWER.field(c) if c in ANSWER.names else batch.schema.field(c) for c in ledger_columns]
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema(fields))
    return run


@contextlib.contextmanager
def _small_arrow_batches(spark: SparkSession, rows: int):
    """Hand payloads to Python in small batches; each payload can be large."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key, None)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def _opens_again(spark: SparkSession, ledger_path: str, number: int) -> float:
    """When a slice was last sent to, or until when its 429 answers asked to wait; seconds since 1970."""
    sent = F.timestamp_diff("MICROSECOND", F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), "sent_at") / 1e6
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("slice") == number)
    return rows.agg(F.max(sent + F.coalesce("wait_seconds", F.lit(0.0)))).first()[0] or 0.0


def send_pass(payloads: DataFrame, transport, attempt: int | None, config: DeliveryConfig,
              ledger_path: str, due: DataFrame | None = None) -> None:
    """Send stored payloads once, slice by slice, and append one ledger row per request.

    ``due`` names the batches to send, as ``settled`` stores them; without it all are
    sent. ``attempt`` numbers every request of the pass; ``None`` takes each batch's
    number from an ``attempt`` column. A stop loses the record of one slice at most.

    Senders without a common pace are tasks of their own, so that they share no core.
    """
    spark, keys = payloads.sparkSession, batch_keys(payloads)
    _ship_by_value(transport)
    paced = config.max_rate is not None or config.resend_limited
    gap, not_before = config.pause_seconds() / config.senders, 0.0
    tasks, threads = (config.tasks, config.senders) if paced else (config.tasks * config.senders, 1)
    if attempt is not None:
        payloads = payloads.withColumn("attempt", F.lit(attempt))
    if "first_record" not in payloads.columns:
        payloads = payloads.withColumn("first_record", F.lit(1).cast("long"))
    spread = [*keys, "first_record"]  # parts of one batch may go to different tasks
    schema = T.StructType([f for f in payloads.select(*keys).schema if f.name != "batch_no"] + LEDGER_SCHEMA.fields)
    slices = (payloads if due is None else due).select("slice").distinct().collect()
    with _small_arrow_batches(spark, max(16, 4 * config.senders)):
        for number in sorted(r["slice"] for r in slices) or [0]:  # an empty pass leaves an empty ledger
            part = payloads.where(F.col("slice") == number)
            if due is not None:
                part = part.join(due.where(F.col("slice") == number).drop("slice"), keys)
            rows = part.select(*keys, "attempt", "n_records", "first_record", "slice", "payload").repartition(tasks, *spread)
            writer = rows.mapInArrow(_sender(transport, threads, gap, config.resend_limited, not_before, schema.names), schema).write.mode("append")
            (writer.partitionBy("run_id") if "run_id" in keys else writer).parquet(ledger_path)
            if paced:
                not_before = _opens_again(spark, ledger_path, number)


def settled(batches: DataFrame) -> DataFrame:
    """The keys and ``slice`` of ``batches``, stored so that a growing ledger does not change them."""
    path = new_run_dir(batches.sparkSession, "due-batches")
    batches.write.parquet(path)
    return batches.sparkSession.read.parquet(path)


def read_ledger(spark: SparkSession, ledger_path: str, of_runs: bool = False) -> DataFrame:
    """The ledger of one run, or with ``run_id`` those of all runs below ``ledger_path``."""
    run = [T.StructField("run_id", T.StringType())] if of_runs else []
    return spark.read.schema(T.StructType(LEDGER_SCHEMA.fields + run)).parquet(ledger_path)


def pending_retries(ledger: DataFrame) -> DataFrame:
    """Batches whose first attempt failed and that have no second attempt yet."""
    keys = batch_keys(ledger)
    tried = ledger.groupBy(*keys, "slice").agg(F.bool_or((F.col("attempt") == 1) & ~F.col("ok")).alias("failed"), F.max("attempt").alias("last"))
    return tried.where("failed and last = 1").select(*keys, "slice")


def dead_letters(payloads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Batches that failed on both attempts, with the last error and the payload."""
    keys = batch_keys(payloads)
    per_batch = ledger.where("attempt > 0").groupBy(*keys).agg(
        F.bool_or("ok").alias("any_ok"),
        F.max_by(F.struct("status", "detail"), "attempt").alias("last"),
        F.max("attempt").alias("final_attempt"),
    ).where(~F.col("any_ok") & (F.col("final_attempt") >= 2))
    return per_batch.join(payloads, keys).select(
        *keys, "n_records",
        F.col("last.status").alias("status"), F.col("last.detail").alias("detail"), "payload",
    )


def batch_results(ledger: DataFrame) -> DataFrame:
    """Per batch its records, attempts (refusals for too many requests are none) and whether it was delivered."""
    return ledger.groupBy(*batch_keys(ledger)).agg(
        F.max("n_records").alias("n_records"), F.count_if(F.col("attempt") > 0).cast("int").alias("attempts"), F.bool_or("ok").alias("delivered"))


def delivery_summary(ledger: DataFrame, *by: str) -> DataFrame:
    """Records delivered, failed, recovered and failed on retry; success flag. One row, or one per ``by``.

    A batch's outcome is ``ok`` of its highest attempt.
    """
    per_batch = ledger.groupBy(*by, "batch_no").agg(
        F.max("n_records").alias("n"),
        F.max_by("ok", "attempt").alias("outcome"),
        F.bool_or((F.col("attempt") == 2) & F.col("ok")).alias("recovered"),
        F.bool_or((F.col("attempt") == 2) & ~F.col("ok")).alias("failed_retry"),
        F.count_if(F.col("attempt") > 0).alias("attempts"),
    )
    zero = F.lit(0).cast("long")
    summed = per_batch.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("outcome"), F.col("n"))), zero).alias("records_delivered"),
        F.coalesce(F.sum(F.when(~F.col("outcome"), F.col("n"))), zero).alias("records_failed"),
        F.coalesce(F.sum(F.when(F.col("recovered"), F.col("n"))), zero).alias("records_recovered"),
        F.coalesce(F.sum(F.when(F.col("failed_retry"), F.col("n"))), zero).alias("records_failed_on_retry"),
        F.count_if(~F.col("outcome")).alias("batches_failed"),
        F.coalesce(F.sum("attempts"), zero).alias("attempts"),
    )
    return summed.withColumn("success", F.col("records_failed") == 0)


def deliver(spark: SparkSession, payloads_path: str, ledger_path: str, transport,
            config: DeliveryConfig) -> DataFrame:
    """First pass over all stored payloads, then one retry of each failure.

    Passes already recorded in the ledger are not repeated, so rerunning
    after a stop resumes where the ledger ends. Returns the stored ledger.
    """
    transport.check()
    payloads = spark.read.parquet(payloads_path)
    due = None
    if path_exists(spark, ledger_path):
        done = read_ledger(spark, ledger_path).where("attempt > 0").select("batch_no")
        due = settled(payloads.select("batch_no", "slice").join(done, "batch_no", "left_anti"))
    send_pass(payloads, transport, 1, config, ledger_path, due)
    send_pass(payloads, transport, 2, config, ledger_path, settled(pending_retries(read_ledger(spark, ledger_path))))
    return read_ledger(spark, ledger_path)


def resume_delivery(spark: SparkSession, payloads_path: str, ledger_path: str, transport,
                    config: DeliveryConfig) -> DataFrame:
    """Resend every stored batch that no attempt has delivered yet.

    Each such batch is sent once more from its stored payload, as the next
    attempt after those in the ledger (1 if never sent), and the attempt is
    appended to the same ledger. Delivered batches are never resent, so
    repeated restarts are safe. Returns the stored ledger.
    """
    transport.check()
    payloads = spark.read.parquet(payloads_path)
    if path_exists(spark, ledger_path):
        ledger = read_ledger(spark, ledger_path)
        tried = ledger.groupBy("batch_no").agg(F.bool_or("ok").alias("delivered"),
                                               F.max("attempt").alias("last_attempt"))
        pending = payloads.select("batch_no", "slice").join(tried, "batch_no", "left").where(~F.coalesce("delivered", F.lit(False)))
        next_attempt = (F.coalesce("last_attempt", F.lit(0)) + 1).cast("int")
    else:
        pending, next_attempt = payloads, F.lit(1)
    due = settled(pending.select("batch_no", "slice", next_attempt.alias("attempt")))
    send_pass(payloads, transport, None, config, ledger_path, due)
    return read_ledger(spark, ledger_path)
