"""Streaming cycle slip counts that match the results of the batch job.

Each sample is compared with the phase steps in the five seconds before and after it, so the newest
samples must be buffered. These pending samples and the preceding five seconds form the state of a
`transformWithState` processor. Only non-null phases are stored, so the state stays small across
gaps of any length.

Receiver clocks can jump backwards and stations upload days late, so the watermark uses arrival time
rather than record timestamps. No record is ever late in arrival time; the watermark only drives
the timers of idle recordings.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, lit, unix_micros
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from skyripple.functions.gnss import BANDS, band_column_names
from skyripple.functions.times import utc_date
from skyripple.operators.observations import MINUTE_KEY, select_named_samples
from skyripple.operators.skew import prepare_lookup
from skyripple.operators.slips import TREND_SECONDS, detect_slips
from skyripple.session import checkpoint, with_setting
from skyripple.sources.store import DAY, KeyedTable, partition_by_day, collect_days
from skyripple.streaming.feeds import AVAILABLE_NOW, Trigger, start_merge_stream

SLIP_COUNT_COLUMNS = ["n_samples", *band_column_names("n_phase_", "n_cycleslip_")]

# A recording's satellites are hashed into this many buckets (the `lane` column).
# Every bucket receives the end-of-file marker.
_NUM_BUCKETS = 8
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_PHASE_DTYPE = np.dtype([("position", "<i8"), ("cycles", "<f8"), ("minute_us", "<i8")])
_RECORD_DTYPE = np.dtype(
    [
        ("rec_no", "<i8"),
        ("minute_us", "<i8"),
        *((name, "<f8") for name in band_column_names("cph")),
    ]
)
_SERIES_COLUMNS = ["file_id", "prn", "fs", *band_column_names("threshold_")]
_TAIL_SCHEMA = "prn string, band int, fs int, threshold double, length long, n_judged int, packed binary"
_STATE_SCHEMA = f"tails array<struct<{_TAIL_SCHEMA}>>, silent boolean, timer long"
_COUNT_DELTA_SCHEMA = (
    "file_id long, prn string, band int, minute_us long, n_judged long, n_slips long"
)


@dataclass
class PhaseTail:
    """Buffer of the trailing non-null phases for one band of a series of `length` samples.

    The first `n_judged` phases are already classified and are only kept to compute the trend for
    the pending ones.
    """

    prn: str
    band: int
    fs: int
    threshold: float
    length: int = 0
    n_judged: int = 0
    packed: bytes = b""

    @property
    def _measured(self) -> np.ndarray:
        return np.frombuffer(self.packed, _PHASE_DTYPE)

    @property
    def _reach(self) -> int:
        return self.fs * TREND_SECONDS // 2

    def extend(self, cycles: np.ndarray, minutes_us: np.ndarray) -> None:
        """Append samples; a missing phase is NaN."""
        valid_indices = np.flatnonzero(~np.isnan(cycles))
        fields = [
            self.length + valid_indices,
            cycles[valid_indices],
            minutes_us[valid_indices],
        ]
        self.packed = (
            bytes(self.packed) + np.rec.fromarrays(fields, _PHASE_DTYPE).tobytes()
        )
        self.length += len(cycles)

    def judge(self, at_end: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the minute and slip flag of each pending sample whose trend window is complete.

        If `at_end` is true, classify all pending samples.
        """
        measured = self._measured
        half_window = self._reach
        ready = measured[self.n_judged :]
        if len(ready) and not at_end:
            ready = ready[ready["position"] + half_window - 1 <= ready["position"][-1]]
        slips = [np.zeros(0, bool)]
        # The middle of a long gap is outside every trend window, so it is never interpolated.
        split_indices = np.flatnonzero(np.diff(ready["position"]) > 2 * half_window) + 1
        for segment in filter(len, np.split(ready["position"], split_indices)):
            span = np.arange(
                max(segment[0] - half_window - 1, 0),
                min(segment[-1] + half_window, self.length),
            )
            phase = math.tau * np.interp(span, measured["position"], measured["cycles"])
            slips.append(
                detect_slips(phase, self.fs, self.threshold)[segment - span[0]]
            )
        return ready["minute_us"], np.concatenate(slips)

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the results that later samples cannot change, and evict phases no longer needed."""
        minutes_us, slips = self.judge(at_end=False)
        if len(slips):
            positions = self._measured["position"]
            first_pending = self.n_judged + len(slips)
            window_start = positions[first_pending] - self._reach - 1
            first_retained = max(
                int(np.searchsorted(positions, window_start, "right")) - 1, 0
            )
            self.packed, self.n_judged = (
                self._measured[first_retained:].tobytes(),
                first_pending - first_retained,
            )
        return minutes_us, slips


def _to_count_deltas(
    tail: PhaseTail, results: tuple[np.ndarray, np.ndarray], sign: int = 1
) -> list[tuple]:
    minutes_us, inverse, n_classified = np.unique(
        results[0], return_inverse=True, return_counts=True
    )
    n_slips = np.bincount(inverse[results[1]], minlength=len(minutes_us))
    return [
        (tail.prn, tail.band, *row)
        for row in zip(minutes_us, sign * n_classified, sign * n_slips)
    ]


def _provisional_count_deltas(tails: Iterable[PhaseTail], sign: int = 1) -> list[tuple]:
    return [
        row
        for tail in tails
        for row in _to_count_deltas(tail, tail.judge(at_end=True), sign)
    ]


def _to_pandas_frames(file_id: int, deltas: list[tuple]) -> Iterator[pd.DataFrame]:
    if deltas:
        names = [field.split()[0] for field in _COUNT_DELTA_SCHEMA.split(", ")]
        yield pd.DataFrame([(file_id, *row) for row in deltas], columns=names)


class _SlipCountProcessor(StatefulProcessor):
    """Tracks the series of one recording and bucket, and emits deltas to their per-minute counts."""

    def __init__(self, retention: timedelta):
        self._retention_ms = retention // timedelta(milliseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._state = handle, handle.getValueState("lane", _STATE_SCHEMA)

    def _load(self) -> tuple[list[PhaseTail], bool, int | None]:
        tails, is_idle, timer_ms = self._state.get() or ([], False, None)
        return [PhaseTail(*tail) for tail in tails], is_idle, timer_ms

    def _store(self, tails: Iterable[PhaseTail], is_idle: bool, timer_ms: int) -> None:
        self._state.update((list(map(astuple, tails)), is_idle, timer_ms))
        self._handle.registerTimer(timer_ms)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        stored_tails, is_idle, timer_ms = self._load()
        if timer_ms is not None:
            self._handle.deleteTimer(timer_ms)
        deltas = _provisional_count_deltas(stored_tails, sign=-1) if is_idle else []
        tails = {(tail.prn, tail.band): tail for tail in stored_tails}
        packed_pdf = pd.concat(pdf.drop(columns="arrived") for pdf in rows)
        for prn, series_pdf in packed_pdf.groupby("prn"):
            records = np.frombuffer(b"".join(series_pdf["records"]), _RECORD_DTYPE)
            records = records.take(np.argsort(records["rec_no"], kind="stable"))
            for band in BANDS:
                detection_params = int(series_pdf["fs"].iloc[0]), float(
                    series_pdf[f"threshold_{band}"].iloc[0]
                )
                tail = tails.setdefault(
                    (prn, band), PhaseTail(prn, band, *detection_params)
                )
                tail.extend(records[f"cph{band}"], records["minute_us"])
                deltas += _to_count_deltas(tail, tail.settle())
        if packed_pdf["prn"].hasnans:
            deltas += _provisional_count_deltas(tails.values())
            self._state.clear()
        else:
            self._store(
                tails.values(), False, timerValues.getCurrentProcessingTimeInMs()
            )
        return _to_pandas_frames(key[0], deltas)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        tails, is_idle, _ = self._load()
        if is_idle:
            self._state.clear()
            return iter(())
        self._store(
            tails, True, timerValues.getCurrentProcessingTimeInMs() + self._retention_ms
        )
        return _to_pandas_frames(key[0], _provisional_count_deltas(tails))


def end_of_file_markers(files: DataFrame) -> DataFrame:
    """Return the feed rows that mark these files as complete: a `file_id` with a null `rec_no`."""
    return files.select("file_id", lit(None).cast("long").alias("rec_no"))


def _pack_records(samples: DataFrame) -> DataFrame:
    """Return one row per series and Arrow batch, with its samples packed into binary `records`.

    Spark passes rows to a stateful processor one at a time in Python, which costs far more than
    slip detection itself. Packing also means that only these rows are shuffled and sorted.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = np.stack(
                [batch["prn"].dictionary_encode().indices, batch["file_id"]]
            )
            order = np.lexsort(keys)
            split_indices = np.flatnonzero(np.diff(keys[:, order]).any(axis=0)) + 1
            fields = [
                batch[name].to_numpy(zero_copy_only=False)[order]
                for name in _RECORD_DTYPE.names
            ]
            groups = np.split(
                np.asarray(np.rec.fromarrays(fields, _RECORD_DTYPE)), split_indices
            )
            series = batch.select(_SERIES_COLUMNS).take(order[np.r_[0, split_indices]])
            yield series.append_column(
                "records", pa.array([group.tobytes() for group in groups])
            )

    records = samples.withColumn("minute_us", unix_micros("minbin"))
    schema = (
        samples.select(*_SERIES_COLUMNS).schema.toNullable().add("records", "binary")
    )
    return records.select(*_SERIES_COLUMNS, *_RECORD_DTYPE.names).mapInArrow(
        pack_batches, schema
    )


def _compute_count_deltas(
    samples: DataFrame, eof_markers: DataFrame, silence: timedelta, retention: timedelta
) -> DataFrame:
    packed_df = _pack_records(samples).selectExpr(
        "*", f"pmod(hash(prn), {_NUM_BUCKETS}) AS lane"
    )
    bucket_markers = eof_markers.selectExpr(
        "file_id", f"explode(sequence(0, {_NUM_BUCKETS - 1})) AS lane"
    )
    return (
        packed_df.unionByName(bucket_markers, allowMissingColumns=True)
        .withColumn("arrived", current_timestamp())
        .withWatermark("arrived", f"{silence.total_seconds():f} seconds")
        .groupBy("file_id", "lane")
        .transformWithStateInPandas(
            _SlipCountProcessor(retention), _COUNT_DELTA_SCHEMA, "Append", "EventTime"
        )
        .selectExpr(
            "file_id",
            "prn",
            "timestamp_micros(minute_us) AS minbin",
            "-n_judged AS n_waiting",
            *(f"IF(band = {band}, n_slips, 0) AS n_cycleslip_{band}" for band in BANDS),
        )
    )


def slips_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the sink table of `SLIP_COUNT_COLUMNS`. `n_waiting` counts a minute's pending phases."""
    counts_schema = ", ".join(
        f"{name} bigint" for name in (*SLIP_COUNT_COLUMNS, "n_waiting")
    )
    schema = (
        f"file_id bigint, prn string, minbin timestamp, {counts_schema}, {DAY} date"
    )
    return KeyedTable(spark, root, schema, MINUTE_KEY)


def _sum_count_deltas(deltas: DataFrame) -> DataFrame:
    sums = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in (*SLIP_COUNT_COLUMNS, "n_waiting")
    )
    return deltas.groupBy(*MINUTE_KEY).agg(*sums).withColumn(DAY, utc_date("minbin"))


def start_slip_counts(
    table: KeyedTable,
    observations: DataFrame,
    rates: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    silence: timedelta = timedelta(minutes=10),
    retention: timedelta = timedelta(days=30),
) -> StreamingQuery:
    """Start a stream that updates a `slips_table`. Each file's records must arrive in order.

    `rates` holds each file's `fs` and thresholds, as returned by `profile_files`; a file without a
    sampling rate has no slips. A file's last samples are classified when its `end_of_file_markers`
    row arrives, in the same micro-batch or a later one. They are also classified provisionally once
    the feed has advanced by `silence` with no data for their satellites, but those results are
    retracted if the recording resumes within `retention`.

    A task holds one micro-batch of records for one bucket in memory; `read_feed` limits batch size.
    """
    rates = prepare_lookup(
        rates.select("file_id", "fs", *band_column_names("threshold_"))
    )
    samples = select_named_samples(observations.where("rec_no IS NOT NULL")).join(
        rates, "file_id", "left"
    )
    sample_deltas = samples.selectExpr(
        *MINUTE_KEY,
        "1 AS n_samples",
        *(f"int(cph{band} IS NOT NULL) AS n_phase_{band}" for band in BANDS),
        f"IF(fs IS NULL, 0, {' + '.join(band_column_names('n_phase_'))}) AS n_waiting",
    )
    eof_markers = observations.where("rec_no IS NULL")
    slip_deltas = _compute_count_deltas(
        samples.where("fs IS NOT NULL"), eof_markers, silence, retention
    )

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        new_df = checkpoint(_sum_count_deltas(batch_df))
        if days := collect_days(new_df):
            existing_df = table.rows(days).join(new_df, MINUTE_KEY, "left_semi")
            table.upsert(
                partition_by_day(
                    _sum_count_deltas(new_df.unionByName(existing_df)),
                    "minbin",
                    *MINUTE_KEY,
                ),
                label,
            )

    deltas = sample_deltas.unionByName(slip_deltas, allowMissingColumns=True)
    with with_setting(
        table.spark, "spark.sql.streaming.stateStore.providerClass", _ROCKSDB_PROVIDER
    ):
        return start_merge_stream(table, deltas, merge_batch, trigger)
