"""Tests that streaming cycle slip counts match the batch results across job restarts."""

import math
from datetime import timedelta

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skyripple.operators.observations import MINUTE_KEY, select_named_samples
from skyripple.operators.rates import profile_files
from skyripple.operators.slips import interpolate_gaps, detect_slips
from skyripple.plans import sql
from skyripple.streaming.slips import (
    _RECORD_DTYPE,
    SLIP_COUNT_COLUMNS,
    PhaseTail,
    _pack_records,
    slips_table,
    start_slip_counts,
)
from tests.builders import (
    Inbox,
    time_at,
    make_df,
    make_recording,
    make_noisy_phase,
    make_series,
)
from tests.comparison import assert_same_rows, run_sql


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(0, 10**6), st.sets(st.integers(1, 399), max_size=30))
def test_each_sample_is_classified_once_and_matches_batch_with_bounded_state(
    seed, split_points
):
    cycles = make_noisy_phase(seed)
    tail = PhaseTail("G01", 1, fs=4, threshold=1.0)
    results = []
    for indices in np.split(np.arange(len(cycles)), sorted(split_points)):
        tail.extend(cycles[indices], indices)
        results.append(tail.settle())
        assert len(tail.packed) <= 24 * (10 * 4 + 1)
    emitted, is_slip = np.hstack([*results, tail.judge(at_end=True)])
    assert emitted.tolist() == np.flatnonzero(~np.isnan(cycles)).tolist()
    assert (
        is_slip == detect_slips(math.tau * interpolate_gaps(cycles), 4, 1.0)[emitted]
    ).all()


def make_phase_with_slips(n, *slips):
    return [1e8 + 50.0 * i + 7 * sum(i >= slip for slip in slips) for i in range(n)]


def compute_totals(table, condition):
    sums = (f"sum({name})" for name in ("n_samples", "n_waiting", "n_cycleslip_1"))
    return tuple(table.rows().where(condition).selectExpr(*sums).first())


def get_state_row_count(query):
    return query.lastProgress.stateOperators[0].numRowsTotal


def test_counts_update_incrementally_and_converge_to_batch_result(spark, tmp_path):
    phases = make_phase_with_slips(900, 280, 890)
    phases[400:560] = [0.0] * 160
    rows = make_recording(
        make_series(phases),
        make_series(make_phase_with_slips(5), svid=6, cph3=1.0),
        make_series([1.0], cons=5),
    )
    rows[850]["datetime"] = time_at(minutes=-(10**5))
    unknown_rate_rows = make_recording(
        make_series(make_phase_with_slips(30, 9), fs=3), file_id=2
    )
    rates = profile_files(make_df(spark, "observations", rows + unknown_rate_rows))
    inbox = Inbox(spark, tmp_path, "observations")
    table = slips_table(spark, f"{tmp_path}/out")

    def process_batch(batch):
        inbox.receive(batch)
        query = start_slip_counts(table, inbox.stream, rates)
        query.awaitTermination()
        return query

    # The first sample always counts as a slip. The slip at 280 stays pending until the next
    # five seconds of data arrive.
    process_batch(rows[:300][::-1] + unknown_rate_rows)
    assert compute_totals(table, "file_id = 1") == (300, 49, 1)
    assert compute_totals(table, "file_id = 2") == (30, 0, 0)

    # Simulate a crash after the batch was written but before it was committed to the checkpoint.
    for checkpoint_file in ("commits/0", "commits/1", "offsets/1"):
        path = tmp_path / "out/progress" / checkpoint_file
        path.unlink()
        path.with_name(f".{path.name}.crc").unlink()
    assert get_state_row_count(process_batch(rows[300:500])) == 1
    assert compute_totals(table, "file_id = 1") == (500, 49, 2)

    assert get_state_row_count(process_batch([*rows[500:], {"file_id": 1}])) == 0
    assert compute_totals(table, "prn = 'G05' AND file_id = 1") == (900, 0, 3)
    stored = table.rows().select(*MINUTE_KEY, *SLIP_COUNT_COLUMNS).toArrow()
    assert_same_rows(stored, run_sql(sql.render_statement("slip_counts"), tmp_path))


def test_idle_recording_gets_provisional_counts_and_its_state_expires(spark, tmp_path):
    rows = make_recording(make_series(make_phase_with_slips(600)))
    rates = profile_files(make_df(spark, "observations", rows))
    inbox = Inbox(spark, tmp_path, "observations")
    table = slips_table(spark, f"{tmp_path}/out")
    # Eight samples are too few to estimate a trend, so all count as slips until more arrive.
    steps = [
        (rows[:8], timedelta(days=1), (8, 0, 8), 1),
        (rows[8:], timedelta(), (600, 0, 1), 1),
        ([{"file_id": 2}], timedelta(), (600, 0, 1), 0),
    ]
    for batch, retention, expected, n_state_rows in steps:
        inbox.receive(batch)
        timeouts = {"silence": timedelta(), "retention": retention}
        query = start_slip_counts(table, inbox.stream, rates, **timeouts)
        query.awaitTermination()
        assert (compute_totals(table, "file_id = 1"), get_state_row_count(query)) == (
            expected,
            n_state_rows,
        )


def test_samples_are_packed_into_one_row_per_series(spark):
    phases = {5: [*make_phase_with_slips(99), 0.0], 6: make_phase_with_slips(100, 50)}
    epochs = list(zip(*(make_series(values, svid) for svid, values in phases.items())))
    rows = make_recording(*epochs) + make_recording(*epochs, file_id=2**62)
    observations = make_df(spark, "observations", rows)
    samples_with_rates = select_named_samples(observations).join(
        profile_files(observations), "file_id"
    )
    packed_rows = _pack_records(samples_with_rates.repartition(1)).collect()
    assert sorted(p[:2] for p in packed_rows) == [
        (n, s) for n in (1, 2**62) for s in ("G05", "G06")
    ]
    for packed_row in packed_rows:
        records = np.sort(
            np.frombuffer(packed_row.records, _RECORD_DTYPE), order="rec_no"
        )
        expected = [phase or np.nan for phase in phases[int(packed_row.prn[1:])]]
        np.testing.assert_array_equal(records["cph1"], expected)
        assert np.isnan(records["cph2"]).all()
