"""Tests for GLONASS channel estimation, using synthetic passes with known channels."""

import random
import struct

import pytest

from skyripple.cli import main
from skyripple.operators.channels import (
    build_channel_periods,
    infer_plan_entries,
    estimate_minute_channels,
)
from skyripple.operators.frequencies import FrequencyPlan
from skyripple.operators.observations import select_named_samples
from tests.builders import (
    NAN,
    time_at,
    collect_column,
    collect_dicts,
    make_df,
    make_recording,
    make_series,
    v325_record,
    write_files,
)

SECONDS_PER_DAY = 86_400


def make_pass_minute(
    channel, svid=5, day=0, minute=0, speed=500.0, noise=1.0, step_m=0, cons=6, sign=1
):
    """Build one minute of samples for a satellite receding at `speed` m/s, with a 5-cycle slip."""
    rng = random.Random(svid)
    wavelength = 299.792458 / (1602 + 0.5625 * channel)
    ranges = [2e7 + speed * n / 10 for n in range(600)]
    phases = [
        sign * range_m / wavelength + 5 * (n > 200) for n, range_m in enumerate(ranges)
    ]
    phases[50:60] = [0.0, NAN] * 5

    def pseudorange(n):
        return 0.0 if n == 70 else ranges[n] + rng.gauss(0, noise) + step_m * (n > 300)

    return make_series(
        phases, svid, cons, start=SECONDS_PER_DAY * day + 60 * minute, rng1=pseudorange
    )


def make_observations_df(spark, *minutes):
    return make_df(spark, "observations", make_recording(*minutes))


def test_recovers_every_channel_despite_noise_slips_and_dropouts(spark):
    minutes = [
        make_pass_minute(k, k + 8, speed=(-1) ** k * 400, sign=1 if k else -1)
        for k in range(-7, 7)
    ]
    assert collect_column(
        estimate_minute_channels(make_observations_df(spark, *minutes)),
        "channel",
        "prn",
    ) == [*range(-7, 7)]


def test_ignores_inconclusive_minutes(spark):
    inconclusive_minutes = [
        make_pass_minute(3, 1, speed=100.0),
        make_pass_minute(3, 2, step_m=299_792.458),
        make_pass_minute(2.5, 3),
        make_pass_minute(9, 4),
        make_pass_minute(3, 5)[::100],
        make_pass_minute(3, 6, cons=0),
        make_pass_minute(3, 255),
        [row | {"cph1": 1e8} for row in make_pass_minute(3, 7)],
    ]
    assert build_channel_periods(
        make_observations_df(spark, *inconclusive_minutes)
    ).isEmpty()
    assert build_channel_periods(make_observations_df(spark)).isEmpty()


def test_builds_periods_and_frequency_plan_by_majority_vote(spark):
    votes_by_day = {0: [1, 1, 4], 1: [2, 3], 2: [1], 5: [-7, -7], 9: [1]}
    minutes = (
        make_pass_minute(k, day=day, minute=n)
        for day, votes in votes_by_day.items()
        for n, k in enumerate(votes)
    )
    observations_df = make_observations_df(
        spark, *minutes, make_pass_minute(6, svid=6, speed=0.0)
    )
    assert [
        tuple(row.values())
        for row in collect_dicts(build_channel_periods(observations_df), "valid_to")
    ] == [
        ("R05", 1, None, time_at(5 * SECONDS_PER_DAY), 2, 3, 1),
        (
            "R05",
            -7,
            time_at(5 * SECONDS_PER_DAY),
            time_at(9 * SECONDS_PER_DAY),
            1,
            2,
            0,
        ),
        ("R05", 1, time_at(9 * SECONDS_PER_DAY), None, 1, 1, 0),
    ]

    result_df = FrequencyPlan(infer_plan_entries(observations_df)).apply(
        select_named_samples(observations_df)
    )
    counts = collect_dicts(
        result_df.groupBy("prn", "freq_1", "freq_2").count(), "freq_1"
    )
    assert [tuple(row.values()) for row in counts] == [
        ("R05", pytest.approx(1598.0625), pytest.approx(1242.9375), 1200),
        ("R06", 1602.0, 1246.6, 600),
        ("R05", pytest.approx(1602.5625), pytest.approx(1246.4375), 4200),
    ]


def test_cli_infers_plan_from_converted_recordings(spark, tmp_path):
    def pack_record(n, row):
        packed = v325_record(n / 10, cons=6, cph1=row["cph1"])
        return packed[:56] + struct.pack("<d", row["rng1"]) + packed[64:]

    content = b"".join(
        pack_record(n, row) for n, row in enumerate(make_pass_minute(-4))
    )
    raw_dir = write_files(tmp_path / "raw", {"rx1/a_v325.bin": content})
    main(["convert", raw_dir, f"{tmp_path}/out", "--missing-only"])
    main(["channels", f"{tmp_path}/out", "--output", f"{tmp_path}/plan"])
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/plan"), "freq_mhz", "band"
    ) == [1599.75, 1244.25]
