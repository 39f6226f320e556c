"""Total electron content (TEC) from the low-cost receivers: slant TEC, leveling, ROTI and maps."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, stddev_pop

from skyripple.functions.geo import vertical_factor
from skyripple.functions.gnss import band_column_names
from skyripple.functions.tec import (
    TEC_BANDS,
    TEC_UNIT,
    carrier_tec,
    code_tec,
    fluctuation_tec_columns,
    slant_tec_columns,
)
from skyripple.functions.times import MINUTE_US, SECOND_US, floor_time
from skyripple.operators import slips
from skyripple.operators.blocks import (
    BlockKernel,
    ExchangeGenerator,
    apply_per_series,
    gather,
)
from skyripple.operators.observations import (
    GAP_SECONDS,
    SERIES_BY_RECORD,
    SERIES_BY_TIME,
    longest_series,
    select_named_samples,
)
from skyripple.operators.phase import SAMPLE_KEY, PhaseChain
from skyripple.operators.series import (
    ColumnReader,
    Series,
    SeriesTransform,
    previous_non_null,
    transform_series,
    running_sum,
)
from skyripple.operators.skew import prepare_medians
from skyripple.operators.sky import with_cells, with_pierce_points
from skyripple.operators.stations import file_positions
from skyripple.session import checkpoint

# A new arc starts when carrier TEC changes by more than this many TEC units between samples.
ARC_BREAK_TECU = 1


def slant_tec(chain: PhaseChain, keep: Sequence[str] = ()) -> DataFrame:
    """Return carrier and code TEC per sample, along with the `keep` columns.

    TEC is null for files with an unknown sampling rate.
    """
    return chain.with_unrated(chain.select(*SAMPLE_KEY, *keep, *slant_tec_columns()))


def tec_fluctuation(chain: PhaseChain) -> DataFrame:
    """Return the high-frequency TEC component per sample; null if the sampling rate is unknown."""
    input_columns = band_column_names("detrended_cph", "freq_")
    fluctuations = chain.select(*SAMPLE_KEY, *input_columns).withColumns(
        fluctuation_tec_columns()
    )
    return chain.with_unrated(fluctuations.drop(*input_columns))


def repair_tec(chain: PhaseChain, threshold_tecu: float = 1) -> DataFrame:
    """Return `raw` and `repaired` carrier TEC, in TEC units, per sample and available band `pair`.

    Applies the repair algorithm in `slips`, starting at each series' first non-null value. Gaps
    are not filled, so steps adjacent to a gap count toward `n_slips`, which determines whether the
    series is flagged as unrepairable (`given_up`).
    """
    pair_ids = {f"tec_cph1{band}": 10 + band for band in TEC_BANDS}
    field_types = {
        "slip": "boolean",
        "repaired": "double",
        "n_slips": "bigint",
        "given_up": "boolean",
    }

    def build_columns(
        name: str, *values: np.ndarray | int | bool
    ) -> dict[str, np.ndarray]:
        return {
            f"{name}_{field}": np.full(len(values[0]), value)
            for field, value in zip(field_types, values)
        }

    def kernel(read: ColumnReader) -> dict[str, np.ndarray]:
        results = {}
        for name in pair_ids:
            slip_mask = slips.detect_slips(read(name), read("fs")[0], threshold_tecu)
            repaired = slips.remove_slips(read(name), slip_mask)
            trimmed_mask = slip_mask[np.isnan(read(name)).argmin() :]
            results |= build_columns(
                name,
                slip_mask,
                repaired,
                trimmed_mask.sum(),
                slips.is_unrepairable(trimmed_mask),
            )
        return results

    def block_kernel(read: ColumnReader) -> ExchangeGenerator[dict[str, np.ndarray]]:
        tasks = (
            slips.repair_values_block(read(name), read("fs")[0], threshold_tecu)
            for name in pair_ids
        )
        repairs, results = (yield from gather(*tasks)), {}
        repaired_arrays = yield from gather(*(repair.repaired() for repair in repairs))
        for name, repair, repaired in zip(pair_ids, repairs, repaired_arrays):
            results |= build_columns(
                name, repair.slips, repaired, repair.n_slips, repair.given_up
            )
        return results

    kernels = kernel, BlockKernel(block_kernel, n_exchanges=4)
    output_schema = ", ".join(
        f"{name}_{field} {dtype}"
        for name in pair_ids
        for field, dtype in field_types.items()
    )
    raw_columns = (
        (slant_tec_columns()[name] / TEC_UNIT).alias(name) for name in pair_ids
    )
    samples = chain.rated.select(*SAMPLE_KEY, "fs", *raw_columns)
    stack_args = ", ".join(
        ", ".join([str(pair_id), name, *(f"{name}_{field}" for field in field_types)])
        for name, pair_id in pair_ids.items()
    )
    return (
        apply_per_series(
            samples,
            SERIES_BY_RECORD,
            *kernels,
            output_schema,
            longest=chain.longest_series,
        )
        .selectExpr(
            "*",
            f"stack({len(pair_ids)}, {stack_args}) AS (pair, raw, {', '.join(field_types)})",
        )
        .where("raw IS NOT NULL")
        .select("file_id", "rec_no", "pair", "prn", "raw", *field_types)
    )


def _apply_per_tec_series(
    observations: DataFrame, transform: SeriesTransform, keep: Sequence[str] = ()
) -> DataFrame:
    code = code_tec("nullif(rng1, 0)", "nullif(rng2, 0)", "freq_1", "freq_2")
    df = select_named_samples(observations).select(
        "file_id",
        "prn",
        "datetime",
        "rec_no",
        *keep,
        (carrier_tec("cph1", "cph2", "freq_1", "freq_2") / TEC_UNIT).alias("carrier"),
        (code / TEC_UNIT).alias("code"),
    )
    return transform_series(
        df, SERIES_BY_TIME, transform, longest=longest_series(observations)
    )


def _with_arc_starts(df: DataFrame, series: Series) -> DataFrame:
    valid_df = series.drop_repeats(df).where("carrier IS NOT NULL AND code IS NOT NULL")
    continues_arc = f"""unix_micros(datetime) - unix_micros(last_time) <= {GAP_SECONDS * SECOND_US}
        AND abs(carrier - last_carrier) <= {ARC_BREAK_TECU}"""
    df = series.scan(
        valid_df,
        last_time=previous_non_null("datetime"),
        last_carrier=previous_non_null("carrier"),
    )
    return df.withColumn("starts_arc", expr(f"({continues_arc}) IS NOT TRUE"))


def level_tec_arcs(observations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Level the carrier TEC of bands 1 and 2 to the mean code TEC of each arc, in TEC units.

    An arc is a segment of a series with no gaps or cycle slips. Hardware biases are not removed.
    """

    def level_arcs(df: DataFrame, series: Series) -> DataFrame:
        arcs = series.scan(
            _with_arc_starts(df, series), arc_no=running_sum("int(starts_arc)")
        )
        arcs = series.spread(
            arcs, ["arc_no"], arc_length="count(*)", shift="avg(code - carrier)"
        )
        return arcs.selectExpr(
            "file_id",
            "prn",
            "datetime",
            "rec_no",
            "arc_no",
            "arc_length",
            "carrier + shift AS tec",
            *keep,
        )

    return _apply_per_tec_series(observations, level_arcs, keep)


def rate_of_tec_index(observations: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Compute ROTI, the standard deviation of one-second TEC rates within arcs, in TECU/min."""

    def compute_rates(df: DataFrame, series: Series) -> DataFrame:
        downsampled = _with_arc_starts(df, series).where(
            "starts_arc OR unix_seconds(datetime) != unix_seconds(last_time)"
        )
        elapsed_minutes = (
            f"(unix_micros(datetime) - unix_micros(earlier.datetime)) / {MINUTE_US}"
        )
        return (
            series.scan(
                downsampled, earlier=previous_non_null("struct(datetime, carrier)")
            )
            .where(
                "NOT starts_arc AND unix_seconds(datetime) = unix_seconds(earlier.datetime) + 1"
            )
            .withColumn(
                "rate", expr(f"(carrier - earlier.carrier) / ({elapsed_minutes})")
            )
        )

    return (
        _apply_per_tec_series(observations, compute_rates)
        .groupBy(
            "file_id",
            "prn",
            floor_time("datetime", window_seconds).alias("window_start"),
        )
        .agg(
            count("*").alias("n_rates"),
            stddev_pop("rate").alias("roti"),
            F.max(F.abs("rate")).alias("max_abs_rate"),
        )
    )


def vertical_tec_map(observations: DataFrame, recordings: DataFrame) -> DataFrame:
    """Compute median vertical TEC per hour and one-degree pierce-point grid cell.

    Only satellites above 20 degrees elevation are used.
    """
    group_keys = ["hour_start", "lat_cell", "lon_cell"]
    links = (
        level_tec_arcs(observations, keep=["elev", "azim"])
        .where("elev > 20 AND elev <= 90")
        .join(file_positions(recordings), "file_id")
    )
    points = with_cells(with_pierce_points(links)).select(
        floor_time("datetime", 3600).alias("hour_start"),
        "lat_cell",
        "lon_cell",
        "file_id",
        "prn",
        (vertical_factor("elev") * col("tec")).alias("vtec"),
    )
    points, median_exprs = prepare_medians(checkpoint(points), group_keys, ["vtec"])
    return points.groupBy(*group_keys).agg(
        count("*").alias("n_samples"),
        count_distinct("file_id", "prn").alias("n_links"),
        expr(median_exprs["vtec"]).alias("vtec"),
    )
