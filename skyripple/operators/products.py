"""The network's standard products: per minute (level 3), per second (level 2) and at full rate.

Levels 2 and 3 each join two aggregates. Recorded values and S4 are aggregated directly from the
scan, which also yields each file's sampling rate; only the columns required by the phase chain are
shuffled at full rate. When both levels are needed, `materialize_second_bins` does that work once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, get, lit

from skyripple.functions.gnss import (
    BANDS,
    CONSTELLATION_LETTERS,
    band_column_names,
    system_letter,
)
from skyripple.functions.indices import first_present, sigma_phi
from skyripple.functions.tec import TEC_BANDS, code_tec_columns, fluctuation_tec_columns
from skyripple.functions.times import floor_time
from skyripple.operators.amplitude import (
    HIGH_ELEVATION_MINUTE_CONDITION,
    power_moments,
    aggregate_s4,
    with_power,
    with_s4,
)
from skyripple.operators.observations import (
    MINUTE_KEY,
    has_constellation_codes,
    has_satellite_name,
    label,
    normalize,
    stack_bands,
)
from skyripple.operators.phase import DEFAULT_PHASE_SETTINGS, PhaseChain, PhaseSettings
from skyripple.operators.rates import profile_files
from skyripple.operators.skew import prepare_lookup
from skyripple.session import checkpoint

PHASE_COUNTS = band_column_names("n_", "n_cycleslip_", "quality_")
PHASE_INDICES = [*band_column_names("sigma_phi_"), *PHASE_COUNTS]
MINUTE_INDICES = [*PHASE_INDICES, *band_column_names("s4_", "s4_corrected_")]

_INDEX_INPUTS = ("detrended_noclk_cph", "cycleslips_cph", "edgegap_mask_cph")
_PHASE_FLAGS = band_column_names("cycleslips_cph", "edgegap_mask_cph")
_CHAIN_RESULTS = [
    "clock_term",
    *band_column_names("tec_cph1", bands=TEC_BANDS),
    *band_column_names("detrended_cph", *_INDEX_INPUTS),
]
_MINUTE_WINDOW = "OVER (PARTITION BY minbin, file_id, prn)"
# Prefix for columns holding the record number of another column's first non-null value.
_ORIGIN_PREFIX = "_origin_"


class ProductResult(NamedTuple):
    """The rows of a product level and the phase chain that produced them."""

    rows: DataFrame
    chain: PhaseChain


class BinnedAggregates(NamedTuple):
    """The two aggregates joined into a product level, and the phase chain that produced `derived`."""

    recorded: DataFrame
    derived: DataFrame
    chain: PhaseChain


def _phase_moments(over: str = "", bands: tuple[int, ...] = BANDS) -> list[Column]:
    templates = (
        "count(detrended_noclk_cph{band}) {over} AS n_{band}",
        "avg(detrended_noclk_cph{band}) {over} AS phase_mean_{band}",
        "var_pop(detrended_noclk_cph{band}) {over} AS phase_var_{band}",
        "count_if(cycleslips_cph{band}) {over} AS n_cycleslip_{band}",
        "max(int(edgegap_mask_cph{band})) {over} AS quality_{band}",
    )
    return [
        expr(sql.format(band=band, over=over)) for sql in templates for band in bands
    ]


def _with_sigma_phi(moments: DataFrame, bands: tuple[int, ...] = BANDS) -> DataFrame:
    indices = {f"sigma_phi_{band}": sigma_phi(f"phase_var_{band}") for band in bands}
    return moments.withColumns(indices).drop(
        *band_column_names("phase_mean_", "phase_var_")
    )


def sigma_phi_for_known_rates(
    chain: PhaseChain, *first_value_columns: str, bands: tuple[int, ...] = BANDS
) -> DataFrame:
    """Compute `sigma_phi_by_minute` for files with a known sampling rate.

    Also returns the first non-null value per minute of each of `first_value_columns`.
    """
    passthrough = ["rec_no", *first_value_columns] if first_value_columns else []
    minutes = (
        chain.select(
            *MINUTE_KEY, *passthrough, *band_column_names(*_INDEX_INPUTS, bands=bands)
        )
        .groupBy(*MINUTE_KEY)
        .agg(*_phase_moments(bands=bands), *map(first_present, first_value_columns))
    )
    return _with_sigma_phi(minutes, bands)


def sigma_phi_by_minute(chain: PhaseChain) -> DataFrame:
    """Compute phase indices per file, satellite, minute and band.

    Returns `sigma_phi` over `n` clock-corrected phase samples, `n_cycleslip`, and `quality`,
    which is 1 if the minute is near a series edge or a tracking gap.
    """
    known_rate_df = sigma_phi_for_known_rates(chain)
    unknown_rate_df = chain.unrated.select(*MINUTE_KEY).distinct()
    return (
        known_rate_df.unionByName(unknown_rate_df, allowMissingColumns=True)
        .fillna(0, PHASE_COUNTS)
        .select(*MINUTE_KEY, *PHASE_INDICES)
    )


def _first_value_aggregates(names: Sequence[str], origins: bool) -> list[Column]:
    """Build aggregates for each column's first non-null value and, if `origins`, its `rec_no`."""
    origin_exprs = (
        f"min(rec_no) FILTER (WHERE {c} IS NOT NULL) AS {_ORIGIN_PREFIX}{c}"
        for c in names
    )
    return [*map(first_present, names), *(map(expr, origin_exprs) if origins else ())]


def _aggregate_recorded_bins(
    observations: DataFrame,
    settings: PhaseSettings,
    subminute_keys: dict[str, Column],
    origins: bool,
) -> DataFrame:
    """Aggregate `n_records`, the first recorded and code TEC values, and power moments per bin.

    Records without a satellite name are binned too, so that they can be counted.
    """
    group_key = [*MINUTE_KEY, *subminute_keys]
    code_tec = code_tec_columns()
    # Encode the constellation as an integer; a string would force a sort-based aggregation.
    encoded_cons = col("cons")
    decoded_cons = col("cons_no")
    if not has_constellation_codes(observations):
        names = lit(list(CONSTELLATION_LETTERS))
        encoded_cons = array_position(names, encoded_cons) - 1
        decoded_cons = get(names, decoded_cons)
    encoded_df = observations.withColumn("cons_no", encoded_cons.cast("int"))
    columns = dict.fromkeys(
        [*encoded_df.columns, *band_column_names("snr", "cph", "rng"), *code_tec]
    )
    first_values = _first_value_aggregates(
        [name for name in columns if name not in (*group_key, "cons")], origins
    )
    return (
        with_power(settings.tuned(normalize(encoded_df)))
        .withColumns(subminute_keys | code_tec)
        .groupBy(*group_key)
        .agg(F.count("*").alias("n_records"), *first_values, *power_moments())
        .withColumn("cons", decoded_cons)
        .withColumnRenamed(f"{_ORIGIN_PREFIX}cons_no", f"{_ORIGIN_PREFIX}cons")
        .drop("cons_no")
    )


def _aggregate_derived_bins(
    chain: PhaseChain, subminute_keys: dict[str, Column], origins: bool
) -> DataFrame:
    """Aggregate the chain outputs' first values and phase moments per bin, for known-rate files."""
    fluctuation_tec = fluctuation_tec_columns()
    return (
        chain.select(
            *MINUTE_KEY,
            "rec_no",
            "datetime",
            *band_column_names("freq_"),
            *_CHAIN_RESULTS,
        )
        .withColumns(subminute_keys | fluctuation_tec)
        .groupBy(*MINUTE_KEY, *subminute_keys)
        .agg(
            *_first_value_aggregates([*_CHAIN_RESULTS, *fluctuation_tec], origins),
            *_phase_moments(),
        )
    )


def _reduce_to_bins(
    observations: DataFrame,
    settings: PhaseSettings,
    subminute_keys: dict[str, Column],
    origins: bool = False,
) -> BinnedAggregates:
    """Aggregate each column's first value and the index moments per minute or sub-minute bin."""
    bins = checkpoint(
        _aggregate_recorded_bins(observations, settings, subminute_keys, origins)
    )
    chain = PhaseChain(observations, settings, profile_files(bins, weight="n_records"))
    return BinnedAggregates(
        bins.where("prn IS NOT NULL"),
        _aggregate_derived_bins(chain, subminute_keys, origins),
        chain,
    )


def _join_bins(
    bins: BinnedAggregates, settings: PhaseSettings, *subminute_keys: str
) -> DataFrame:
    recorded = settings.tuned(label(bins.recorded)).drop("n_records", "planned")
    joined = recorded.join(bins.derived, [*MINUTE_KEY, *subminute_keys], "left")
    # Like the phase products, code TEC is reported only for files with a known rate.
    masked_code_tec = {
        name: expr(f"IF(n_1 IS NULL, NULL, {name})") for name in code_tec_columns()
    }
    defaults = dict.fromkeys(PHASE_COUNTS, 0) | dict.fromkeys(_PHASE_FLAGS, False)
    return joined.withColumns(masked_code_tec).fillna(defaults)


def _second_bin_columns() -> dict[str, Column]:
    return {"secbin": floor_time("datetime", 1)}


def materialize_second_bins(
    observations: DataFrame, settings: PhaseSettings = DEFAULT_PHASE_SETTINGS
) -> BinnedAggregates:
    """Process the full-rate data once and checkpoint per-second aggregates for levels 2 and 3."""
    bins = _reduce_to_bins(observations, settings, _second_bin_columns(), origins=True)
    return bins._replace(derived=checkpoint(bins.derived))


def _origin_columns(seconds: DataFrame) -> list[str]:
    return [name for name in seconds.columns if name.startswith(_ORIGIN_PREFIX)]


def _merge_seconds(
    seconds: DataFrame, prefix: str, count: str, *extra_aggs: Column
) -> DataFrame:
    """Roll seconds up to minutes: first values, pooled moments of `prefix`, and any `extra_aggs`.

    Records can be logged late, so a minute's first value is not always in its first second.
    """
    first_values = [
        first_present(origin.removeprefix(_ORIGIN_PREFIX), origin)
        for origin in _origin_columns(seconds)
    ]
    mean_exprs, moment_exprs = [], []
    for band in BANDS:
        n = f"{count}{band}"
        mean = f"{prefix}_mean_{band}"
        variance = f"{prefix}_var_{band}"
        mean_exprs.append(f"try_divide(sum({n} * {mean}), sum({n})) AS _{mean}")
        pooled_var = (
            f"try_divide(sum({n} * ({variance} + pow({mean} - _{mean}, 2))), sum({n}))"
        )
        # Per-second means of a constant signal differ by rounding error; clamp that variance to 0.
        clamped_var = (
            f"IF({pooled_var} < pow(1e-14 * max(_{mean}), 2), 0D, {pooled_var})"
        )
        moment_exprs += [
            f"sum({n}) AS {n}",
            f"max(_{mean}) AS {mean}",
            f"{clamped_var} AS {variance}",
        ]
    join_key = [col(name).alias(f"_{name}") for name in MINUTE_KEY]
    minute_means = prepare_lookup(
        seconds.groupBy(*join_key).agg(*map(expr, mean_exprs))
    )
    with_means = seconds.join(
        minute_means, [expr(f"{name} <=> _{name}") for name in MINUTE_KEY]
    )
    return with_means.groupBy(*MINUTE_KEY).agg(
        *first_values, *map(expr, moment_exprs), *extra_aggs
    )


def _roll_up_to_minutes(seconds: BinnedAggregates) -> BinnedAggregates:
    extra_aggs = [F.sum(name).alias(name) for name in band_column_names("n_cycleslip_")]
    extra_aggs += [F.max(name).alias(name) for name in band_column_names("quality_")]
    return seconds._replace(
        recorded=_merge_seconds(seconds.recorded, "power", "n_snr_"),
        derived=_merge_seconds(seconds.derived, "phase", "n_", *extra_aggs),
    )


def minute_products(
    observations: DataFrame,
    settings: PhaseSettings = DEFAULT_PHASE_SETTINGS,
    seconds: BinnedAggregates | None = None,
) -> ProductResult:
    """Build level 3: all indices and each column's first value per file, satellite and minute.

    Pass `seconds` from `materialize_second_bins` to avoid rescanning the observations.
    """
    bins = (
        _reduce_to_bins(observations, settings, {})
        if seconds is None
        else _roll_up_to_minutes(seconds)
    )
    return ProductResult(
        with_s4(_with_sigma_phi(_join_bins(bins, settings))), bins.chain
    )


def _pool_over_minute(seconds: DataFrame) -> DataFrame:
    """Replace each second's moments with the pooled moments of its minute."""
    minute_means, pooled = {}, {}
    for band in BANDS:
        for prefix, count in (("power", f"n_snr_{band}"), ("phase", f"n_{band}")):
            mean = f"{prefix}_mean_{band}"
            variance = f"{prefix}_var_{band}"
            total_count = f"sum({count}) {_MINUTE_WINDOW}"
            weighted_sum = f"sum({count} * {mean}) {_MINUTE_WINDOW}"
            minute_means[f"_{mean}"] = expr(
                f"try_divide({weighted_sum}, {total_count})"
            )
            sum_of_squares = f"sum({count} * ({variance} + pow({mean} - _{mean}, 2))) {_MINUTE_WINDOW}"
            pooled[variance] = expr(f"try_divide({sum_of_squares}, {total_count})")
            pooled[count] = expr(total_count)
            pooled[mean] = col(f"_{mean}")
        pooled[f"n_cycleslip_{band}"] = expr(
            f"sum(n_cycleslip_{band}) {_MINUTE_WINDOW}"
        )
        pooled[f"quality_{band}"] = expr(f"max(quality_{band}) {_MINUTE_WINDOW}")
    return seconds.withColumns(minute_means).withColumns(pooled).drop(*minute_means)


def second_products(
    observations: DataFrame,
    settings: PhaseSettings = DEFAULT_PHASE_SETTINGS,
    seconds: BinnedAggregates | None = None,
) -> ProductResult:
    """Build level 2: first values and the minute's indices per file, satellite and second.

    Pass `seconds` from `materialize_second_bins` to avoid rescanning the observations.
    """
    *aggregates, chain = seconds or _reduce_to_bins(
        observations, settings, _second_bin_columns()
    )
    bins = BinnedAggregates(
        *(df.drop(*_origin_columns(df)) for df in aggregates), chain
    )
    pooled = _pool_over_minute(_join_bins(bins, settings, "secbin"))
    return ProductResult(with_s4(_with_sigma_phi(pooled)), chain)


def full_rate_products(chain: PhaseChain) -> DataFrame:
    """Return every record with its clock-corrected phases and minute indices, for event studies.

    Records from unknown constellations are kept, with null phases and indices.
    """
    record_columns = ["file_id", "rec_no", "prn", "datetime", "minbin"]
    samples = with_power(
        chain.select(*record_columns, *band_column_names("snr", *_INDEX_INPUTS))
    )
    # A stuck clock or unknown rate leaves a minute's size unbounded, so aggregate and join
    # instead of using a window function.
    if chain.has_stuck_clock:
        samples = checkpoint(samples)
        moments = samples.groupBy(*MINUTE_KEY).agg(*_phase_moments(), *power_moments())
        known_rate_df = samples.join(prepare_lookup(moments), MINUTE_KEY)
    else:
        known_rate_df = samples.select(
            "*", *_phase_moments(_MINUTE_WINDOW), *power_moments(_MINUTE_WINDOW)
        )
    unknown_rate_df = (
        chain.unrated.select(*record_columns)
        .join(prepare_lookup(aggregate_s4(chain.unrated)), MINUTE_KEY)
        .selectExpr("*", *(f"0 AS {name}" for name in PHASE_COUNTS))
    )
    no_prn_df = chain.observations.where(
        ~has_satellite_name(chain.observations)
    ).select(
        "file_id", "rec_no", "datetime", floor_time("datetime", 60).alias("minbin")
    )
    return (
        with_s4(_with_sigma_phi(known_rate_df))
        .unionByName(unknown_rate_df, allowMissingColumns=True)
        .unionByName(no_prn_df, allowMissingColumns=True)
        .select(
            *record_columns, *band_column_names("detrended_noclk_cph"), *MINUTE_INDICES
        )
    )


def tracking_loss_by_s4(chain: PhaseChain) -> DataFrame:
    """Count missing phase samples and cycle slips per constellation, band and S4 bucket.

    Buckets are 0.1 wide, and bucket 10 holds S4 >= 1. Only high-elevation minutes are included,
    so that losses can be attributed to the ionosphere.
    """
    minutes = aggregate_s4(
        chain.rated,
        expr(f"{HIGH_ELEVATION_MINUTE_CONDITION} AS high"),
        F.count("*").alias("n_samples"),
        *(expr(f"count_if(cph{band} IS NULL) AS n_lost_{band}") for band in BANDS),
    )
    slip_counts = (
        chain.select(*MINUTE_KEY, *band_column_names("cycleslips_cph"))
        .groupBy(*MINUTE_KEY)
        .agg(
            *(
                expr(f"count_if(cycleslips_cph{band}) AS n_slips_{band}")
                for band in BANDS
            )
        )
    )
    band_minutes = stack_bands(
        minutes.where("high").join(slip_counts, MINUTE_KEY),
        ["prn", "n_samples"],
        s4="s4_",
        n_lost="n_lost_",
        n_slips="n_slips_",
    )
    return (
        band_minutes.where("s4 IS NOT NULL")
        .groupBy(
            system_letter("prn").alias("constellation"),
            "band",
            expr("int(least(floor(round(10 * s4, 6)), 10)) AS s4_class"),
        )
        .agg(
            F.count("*").alias("n_minutes"),
            *(F.sum(name).alias(name) for name in ("n_samples", "n_lost", "n_slips")),
            expr("count_if(n_slips > 0) / count(*) AS slip_share"),
        )
    )
