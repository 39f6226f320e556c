"""Phase chain steps that process each series in record order.

A series that fits in one task runs all steps in a single Arrow pass. Longer series are split into
blocks that run in parallel, with the steps sharing three or four rounds of summary exchange.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from skyripple.functions.gnss import BANDS, detect_bands, band_column_names
from skyripple.operators import slips
from skyripple.operators.blocks import (
    BlockKernel,
    ExchangeGenerator,
    apply_per_series,
    exchange_halo,
    gather,
)
from skyripple.operators.edges import flag_near_breaks, flag_near_breaks_in_blocks
from skyripple.operators.filters import detrending_filter
from skyripple.operators.series import ColumnReader, Series

_ResultArrays = dict[str, np.ndarray]
_REPAIR_TYPES = {
    "filled_": "boolean",
    "has_phase_": "boolean",
    "phase_": "double",
    "slip_": "boolean",
    "repaired_": "double",
    "n_slips_": "bigint",
    "given_up_": "boolean",
    "cycleslips_cph": "boolean",
}
_OTHER_TYPES = {
    "detrended_cph": "double",
    "edgegap_mask_cph": "boolean",
    "tec_cph1": "double",
}
_RESULT_TYPES = {
    f"{prefix}{band}": dtype
    for prefix, dtype in (_REPAIR_TYPES | _OTHER_TYPES).items()
    for band in BANDS
}


def _build_repair_results(
    band: int,
    missing: np.ndarray,
    repaired: np.ndarray,
    phase: np.ndarray,
    slip_mask: np.ndarray,
    n_slips: int,
    unrepairable: bool,
) -> _ResultArrays:
    return {
        f"filled_{band}": missing,
        f"has_phase_{band}": ~np.isnan(phase),
        f"phase_{band}": phase,
        f"slip_{band}": slip_mask,
        f"repaired_{band}": repaired,
        f"n_slips_{band}": np.full(len(phase), n_slips),
        f"given_up_{band}": np.full(len(phase), unrepairable),
        f"cycleslips_cph{band}": slip_mask & ~missing,
    }


class PhasePipeline:
    """Compute the requested `output_columns`, passing through any that no step produces."""

    def __init__(
        self,
        output_columns: Sequence[str],
        cutoff_hz: float,
        gap_seconds: float,
        pad_seconds: float,
        tec_threshold: float,
    ):
        self._wanted = list(output_columns)
        self._cutoff_hz = cutoff_hz
        self._tec_threshold = tec_threshold
        self._gap_seconds = gap_seconds
        self._pad_seconds = pad_seconds
        self._repaired = detect_bands(output_columns, *_REPAIR_TYPES, "detrended_cph")
        self._detrended = detect_bands(output_columns, "detrended_cph")
        self._masked = detect_bands(output_columns, "edgegap_mask_cph")
        self._tec = band_column_names(
            "tec_cph1", bands=detect_bands(output_columns, "tec_cph1")
        )

    @property
    def inputs(self) -> list[str]:
        """The input columns required by the pipeline."""
        required = ["file_id", "prn", "rec_no", "fs", *self._tec]
        required += band_column_names("cph", "threshold_", bands=self._repaired)
        if self._masked:
            required += ["datetime", *band_column_names("cph", bands=self._masked)]
        passthrough = [name for name in self._wanted if name not in _RESULT_TYPES]
        return list(dict.fromkeys(required + passthrough))

    def run(
        self, rows: DataFrame, series: Series, longest: int, n_rows: int
    ) -> DataFrame:
        """Run the pipeline per series, given the `longest` series length and the total `n_rows`."""
        fields = [
            f"{name} {dtype}"
            for name, dtype in _RESULT_TYPES.items()
            if name in self._wanted
        ]
        if not fields:
            return rows
        result_schema = ", ".join(fields)
        drop_columns = [c for c in rows.columns if c not in self._wanted]
        block_kernel = BlockKernel(
            self._blockwise, 4 if self._tec else 3 if self._repaired else 2
        )
        return apply_per_series(
            rows,
            series,
            self._kernel,
            block_kernel,
            result_schema,
            drop_columns,
            longest,
            n_rows,
        )

    def _mask(self, read: ColumnReader, band: int) -> np.ndarray:
        missing = np.isnan(read(f"cph{band}"))
        fs = read("fs")[0]
        return flag_near_breaks(
            read("datetime"), missing, fs, self._gap_seconds, self._pad_seconds
        )

    def _kernel(self, read: ColumnReader) -> _ResultArrays:
        fs = read("fs")[0]
        highpass = detrending_filter(fs, self._cutoff_hz)
        results = {
            name: slips.repair_slips(read(name), fs, self._tec_threshold)
            for name in self._tec
        }
        for band in self._masked:
            is_tracked = not np.isnan(read(f"cph{band}")).all()
            results[f"edgegap_mask_cph{band}"] = is_tracked & self._mask(read, band)
        for band in self._repaired:
            missing = np.isnan(read(f"cph{band}"))
            phase = math.tau * slips.interpolate_gaps(read(f"cph{band}"))
            slip_mask = slips.detect_slips(phase, fs, read(f"threshold_{band}")[0])
            repaired = slips.remove_slips(phase, slip_mask)
            slip_info = slip_mask, slip_mask.sum(), slips.is_unrepairable(slip_mask)
            results |= _build_repair_results(band, missing, repaired, phase, *slip_info)
            if band in self._detrended:
                results[f"detrended_cph{band}"] = np.where(
                    missing, np.nan, highpass.run(repaired)
                )
        return results

    def _blockwise(self, read: ColumnReader) -> ExchangeGenerator[_ResultArrays]:
        step_results = yield from gather(
            *(self._tec_block(read, name) for name in self._tec),
            *(self._mask_block(read, band) for band in self._masked),
            *(self._phase_block(read, band) for band in self._repaired),
        )
        return {
            name: values for result in step_results for name, values in result.items()
        }

    def _tec_block(
        self, read: ColumnReader, name: str
    ) -> ExchangeGenerator[_ResultArrays]:
        block_repair = yield from slips.repair_values_block(
            read(name), read("fs")[0], self._tec_threshold
        )
        return {name: (yield from block_repair.repaired())}

    def _mask_block(
        self, read: ColumnReader, band: int
    ) -> ExchangeGenerator[_ResultArrays]:
        cycles = read(f"cph{band}")
        gap_params = (self._gap_seconds, self._pad_seconds)
        mask_step = flag_near_breaks_in_blocks(
            read("datetime"), np.isnan(cycles), read("fs")[0], *gap_params
        )
        halo, near_break = yield from gather(exchange_halo(cycles), mask_step)
        return {f"edgegap_mask_cph{band}": near_break & (halo.n_known > 0)}

    def _phase_block(
        self, read: ColumnReader, band: int
    ) -> ExchangeGenerator[_ResultArrays]:
        fs = read("fs")[0]
        missing = np.isnan(read(f"cph{band}"))
        block_repair = yield from slips.repair_phase_block(
            read(f"cph{band}"), fs, read(f"threshold_{band}")[0]
        )
        filter_step = detrending_filter(fs, self._cutoff_hz).follow_steps(
            block_repair.steps_from_rest()
        )
        repaired, detrended = yield from gather(block_repair.repaired(), filter_step)
        slip_info = block_repair.slips, block_repair.n_slips, block_repair.given_up
        results = _build_repair_results(
            band, missing, repaired, block_repair.values, *slip_info
        )
        return results | {f"detrended_cph{band}": np.where(missing, np.nan, detrended)}
