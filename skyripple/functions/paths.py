"""Derive the file type, format version, position, receiver and output paths from a file path."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_extract

RAW_KINDS = ("bin", "binzip")
ACCEPTED_KINDS = (*RAW_KINDS, "lvl0")
RAW_SUFFIX_PATTERN = r"\.bin(?:\.zip)?\z"

_POSITION_PATTERN = r"_(\d+(?:\.\d+)?)([EW])_(\d+(?:\.\d+)?)([NS])"
_GLOB_TOKEN = re.compile(r"\*\*/|\[[^]]+]|.", re.DOTALL)
_WILDCARDS = {"**/": "(?:.*/)?", "*": "[^/]*", "?": "[^/]"}


def file_kind(path: str) -> Column:
    """Classify a path by case-insensitive suffix as binzip, bin, lvl0 to lvl3 or pq; else null."""
    level_pattern = r"(?i)_lvl([0-3])\.(?:pq|parquet)\z"
    return expr(rf"""CASE
            WHEN {path} RLIKE r'(?i)\.bin\.zip\z' THEN 'binzip'
            WHEN {path} RLIKE r'(?i)\.bin\z' THEN 'bin'
            WHEN {path} RLIKE r'{level_pattern}' THEN 'lvl' || regexp_extract({path}, r'{level_pattern}')
            WHEN {path} RLIKE r'(?i)\.(?:pq|parquet)\z' THEN 'pq'
        END""")


def matches_glob(path: str, pattern: str) -> Column:
    """Check whether the full path matches a glob with `*`, `?`, `[...]` and `**/` (recursive)."""

    def token_to_regex(match: re.Match) -> str:
        token = match.group()
        if token.startswith("[") and len(token) > 1:
            return token.replace("[!", "[^", 1)
        return _WILDCARDS.get(token, re.escape(token))

    return col(path).rlike(rf"(?s)^{_GLOB_TOKEN.sub(token_to_regex, pattern)}\z")


def format_version(path: str) -> Column:
    """Extract the first `_v<digits>` in the path, without the underscore; null if there is none."""
    return expr(rf"nullif(regexp_extract({path}, r'_(v\d+)'), '')")


def level0_path(path: str) -> Column:
    """Map a raw recording to its level-0 output path: `raw/X.bin[.zip]` to `out/X_lvl0.pq`.

    Returns null for paths with any other suffix.
    """
    rebased_path = f"regexp_replace({path}, '^raw/', 'out/')"
    output_path = f"regexp_replace({rebased_path}, r'{RAW_SUFFIX_PATTERN}', '_lvl0.pq')"
    return expr(f"IF({path} RLIKE r'{RAW_SUFFIX_PATTERN}', {output_path}, NULL)")


def product_path(source_path: str, level: int) -> Column:
    """Map a level-0 file path to the path of its product at the given level."""
    return expr(f"replace({source_path}, '_lvl0', '_lvl{level}')")


def receiver_name(path: str) -> Column:
    """Extract the receiver directory from a path such as `out/RECEIVER/NAME`; empty if absent."""
    return regexp_extract(path, "^[^/]*/([^/]*)/", 1)


def _parse_coordinate(
    path: str, group: int, max_degrees: int, negative_suffix: str
) -> Column:
    magnitude = (
        f"try_cast(regexp_extract({path}, r'{_POSITION_PATTERN}', {group}) AS DOUBLE)"
    )
    sign = f"IF(regexp_extract({path}, r'{_POSITION_PATTERN}', {group + 1}) = '{negative_suffix}', -1, 1)"
    return expr(
        f"{sign} * {magnitude} / IF({magnitude} > {max_degrees}, 10000, 1) + 0D"
    )


def path_longitude(path: str) -> Column:
    """Parse the longitude from `_<lon>W_<lat>S` in a path, given in degrees or degrees x 10,000."""
    return _parse_coordinate(path, 1, 180, "W")


def path_latitude(path: str) -> Column:
    """Parse the latitude from `_<lon>W_<lat>S` in a path, given in degrees or degrees x 10,000."""
    return _parse_coordinate(path, 3, 90, "S")
