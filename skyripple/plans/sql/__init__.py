"""What the queries return, stated independently in DuckDB SQL.

Each file is one SELECT over the network's tables. A line `-- uses: a, b` lets it read other files'
results by name, and `{rule}` stands for a file of `rules/`, which reads the relation `input`. The
statements are written for clarity, not for scale; the tests compare the queries with them.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


def names() -> list[str]:
    """The names of all statements."""
    found = (file.name for file in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in found if name.endswith(".sql"))


def _read(name: str) -> str:
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _PLACEHOLDER_PATTERN.sub(
        lambda rule: "(\n" + _read(f"rules/{rule[1]}") + ")", text
    )


def render_statement(name: str, **replaced: str) -> str:
    """The named statement, made self-contained. Files that it uses can be `replaced` by name."""
    parts = {}

    def add(part: str) -> None:
        if part not in parts:
            text = replaced.get(part) or _read(part)
            for used in (
                used
                for line in _USES_PATTERN.findall(text)
                for used in line.split(", ")
            ):
                add(used)
            parts[part] = text

    add(name)
    definitions = ",\n".join(
        f"{part} AS MATERIALIZED (\n{text})" for part, text in parts.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
