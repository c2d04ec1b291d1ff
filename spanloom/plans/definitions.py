"""Reference SQL definitions of the plans, in DuckDB's dialect.

Each `<name>.sql` is stored next to the code of the same name. It is written for clarity, not speed,
and the tests compare the two. `{{other}}` includes the contents of `other.sql`, and `{{other(x)}}`
includes them with `x` substituted for `$input`.
"""

import re
from functools import cache
from pathlib import Path

from spanloom.functions.emoji import EMOJI_CLASS

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\((.*?)\))?\}\}")


@cache
def _load_statements() -> dict[str, str]:
    package_dir = Path(__file__).parents[1]
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in package_dir.rglob("*.sql")
    }


def expand_includes(statement: str) -> str:
    """Recursively expand the includes and `$emoji` placeholders in `statement`."""

    def render_include(match: re.Match) -> str:
        sql = _load_statements()[match[1]].replace("$input", match[2] or "")
        return f"(\n{expand_includes(sql)})"

    return _INCLUDE_PATTERN.sub(
        render_include, statement.replace("$emoji", EMOJI_CLASS)
    )


def load_definition(name: str) -> str:
    """Return the fully expanded SQL for `<name>.sql`."""
    return expand_includes(_load_statements()[name])
