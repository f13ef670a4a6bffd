"""Reference SQL implementations of the queries, with the default settings inlined.

Each ``.sql`` file uses the DuckDB dialect and sits next to the code it mirrors. It expresses the same logic as
simply as possible, without optimising for scale, and the tests compare the two implementations. A ``${name}``
placeholder expands to the statement with that name.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_statements() -> dict[str, str]:
    """Load all SQL statements in this package, keyed by name, with includes expanded."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: expand_includes(match[1]), templates[name]
        )

    return {name: expand_includes(name) for name in templates}
