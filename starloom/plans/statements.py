"""DuckDB reference queries that define each job's expected output independently of Spark.

Each ``.sql`` file is named after its result and reads the raw tables through views of the same name.
A ``${name}`` placeholder expands to another file's statement.
"""

import re
from pathlib import Path


def load_statements(*more_folders: Path) -> dict[str, str]:
    """Load all SQL files under this package and ``more_folders``, keyed by name, with placeholders expanded."""
    folders = (Path(__file__).parent, *more_folders)
    templates = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.rglob("*.sql")
    }

    def expand_template(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: f"(\n{expand_template(match[1])})",
            templates[name],
        )

    return {name: expand_template(name) for name in templates}
