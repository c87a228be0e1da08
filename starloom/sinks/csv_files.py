"""CSV writer that preserves values in a write/read round trip."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from starloom.storage import overlaps, require_replaceable

LINE_END = "\n"


def write_csv(
    df: DataFrame, path: str, separator: str = ",", inputs: Iterable[str] = ()
) -> None:
    """Overwrite ``path`` with CSV part files with headers. Nulls become empty fields; whitespace is preserved.

    Spark deletes the target before reading, so a path that overlaps any of the ``inputs`` is rejected
    to prevent data loss. A path containing anything other than previous output is also rejected.
    """
    for input_path in inputs:
        if overlaps(df.sparkSession, path, input_path):
            raise ValueError(f"The output {path} overlaps the input {input_path}")
    require_replaceable(df.sparkSession, path)
    df.write.csv(
        path,
        mode="overwrite",
        sep=separator,
        header=True,
        escape='"',
        lineSep=LINE_END,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
