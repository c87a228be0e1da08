"""End-to-end test for the README example."""

import re
import runpy
from pathlib import Path

from tests.support import assert_rows_equal


def test_readme_example_loads_csv_into_star_schema(warehouse, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    script_path = tmp_path / "example.py"
    sales_path = tmp_path / "sales.csv"
    script_path.write_text(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1])
    sales_path.write_text(
        'item,sold,price\ntea,2020-1-2,$3\ncake,03.01.2020,"$1,200.50"\ntea,soon,$3\n'
    )
    example = runpy.run_path(str(script_path))
    example["load_sales"](str(sales_path), warehouse.root)
    assert_rows_equal(
        warehouse.read(example["SALES"].table), [(2, 2, 3.0), (1, 3, 1200.5)]
    )
    assert_rows_equal(
        warehouse.spark.read.parquet(warehouse.path("rejected_sales")).select("sold"),
        [("soon",)],
    )
