"""Test that the README's example runs and its query list is complete."""

import re
import runpy
from pathlib import Path

from riskloom.queries import all_queries
from tests.loans import generate_csv_lines

README = (Path(__file__).resolve().parents[1] / "README.md").read_text(encoding="utf-8")


def test_python_example_runs(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "loans.csv").write_text("\n".join(generate_csv_lines(200)))
    [example] = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    (tmp_path / "example.py").write_text(example)
    assert (
        runpy.run_path(
            str(tmp_path / "example.py"), {"spark": spark, "home": tmp_path}
        )["scores"].count()
        == 202
    )


def test_every_query_is_listed():
    assert re.findall(r"^- `(\w+)`: ", README, re.MULTILINE) == list(all_queries())
