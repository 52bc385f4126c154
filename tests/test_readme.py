"""Check that the README lists every job and that its self-contained examples run."""

import re
from pathlib import Path

import pytest

from modelframe.jobs.listing import all_jobs

README = (Path(__file__).parents[1] / "README.md").read_text()
EXAMPLES = [
    code
    for code in re.findall(r"```python\n(.*?)```", README, re.S)
    if "result =" in code
]


@pytest.mark.parametrize(
    ("code", "expected"),
    list(
        zip(
            EXAMPLES,
            ["Content of the email 7 ", '{"email":"ana@example.com"}'],
            strict=True,
        )
    ),
    ids=["search", "extraction"],
)
def test_example(spark, tmp_path, code, expected):
    namespace = {"spark": spark, "folder": str(tmp_path)}
    exec(code, namespace)
    assert expected in str(namespace["result"].collect())


def test_every_job_is_listed():
    assert re.findall(r"^- `(\w+)`: ", README, re.M) == list(all_jobs())
