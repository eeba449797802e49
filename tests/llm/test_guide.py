import re
from pathlib import Path

from keystride import llm


def test_readme_example_runs(spark, monkeypatch):
    monkeypatch.setattr("keystride.session.build_session", lambda: spark)
    (example,) = re.findall(
        r"```python\n(.*?)```",
        Path(llm.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    exec(example, {})
