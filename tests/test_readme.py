import re
from pathlib import Path


def test_readme_examples_run_successfully(spark, monkeypatch):
    monkeypatch.setattr("keystride.session.build_session", lambda: spark)
    examples = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    assert len(examples) == 2
    exec("\n".join(examples), {})
