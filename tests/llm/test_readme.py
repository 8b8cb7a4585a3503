import re
from importlib.resources import files


def test_readme_examples_run(spark):
    readme = (files("tablewright.llm") / "README.md").read_text()
    exec("\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)), {})
