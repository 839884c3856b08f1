"""The queries' results stated plainly in DuckDB SQL, with no regard for scale. The tests compare the two.

A file is named for what it computes. In it, ``{name}`` stands for the result of another file, and
``{name input=other}`` for that result with ``$input`` bound to a third file's.
"""

import re
from importlib import resources
from string import Template

_FOLDER = resources.files(__name__)
_PLACEHOLDER = re.compile(r"\{([a-z_][a-z_= ]*)\}")


def has_statement(name: str) -> bool:
    return _FOLDER.joinpath(f"{name}.sql").is_file()


def render_statement(name: str) -> str:
    """One self-contained statement over views named like the input tables. It expects the time zone UTC."""
    steps: dict[str, str] = {}

    def include(step: str, *bindings: str) -> str:
        if step not in steps:
            inputs = {
                key: f"{{{other}}}"
                for key, other in (binding.split("=") for binding in bindings)
            }
            text = Template(
                _FOLDER.joinpath(f"{step}.sql").read_text()
            ).safe_substitute(inputs)
            steps[step] = _PLACEHOLDER.sub(
                lambda match: include(*match[1].split()), text
            )
        return step

    include(name)
    definitions = ",\n".join(
        f"{step} AS MATERIALIZED (\n{text})" for step, text in steps.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
