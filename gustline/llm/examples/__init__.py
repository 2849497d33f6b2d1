"""Small hand-labelled training datasets. All texts and sites are synthetic.

Examples in each file are separated by a blank line. Each line starts with ``+`` (content) or
``-`` (non-content), followed by a space.
"""

from importlib.resources import files


def load_labelled_examples(name: str) -> list[list[tuple[bool, str]]]:
    """Load a file's examples, each as a list of ``(is_content, line)`` pairs."""
    examples = (
        files(__package__).joinpath(name).read_text("utf-8").strip().split("\n\n")
    )
    return [
        [(line[0] == "+", line[2:]) for line in example.split("\n")]
        for example in examples
    ]
