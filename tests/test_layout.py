"""Check that dependencies between packages follow the layer order."""

import ast
from pathlib import Path

import spendlens

LAYERS = """schema session functions storage operators models sources jobs streaming plans pages cli
    llm"""


def test_packages_only_import_from_lower_layers():
    layers = LAYERS.split()
    root = Path(spendlens.__file__).parent
    for path in [*root.glob("[!_]*.py"), *root.glob("*/*.py")]:
        current_layer = path.relative_to(root).parts[0].removesuffix(".py")
        for node in ast.walk(ast.parse(path.read_text(encoding="utf-8"))):
            if isinstance(node, ast.ImportFrom) and node.module.startswith(
                "spendlens."
            ):
                assert layers.index(node.module.split(".")[1]) <= layers.index(
                    current_layer
                ), path
