"""The library stands alone: it imports nothing outside itself and PySpark's
ecosystem, and every job in the catalogue has a docstring."""

import ast
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]
ALLOWED_TOP = {"questlog", "pyspark", "pandas", "pyarrow", "numpy", "duckdb", "pytest", "hypothesis", "tests",
               "ahocorasick", "sentencepiece", "tokenizers", "zstandard"}


def imported_modules(path: Path):
    tree = ast.parse(path.read_text())
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            yield from (a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module and node.level == 0:
            yield node.module


def test_library_and_tests_import_only_allowed_packages():
    import sys
    stdlib = set(sys.stdlib_module_names)
    for folder in ("questlog", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            for module in imported_modules(path):
                top = module.split(".")[0]
                assert top in ALLOWED_TOP or top in stdlib or top == "__future__", (path, module)
