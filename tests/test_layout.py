"""The library stands alone: it imports nothing outside its own package and the standard stack."""

import ast
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent
ALLOWED = {"keyhaul", "pyspark", "pandas", "numpy", "pyarrow", "duckdb", "pytest", "hypothesis", "regex", "xxhash",
           "tiktoken", "tokenizers", *sys.stdlib_module_names}


def imported_roots(path: Path) -> set[str]:
    roots = set()
    for node in ast.walk(ast.parse(path.read_text())):
        if isinstance(node, ast.Import):
            roots |= {alias.name.split(".")[0] for alias in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module and node.level == 0:
            roots.add(node.module.split(".")[0])
    return roots


def test_library_and_tests_import_only_known_packages():
    for folder in ("keyhaul", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            unknown = imported_roots(path) - ALLOWED
            assert not unknown, f"{path.relative_to(ROOT)} imports {sorted(unknown)}"
