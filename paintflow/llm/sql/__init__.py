"""Brute-force DuckDB SQL reference implementations of some corpus queries, used in tests."""

from pathlib import Path


def load_statement(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")
