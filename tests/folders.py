"""Folders of the test tables, below the one that ``TEST_DATA_DIR`` names."""

from __future__ import annotations

import os


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def roots(*names: str) -> list[str]:
    base = data_dir()
    return [os.path.join(base, n) for n in names if os.path.isdir(os.path.join(base, n))]
