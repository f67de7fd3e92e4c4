"""Helpers for injecting failures into a job and checking which files it changed."""

from contextlib import contextmanager
from pathlib import Path

import pytest


class SimulatedClusterFailure(Exception):
    """Raised to simulate a cluster failure."""


@contextmanager
def stopped_at(owner, name, when=lambda *args: True, expected=SimulatedClusterFailure):
    """Patch `owner.name` to fail if its positional arguments satisfy `when`, and assert the block raises `expected`."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise SimulatedClusterFailure("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        expected, match="stopped on purpose"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def list_data_files(folder):
    """Return the relative paths of all data files under a folder. Every write produces new file names."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}
