"""Helpers for injecting write failures and checking which files a job has written."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from blotter.sources.batches import BatchTable


@contextmanager
def stopped_at(table: BatchTable):
    """Inject a failure just before any write to `table` and assert that the enclosed job fails with it."""
    original_write = BatchTable.write

    def write_or_fail(self, batch_id, df):
        if self.path == table.path:
            raise InterruptedError("stopped by the test")
        return original_write(self, batch_id, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(BatchTable, "write", write_or_fail)
        yield


def list_data_files(directory: Path | str) -> set[Path]:
    """Recursively list the Parquet part files in a directory. Every write produces new file names."""
    return set(Path(directory).rglob("part-*.parquet"))
