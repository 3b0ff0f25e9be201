"""Test that a folder's fingerprint reflects changes to its files. All file corruption here is simulated."""

import os

import pytest

from creditlake.sources.listing import compute_folder_fingerprint
from tests.support import to_local_path

FILE_MUTATIONS = {
    "added": lambda path: path.with_name("copy.parquet").write_bytes(path.read_bytes()),
    "renamed": lambda path: path.rename(path.with_name("other.parquet")),
    "truncated": lambda path: path.write_bytes(path.read_bytes()[:-1]),
    "emptied": lambda path: path.write_bytes(b""),
    "rewritten later": lambda path: os.utime(
        path, (path.stat().st_atime, path.stat().st_mtime + 1)
    ),
}


def test_fingerprint_changes_on_overwrite_but_not_on_read_or_failed_release(
    spark, lake
):
    numbers_df = lake.write("bronze/numbers", spark.range(4))
    original_fingerprint = compute_folder_fingerprint(spark, lake.path("bronze"))
    with pytest.raises(ValueError), lake.release() as release:
        release.write("bronze/numbers", numbers_df)
        raise ValueError("refused")
    assert (
        compute_folder_fingerprint(spark, lake.path("bronze")) == original_fingerprint
    )
    lake.write("bronze/numbers", numbers_df)
    assert (
        compute_folder_fingerprint(spark, lake.path("bronze")) != original_fingerprint
    )


@pytest.mark.parametrize("change", FILE_MUTATIONS)
def test_fingerprint_detects_single_file_change(spark, lake, change):
    lake.write("bronze/numbers", spark.range(4, numPartitions=2))
    original_fingerprint = compute_folder_fingerprint(spark, lake.path("bronze"))
    FILE_MUTATIONS[change](
        next(to_local_path(lake.path("bronze/numbers")).glob("part-*"))
    )
    assert (
        compute_folder_fingerprint(spark, lake.path("bronze")) != original_fingerprint
    )
