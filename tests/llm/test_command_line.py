"""Tests for listing and running the corpus jobs from the command line."""

import pyarrow.parquet as pq
import pytest

from creditlake.llm.__main__ import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert len(JOBS) == 10 and all(name in help_text for name in JOBS)


@pytest.mark.usefixtures("spark")
def test_job_writes_all_output_rows(sample_tables, tmp_path):
    main(
        [
            "tokenization_round_trip",
            "--tables",
            sample_tables,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    output_table, input_table = (
        pq.read_table(path)
        for path in (tmp_path / "result", f"{sample_tables}/documents.parquet")
    )
    assert sorted(output_table["doc_id"].to_pylist()) == sorted(
        input_table["doc_id"].to_pylist()
    )
