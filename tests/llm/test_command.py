import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from farelake.llm.__main__ import JOBS, main
from tests.llm.corpus import read_sample_rows


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_full_result_and_fails_if_output_exists(
    spark, sample_export, tmp_path
):
    command = ["chat_texts", sample_export, str(tmp_path / "chats")]
    main(command)
    with pytest.raises(AnalysisException):
        main(command)
    written_ids = pq.read_table(tmp_path / "chats")["conv_id"].to_pylist()
    expected_ids = {
        row["conv_id"] for row in read_sample_rows(sample_export, "conversations")
    }
    assert sorted(written_ids) == sorted(expected_ids)


def test_writes_archives_to_archive_path(spark, sample_export, tmp_path):
    index_dir = tmp_path / "index"
    archive_dir = tmp_path / "archives"
    main(
        [
            "archived_pages",
            sample_export,
            str(index_dir),
            "--archive-path",
            str(archive_dir),
        ]
    )
    assert list(archive_dir.glob("*.warc.gz"))
    assert pq.read_table(index_dir).num_rows == len(
        read_sample_rows(sample_export, "pages")
    )
