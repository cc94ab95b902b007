import pytest

from goalcast import cli
from goalcast.llm.jobs import JOBS
from goalcast.sources import versions
from goalcast.sources.tables import table_path
from tests.llm.corpora import random_text, write_corpus


@pytest.mark.parametrize("job", JOBS)
def test_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"], JOBS)
    assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


def test_chained_jobs_run_end_to_end(spark, tmp_path):
    def run_job(job: str, table: str, *args: str) -> str:
        cli.main([job, "--output", str(tmp_path / job), *args], JOBS)
        return table_path(versions.get_latest(spark, str(tmp_path / job)).folder, table)

    # The texts and the email address are synthetic.
    texts = [
        random_text(50, 1),
        f"{random_text(50, 2)} a@example.com",
        f"{random_text(50, 3)} {random_text(12, 4)}",
        "too short",
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(doc_id, text, "xx") for doc_id, text in enumerate(texts)],
        benchmark=[(1, random_text(12, 4))],
        conversations=[(1, 0, "user", "hello")],
    )
    job_args = {
        "decontaminate": [
            "--benchmark",
            table_path(corpus_dir, "benchmark"),
            "--spans-only",
        ]
    }
    docs_path = table_path(corpus_dir, "documents")
    for job in (
        "identify-languages",
        "filter-quality",
        "scan-licenses",
        "decontaminate",
        "redact",
        "shard",
    ):
        docs_path = run_job(
            job, "documents", "--documents", docs_path, *job_args.get(job, [])
        )
    output_rows = spark.read.parquet(docs_path).orderBy("doc_id").collect()
    assert [row.text for row in output_rows] == [
        random_text(50, 1),
        f"{random_text(50, 2)} [EMAIL]",
        f"{random_text(50, 3)} ",
    ]
    (sequence,) = spark.read.parquet(
        run_job("pack", "sequences", "--documents", docs_path)
    ).collect()
    assert sorted(sequence.doc_ids) == [0, 1, 2]
    chats_path = run_job(
        "format-chats",
        "conversations",
        "--conversations",
        table_path(corpus_dir, "conversations"),
    )
    assert spark.read.parquet(chats_path).first().n_tokens == 6
