from __future__ import annotations

from tests.llm.support import stored
from tillhouse import __main__ as command_line
from tillhouse.llm.__main__ import JOBS


def test_corpus_job_saves_output(spark, corpus, out, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)

    command_line.main(["page_texts", corpus, "--save", out], JOBS)

    assert len(JOBS) == 14 and spark.read.parquet(out).count() == len(
        stored(corpus, "pages")
    )
