"""The command-line runner and the stream preview sink."""

from __future__ import annotations

import os

from loglens.__main__ import main
from loglens.sources.tables import stream_table
from loglens.streaming.core import preview_stream


def test_list_names_every_job(capsys):
    main(["list"])
    out = capsys.readouterr().out.splitlines()
    assert len(out) >= 80 and out[0].startswith("cdn_line_fields: ")


def test_run_writes_a_job_result(spark, sf0001, scratch):
    target = os.path.join(scratch, "top")
    main(["run", "cdn_top_ips", sf0001, "--out", target])
    assert 0 < spark.read.parquet(target).count() <= 10


def test_preview_stream_prints_batches(spark, sf0001, scratch, capfd):
    query = preview_stream(stream_table(spark, sf0001, "people_lines"), os.path.join(scratch, "ck"), n=3)
    assert query.lastProgress["numInputRows"] > 0
