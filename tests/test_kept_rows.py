"""Test how rows from countries that are not rebuilt are partitioned across tasks."""

from __future__ import annotations

import pyarrow.parquet as pq

from regiscale import jobs, session
from regiscale.sources.schemas import FACTS
from tests.example import REGION_IDS, ExampleBuilder
from tests.support import write_table


def test_retained_rows_of_one_region_are_sorted_across_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "COMPRESSED_BYTES_PER_TASK", 4096)
    example = ExampleBuilder()
    input_dir = example.write(tmp_path / "given")
    for part in range(16):
        rows = [
            (REGION_IDS["AA111_1"], example.ids["pop"], 5, None, year, part + year / 7)
            for year in range(300)
        ]
        write_table(
            tmp_path / f"given/{FACTS}.parquet/part-{part}.parquet", FACTS, rows
        )
    rebuilt_df = jobs.rebuild_countries(spark, input_dir, ["BB"], tmp_path)
    assert rebuilt_df.sparkSession is spark and rebuilt_df.count() == 16 * 300
    retained_files = (tmp_path / f"v1/{FACTS}.parquet/part=kept").rglob(
        "part-*.parquet"
    )
    assert max(pq.read_metadata(file).num_rows for file in retained_files) <= 600
