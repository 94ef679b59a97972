"""Artifacts: each DAG's frame stored at its keyed path and read back with types intact."""

from __future__ import annotations

from pyspark.sql import functions as F

from tollgate.plans import artifacts as A
from tollgate.sources.tables import load


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_parquet_artifacts_round_trip(spark, sf001, tmp_path):
    runs = load(spark, sf001, "dag_runs")
    back = A.artifact_parquet_roundtrip(spark, sf001, str(tmp_path / "a"))
    assert back.schema.fields[1:] == runs.schema.fields
    assert _rows(back.drop("artifact_path")) == _rows(runs)
    wrong = back.filter(F.col("artifact_path") != F.concat(F.col("dag_id"), F.lit("/runs_summary/manual__export/runs.parquet")))
    assert wrong.count() == 0


def test_json_artifacts_round_trip(spark, sf001, tmp_path):
    runs = load(spark, sf001, "dag_runs")
    back = A.artifact_json_roundtrip(spark, sf001, str(tmp_path / "j"))
    assert [f.dataType for f in back.schema.fields[1:]] == [f.dataType for f in runs.schema.fields]
    assert _rows(back.drop("artifact_path")) == _rows(runs)


def test_listing_sees_marker_hidden_and_empty_files(spark, tmp_path):
    from tollgate.sources.listing import list_objects

    # a small tree made up for the test
    files = {"a.txt": b"abc", "_SUCCESS": b"", ".hidden": b"x", "d/e/f.bin": b"1234", "d/_tmp": b"", "g/h": b"hh"}
    for rel, body in files.items():
        p = tmp_path / "root" / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(body)
    (tmp_path / "root" / "empty_dir").mkdir()
    roots = spark.createDataFrame([(str(tmp_path / "root"),)], "root STRING")
    got = {r.path: r.size for r in list_objects(roots).collect()}
    assert got == {k: len(v) for k, v in files.items()}


def test_every_part_of_an_artifact_is_written(spark, sf001, tmp_path):
    """The write spans several partitions here, and each of them must run."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    runs = load(spark, sf001, "dag_runs")
    try:
        spark.conf.set(setting, "false")
        for name, job in (("p", A.artifact_parquet_roundtrip), ("j", A.artifact_json_roundtrip)):
            assert job(spark, sf001, str(tmp_path / name)).count() == runs.count()
    finally:
        spark.conf.set(setting, "true")
