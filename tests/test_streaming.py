import math
import os

from crashlens.operators import descriptive, quality
from crashlens.sources.tables import read_reports
from crashlens.streaming import hourly, ingest
from crashlens.streaming.batches import read_batches, write_batch


def _parts(spark, data_root, tmp_path, files=4):
    raw = read_reports(spark, os.path.join(data_root, "sf0.001"))
    staged = str(tmp_path / "staged")
    raw.repartition(files).write.parquet(staged)
    names = sorted(n for n in os.listdir(staged) if n.endswith(".parquet"))
    return raw, staged, names


def _sorted(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def test_ingest_resumes_without_loss_or_repeats(spark, data_root, tmp_path):
    raw, staged, names = _parts(spark, data_root, tmp_path)
    source = tmp_path / "source"
    source.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for step in (names[:2], names[2:]):
        for n in step:
            os.link(os.path.join(staged, n), source / n)
        q = ingest.start_report_ingest(spark, str(source), raw.schema, out, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
    assert _sorted(ingest.read_clean(spark, out)) == _sorted(quality.clean_reports(raw))
    assert _sorted(ingest.read_quarantine(spark, out)) == _sorted(quality.quarantine_invalid_reports(raw))


def test_replayed_batch_is_written_once(spark, tmp_path):
    table = str(tmp_path / "t")
    frame = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    write_batch(frame, table, 0)
    write_batch(frame, table, 0)
    write_batch(frame, table, 1)
    assert read_batches(spark, table, "n int, s string").count() == 4


def test_unfinished_attempts_are_not_read(spark, tmp_path):
    table = tmp_path / "t"
    write_batch(spark.range(10).selectExpr("int(id) AS n"), str(table), 0)
    # Made up: an attempt that was cut off before it was committed, with a name that sorts first.
    spark.range(3).selectExpr("int(id) AS n").write.parquet(str(table / "batch_id=0" / "attempt=0"))
    spark.range(3).selectExpr("int(id) AS n").write.parquet(str(table / "batch_id=1" / "attempt=0"))
    for batch in (0, 1):
        os.remove(table / f"batch_id={batch}" / "attempt=0" / "_SUCCESS")
    assert read_batches(spark, str(table), "n int").count() == 10


def test_hourly_counts_survive_restart(spark, data_root, tmp_path):
    raw, staged, names = _parts(spark, data_root, tmp_path, files=3)
    source = tmp_path / "source"
    source.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for step in (names[:1], names[1:]):
        for n in step:
            os.link(os.path.join(staged, n), source / n)
        hourly.start_hourly_counts(spark, str(source), raw.schema, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = hourly.read_hourly_counts(spark, out)
    want = descriptive.hourly_counts(quality.clean_reports(raw))
    assert _sorted(got) == _sorted(want) and got.count() == 168
