"""Files that arrive between two runs of the stream load exactly once. File contents are made up for the test."""

import datetime as dt

from apura.streaming.live import LISTING_SCHEMA, stream_raw_load


def test_a_restarted_load_continues_after_the_last_batch(spark, tmp_path):
    landed = f"{tmp_path}/in"

    def arrive(name, body):
        row = (name, dt.datetime(2022, 10, 2), len(body), bytearray(body))
        spark.createDataFrame([row], LISTING_SCHEMA).write.mode("append").parquet(f"{landed}/landed_files.parquet")

    def load():
        stream = spark.readStream.schema(LISTING_SCHEMA).parquet(f"{landed}/landed_files.parquet")
        rows = stream_raw_load(stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint", f"{tmp_path}/held")
        return sorted(r.qt_votos for r in rows.collect())

    arrive("a.csv", b"SG_UF;NM_MUNICIPIO;QT_VOTOS\nSP;X;1\nABC;X;2\n")
    assert load() == [1]
    arrive("b.csv", b"SG_UF;NM_MUNICIPIO;QT_VOTOS\nSP;X;3\n")
    arrive("c.csv", b"unknown;header\n1;2\n")
    assert load() == [1, 3]
    assert load() == [1, 3]
    assert [r.raw_text for r in spark.read.parquet(f"{tmp_path}/held").collect()] == ["ABC;X;2"]
