"""Task sizes follow the input."""

from goldvein.schemas import SOURCE_SCHEMAS
from goldvein.session import BYTES_A_PARTITION, INITIAL_PARTITIONS, MOST_PARTITIONS, fit_tasks
from goldvein.sources.extracts import extract_paths, read_sources, stored_bytes


def test_shuffles_begin_with_partitions_in_proportion_to_the_input(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5m")
    for size, partitions in ((300, 300), (100, 300), (3_000, 3_000), (10**9, MOST_PARTITIONS)):
        fit_tasks(session, size * BYTES_A_PARTITION)
        assert int(session.conf.get(INITIAL_PARTITIONS)) == partitions
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "5m"


def test_reading_the_extracts_fits_the_tasks_to_them(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    for name, schema in SOURCE_SCHEMAS.items():
        session.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr("goldvein.session.BYTES_A_PARTITION", 10)
    read_sources(session, str(tmp_path), verify=False)
    assert int(session.conf.get(INITIAL_PARTITIONS)) == stored_bytes(session, extract_paths(str(tmp_path)).values()) // 10
