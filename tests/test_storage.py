from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scoreloom.schemas import LONG, TEXT, build_schema
from scoreloom.sources import versions
from scoreloom.sources.keyed_table import KeyedTable, id_range_index
from scoreloom.sources.storage import create_work_folder
from scoreloom.sources.tables import split_by_range
from tests.support import assert_same_rows, make_df, rows


def test_work_folders_are_created_under_checkpoint_dir(spark):
    first = create_work_folder(spark, "job")
    second = create_work_folder(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_work_folder(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_local_work_folder_is_not_reused_as_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    settings = {}
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    conf = SimpleNamespace(get=settings.get, set=settings.__setitem__)
    session = SimpleNamespace(conf=conf, sparkContext=context)
    first, second = (Path(create_work_folder(session, "job")).parent for _ in range(2))
    assert first == second and first.parent == tmp_path


def test_republish_replaces_output_without_deleting_files(spark, tmp_path):
    location = str(tmp_path)
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileNotFoundError):
        versions.get_current_folder(spark, location)
    first_df = versions.publish_table(spark.range(3), location)
    versions.publish_table(spark.range(1), location)
    assert rows(versions.read_published(spark, location, first_df.schema)) == [(0,)]
    assert first_df.count() == 3 and (tmp_path / "notes.txt").exists()
    with versions.publish(spark, location) as pending_folder:
        Path(pending_folder).mkdir()
        (superseded_folder,) = versions.list_superseded_folders(spark, location)
    assert spark.read.parquet(superseded_folder).count() == 3


def test_second_concurrent_writer_to_commit_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), versions.publish(spark, str(tmp_path)):
        with versions.publish(spark, str(tmp_path)) as committed_folder:
            Path(committed_folder).mkdir()
    assert versions.list_published_folders(spark, str(tmp_path)) == [committed_folder]


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    schema = build_schema(id=LONG, value=TEXT)
    return KeyedTable(
        spark, str(tmp_path), schema, ["id"], id_range_index("id", 2), buckets=3
    )


def test_keyed_table_matches_dict_semantics(spark, table):
    expected = {}
    assert table.read().isEmpty()
    for step in range(7):
        updates, deleted = {step: str(step), step // 2: None}, [step - 1, step]
        deletes_df = make_df(spark, "id long", [(key,) for key in deleted])
        table.upsert(
            make_df(spark, "id long, value string", updates.items()), delete=deletes_df
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted
        } | updates
        assert_same_rows(table.read(), expected.items())
        matched_df = table.read_matching(make_df(spark, "id long", [(0,), (2,), (2,)]))
        assert_same_rows(
            matched_df, [item for item in expected.items() if item[0] in (0, 2)]
        )
        assert len(versions.list_published_folders(spark, table.location)) <= 3


def test_sparse_keys_read_and_rewrite_only_matching_buckets(spark, tmp_path):
    schema = build_schema(id=LONG, value=TEXT)
    location = str(tmp_path)
    table = KeyedTable(spark, location, schema, ["id"], id_range_index("id", 100))
    table.upsert(spark.range(1000).withColumn("value", F.lit("old")))
    before = set(versions.list_published_folders(spark, location))
    updates_df = make_df(spark, "id long, value string", [(0, "new"), (999, "new")])
    assert len(table.read_matching(updates_df.select("id")).inputFiles()) == 2

    # Temporarily corrupt the other buckets so the upsert fails if it reads any of them.
    backups = {
        path: path.read_bytes() for path in tmp_path.glob("v*/*=[1-8]/*.parquet")
    }
    for path in backups:
        path.write_bytes(b"spoiled")
    table.upsert(updates_df)
    for path, content in backups.items():
        path.write_bytes(content)

    after = set(versions.list_published_folders(spark, location))
    assert len(backups) == len(before & after) == 8
    assert set(versions.list_superseded_folders(spark, location)) == before - after
    assert_same_rows(table.read().groupBy("value").count(), [("old", 998), ("new", 2)])


def test_keyed_table_rejects_unbucketed_layout(spark, tmp_path):
    stored_df = versions.publish_table(spark.range(3), str(tmp_path))
    with pytest.raises(ValueError, match="without key buckets"):
        KeyedTable(
            spark, str(tmp_path), stored_df.schema, ["id"], id_range_index("id", 2)
        )


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(make_df(spark, "id long, value string", [(1, "old")]))
    failing_expr = F.when(F.col("id") < 99, "new").otherwise(F.raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(spark.range(100).withColumn("value", failing_expr))
    assert rows(table.read()) == [(1, "old")]
    assert len(list(Path(table.location).glob("v*"))) == 1


def test_skewed_partial_key_lookup_spans_multiple_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    schema = build_schema(run=LONG, id=LONG)
    skewed_table = KeyedTable(spark, str(tmp_path), schema, schema.names, F.col("run"))
    skewed_table.upsert(spark.range(800_001).withColumn("run", F.least("id", F.lit(1))))
    matched_df = skewed_table.read_matching(make_df(spark, "run long", [(1,)]))
    partition_sizes = [
        size for _, size in rows(matched_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 800_000 and max(partition_sizes) < 400_000


@pytest.mark.parametrize("ids", [[], [5], [1, 2, 3, 4], [-(2**63), 0, 2**63 - 1]])
def test_split_by_range_returns_each_row_exactly_once(spark, ids):
    splits = split_by_range(make_df(spark, "id long", [(i,) for i in ids]), "id", 3)
    assert [i for split_df in splits for (i,) in rows(split_df)] == ids
