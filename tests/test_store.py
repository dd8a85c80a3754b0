import random
import tempfile

import pytest

from dealmill.concurrency import run_concurrently
from dealmill.sources.folders import Folder
from dealmill.sources.plain_store import PlainStore
from dealmill.sources.scratch import (
    frees_scratch,
    pin,
    scratch_path,
    scratch_scope,
    unpin,
)
from dealmill.sources.store import TableStore
from dealmill.streaming.upserts import MAX_PARTS, append_or_upsert
from tests.support import assert_same_rows, make_df, values


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "with space"))


def test_publish_is_atomic_and_old_releases_remain_readable(spark, store):
    old_release = store.publish(
        {"a": store.write("a", spark.range(1)), "b": store.write("b", spark.range(1))}
    )
    pending_tables = {name: store.write(name, spark.range(2)) for name in "ab"}
    assert [table.count() for table in store.latest().values()] == [1, 1]
    assert len(store.unused_folders()) == 2

    store.publish(pending_tables)
    assert [
        table.count() for table in TableStore(spark, store.location).latest().values()
    ] == [2, 2]
    assert old_release["a"].count() == 1
    assert store.unused_folders() == [
        store.folder.resolve(old_release.tables[name].parts[0].folder) for name in "ab"
    ]
    assert store.unused_folders(keep=[old_release]) == []


def test_publish_from_stale_release_raises(store):
    base_release = store.latest()
    store.publish({}, {"by": "first"}, after=base_release)
    with pytest.raises(FileExistsError):
        store.publish({}, {"by": "second"}, after=base_release)
    assert store.latest().notes == {"by": "first"}


def test_latest_returns_most_recent_release(store):
    for version in range(1, 12):
        store.publish({}, {"number": version})
        assert store.latest().notes == {"number": version}


def test_upserts_keep_latest_row_per_key_within_max_parts(spark, store):
    rng = random.Random(5)
    schema = "key bigint, value bigint"
    expected = {key: rng.getrandbits(60) for key in range(50_000)}
    base_table = store.write("t", make_df(spark, schema, expected.items()))
    release = store.publish({"t": base_table})
    for batch_id in range(MAX_PARTS + 3):
        changes = {key: batch_id for key in rng.sample([None, -1, *range(8)], 3)}
        expected |= changes
        changes_table = store.write(
            "t", make_df(spark, schema, changes.items()).coalesce(1)
        )
        release = store.publish(
            {"t": append_or_upsert(release, "t", changes_table, ["key"])}
        )
        assert len(release.tables["t"].parts) <= MAX_PARTS
    assert_same_rows(values(release["t"]), expected.items())
    assert release.tables["t"].parts[0] == base_table.parts[0]


def test_plain_store_keeps_only_current_rows_in_table_folder_and_archives_old_version(
    spark, tmp_path
):
    store = PlainStore(spark, str(tmp_path))
    old_release = store.publish({"t": store.write("t", spark.range(5))})
    store.replace("t", spark.range(2))
    assert values(
        spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_path}/t"), "id"
    ) == [0, 1]
    assert old_release["t"].count() == 5
    assert store.unused_folders() == [
        store.folder.resolve(old_release.tables["t"].parts[0].folder)
    ]


def test_plain_store_recovers_interrupted_publish_and_does_not_overwrite_unmanaged_folders(
    spark, tmp_path
):
    store = PlainStore(spark, str(tmp_path))
    store.replace("t", spark.range(5))
    TableStore.publish(store, {"t": store.write("t", spark.range(2))})
    assert store.latest()["t"].count() == 2
    store.publish({})
    assert spark.read.parquet(f"{tmp_path}/t").count() == 2

    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        store.replace("theirs", spark.range(1))


def test_pin_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Folder(
        spark, spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    ).location
    assert scratch_path(spark, "x").startswith(checkpoint_dir)
    assert values(pin(spark.range(3)), "id") == [0, 1, 2]


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = pin(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: pin(spark.range(3)))
        file = Folder(spark, scoped_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()
    assert unscoped_df.count() == 3


def test_frees_scratch_retains_only_result_until_unpinned(spark):
    @frees_scratch
    def double_ids(session, count):
        return pin(pin(session.range(count)).selectExpr("2 * id AS id"))

    with scratch_scope(spark):
        scope_dir = Folder(spark, scratch_path(spark, "x")).child("..")
        initial_entries = scope_dir.child("..").names()
        result = double_ids(spark, count=2)
        assert values(result, "id") == [0, 2]
        assert (
            len(scope_dir.names()) == 1
            and scope_dir.child("..").names() == initial_entries
        )
        unpin(result)
        assert scope_dir.names() == []
