"""Tests for stored tables: atomic writes, idempotent retries, upserts and compaction."""

import re
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit, raise_error

from basketindex.sources.commit_log import FOLDED, FULL, UPSERT, Commit, CommitLog
from basketindex.sources.folders import Folder
from basketindex.sources.tables import Table, read_stored
from basketindex.sources.workspace import new_work_folder
from tests.support import assert_same_rows, make_df


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, "k string, v int", pairs)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "missing")).read()


def test_replace_preserves_previous_versions_and_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("kept")
    table = Table(spark, str(tmp_path)).replace(rows(("a", 1))).replace(rows(("b", 2)))
    assert_same_rows(Table(spark, str(tmp_path)).read(), [("b", 2)])
    assert_same_rows(table.read(version=1), [("a", 1)])
    assert table.superseded() == [table.location(1)]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_replace_supports_self_referencing_query(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "with space")).replace(rows(("a", 1)))
    assert_same_rows(
        table.replace(table.read().withColumn("w", lit(2))).read(), [("a", 1, 2)]
    )
    assert_same_rows(table.read(version=1), [("a", 1)])


def test_failed_and_uncommitted_writes_are_not_visible(
    spark, tmp_path, rows, stopped_before_commit
):
    table = Table(spark, str(tmp_path / "t")).replace(rows(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("v", raise_error("broken").cast("int")))
    with stopped_before_commit("t"):
        table.append(rows(("b", 2)), "second")
    assert_same_rows(table.read(), [("a", 1)])
    assert_same_rows(
        table.append(rows(("b", 2)), "second").read(), [("a", 1), ("b", 2)]
    )


def test_append_is_idempotent_per_label(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    for label in ("load.1", "load.2", "load.1"):
        table.append(rows(("a", 1)), label)
    assert table.read().count() == 2
    with pytest.raises(ValueError):
        table.append(rows(), "../elsewhere")


@pytest.mark.parametrize("compact_after", [2, 24])
def test_upsert_replaces_or_deletes_all_rows_for_key(
    spark, tmp_path, rows, compact_after
):
    table = Table(spark, str(tmp_path), key=["k"], compact_after=compact_after)
    table.replace(rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 1)))
    table.upsert(rows(("a", 3), ("b", None), ("c", None)), delete=col("v").isNull())
    table.upsert(rows(("c", 4), ("c", 4), ("e", 5)), "once")
    table.upsert(rows(("e", 6)))
    table.upsert(rows(("c", 9)), "once")
    expected = [("a", 3), ("c", 4), ("c", 4), ("d", 1), ("e", 6)]
    assert_same_rows(Table(spark, str(tmp_path), key=["k"]).read(), expected)
    assert bool(table.superseded()) == (compact_after == 2)


def test_read_stored_detects_key_and_layout(spark, tmp_path, rows):
    keyed_path = str(tmp_path / "keyed")
    parquet_path = str(tmp_path / "plain")
    Table(spark, keyed_path, key=["k"]).upsert(rows(("a", 1))).upsert(rows(("a", 2)))
    rows(("a", 2)).write.parquet(parquet_path)
    for path in (keyed_path, parquet_path):
        assert_same_rows(read_stored(spark, path), [("a", 2)])


def test_append_rejects_mismatched_table_key(spark, tmp_path, rows):
    Table(spark, str(tmp_path), key=["k"]).upsert(rows(("a", 1)))
    with pytest.raises(ValueError, match="has the key"):
        Table(spark, str(tmp_path)).append(rows(("a", 2)))


def test_keyed_table_can_be_created_empty(spark, tmp_path, rows):
    Table(spark, str(tmp_path), key=["k"]).upsert(rows())
    table = Table(spark, str(tmp_path), key=["k"])
    assert table.matching(rows(("a", 0))).collect() == []
    assert_same_rows(table.upsert(rows(("a", 1))).matching(rows(("a", 0))), [("a", 1)])


def test_direct_parquet_read_raises_instead_of_mixing_versions(spark, tmp_path, rows):
    Table(spark, str(tmp_path)).replace(rows(("a", 1))).replace(rows(("a", 2)))
    for recursive in (False, True):
        with pytest.raises(AnalysisException):
            spark.read.parquet(str(tmp_path), recursiveFileLookup=recursive)


@pytest.fixture
def large(spark, tmp_path):
    base_df = spark.range(400_000).selectExpr("string(id) AS k", "int(id) AS v")
    return Table(spark, str(tmp_path / "it's large"), key=["k"]).replace(base_df)


@pytest.mark.usefixtures("like_a_cluster")
def test_base_scan_uses_predicate_pushdown_and_avoids_shuffle(
    spark, large, rows, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "999"})
    large.upsert(rows(("7", -7), ("new", 1)))
    matched_df = large.matching(rows(("7", 0), ("8", 0), ("absent", 0)))
    assert_same_rows(matched_df, [("7", -7), ("8", 8)])
    for result_df in (large.read(), matched_df):
        result_df.explain()
        plan = capsys.readouterr().out
        join_scan_pattern = r"(?s).*(SortMergeJoin[^\n]*LeftAnti.*?)(FileScan[^\n]*)"
        plan_above_scan, scan_node = re.search(join_scan_pattern, plan).groups()
        assert "Exchange" not in plan_above_scan and "Bucketed: true" in scan_node
    assert re.search(r"PushedFilters: .*In\(key_slot", scan_node)
    assert not [
        table for table in spark.catalog.listTables() if "basketindex" in table.name
    ]


def test_small_upserts_are_compacted_without_rewriting_base(large, rows):
    for batch_id in range(50):
        changes_df = rows(
            (str(batch_id), None), ("counter", batch_id), (f"new-{batch_id}", 0)
        )
        large.upsert(changes_df, delete=col("v").isNull())
    commit_kinds = [commit.kind for commit in large.commits()]
    assert commit_kinds.count(FULL) == 1 and FOLDED in commit_kinds
    assert len(commit_kinds) - len(large.superseded()) <= large.compact_after
    totals_df = large.read().selectExpr("count(*)", "sum(v)")
    assert_same_rows(totals_df, [(400_001, sum(range(50, 400_000)) + 49)])


def test_file_listing_is_bounded_for_long_commit_history(spark, tmp_path, monkeypatch):
    log = CommitLog(Folder(spark, str(tmp_path)))
    listed_markers = []
    original_markers_in = Folder.markers_in

    def touch_local_file(_, name):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()

    def spy_markers_in(folder, name):
        listed_markers.extend(markers := original_markers_in(folder, name))
        return markers

    monkeypatch.setattr(Folder, "touch", touch_local_file)
    monkeypatch.setattr(Folder, "markers_in", spy_markers_in)
    log.add(Commit(1, 1, FULL, 8, "k", ""))
    for version in range(2, 12_000):
        log.add(
            Commit(
                version,
                2 if version == 11_990 else version,
                UPSERT,
                0,
                "k",
                f"b{version}",
            )
        )
    assert [commit.version for commit in log.live()] == [1, *range(11_990, 12_000)]
    assert (log.labelled("b77").version, log.labelled("b0")) == (77, None)
    assert len(listed_markers) < 1000


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_work_folder(spark, "job")
    second_path = new_work_folder(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_work_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "job")
