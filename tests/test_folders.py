"""Test listing and watching folders, including on storage accessible only through Hadoop."""

import os
from pathlib import Path

import pytest

from geospend.jobs.master import build_master
from geospend.schemas import TRANSACTION_KEY
from geospend.sources import files, folders
from geospend.sources.arrivals import FileArrivalStreamReader, watch_folder
from geospend.sources.large_csv import read_large_csv
from tests.builders import action, csv_text, collect_sorted, write_zip

FILE_NAMES = [".x.zip", "_old/x.zip", "_x.zip", "a=1/b/c/50% +[1]{a,b}.zip", "x.zip"]


@pytest.fixture
def mounted(spark, tmp_path):
    """Yield a ViewFS URI with two mount points: ``in`` (ZIP archives) and ``out`` (empty)."""
    for name in FILE_NAMES:
        write_zip(tmp_path / "in" / name, {"data.csv": csv_text(action(key=name))})
    (tmp_path / "in" / "empty.zip").touch()
    (tmp_path / "out").mkdir()
    host = tmp_path.name.replace("_", "")
    links = {
        f"fs.viewfs.mounttable.{host}.link./data/{name}": name for name in ("in", "out")
    }
    for conf_key, name in links.items():
        spark.conf.set(conf_key, (tmp_path / name).as_uri())
    yield f"viewfs://{host}/data"
    for conf_key in links:
        spark.conf.unset(conf_key)


def test_distributed_recursive_listing_finds_all_files(spark, mounted):
    listing_df = folders.list_files(spark, mounted, ".zip", entries_per_step=1)
    assert collect_sorted(listing_df, "path") == sorted(
        (f"in/{name}",) for name in [*FILE_NAMES, "empty.zip"]
    )
    assert set(collect_sorted(listing_df, "direct")) == {(True,)}
    assert folders.list_files(spark, f"{mounted}/in/missing").isEmpty()


def test_build_master_reads_and_writes_mounted_storage(spark, mounted):
    master_df = build_master(spark, f"{mounted}/in", f"{mounted}/out/master")
    assert collect_sorted(master_df, TRANSACTION_KEY) == list(zip(FILE_NAMES))
    assert folders.resolve_executor_uri(spark, f"{mounted}/out/new/file").startswith(
        "file:"
    )


def test_hadoop_only_storage_supports_batch_reads_but_not_streaming(
    spark, mounted, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "resolved", files.qualified)
    master_df = build_master(spark, f"{mounted}/in", f"{tmp_path}/master")
    assert collect_sorted(master_df, TRANSACTION_KEY) == list(zip(FILE_NAMES))
    (tmp_path / "out" / "list.csv").write_text('a,b\n1,"x\ny"')
    assert collect_sorted(read_large_csv(spark, f"{mounted}/out")) == [("1", "x\ny")]
    with pytest.raises(ValueError, match="tasks cannot open viewfs:"):
        watch_folder(spark, f"{mounted}/in", ".zip")


def test_stream_emits_new_files_once_and_detects_backdated_files(tmp_path):
    def create_file(name: str, mtime: int) -> None:
        Path(tmp_path, name).parent.mkdir(exist_ok=True)
        Path(tmp_path, name).touch()
        os.utime(tmp_path / name, (mtime, mtime))

    def make_reader() -> FileArrivalStreamReader:
        return FileArrivalStreamReader(f"file:{tmp_path}", ".zip", tasks=2)

    def read_next_batch() -> list[str]:
        offsets.append(make_reader().latestOffset())
        batches = (
            x
            for partition in make_reader().partitions(*offsets[-2:])
            for x in make_reader().read(partition)
        )
        return sorted(path for batch in batches for path in batch["path"].to_pylist())

    offsets = [make_reader().initialOffset()]
    assert read_next_batch() == []
    create_file("a.zip", 10)
    create_file("_sub/b.zip", 20)
    assert read_next_batch() == ["_sub/b.zip", "a.zip"]
    create_file("c.zip.part", 30)
    assert (read_next_batch(), offsets[-1]) == ([], offsets[-2])
    create_file("_sub/d.zip", 30)
    assert read_next_batch() == ["_sub/d.zip"]
    create_file("copied.zip", 5)
    assert "copied.zip" in read_next_batch()
    create_file("e.zip", 40)
    assert read_next_batch() == ["e.zip"]
