"""Test the archive mirror with fake providers that simulate failures and interrupted downloads."""

import io
from dataclasses import dataclass
from datetime import date
from hashlib import sha256

import pytest

from stationlake.plans.mirror import ArchiveMirror
from stationlake.sources import archive_provider
from stationlake.sources.archive_files import read_archive_files
from stationlake.sources.archive_provider import HttpIndexProvider
from tests.builders import collect_sorted_tuples

FIRST = date(2025, 2, 3)
SECOND = date(2025, 2, 10)


@dataclass
class FakeProvider:
    """Serve in-memory files by name. A ``|`` in the content simulates a connection reset."""

    files: dict[str, bytes]

    def listing(self, spark):
        return spark.createDataFrame(
            [(name,) for name in self.files], "file_name string"
        )

    def fetch(self, entry):
        chunk, failure_marker, _ = self.files[entry["file_name"]].partition(b"|")
        yield chunk
        if failure_marker:
            raise OSError("connection reset")


@pytest.fixture
def raw(tmp_path):
    return tmp_path / "raw files"


@pytest.fixture
def mirror(spark, raw, tmp_path):
    return ArchiveMirror(spark, str(raw), str(tmp_path / "manifest"))


def read_folder_contents(folder):
    return {
        file.name: file.read_bytes() for file in folder.rglob("*") if file.is_file()
    }


def test_commits_only_complete_downloads_of_new_or_changed_files(mirror, raw):
    mirror.run(
        FakeProvider({"same": b"1\n", "edited": b"2\n", "cut": b"3\n", "gone": b"4\n"}),
        FIRST,
    )
    original_stat = (raw / "same").stat()
    remote_files = {
        "same": b"1\n",
        "edited": b"5\n",
        "cut": b"6|\n",
        "empty": b"",
        "never": b"|",
    }
    manifest_df = mirror.run(FakeProvider(remote_files), SECOND)
    assert collect_sorted_tuples(
        manifest_df, "file_name", "action", "size_bytes", "sha256", "error"
    ) == [
        ("cut", "failed", 2, sha256(b"3\n").hexdigest(), "OSError: connection reset"),
        ("edited", "replaced", 2, sha256(b"5\n").hexdigest(), None),
        ("empty", "new", 0, sha256(b"").hexdigest(), None),
        ("never", "failed", None, None, "OSError: connection reset"),
        ("same", "unchanged", 2, sha256(b"1\n").hexdigest(), None),
    ]
    expected_files = {
        "same": b"1\n",
        "edited": b"5\n",
        "cut": b"3\n",
        "gone": b"4\n",
        "empty": b"",
    }
    assert read_folder_contents(raw) == expected_files
    assert (raw / "same").stat().st_mtime_ns == original_stat.st_mtime_ns


def test_files_with_unsafe_names_stay_in_raw_folder_and_are_ingested(
    spark, mirror, raw
):
    names = [
        "",
        ".",
        "..",
        "../out",
        "_incoming",
        "%5Fincoming",
        ".a",
        "a:b",
        "A",
        "a",
        "é *",
    ]
    mirror.run(FakeProvider({name: f"<{name}>\n".encode() for name in names}), FIRST)
    lines = collect_sorted_tuples(read_archive_files(spark, str(raw)), "line")
    assert lines == sorted((f"<{name}>",) for name in names)


def test_download_shorter_than_content_length_fails(monkeypatch):
    response = io.BytesIO(b"half")
    response.headers = {"Content-Length": "8"}
    monkeypatch.setattr(archive_provider, "urlopen", lambda url, timeout: response)
    with pytest.raises(OSError, match="4 of 8"):
        list(
            HttpIndexProvider("https://example.com/").fetch(
                {"url": "https://example.com/a.dly"}
            )
        )


def test_index_listing_ignores_cross_origin_links(spark, monkeypatch):
    response = io.BytesIO(
        b"""<a href="a%20b.dly"> <A HREF='/old/c.dly'> <a href="notes.txt">
        <a href="file:///private/d.dly"> <a href="//example.org/e.dly">"""
    )
    response.url = "https://example.com/all/"
    monkeypatch.setattr(archive_provider, "urlopen", lambda url, timeout: response)
    assert collect_sorted_tuples(HttpIndexProvider(response.url).listing(spark)) == [
        ("a b.dly", "https://example.com/all/a%20b.dly"),
        ("c.dly", "https://example.com/old/c.dly"),
    ]
