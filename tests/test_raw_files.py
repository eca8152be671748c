"""Runs from raw export files against runs from prepared tables."""

import gzip
import re
from collections import Counter, defaultdict

import pytest

from linkloom.plans import documents, run
from linkloom.plans.inputs import WikiRun
from linkloom.plans.rawfiles import RawFileRun, RawFiles
from linkloom.sources.siteinfo import read_namespace_properties
from tests import brute
from tests.conftest import data_dir


def write_export(d, folder):
    """The tables of ``d`` as XML, SQL, JSON and view files."""
    for name in ("dump", "pagelinks", "redirect", "siteinfo", "views"):
        (folder / name).mkdir()
    files = defaultdict(list)
    for r in sorted(brute.rows(d, "dump_pages"), key=lambda r: r["rec_id"]):
        files[f"dump/{r['dump_file']}"].append(r["xml"])
    for r in brute.rows(d, "view_log"):
        name = f"pageviews-{r['file_hour']:%Y%m%d-%H%M%S}-{r['loaded_at']:%d%H%M%S%f}"
        files[f"views/{name}"].append(r["line"] + "\n")
    for r in sorted(brute.rows(d, "redirect_sql"), key=lambda r: r["line_no"]):
        files["redirect/redirect.sql"].append(r["line"] + "\n")
    for r in brute.rows(d, "pagelinks"):
        title = "NULL" if r["pl_title"] is None else "'" + re.sub(r"""(['"\\])""", r"\\\1", r["pl_title"]) + "'"
        number = ["NULL" if r[c] is None else str(r[c]) for c in ("pl_from", "pl_namespace")]
        files["pagelinks/links.sql"].append(f"INSERT INTO `pagelinks` VALUES ({','.join(number)},{title});\n")
    files["siteinfo/info.json"] = [max(brute.rows(d, "siteinfo"), key=lambda r: r["fetched_at"])["body"]]
    for name, parts in files.items():
        (folder / name).write_text("".join(parts), encoding="utf-8")
    for plain in (folder / "redirect").iterdir():  # compressed files are read as they are
        gzip.open(f"{plain}.gz", "wt", encoding="utf-8").write(plain.read_text(encoding="utf-8"))
        plain.unlink()
    (folder / "revisions.parquet").symlink_to(f"{d}/revisions.parquet")


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_documents_from_files_equal_those_from_tables(spark, tmp_path, dataset):
    d = data_dir(dataset)
    write_export(d, tmp_path)
    run.run_job(spark, "documents-from-files", str(tmp_path), str(tmp_path / "out"))
    for part, rows in [("documents", documents.search_documents), ("rejects", documents.search_document_rejects)]:
        got = spark.read.parquet(str(tmp_path / "out" / part))
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, rows(spark, d).collect()))
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() > 0
    files, tables = RawFileRun(spark, RawFiles.in_folder(str(tmp_path))), WikiRun(spark, d)
    assert files.table("view_log").where("file_hour IS NULL OR loaded_at IS NULL").isEmpty()
    for name, columns in [("view_log", ["file_hour", "line"]), ("pagelinks", ["pl_from", "pl_namespace", "pl_title"])]:
        assert Counter(map(tuple, files.table(name).select(columns).collect())) == Counter(
            map(tuple, tables.table(name).select(columns).collect()))


def test_namespace_properties(spark, tmp_path):
    (tmp_path / "names").write_text("0=\n 4 =Project\nno name\nx=y\n14=a=b\n")
    assert sorted(map(tuple, read_namespace_properties(spark, str(tmp_path / "names")).collect())) == [
        (0, ""), (4, "Project"), (14, "a=b")]
