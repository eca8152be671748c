"""Runs that start from the raw files of a wiki export instead of prepared tables."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.inputs import WikiRun
from linkloom.sources import dump, siteinfo, sqldump, viewlog


@dataclass
class RawFiles:
    """Where each input lies: a file, a folder, or a pattern; ``revisions`` is a Parquet table."""

    dump_pages: str
    pagelinks: str
    redirect_sql: str
    siteinfo: str
    view_log: str
    revisions: str

    @classmethod
    def in_folder(cls, folder: str) -> RawFiles:
        """Files below ``dump``, ``pagelinks``, ``redirect``, ``siteinfo`` and ``views``, and ``revisions.parquet``."""
        names = ("dump", "pagelinks", "redirect", "siteinfo", "views", "revisions.parquet")
        return cls(*[f"{folder.rstrip('/')}/{name}" for name in names])


class RawFileRun(WikiRun):
    """The relations of a run, read from XML, SQL, JSON and view files. Compressed files are read as they are."""

    def __init__(self, spark: SparkSession, files: RawFiles, damping: float = 0.85, iterations: int = 10):
        super().__init__(spark, "", damping, iterations)
        self.files = files

    def path(self, name: str) -> str:
        return asdict(self.files)[name]

    def table(self, name: str) -> DataFrame:
        path = self.path(name)
        if name == "dump_pages":
            return dump.read_dump_records(self.spark, path)
        if name == "pagelinks":
            return sqldump.parse_sql_inserts(sqldump.read_sql_lines(self.spark, path), "pagelinks", sqldump.PAGELINKS_COLUMNS)
        if name == "redirect_sql":
            return sqldump.read_sql_lines(self.spark, path)
        if name == "siteinfo":
            return siteinfo.read_siteinfo_files(self.spark, path)
        if name == "view_log":
            return viewlog.read_view_files(self.spark, path)
        return self.spark.read.parquet(path)


def search_documents(spark: SparkSession, files: RawFiles) -> DataFrame:
    """Search documents of an export, from its raw files."""
    return RawFileRun(spark, files).search_docs


def write_search_documents(spark: SparkSession, files: RawFiles, out: str) -> None:
    """Documents, rejects and malformed page records of an export, below the new folder ``out``."""
    run = RawFileRun(spark, files)
    docs, rejects = run.documents()
    docs.write.parquet(f"{out}/documents")
    rejects.write.parquet(f"{out}/rejects")
    dump.quarantined_records(run.table("dump_pages")).select(
        F.col("rec_id"), F.col("reason")).write.parquet(f"{out}/quarantine")
