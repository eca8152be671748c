"""Jobs that hand results over: a ranking released in place of the last one, documents sent to a search index."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import delivery, features
from linkloom.operators.movements import ranking_changes
from linkloom.plans.inputs import WikiRun
from linkloom.session import checkpoint_root
from linkloom.sources.releases import read_release, release

DEFAULT_INDEX = "wiki"


def release_ranking(ranking: DataFrame, place: str) -> DataFrame:
    """Release ``ranking`` (with ``id, title, rank``) at ``place`` and report how each article moved."""
    spark = ranking.sparkSession
    last = read_release(spark, place)
    release(ranking, place)
    new = read_release(spark, place)
    return ranking_changes(new.limit(0) if last is None else last, new)


def deliver_documents(run: WikiRun, out: str, receiver: delivery.Receiver = delivery.description_limit,
                      index: str = DEFAULT_INDEX, held_at: str | None = None) -> None:
    """Send all search documents and write what became of them below the new folder ``out``.

    ``delivery`` has a row per document, ``rejects`` the refused ones beside the
    ranked ids without a page, each with its reason. With ``held_at``, the accepted
    documents are also released there as a table that has each id once.
    """
    spark = run.spark
    actions = features.bulk_actions(run.stored_docs, index)
    delivery.deliver(actions, receiver).write.parquet(f"{out}/delivery")
    outcomes = spark.read.parquet(f"{out}/delivery")
    delivery.refused_documents(outcomes).unionByName(run.documents()[1]).write.parquet(f"{out}/rejects")
    if held_at:
        release(delivery.held_documents(read_release(spark, held_at), actions, outcomes), held_at)


def search_index_delivery(spark: SparkSession, data_dir: str,
                          receiver: delivery.Receiver = delivery.description_limit) -> DataFrame:
    """Outcome of sending every search document; the index table and the rejects lie in the checkpoint folder."""
    place = f"{checkpoint_root(spark)}/linkloom-delivery/{hashlib.sha1(data_dir.encode()).hexdigest()[:20]}"
    out = f"{place}/{uuid.uuid4().hex}"
    deliver_documents(WikiRun(spark, data_dir), out, receiver, held_at=f"{place}/held")
    return spark.read.parquet(f"{out}/delivery")
