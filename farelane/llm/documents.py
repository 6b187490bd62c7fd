"""Row keys for joining shuffled fragments back to their documents, and deterministic corpus sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from farelane.operators.constraints import repeated_keys

ROW_KEY_COLUMNS = ["owner", "version"]
_MAX_ID = 2**63 - 1
_MAX_LISTED_IDS = 1024


def address(docs: DataFrame) -> list[Column]:
    """Return the row key columns: ``owner`` (the id, with nulls sorting last) and ``version`` (a hash of the text).

    Neither is ever null. Rows with the same id and text have the same key.
    """
    owner = coalesce(docs["doc_id"].cast("bigint"), lit(_MAX_ID))
    return [owner.alias("owner"), xxhash64(docs["text"]).alias("version")]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Select only ``text``, ``doc_id`` and the row key columns."""
    return docs.select(docs["text"].cast("string"), "doc_id", *address(docs))


def with_compact_row_key(docs: DataFrame) -> DataFrame:
    """Like ``with_row_key``, but optimised for jobs that attach the key to every small text fragment.

    Unique ids need no version, so it is set to zero, which compresses well. If there are too many duplicate ids
    to collect, all rows keep their version.
    """
    keyed_docs = with_row_key(docs)
    duplicate_ids = [
        row.owner
        for row in repeated_keys(keyed_docs, ["owner"]).take(_MAX_LISTED_IDS + 1)
    ]
    if len(duplicate_ids) > _MAX_LISTED_IDS:
        return keyed_docs
    return keyed_docs.withColumn(
        "version", when(col("owner").isin(duplicate_ids), col("version")).otherwise(0)
    )


def cap_duplicate_rows(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most ``max_copies`` of each identical row. Expects compact row keys.

    Identical rows share a key, so salting cannot spread their fragments. Rows with version 0 are not shuffled.
    """
    row_counts = df.filter("version != 0").groupBy(*df.columns).count()
    capped = row_counts.withColumn(
        "count", explode(sequence(lit(1), least("count", lit(max_copies))))
    )
    return df.filter("version = 0").union(capped.drop("count"))


def filter_by_row_keys(
    docs: DataFrame, row_keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the full rows that match ``row_keys``, or the unmatched rows if ``how`` is ``left_anti``."""
    owner, version = address(docs)
    return docs.join(
        row_keys, (owner == row_keys["owner"]) & (version == row_keys["version"]), how
    )


def bounded_sample(
    df: DataFrame, max_rows: int, key: str, total_rows: int
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` of ``total_rows`` rows by taking the smallest hashes of ``key``.

    Rows are pre-filtered; otherwise every task would contribute ``max_rows`` candidates of its own.
    """
    normalized_hash = shiftrightunsigned(xxhash64(key), 11) / 2.0**53
    return (
        df.filter(normalized_hash * total_rows < 2 * max_rows + 100)
        .orderBy(normalized_hash)
        .limit(max_rows)
    )
