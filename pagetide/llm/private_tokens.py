"""Count the tokens in each document that do not occur in any other class.

Tokens are deduplicated within each batch of documents and shuffled as packed arrays, so
boilerplate repeated across much of the corpus does not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.batches import map_sorted_groups, encode_utf8

# Approximate number of tokens held in memory per document batch and per token shard.
TOKENS_AT_ONCE = 1_000_000
_HOLDING = np.dtype(
    [("token", "<i8"), ("doc_id", "<i8"), ("label", "<i8"), ("alone", "?")]
)


def _batch_documents(documents: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, num_tokens = [], 0
    for document in documents:
        batch.append(document)
        num_tokens += len(document[-1])
        if num_tokens >= TOKENS_AT_ONCE:
            yield batch
            batch, num_tokens = [], 0
    if batch:
        yield batch


def _shard_token_owners(documents: list[tuple], num_shards: int) -> pa.RecordBatch:
    """Pack distinct tokens by shard, each with its first document and a unique-in-batch flag."""
    doc_ids, labels, tokens = zip(*documents)
    distinct_tokens, first_indices, doc_counts = np.unique(
        np.concatenate(tokens), True, return_counts=True
    )
    doc_indices = np.cumsum([len(doc_tokens) for doc_tokens in tokens]).searchsorted(
        first_indices, "right"
    )
    columns = (
        distinct_tokens,
        np.take(doc_ids, doc_indices),
        np.take(labels, doc_indices),
        doc_counts == 1,
    )
    postings = np.rec.fromarrays(columns, dtype=_HOLDING)[
        np.argsort(distinct_tokens % num_shards)
    ]
    shard_ids, starts = np.unique(postings["token"] % num_shards, return_index=True)
    packed = [part.tobytes() for part in np.split(np.asarray(postings), starts)[1:]]
    return pa.record_batch(
        {"shard": shard_ids, "holdings": pa.array(packed, pa.binary())}
    )


def _count_private_tokens(
    _: tuple, parts: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    postings = np.frombuffer(b"".join(packed for (packed,) in parts), _HOLDING)
    _, first_indices, token_indices = np.unique(
        postings["token"], return_index=True, return_inverse=True
    )
    label_differs = postings["label"] != postings["label"][first_indices][token_indices]
    is_shared = np.bincount(token_indices, label_differs | ~postings["alone"]) > 0
    private_postings = postings[~is_shared[token_indices]]
    doc_ids, counts = np.unique(private_postings["doc_id"], return_counts=True)
    return zip(doc_ids.tolist(), counts.tolist())


def private_token_counts(
    docs: DataFrame, tokenise: Callable[[bytes], np.ndarray], total_tokens: int
) -> DataFrame:
    """Return a lower bound on the `private` token count per `doc_id`, omitting zero counts.

    A token in `text` is private if all documents containing it have the same `label`. The bound
    excludes tokens shared by two documents in one batch, and ids that appear in multiple rows.
    """
    num_shards = total_tokens // TOKENS_AT_ONCE + 1

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            (doc_id.as_py(), label.as_py(), tokenise(text.as_py()))
            for batch in batches
            for doc_id, label, text in zip(*batch.columns)
        )
        return (
            _shard_token_owners(batch, num_shards)
            for batch in _batch_documents(documents)
        )

    texts = docs.select("doc_id", "label", encode_utf8("text").alias("text"))
    packed = texts.mapInArrow(pack_postings, "shard bigint, holdings binary")
    counts = map_sorted_groups(
        packed, ["shard"], [], _count_private_tokens, "doc_id bigint, n bigint"
    )
    totals = counts.groupBy("doc_id").agg(F.sum("n").alias("private"))
    return totals.join(
        docs.groupBy("doc_id").count().filter("count > 1"), "doc_id", "left_anti"
    )
