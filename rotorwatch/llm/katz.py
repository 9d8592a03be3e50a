"""A Katz backoff language model that is trained, stored and evaluated using partitioned tables.

Based on Katz, "Estimation of probabilities from sparse data for the language model component of a
speech recognizer" (1987). No n-gram is pruned. Probability mass left over after the unigrams is
assigned to the unknown word. Each text's initial context is padded with end tokens.

    corpus = encode_corpus(docs)
    model = train_katz(corpus, path="hdfs:///models/web")
    model.score(encode_corpus(other_docs, vocabulary=model.vocabulary))
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.llm.arrays import mix64, radix_argsort
from rotorwatch.llm.corpus import stored
from rotorwatch.llm.ngram_tables import SmallNgramTable, ShardLayout, Shard
from rotorwatch.llm.packets import (
    PACKETS,
    ShardRouter,
    group_by_shard,
    assign_shards,
    unpack_in_chunks,
)
from rotorwatch.llm.vocabulary import EncodedCorpus, iter_block_ngrams
from rotorwatch.sources.workspace import scratch_folder

_REQUEST_BATCH_SIZE = 500_000

# Log terms are summed in fixed point with this unit, so scores do not depend on summation order.
_TERM_UNIT = 2.0**-32
_SHARDS_PER_SUM = 16
_RESPONSE_SCHEMA = f"{PACKETS}, backs_off BOOLEAN"


@dataclass(frozen=True)
class KatzModel:
    """A model stored under `path` as one sharded table per order, each in `parts` partitions."""

    spark: SparkSession
    path: str
    parts: int
    train_tokens: int
    layouts: list[ShardLayout]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model saved by `train_katz`."""
        parts, train_tokens, layouts_json = spark.read.parquet(
            f"{path}/summary"
        ).first()

        def deserialise(fields: dict) -> ShardLayout | SmallNgramTable:
            return (
                ShardLayout(**fields)
                if "order" in fields
                else SmallNgramTable(**fields)
            )

        return cls(
            spark,
            path,
            parts,
            train_tokens,
            json.loads(layouts_json, object_hook=deserialise),
        )

    @property
    def vocabulary(self) -> DataFrame:
        """The training vocabulary as `(word, uses, id)` rows."""
        return self.spark.read.parquet(f"{self.path}/vocabulary")

    def table(self, order: int) -> DataFrame:
        """Read the n-gram table for `order` in its serialised form, with one packet per shard."""
        reader = self.spark.read.schema(f"{PACKETS}, part LONG")
        return reader.parquet(f"{self.path}/{order}-grams")

    def ngrams(self, order: int) -> DataFrame:
        """Return the decoded table for `order`, with the backoff weight of each n-gram's context."""
        schema = "ids ARRAY<LONG>, count LONG, probability DOUBLE, backoff DOUBLE"
        return self.table(order).mapInArrow(
            partial(_list_ngrams, self.layouts[order - 1]), schema
        )

    def score(self, corpus: EncodedCorpus) -> DataFrame:
        """Add a log10 `score` to the `documents()` of a corpus encoded with this model's vocabulary.

        Rows are scored independently, including duplicates and null ids; a null or empty text is one
        end token. Scores are always finite, and 0 if the model had no training text. The highest-order
        table is processed one partition at a time, which divides peak shuffle space by `parts`.
        """
        blocks = corpus.blocks.select("first_row", "n_tokens", "ids")
        order = len(self.layouts)
        with scratch_folder(self.spark) as scratch_dir:
            responses = []
            for part in range(self.parts):
                emit_requests = partial(
                    _emit_lookup_requests, self.layouts[-1], self.parts, part
                )
                table = self.table(order).where(F.col("part") == part)
                part_responses = self._look_up(
                    order, table, blocks.mapInArrow(emit_requests, PACKETS)
                )
                responses.append(stored(part_responses, f"{scratch_dir}/part-{part}"))
            terms = self._log_terms(
                order, reduce(DataFrame.union, responses), scratch_dir
            )
            terms = _build_term_router(self.layouts[-1]).gathered(terms)
            scores = stored(terms.mapInArrow(_sum_terms, "row LONG, score DOUBLE"))
        return corpus.documents().join(scores, "row").drop("row")

    def _log_terms(
        self, order: int, responses: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Return this order's log terms, recursing to lower orders for tokens that back off."""
        terms = responses.where("NOT backs_off")
        if order == 1:
            return terms
        lower_responses = self._look_up(
            order - 1, self.table(order - 1), responses.where("backs_off")
        )
        lower_responses = stored(lower_responses, f"{scratch_dir}/order-{order - 1}")
        return terms.union(self._log_terms(order - 1, lower_responses, scratch_dir))

    def _look_up(self, order: int, table: DataFrame, requests: DataFrame) -> DataFrame:
        layout = self.layouts[order - 1]
        lower = self.layouts[order - 2] if order > 1 else None
        sharded_df = layout.route.gathered(requests, table)
        return sharded_df.mapInArrow(
            partial(_resolve_lookups, layout, lower), _RESPONSE_SCHEMA
        )


def _build_term_router(layout: ShardLayout) -> ShardRouter:
    return ShardRouter(layout.shards // _SHARDS_PER_SUM + 1)


def _emit_lookup_requests(
    layout: ShardLayout, parts: int, part: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, doc_indices, ngrams in iter_block_ngrams(layout.order, batches):
        row_ids = block["first_row"].as_py() + doc_indices
        shard_ids = layout.where_to_ask(ngrams, row_ids)
        part_indices = np.flatnonzero(
            (np.arange(layout.shards) % parts == part).take(shard_ids)
        )
        yield layout.route.deal(
            row_ids[0],
            shard_ids[part_indices],
            [column[part_indices] for column in (row_ids, *ngrams)],
        )


def _resolve_lookups(
    layout: ShardLayout, lower: ShardLayout | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score seen n-grams; for unseen ones, apply the backoff weight and query the lower order."""
    term_router = _build_term_router(layout)
    for shard_id, shard_bytes, packets in group_by_shard(batches):
        shard = Shard(shard_bytes, layout)
        for chunk in unpack_in_chunks(packets, _REQUEST_BATCH_SIZE):
            sort_indices = radix_argsort(chunk[1:3])
            row_ids, *ngrams = (column.take(sort_indices) for column in chunk)
            counts, denominators, terms = shard.look_up(ngrams)
            seen = counts > 0
            terms[seen] = np.log10(
                layout.probabilities(counts[seen], denominators[seen])
            )
            sums = _sum_by_row(row_ids, np.rint(terms / _TERM_UNIT).astype(np.int64))
            target_shards = assign_shards(mix64(sums[0]), term_router.shards)
            yield _build_response_batch(
                term_router.deal(shard_id, target_shards, sums), backs_off=False
            )
            if lower:
                row_ids, *ngrams = (column[~seen] for column in (row_ids, *ngrams[1:]))
                backoff_requests = lower.route.deal(
                    shard_id, lower.where_to_ask(ngrams, row_ids), [row_ids, *ngrams]
                )
                yield _build_response_batch(backoff_requests, backs_off=True)


def _build_response_batch(packets: pa.RecordBatch, backs_off: bool) -> pa.RecordBatch:
    return packets.append_column(
        "backs_off", pa.array(np.full(len(packets), backs_off))
    )


def _sum_by_row(row_ids: np.ndarray, terms: np.ndarray) -> list[np.ndarray]:
    group_indices, unique_row_ids = pd.factorize(row_ids, sort=True)
    np.add.at(sums := np.zeros_like(unique_row_ids), group_indices, terms)
    return [unique_row_ids, sums]


def _sum_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, packets in group_by_shard(batches):
        sums = np.zeros((2, 0), np.int64)
        for chunk in unpack_in_chunks(packets, _REQUEST_BATCH_SIZE):
            sums = _sum_by_row(*np.hstack([sums, chunk]))
        yield pa.record_batch({"row": sums[0], "score": sums[1] * _TERM_UNIT})


def _list_ngrams(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for packet in (packet for batch in batches for packet in batch["packet"]):
        shard = Shard(packet.as_py(), layout)
        context_indices = shard.context_of
        ids = np.column_stack(
            [*(column[context_indices] for column in shard.contexts), shard.words]
        ).ravel()
        yield pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays(
                    np.arange(0, len(ids) + 1, layout.order), ids
                ),
                "count": shard.counts,
                "probability": layout.probabilities(
                    shard.counts, shard.denominators[context_indices]
                ),
                "backoff": 10 ** shard.log_weights[context_indices],
            }
        )
