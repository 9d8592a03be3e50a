"""Encode a corpus as blocks of exact word ids, keeping the vocabulary in a distributed table.

Each block is first dictionary-encoded locally. Only the block dictionaries are joined with the
vocabulary, so even the most frequent word is shuffled just once per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rotorwatch.llm.arrays import Words, blocks, sizes_to_offsets
from rotorwatch.llm.corpus import stored, select_texts
from rotorwatch.llm.packets import pack, unpack
from rotorwatch.operators.series import with_row_index
from rotorwatch.sources.workspace import scratch_folder

UNKNOWN_ID = 0
END_ID = 1
END_WORD = ""

_BLOCK_BYTES = 8 << 20
_DOCUMENT_FIELDS = {
    "first_row": pa.int64(),
    "doc_id": pa.list_(pa.int64()),
    "training": pa.list_(pa.bool_()),
    "n_tokens": pa.list_(pa.int64()),
}
_TOKENISED_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS
    | {
        "codes": pa.binary(),
        "word": pa.list_(pa.string()),
        "uses": pa.list_(pa.int64()),
    }
)
_ENCODED_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS
    | {
        "ids": pa.binary(),
        "n_known": pa.list_(pa.int64()),
        "log_counts": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class EncodedCorpus:
    """Document `blocks` and the `(word, uses, id)` `vocabulary` used to encode them.

    Each block holds packed `ids` and arrays with one element per document. Documents are numbered
    from `first_row`, which identifies rows uniquely regardless of `doc_id`.
    """

    blocks: DataFrame
    vocabulary: DataFrame

    def documents(self) -> DataFrame:
        """Return `doc_id`, `training`, `n_tokens`, `n_known` and `unigram_score` for each `row`.

        The unigram score uses add-one smoothing.
        """
        total_tokens, vocab_size = self.vocabulary.agg(
            F.sum("uses"), F.count("*")
        ).first()
        entries = F.arrays_zip(
            "doc_id", "training", "n_tokens", "n_known", "log_counts"
        )
        score = F.col("log_counts") - F.col("n_tokens") * F.log10(
            F.lit((total_tokens or 0) + vocab_size + 1)
        )
        return (
            self.blocks.select("first_row", F.posexplode(entries))
            .select((F.col("first_row") + F.col("pos")).alias("row"), "col.*")
            .withColumn("unigram_score", score)
            .drop("log_counts")
        )


def encode_corpus(
    docs: DataFrame, training: Column | None = None, vocabulary: DataFrame | None = None
) -> EncodedCorpus:
    """Encode each row as word ids followed by one end token.

    Text is split on ASCII whitespace and only A-Z is lowercased. If no `vocabulary` is given, one
    is built from all tokens in rows where `training` is true (all rows by default). Ids are
    assigned by descending frequency, and out-of-vocabulary words map to `UNKNOWN_ID`.
    """
    is_training = F.lit(True) if training is None else training.eqNullSafe(True)
    texts = select_texts(
        docs,
        is_training.alias("training"),
        F.monotonically_increasing_id().alias("row"),
    )
    with scratch_folder(docs.sparkSession) as folder:
        tokenised = stored(
            texts.mapInArrow(_tokenize_blocks, from_arrow_schema(_TOKENISED_SCHEMA)),
            f"{folder}/spelled",
        )
        entries = tokenised.select(
            "first_row", F.posexplode(F.arrays_zip("word", "uses"))
        )
        entries = entries.select("first_row", F.col("pos").alias("code"), "col.*")
        if vocabulary is None:
            word_counts = (
                entries.where("uses > 0")
                .groupBy("word")
                .agg(F.sum("uses").alias("uses"))
            )
            vocabulary = _assign_token_ids(stored(word_counts, f"{folder}/words"))
        matched_entries = entries.drop("uses").join(vocabulary, "word").drop("word")
        dictionaries = matched_entries.groupBy("first_row").applyInArrow(
            _pack_dictionary, "first_row LONG, dictionary BINARY"
        )
        dictionaries = stored(dictionaries, f"{folder}/dictionaries").hint("merge")
        joined = tokenised.drop("word", "uses").join(dictionaries, "first_row", "left")
        encoded = stored(
            joined.mapInArrow(
                _map_codes_to_token_ids, from_arrow_schema(_ENCODED_SCHEMA)
            )
        )
    return EncodedCorpus(encoded, vocabulary)


def iter_block_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.StructScalar, np.ndarray, list[np.ndarray]]]:
    """Yield each block with every token's local document index and the n-gram ending at it."""
    for block, lengths, ids in iter_block_token_ids(batches):
        yield block, np.repeat(np.arange(len(lengths)), lengths), build_ngrams(
            ids, lengths, order
        )


def iter_block_token_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, np.ndarray, np.ndarray]]:
    """Yield each block with its per-document token counts and a flat array of token ids."""
    for block in (row for batch in batches for row in batch.to_struct_array()):
        (ids,) = unpack(block["ids"].as_py())
        yield block, block["n_tokens"].values.to_numpy(), ids


def build_ngrams(
    ids: np.ndarray, lengths: np.ndarray, order: int, end_id: int = END_ID
) -> list[np.ndarray]:
    """Return the n-gram ending at each token, left-padding each document with `end_id`.

    `lengths` gives the number of tokens in each document.
    """
    ngrams = [ids]
    while len(ngrams) < order:
        ngrams.insert(0, np.roll(ngrams[0], 1))
        ngrams[0][sizes_to_offsets(lengths)[:-1]] = end_id
    return ngrams


def _assign_token_ids(word_counts: DataFrame) -> DataFrame:
    sort_key = F.when(F.col("word") == END_WORD, -(2**62)).otherwise(-F.col("uses"))
    ranked = with_row_index(
        word_counts.withColumn("rarity", sort_key), ["rarity", "word"], "rank"
    )
    return stored(ranked.select("word", "uses", (F.col("rank") + END_ID).alias("id")))


def _tokenize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, _BLOCK_BYTES):
        words = Words.of(pc.ascii_lower(block["text"]))
        encoded = words.spelled(with_ends=True).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        n_tokens = words.counts + 1
        training_mask = np.repeat(
            block["training"].to_numpy(zero_copy_only=False), n_tokens
        )
        yield _build_single_row_batch(
            _TOKENISED_SCHEMA,
            first_row=block["row"][0].as_py(),
            doc_id=block["doc_id"],
            training=block["training"],
            n_tokens=n_tokens,
            codes=pack([codes]),
            word=encoded.dictionary,
            uses=np.bincount(codes[training_mask], minlength=len(encoded.dictionary)),
        )


def _pack_dictionary(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("code")
    packed = pack(
        [entries[name].to_numpy().astype(np.int64) for name in ("code", "id", "uses")]
    )
    return pa.table({"first_row": entries["first_row"][:1], "dictionary": [packed]})


def _map_codes_to_token_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_struct_array()):
        (codes,) = unpack(block["codes"].as_py())
        ids = np.full(codes.max() + 1, UNKNOWN_ID)
        counts = np.zeros(codes.max() + 1, np.int64)
        if block["dictionary"].is_valid:
            known_codes, known_ids, known_counts = unpack(block["dictionary"].as_py())
            ids[known_codes], counts[known_codes] = known_ids, known_counts
        doc_offsets = sizes_to_offsets(block["n_tokens"].values.to_numpy())[:-1]
        yield _build_single_row_batch(
            _ENCODED_SCHEMA,
            first_row=block["first_row"].as_py(),
            **{name: block[name].values for name in ("doc_id", "training", "n_tokens")},
            ids=pack([ids[codes]]),
            n_known=np.add.reduceat(np.sign(counts)[codes], doc_offsets),
            log_counts=np.add.reduceat(np.log10(counts + 1)[codes], doc_offsets),
        )


def _build_single_row_batch(schema: pa.Schema, **values) -> pa.RecordBatch:
    def build_column(field: pa.Field) -> pa.Array:
        value = values[field.name]
        if pa.types.is_list(field.type):
            return pa.ListArray.from_arrays([0, len(value)], value)
        return pa.array([value], field.type)

    return pa.record_batch([build_column(field) for field in schema], schema=schema)
