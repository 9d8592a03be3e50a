"""Ready-to-run corpus jobs. Each takes `(spark, data_dir)` and applies one operator to a table.

A `*_SQL` constant next to a job is its DuckDB reference query, for the columns SQL can express.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.llm.chat_format import format_chats
from rotorwatch.llm.corpus import in_fold, read_corpus_table
from rotorwatch.llm.decontamination import find_leaks
from rotorwatch.llm.exact_dedup import exact_duplicates
from rotorwatch.llm.katz_training import train_katz
from rotorwatch.llm.line_dedup import remove_repeated_lines
from rotorwatch.llm.packing import pack_documents
from rotorwatch.llm.secret_scan import BASE_PATTERNS, learn_formats, scan_secrets
from rotorwatch.llm.simhash import near_duplicates
from rotorwatch.llm.substring_dedup import remove_repeated_passages
from rotorwatch.llm.toxicity import THRESHOLD, train_toxicity
from rotorwatch.llm.vocabulary import encode_corpus

_LOWERED_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token training sequences and return each piece's position.

    Tight packing avoids wasting compute on padding, and unsplit documents keep their context.
    """
    return pack_documents(_documents(spark, data_dir)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "dominant",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of base matches.

    A model can leak credentials that appear in its training data.
    """
    docs = _documents(spark, data_dir)

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    return scan_secrets(docs, learn_formats(docs)).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        F.sha2(format_spans(filter_secrets(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's turns.

    A control string inside a turn must never be interpreted as the start of another turn.
    """
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that are near-duplicates of an earlier passage.

    Models memorise passages shared by many documents, even when the documents are not duplicates.
    """
    cleaned_df = remove_repeated_passages(_documents(spark, data_dir))
    source_ids = F.array_sort(F.array_distinct("passages.source_id"))
    return cleaned_df.withColumns(
        {"has_duplicate": F.col("removed_words") > 0, "source_ids": source_ids}
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group.

    Pages that differ only in a date or a name would otherwise be overrepresented in training.
    """
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return near_duplicates(_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


UNIGRAM_BASELINE_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
        unnest(regexp_extract_all({_LOWERED_TEXT_SQL}, '[^ \t-\r]+') || ['']) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
    (SELECT sum(uses)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (SELECT sum(uses + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz trigram model and an add-one baseline.

    Low-quality text scores low. A seventh of the documents is held out to measure generalisation.
    """
    corpus = encode_corpus(_documents(spark, data_dir), training=~in_fold(7, 2))
    model = train_katz(corpus)
    return model.score(corpus).select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and runs of lines that already occur earlier in the corpus.

    Boilerplate such as menus, footers and licence blocks then appears only once in training.
    """
    return remove_repeated_lines(_documents(spark, data_dir))


EXACT_COPIES_SQL = f"""
WITH normalised AS (SELECT doc_id, {_LOWERED_TEXT_SQL} AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the exact duplicate that is kept: the one with the largest id.

    Dropped documents are included so that every removal can be audited.
    """
    return exact_duplicates(_documents(spark, data_dir), keep="largest").drop(
        "text_hash"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibrated probability that each document is toxic.

    The labels of a fifth of the documents are held out for evaluation.
    """
    docs = _documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items in each document, allowing edits to up to a fifth of their words.

    A model trained on these documents could pass the benchmark through memorisation.
    """
    docs = _documents(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("least_distance"),
    )
    return docs.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        F.isnotnull("least_distance").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "least_distance",
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
