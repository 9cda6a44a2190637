"""The corpus jobs by table folder: each applies an operator, with production settings, to whole tables."""

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import chat_format, context_tree, decontamination, line_dedup, pieces, quality_rules, secret_scan
from strata.llm import simhash_dedup, source_divergence, substring_dedup, token_counts, toxicity, whitening

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int) -> Column:
    """Whether crc32 of the document id as text falls into the fold."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, as count and digest, and the digest of the text decoded from them."""
    model = tokenizer_file(PIECE_MODEL)
    encoded = _texts(spark, folder).select("doc_id", pieces.encode_pieces("text", model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(pieces.packed_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(pieces.decode_pieces("ids", model), 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Likely secrets in every document: counts of the known formats, and all spans as kind:start:end."""
    found = _texts(spark, folder).select("doc_id", secret_scan.find_secrets("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements and verdict of every document, with the bits of the failed rules."""
    ledger = quality_rules.rule_ledger(_texts(spark, folder)).select("doc_id", "ledger.*")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(F.col("failed"), "base-1")).alias("base_failed"),
        quality_rules.passes(F.col("failed"), "strict-1").alias("kept"),
        "failed",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the byte-level tokenizer, and whether they exceed the context limit."""
    counts = _texts(spark, folder).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        token_counts.count_tokens("text", tokenizer_file(BYTE_TOKENIZER)).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and its group of near-duplicates."""
    found = simhash_dedup.near_duplicates(_texts(spark, folder))
    return found.select(F.col("id").alias("doc_id"), simhash_dedup.as_hex("fingerprint").alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; one fold in four is never learned from."""
    held_out = in_fold(4, 2)
    docs, labels = _texts(spark, folder), _table(spark, folder, "labels")
    models = toxicity.fit(docs.filter(~held_out), labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", models).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat another line of the corpus, exactly or nearly."""
    return line_dedup.remove_repeated_lines(_texts(spark, folder), removed="n_removed_lines")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after cutting passages of 50 words or more that an earlier document holds."""
    cut = substring_dedup.remove_repeats(_texts(spark, folder)).select("doc_id", "deduped.*")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found and the verdict."""
    marked = decontamination.mark_contamination(_texts(spark, folder), _table(spark, folder, "benchmark"))
    hits = F.col("contamination")
    return marked.select(
        "doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(hits).alias("contaminated"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under models learned from four folds in five."""
    held_out = in_fold(5, 1)
    docs = _texts(spark, folder)
    return context_tree.score_texts(docs.withColumn("held_out", held_out), ~held_out)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence in word use between the sources of each language, and the terms typical of each source."""
    return source_divergence.audit_sources(_table(spark, folder, "documents"))


GRID = 64
GRID_OFFSET = 1_000_000


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Leading whitened components of every embedding, on a grid of 1/64.

    Embeddings that are null or hold null or non-finite entries are left out.
    """
    entries = F.col("embedding")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    points = _table(spark, folder, "embeddings").filter(finite).select(
        "vec_id", F.transform(entries, lambda c: F.floor(c.cast("double") * GRID) + GRID_OFFSET).alias("point")
    )
    whitened, fitted, error = whitening.whiten(points, "point")
    explained = F.array(*(F.lit(float(v / fitted.total_variance)) for v in fitted.variances)).cast("array<double>")
    sums = F.array(*map(F.lit, fitted.sums)).cast("array<bigint>")
    squares = F.zip_with("point", sums, lambda x, s: (fitted.count * x - s) * (fitted.count * x - s))
    # Added before the components become rows, so that it is computed once per embedding.
    deviation = F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, square: total + square)
    rows = whitened.withColumn("deviation", deviation)
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of formatted chats; the parts of a long chat follow each other."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def finished(chats: list[dict]) -> pa.RecordBatch:
        rows = [{k: v.hexdigest() if k.endswith("sha256") else v for k, v in chat.items()} for chat in chats]
        return pa.RecordBatch.from_pydict({name: [row[name] for row in rows] for name in names})

    chats: list[dict] = []
    for batch in batches:
        for conv_id, chat in zip(batch["conv_id"].to_pylist(), batch["formatted"], strict=True):
            part, text = chat["part"].as_py(), chat["text"].as_py()
            if part == 0:
                chats.append(dict(zip(names, (conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0), strict=True)))
            current = chats[-1]
            turns = chat_format.read_turns(text)
            current["n_turns"] += len(turns)
            current["turns_sha256"].update("".join(f"{role}\n{said}\n" for role, said in turns).encode())
            learned = chat_format.learned_text(text, chat["learned"].as_py())
            current["loss_chars"] += len(learned)
            current["loss_sha256"].update(learned.encode())
            current["formatted_chars"] += len(text)
        if len(chats) > 1:
            yield finished(chats[:-1])
            del chats[:-1]
    if chats:
        yield finished(chats)


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Digests of every chat's turns and learned text, as read back from its formatted text."""
    return chat_format.format_chats(turns).mapInArrow(
        _read_back, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
