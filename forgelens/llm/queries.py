"""The operators applied to the tables of a data folder, one job per operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm.language import predicted_languages
from forgelens.llm.line_dedup import without_repeated_lines
from forgelens.llm.manifest import verified_documents
from forgelens.llm.mixing import mixed_copies, units_of
from forgelens.llm.packing import packed, token_pieces
from forgelens.llm.quality import quality_scores
from forgelens.llm.resampling import resampled
from forgelens.llm.secret_scan import found_secrets
from forgelens.llm.simhash import simhash_groups
from forgelens.llm.token_store import stored_documents, write_token_store
from forgelens.llm.tokens import tokenizer_path
from forgelens.llm.toxicity import toxicity_scores
from forgelens.llm.vector_dedup import linked_vectors
from forgelens.llm.vector_search import nearest_vectors
from forgelens.runtime import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the source tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int, key: str = "doc_id") -> Column:
    """The fold of a document, by the checksum of its id as text; NULL ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    labels = table(spark, folder, "labels").filter(fold(5) != 0)
    scores = quality_scores(table(spark, folder, "documents"), labels)
    return scores.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "evidence", "host_prior", "path_prior", "score",
        (F.col("score") >= 0.5).alias("kept"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    docs = table(spark, folder, "documents")
    pieces = token_pieces(docs, tokenizer_path(), capacity=2048, end_id=0)
    return packed(pieces, docs.count(), capacity=2048).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that a mix at 150% of all words takes."""
    mixed = mixed_copies(units_of(table(spark, folder, "documents")))
    return mixed.select(
        "doc_id", F.col("words").alias("size"), F.col("source_words").alias("source_size"), "target",
        (F.col("words") * F.col("copies")).alias("taken"), "source",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the first document it is linked to."""
    groups = simhash_groups(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as compressed token files and reads every document back."""
    path = new_run_dir(spark, "tokens")
    write_token_store(table(spark, folder, "documents"), path, tokenizer_path(), end_id=2)
    return stored_documents(spark, path)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Texts without the passages that an earlier document has, and the number of lines cut."""
    cut = without_repeated_lines(table(spark, folder, "documents"))
    return cut.select("row.doc_id", "text", F.col("removed").alias("removed_lines"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    labels = table(spark, folder, "labels").filter(fold(5) != 0)
    scores = toxicity_scores(table(spark, folder, "documents"), labels)
    return scores.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = table(spark, folder, "documents")
    found = predicted_languages(docs, docs.filter(fold(3) != 1))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between vectors of the same label with a cosine of at least 0.93."""
    return linked_vectors(table(spark, folder, "embeddings"), threshold=0.93)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Checks every document against a Merkle tree after half of them lost their line breaks."""
    docs = table(spark, folder, "documents")
    tampered = F.when(fold(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    checked = verified_documents(docs, tampered)
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root", "verified")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = found_secrets(table(spark, folder, "documents"))
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(of_kind("assign", "access", "hex")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble the benchmark's."""
    return resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=10)
