"""Pipelines that run the corpus operators on a data directory with production settings.

Each model excludes one fold of the documents from training and flags it as `held_out`, so that
it can be evaluated on unseen documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from calltrail.llm import bpe, language_id, language_model, packing, quality, toxicity
from calltrail.llm.embedding_duplicates import GraphSearchConfig, embedding_groups
from calltrail.llm.minhash import MinHash
from calltrail.llm.near_duplicates import near_duplicate_groups
from calltrail.llm.segments import tokenizer_path
from calltrail.llm.tables import in_fold, read_corpus_table

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under an interpolated trigram model of the corpus."""
    is_held_out = in_fold(0, 10)
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = language_model.score_documents(docs, train=~is_held_out).scores
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document from its text alone."""
    is_held_out = in_fold(2, 4)
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language_id.fit_language_identifier(docs.filter(~is_held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        "language.family",
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 80%."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHash(shingle_words=4, percent=80))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that have the same label and a cosine similarity of at least 0.98."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_groups(embeddings, GraphSearchConfig(threshold=0.98))


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokenizer = bpe.ByteBpe(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, accounting for obfuscated words."""
    is_held_out = in_fold(0, 5)
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, train_labels))
    return _select_predictions(scored, is_held_out, col("toxicity"), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the fraction of its text classified as high quality."""
    is_held_out = in_fold(2, 4)
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = quality.score_quality(docs, quality.fit_quality(docs, train_labels))
    return _select_predictions(
        scored, is_held_out, col("quality.score"), QUALITY_THRESHOLD
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk to a position in a 2,048-token training sequence."""
    return packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk and pack the documents, replacing each chunk's token ids with a checksum."""
    chunks = packing.chunk_documents(
        docs, tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    with_checksum = chunks.withColumn("ids_crc32", crc32("token_ids"))
    return packing.pack_chunks(with_checksum.drop("token_ids"))


def _select_predictions(
    scored: DataFrame, is_held_out: Column, score: Column, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )
