"""Jobs that run each corpus operator with production settings on a directory of ``<name>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``conversations`` (conv_id,
turn, role, text). Jobs that train a model hold out one fold of the documents for evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, concat_ws, crc32, length, sha2

from carestrata.llm.chat import compute_conversation_digests, format_conversations
from carestrata.llm.columns import in_fold, small_batches
from carestrata.llm.decontamination import flag_contaminated
from carestrata.llm.language import fit_language_classifier, identify_languages
from carestrata.llm.licenses import scan_licenses
from carestrata.llm.lm_scoring import score_documents
from carestrata.llm.merkle import build_manifest
from carestrata.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from carestrata.llm.packing import pack_documents
from carestrata.llm.quality import fit_quality, score_quality
from carestrata.llm.sentence_pieces import SentencePieceTokenizer
from carestrata.llm.spelling import tokenize_words, spelling_variants
from carestrata.llm.subwords import SubwordTokenizer, vocabulary_file
from carestrata.llm.vector_search import quantise, top_k_neighbours
from carestrata.llm.warc import WebArchive
from carestrata.workspace import materialize, new_workspace

QUALITY_METADATA = ("floor(log2(coalesce(n_chars, length(text), 0)))",)
"""Document length bin. Language and source are excluded so that the model cannot use them as proxies for quality."""

PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SCORING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

NEAREST_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, nullif(min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest), page_id) AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(original IS NULL, 'response', 'revisit') AS record_type,
    original AS refers_to
FROM linked
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    predictions = identify_languages(
        docs, fit_language_classifier(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(width=4)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding, searching all embeddings quantised to integers."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 64).alias("embedding")
    )
    return top_k_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    model = fit_quality(
        docs,
        read_table(spark, data_dir, "labels").filter(~is_held_out),
        metadata=QUALITY_METADATA,
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation and return digests of the content parsed back from the output."""
    return compute_conversation_digests(
        format_conversations(read_table(spark, data_dir, "conversations"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read them back by URL through the index, and return each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive(spark, output_dir or new_workspace(spark, "archive"))
    archive.write(pages)
    return archive.fetch(pages).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def pack_token_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment with its token ids and their checksum."""
    tokenizer = SubwordTokenizer.from_tokenizer_file(
        docs.sparkSession, vocabulary_file(PACKING_VOCABULARY), by_word=True
    )
    segments = pack_documents(docs, tokenizer, end_id=2).withColumn(
        "ids_crc32", crc32("ids")
    )
    return segments.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_token_sequences(read_table(spark, data_dir, "documents")).drop("ids")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's likelihood under a language model trained on 80% of the documents."""
    tokenizer = SubwordTokenizer.from_rank_file(
        spark, vocabulary_file(SCORING_VOCABULARY)
    )
    return score_documents(
        read_table(spark, data_dir, "documents"), tokenizer, in_fold(5, 1)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests of the token ids and decoded text."""
    tokenizer = SentencePieceTokenizer(spark, vocabulary_file(PIECE_VOCABULARY))
    digests = tokenizer.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )
    with small_batches(spark):
        return materialize(digests, "piece-digests")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle manifest for verifying copies of the documents."""
    return build_manifest(read_table(spark, data_dir, "documents"))


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to its canonical spelling among the words within edit distance 1."""
    return spelling_variants(tokenize_words(read_table(spark, data_dir, "documents")))
