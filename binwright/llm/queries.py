"""Queries that run each operator with production parameters on a full table from an input folder.

Large outputs, such as text, token ids or files, are returned as digests. Queries that write files put them under
``output_dir``, which defaults to the application's scratch folder.
The SQL constants (DuckDB dialect) are reference implementations and are not designed to scale.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binwright.jobs.folders import input_path, read_input_table, output_path
from binwright.llm import bpe, language, packing, sharding, token_store, warc
from binwright.llm.embedding_dedup import near_duplicate_vectors
from binwright.llm.jaccard import near_duplicate_texts
from binwright.llm.line_dedup import drop_common_lines
from binwright.llm.neighbours import nearest_neighbours

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 40
ROW_OVERHEAD_BYTES = 16
QUERY_ID_STEP = 20

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * place + 1, 5))::INT + 1]
            FOR place IN range(32)],
           ''
       ) AS payload_digest,
       if(page_id IS NOT DISTINCT FROM first_id, 'response', 'revisit') AS record_type,
       if(page_id IS NOT DISTINCT FROM first_id, NULL, first_id) AS refers_to
FROM payloads
"""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER holders >= 5
              AND doc_id < max(doc_id) OVER holders AS dropped
    FROM keyed WINDOW holders AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back each page's metadata."""
    folder = output_path(spark, output_dir, "archives")
    warc.write_archives(read_input_table(spark, data_dir, "pages"), folder)
    return warc.archived_pages(warc.read_archives(spark, folder)).drop("url")


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to the compressed token store, then read back and checksum each document's token ids."""
    folder = output_path(spark, output_dir, "tokens")
    token_store.write_token_store(
        _read_documents(spark, data_dir), folder, WORD_TOKENIZER, END_ID
    )
    return (
        token_store.read_token_store(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` third of the documents from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = _read_documents(spark, data_dir)
    model = language.train_network(docs.filter(~held_out))
    predictions = language.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def resharded_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebalance the document files into shards of similar byte size and return each document's shard and slot."""
    row_size = F.octet_length(_text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    source = sharding.ShardSet.of_table(spark, input_path(data_dir, "documents"))
    resharded = sharding.reshard(
        source, output_path(spark, output_dir, "shards"), SHARDS, row_size
    )
    return resharded.rows().select(
        "doc_id",
        row_size.alias("size"),
        F.crc32(_text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents; return line counts and a hash of the remaining text."""
    deduped = drop_common_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(_text_or_empty(), 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    embeddings = read_input_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and return its token count and hashes of its token ids and decoded text."""
    return bpe.encode(
        _read_documents(spark, data_dir), WORD_TOKENIZER, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each chunk's sequence id and offset."""
    settings = packing.PackingSettings()
    chunks = packing.chunk_documents(
        _read_documents(spark, data_dir), BYTE_TOKENIZER, END_ID, settings.longest_piece
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), settings
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate matches (cosine similarity >= 0.9), its cluster and whether to keep it."""
    return near_duplicate_vectors(read_input_table(spark, data_dir, "embeddings"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate matches (Jaccard similarity >= 0.8 on 5-word shingles) and its cluster."""
    return near_duplicate_texts(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "documents")


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
