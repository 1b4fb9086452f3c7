"""Named queries built on the corpus operators. Each takes a SparkSession and a data directory and returns a DataFrame.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text).
Queries that can be expressed in SQL are followed by a DuckDB reference query, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.decontamination import find_contamination
from viewtally.llm.language_id import identify_languages, train_language_model
from viewtally.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from viewtally.llm.packing import cut_into_pieces, place_pieces
from viewtally.llm.quality import QualityNetwork, score_quality, train_quality_network
from viewtally.llm.simhash import find_near_duplicate_groups
from viewtally.llm.token_files import read_tokens, with_checksums, write_tokens
from viewtally.llm.tokenizing import resolve_tokenizer_path
from viewtally.llm.top_k import quantize, top_k
from viewtally.llm.url_filter import RULE_SCHEMA, apply_url_rules
from viewtally.session import create_temp_dir
from viewtally.sources.datasets import table_path
from viewtally.sources.literals import create_literal_df

# Vocabulary file and end-of-document token id for packed sequences and for token files.
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
TOKEN_FILE_VOCABULARY = "word_bpe_49k.json"
TOKEN_FILE_END_ID = 2

URL_RULES = [
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityNetwork:
    """Train the quality network on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_network(read_table(spark, data_dir, "documents"), labels)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


CONTAMINATED_DOCUMENTS_SQL = r"""
    WITH texts AS (
        SELECT true AS is_item, item_id AS id, text FROM benchmark UNION SELECT false, doc_id, text FROM documents
    ), words AS (
        SELECT is_item, id, regexp_extract_all(lower(text), '[a-z0-9\x{80}-\x{10FFFF}]+') AS words FROM texts
    ), shingles AS (
        SELECT DISTINCT is_item, id,
            unnest([array_to_string(words[first:first + 4], ' ') FOR first IN range(1, len(words) - 3)]) AS shingle
        FROM words
    ), items AS (
        SELECT id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles FROM shingles WHERE is_item
    )
    SELECT shingles.id AS doc_id, items.id AS item_id, count(*) AS shared_shingles, item_shingles,
        count(*) / item_shingles AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY shingles.id, items.id, item_shingles HAVING 5 * count(*) >= 4 * item_shingles
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum in place of its ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = cut_into_pieces(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), PACKING_END_ID
    )
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return total and dropped line counts and a hash of the kept text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).selectExpr(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        "sha2(coalesce(kept_text, ''), 256) AS kept_sha256",
    )


DEDUPLICATED_LINES_SQL = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    ), keyed AS (
        SELECT *, translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS key FROM lines
    ), judged AS (
        SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY doc_id
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantized inner product, excluding self-matches."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
        FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id WHERE query.vec_id % 50 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict (allow if none matches)."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_literal_df(spark, URL_RULES, RULE_SCHEMA),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
    WITH rules(domain, prefix, verdict) AS (
        VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
            ('org', '/fr/', 'allow')
    ), urls AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path, translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host FROM pages
    )
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's offset, length and checksum."""
    path = create_temp_dir(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_tokens(
        docs, path, resolve_tokenizer_path(TOKEN_FILE_VOCABULARY), TOKEN_FILE_END_ID
    )
    return with_checksums(read_tokens(spark, path))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a network trained without the held-out documents."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
