"""Named jobs for the corpus operators. Each takes a SparkSession and a data directory and processes a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from casewright.llm import (
    line_dedup,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    warc,
)
from casewright.llm.bpe import BytePairCodec
from casewright.llm.url_filters import ALLOW, BLOCK, UrlRule, apply_url_rules
from casewright.operators.sizing import repartition_if_small
from casewright.scratch import ScratchFolder

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0

SITE_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Fallback blocklists for URLs that match no site rule: gambling, pharma spam and adult hosts, and non-content paths.
BLOCKED_HOSTS = ("*casino*", "*-bets.*", "*-pills.*", "*porn*", "adult-*", "xxx")
BLOCKED_PATHS = ("*/wp-admin/", "*/cgi-bin/", "*/login$", "*.exe$", "*.zip$")
SCREENING_RULES = (
    *(UrlRule(BLOCK, host, priority=-1) for host in BLOCKED_HOSTS),
    *(UrlRule(BLOCK, "*", path, priority=-1) for path in BLOCKED_PATHS),
)

# DuckDB reference query for the expected output of ``warc_round_trip``.
ARCHIVED_PAGES_SQL = """
WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS original FROM measured
), resolved AS (
    SELECT *, CASE WHEN payload_bytes >= 100 AND page_id IS DISTINCT FROM original THEN original END AS refers_to
    FROM ranked
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM resolved
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token IDs and decoded bytes."""
    docs = repartition_if_small(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), "doc_id"
    )
    round_tripped = docs.select(
        "doc_id", BytePairCodec.from_file(RANK_FILE).round_trip().alias("coded")
    )
    return round_tripped.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, with duplicate payloads as revisit records, and read back the page index."""
    files = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), output or ScratchFolder(spark).path
    )
    pages = warc.build_page_index(warc.read_archives(files))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line in the corpus, either exactly or within an edit distance of 2."""
    return line_dedup.dedup_lines(read_corpus_table(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose ID is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document chunks to 2,048-token sequences, replacing each chunk's token IDs with a checksum."""
    chunks = packing.tokenize_into_pieces(docs, TOKENIZER_FILE, END_OF_DOCUMENT_ID)
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, returning one row per chunk with its sequence and offset."""
    return build_packing_plan(read_corpus_table(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL. ``rule`` is the matching site rule; ``decided_by`` is the deciding rule of any type."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), SITE_RULES + SCREENING_RULES
    )
    site_rule = when(col("rule").isin([rule.text for rule in SITE_RULES]), col("rule"))
    decided_by = coalesce("rule", "undisguised_rule")
    return verdicts.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        decided_by.alias("decided_by"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of the secrets in each document, with counts by base pattern and by status."""

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    base_kinds = [pattern.name for pattern in secret_scan.BASE_SECRET_PATTERNS]
    return secret_scan.scan_documents(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        *[
            size(filter_findings("status", status)).cast("long").alias(f"n_{status}")
            for status in ("live", "example")
        ],
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and tokenizer fertility, and whether it passes the quality rules."""
    return quality_rules.assess_quality(read_corpus_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the compression classifier. The 25% marked ``held_out`` are excluded from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir)
    model = quality_classifier.fit_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = quality_classifier.score_quality(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "margin"
    )


JOBS = (
    bpe_round_trip,
    warc_round_trip,
    deduplicated_lines,
    nearest_neighbours,
    packed_sequences,
    url_verdicts,
    secret_spans,
    simhash_groups,
    quality_verdicts,
    quality_scores,
)
