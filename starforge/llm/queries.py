"""The corpus jobs over the tables of a folder: each takes a session and the folder's path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import byte_pairs, language_id, licences, line_cleaning, manifest, mixing, page_text, quality_model, repeated_text, simhash, vector_groups, warc
from starforge.session import new_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of BPE tokens, with digests of its ids and of the bytes decoded from them."""
    return token_digests(read_table(spark, folder, "documents")).drop("ids")


def token_digests(docs: DataFrame) -> DataFrame:
    ranks = byte_pairs.read_rank_file()
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks)
    return decoded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes, how many of them repeat earlier text of the corpus, and a digest of the rest."""
    cut = repeated_text.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    lengths = F.transform("removed", lambda span: (span["stop"] - span["start"]).cast("bigint"))
    return cut.select(
        "row.doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("bigint"), lambda total, n: total + n).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text statistics and whether it is kept after cleaning its lines."""
    assessed = line_cleaning.assess_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return assessed.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost"
    )


def balanced_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance, and whether it is drawn, in a sample balanced by source, language and topic."""
    return balance(read_table(spark, folder, "documents")).select(
        "row.doc_id", "source", "lang", "topic", "tokens", "probability", "sampled"
    )


def balance(docs: DataFrame) -> DataFrame:
    properties = {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic_of(F.col("text"))}
    # A token stands for about four characters, whatever bytes their script takes.
    return mixing.sample_to_targets(docs, properties, tokens=F.ceil(F.char_length("text") / 4))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score from a model that never saw the held-out fifth of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    model = quality_model.train(docs.where(~held_out), labels.where(~held_out))
    scores = quality_model.score_documents(docs, model).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near duplicates of its label and the smallest id of its group, which is kept."""
    groups = vector_groups.near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return groups.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def documents_by_licence(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states, with the known sentences it holds."""
    return licences.find_licences(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal payloads once, and report what the archives hold."""
    warc.register(spark)
    path = new_folder(spark, "page-archives")
    page_records(read_table(spark, folder, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    page_id = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    return records.select(
        page_id("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )


def page_records(pages: DataFrame, smallest_revisit: int = 100) -> DataFrame:
    """A WARC record per page; later pages whose payload of ``smallest_revisit`` bytes or more is equal only refer to the first."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("bigint")}
    )
    repeated = (
        rows.where(F.col("payload_bytes") >= smallest_revisit)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .select("digest", "first_id")
    )
    revisit = F.col("first_id") != F.col("page_id")
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    return rows.join(repeated, "digest", "left").select(
        urn("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, urn("first_id")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        "payload_bytes",
        F.when(revisit, None).otherwise(F.col("payload")).alias("payload"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length."""
    texts = page_text.extract_text(read_table(spark, folder, "pages"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def verify_documents(docs: DataFrame, received: str) -> DataFrame:
    """Check a copy of the documents, whose texts are in column ``received``, against the manifest of ``docs``.

    Only a row whose text is unchanged leads to the manifest's root with its proof.
    """
    leaf = lambda text: manifest.row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), F.col(text))
    leaves = docs.select("doc_id", "lang", leaf("text").alias("leaf"), leaf(received).alias("received_leaf"))
    proved = manifest.prove_rows(leaves, "leaf", "lang", "doc_id")
    folded = proved.withColumn("folded_root", manifest.fold(F.col("row.received_leaf"), F.col("proof")))
    return folded.select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language from a model that never saw the held-out quarter of the ids."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = read_table(spark, folder, "documents")
    found = language_id.identify(docs, language_id.train(docs.where(~held_out))).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("lang").alias("lang_pred"), "score")
