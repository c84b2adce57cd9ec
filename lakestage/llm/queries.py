"""Ready-made corpus jobs: each applies one operator to a whole table in the folder ``tables``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.llm import bpe, chat, extract, language, mixture, neighbours, periods, phrases, quality, repeats, secrets, shards, simhash
from lakestage.llm.text import stored, table
from lakestage.session import fresh_dir


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document by the threshold table."""
    return quality.quality_report(table(spark, tables, "documents")).select("doc_id", "quality.*")


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents to 150% of their words, and say when training uses each."""
    sized = stored(mixture.word_sizes(table(spark, tables, "documents")), "word-sizes")
    return mixture.mix(sized).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_at", "again_at"
    )


def curve_sharding(spark: SparkSession, tables: str) -> DataFrame:
    """Put all documents into 40 shards along the metadata curve."""
    described = stored(shards.described(table(spark, tables, "documents")), "described")
    return shards.curve_shards(described, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Scan every distinct document text once and report the secrets of every document."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    ledger = secrets.update_ledger(docs, fresh_dir(spark, "secret-ledger"))
    found = secrets.findings_by_row(docs, ledger)
    number = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    label = lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))
    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(F.array_join(F.transform(base, label), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("findings", label), ",").alias("spans"),
    )


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents whose 3-word SimHash fingerprints are linked by at most two differing bits."""
    docs = table(spark, tables, "documents")
    prints = stored(docs.select("doc_id", simhash.simhash("text", 3).alias("fp")), "document-fingerprints")
    found = prints.join(simhash.groups(prints, distance=2), "fp")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all documents, with digests of both results. ``tokenizers`` defaults to ``TOKENIZER_DIR``."""
    vocabulary = bpe.read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode(table(spark, tables, "documents"), vocabulary, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def language_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents, chosen by id, is never learned from."""
    docs = table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = language.fit(*language.labelled_excerpts(docs.where(~held_out)))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "language.*")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = neighbours.usable(table(spark, tables, "embeddings"), 1024)
    return neighbours.top_k(vectors, lambda i: i % 100 == 0, 10)


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Remove all strings of 200 bytes that occur more than once in the documents."""
    unique = repeats.without_repeats(table(spark, tables, "documents").select("doc_id", "text"))
    return unique.select(
        "doc_id", "unique.n_bytes", "unique.n_removed", "unique.n_spans", F.sha2("unique.kept", 256).alias("kept_sha256")
    )


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, by a block labeller trained on re-laid-out text of at most 200 pages."""
    pages = table(spark, tables, "pages").select("page_id", "url", "html")
    labeller = extract.train(extract.sample_blocks(pages, 200))
    return extract.main_text(pages, labeller).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def periodic_texts(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``): its periodic runs, the one with the most periods, and digests of all runs and of the collapsed text."""
    runs = F.col("periodic.runs")
    longer = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate(runs, runs[0], lambda best, r: F.when(longer(r, best), r).otherwise(best))
    line = lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))
    found = periods.periodic_runs(docs).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        F.when(F.size(runs) > 0, best).alias("best"),
        F.sha2(F.array_join(F.transform(runs, line), ""), 256).alias("runs_sha256"),
        F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"),
    )
    milli = F.expr("(1000 * best.length) div best.period").alias("exponent_milli")
    return found.select("doc_id", "n_runs", "best.start", "best.length", "best.period", milli, "runs_sha256", "collapsed_sha256")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations (``conv_id``, ``turn``, ``role``, ``text``) and digest what can be read back from the result."""
    formatted = chat.format_conversations(turns).withColumn("formatted", chat.formatted_text("segments"))
    read = formatted.select(
        "conv_id", "wrong_turn", "formatted", chat.read_turns("formatted").alias("turns"), chat.learned_text("segments").alias("learned")
    )
    as_lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(as_lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "wrong_turn",
    )


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in every language."""
    return phrases.collocations(table(spark, tables, "documents"))
