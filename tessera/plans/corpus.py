"""Document-corpus jobs over the ``source_docs`` change feed.

The feed holds every version of every document.  ``latest_versions`` resolves
it to the newest version per doc_id with one partial aggregation (no window,
so a hot doc_id costs nothing extra); "current documents" are the live,
non-blank ones.  Normalization, statistics and quality rules are JVM
expressions; only Unicode composition and the word-pair count use Arrow UDFs.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.functions.hashing import digest, hash128, md5_prefix_int
from tessera.functions.text import (each_text, is_blank, lang_code, match_tokens, n_ws_tokens,
                                    normalize_text as normalized, words)
from tessera.operators.changelog import ChangeLogTable
from tessera.operators.rows import newest_per_key
from tessera.session import job_dir, materialize, run_dir
from tessera.sources import load

DOC_COLUMNS = ["doc_id", "source", "ext_id", "url", "title", "text", "lang_hint", "license",
               "tags", "meta", "created_at", "ingested_at"]


# ---------------------------------------------------------------- versions

def latest_versions(feed: DataFrame) -> DataFrame:
    """Newest version per doc_id (greatest ingested_at), deletions included."""
    return newest_per_key(feed, ["doc_id"], ["ingested_at"])


def current_from_feed(feed: DataFrame, columns: list[str | Column] | None = None) -> DataFrame:
    """Live documents with non-blank text: the 'current documents' of every job.

    Only ``columns`` (default: all document columns) travel through the
    newest-version aggregation.  They may be expressions, such as a text's length,
    which are computed before it; texts are shuffled only where they are asked for."""
    picked = feed.select(*(columns or DOC_COLUMNS))
    keys = [c for c in ("doc_id", "ingested_at", "is_deleted") if c not in picked.columns]
    carried = feed.select(*(columns or DOC_COLUMNS), *keys, is_blank(F.col("text")).alias("_blank"))
    return latest_versions(carried).where(~F.col("is_deleted") & ~F.col("_blank")).select(*picked.columns)


def current_documents(spark: SparkSession, data_dir: str, *columns: str | Column) -> DataFrame:
    """Current documents with ``columns`` (all document columns when none are named)."""
    return current_from_feed(load(spark, data_dir, "source_docs"), list(columns) or None)


def normalized_documents(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """doc_id, normalized text and any ``extra`` columns of the current documents."""
    docs = current_documents(spark, data_dir, "doc_id", "text", *extra)
    return docs.select("doc_id", *extra, normalized(F.col("text")).alias("text"))


def feed_batches(feed: DataFrame) -> DataFrame:
    """Label each feed row with its delivery batch: the UTC calendar month of ingestion."""
    return feed.withColumn("batch_id", F.date_format("ingested_at", "yyyy-MM"))


def doc_version_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed batch by batch to a current-documents table.

    Each monthly batch is merged into a merge-on-read table keyed by doc_id
    (newest ingested_at wins, deletions are kept as tombstones so an older
    version delivered late cannot resurrect a document).  Batches already
    applied are skipped, so a rerun under the same ``tessera.run.id`` resumes
    where the last one stopped.
    """
    feed = feed_batches(load(spark, data_dir, "source_docs"))
    table = ChangeLogTable(spark, job_dir(spark, "doc_version_upsert"), key=["doc_id"],
                           order=["ingested_at"], tombstone="is_deleted")
    batch_ids = sorted(r.batch_id for r in feed.select("batch_id").distinct().collect())
    for b in batch_ids:
        table.apply(feed.where(F.col("batch_id") == b).drop("batch_id"), b)
    return table.read().select(*DOC_COLUMNS)


HISTORY_COLUMNS = ["doc_id", "valid_from", "valid_to", "is_deleted", "is_current", "text_changed"]


def _history_rows(versions: DataFrame) -> DataFrame:
    """History rows for (doc_id, valid_from, is_deleted, text_key, prior_key, known_change)
    where prior_key is the text key of the version before the first row of a doc
    (null when the doc has no earlier version) and known_change keeps an already
    computed text_changed for rows that are only re-closed."""
    w = Window.partitionBy("doc_id").orderBy("valid_from")
    prev_key = F.coalesce(F.lag("text_key").over(w), F.col("prior_key"))
    first = F.lag("valid_from").over(w).isNull() & F.col("prior_key").isNull()
    return (versions
            .withColumn("valid_to", F.lead("valid_from").over(w))
            .withColumn("text_changed",
                        F.when(F.col("known_change").isNotNull() | F.col("is_open"), F.col("known_change"))
                        .when(first, F.lit(None).cast("boolean"))
                        .otherwise(~F.col("text_key").eqNullSafe(prev_key)))
            .withColumn("is_current", F.col("valid_to").isNull() & ~F.col("is_deleted")))


def merge_history(table: ChangeLogTable, batch: DataFrame, rev: int) -> None:
    """Merge one later feed batch into the history table.

    Only the open version (valid_to null) of each document the batch touches is
    rewritten, to close it; closed versions are never read back or rewritten.
    A hidden text key (a digest; null text stays null) decides text_changed.
    """
    spark = batch.sparkSession
    new = (newest_per_key(batch, ["doc_id", "ingested_at"], ["ingested_at"])
           .select("doc_id", F.col("ingested_at").alias("valid_from"), "is_deleted",
                   digest(F.col("text")).alias("text_key")))
    applied = table.applied_batches()
    if applied:
        open_rows = (table.read_all().where(F.col("valid_to").isNull())
                     .join(new.select("doc_id").distinct(), "doc_id", "left_semi")
                     .select("doc_id", "valid_from", "is_deleted", "text_key",
                             F.col("text_changed").alias("known_change"), F.lit(True).alias("is_open")))
    else:
        open_rows = spark.createDataFrame([], "doc_id bigint, valid_from timestamp, is_deleted boolean, "
                                              "text_key binary, known_change boolean, is_open boolean")
    staged = (new.withColumn("known_change", F.lit(None).cast("boolean")).withColumn("is_open", F.lit(False))
              .unionByName(open_rows).withColumn("prior_key", F.lit(None).cast("binary")))
    rows = _history_rows(staged).select(*HISTORY_COLUMNS, "text_key", F.lit(rev).alias("__rev"))
    table.apply(rows, f"{rev:06d}")


def doc_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every document version, built batch by batch (monthly
    feed batches, applied in ingestion order) into a history table that never
    rewrites closed versions."""
    feed = feed_batches(load(spark, data_dir, "source_docs"))
    table = ChangeLogTable(spark, job_dir(spark, "doc_version_history"), key=["doc_id", "valid_from"],
                           order=["__rev"])
    batch_ids = sorted(r.batch_id for r in feed.select("batch_id").distinct().collect())
    for rev, b in enumerate(batch_ids):
        merge_history(table, feed.where(F.col("batch_id") == b).drop("batch_id"), rev)
    return table.read_all().select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------- normalization

def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized text of every current document and whether it changed."""
    docs = current_documents(spark, data_dir, "doc_id", "text").select("doc_id", F.col("text").alias("raw"))
    return (docs.withColumn("text", normalized(F.col("raw")))
            .select("doc_id", "text", (F.col("text") != F.col("raw")).alias("changed")))


def normalize_lang_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct language hint with its language code."""
    hints = load(spark, data_dir, "source_docs").select("lang_hint").distinct()
    return hints.select("lang_hint", lang_code(F.col("lang_hint")).alias("lang"))


NORMALIZE_LANG_HINTS_SQL = """
WITH h AS (SELECT DISTINCT lang_hint FROM source_docs),
b AS (SELECT lang_hint, regexp_split_to_array(lower(trim(lang_hint)), '[-_]')[1] AS base FROM h)
SELECT lang_hint, CASE WHEN base IN ('en', 'fr', 'de', 'es') THEN base ELSE 'und' END AS lang FROM b
"""

# Unicode white space as a regular-expression class body (DuckDB's \\s is ASCII only).
WS = "\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"

# Current documents in DuckDB: newest version per doc_id, live, non-blank text.
CURRENT_DOCS_CTE = """
latest AS (SELECT * FROM source_docs
           QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at DESC) = 1),
cur AS (SELECT * FROM latest WHERE NOT is_deleted AND text IS NOT NULL
        AND NOT regexp_full_match(text, '[""" + WS + """]*'))
"""


# ---------------------------------------------------------------- statistics

def count_chars(text: Column, char_class: str) -> Column:
    """Number of characters of ``char_class`` (a regex class body), computed by
    deleting runs of all other characters: one regex match per run, not per character."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def text_stats_columns(text: Column) -> list[Column]:
    n_words = F.regexp_count(text, F.lit("[^ \n]+")).cast("long")
    letters = count_chars(text, r"\p{L}")
    word_chars = F.length(text) - count_chars(text, " \n")
    symbols = count_chars(text, "#") + F.regexp_count(text, F.lit(r"\.\.\.|…"))
    nz = F.when(n_words > 0, n_words)
    return [
        n_words.alias("n_words"),
        (count_chars(text, "\n") + 1).cast("long").alias("n_lines"),
        (word_chars / nz).cast("double").alias("mean_word_len"),
        (F.regexp_count(text, F.lit(r"(?<![^ \n])[^ \n\p{L}]*+\p{L}")) / nz).cast("double").alias("alpha_word_ratio"),
        (symbols / nz).cast("double").alias("symbol_ratio"),
        (count_chars(text, r"\p{Lu}") / F.when(letters > 0, letters)).cast("double").alias("upper_ratio"),
    ]


def doc_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, line, word-length, letter, symbol and capital statistics per document."""
    docs = normalized_documents(spark, data_dir)
    return docs.select("doc_id", *text_stats_columns(F.col("text")))


@F.arrow_udf(DoubleType())
def top_pair_char_frac(texts: pa.Array) -> pa.Array:
    """Share of word characters covered by the most frequent pair of adjacent
    words (lower-cased); the earliest pair wins ties.  Null below two words."""
    def one(t):
        if t is None:
            return None
        ws = [w for w in re.split("[ \n]+", t.lower()) if w]
        if len(ws) < 2:
            return None
        (a, b), n = Counter(zip(ws, ws[1:])).most_common(1)[0]
        return n * (len(a) + len(b)) / sum(len(w) for w in ws)
    return each_text(texts, one, pa.float64())


def _array_len_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + F.length(x))


def repetition_columns(text: Column) -> list[Column]:
    lines = F.filter(F.split(text, "\n"), lambda x: x != "")
    uniq = F.array_distinct(lines)
    n = F.size(lines)
    chars = _array_len_sum(lines)
    return [
        F.coalesce(((n - F.size(uniq)) / F.when(n > 0, n)), F.lit(0.0)).cast("double").alias("dup_line_frac"),
        F.coalesce(((chars - _array_len_sum(uniq)) / F.when(chars > 0, chars)), F.lit(0.0))
        .cast("double").alias("dup_line_char_frac"),
        top_pair_char_frac(text).alias("top_2gram_char_frac"),
    ]


def doc_repetition_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated-line shares and the most frequent word pair's share per document."""
    docs = normalized_documents(spark, data_dir)
    return docs.select("doc_id", *repetition_columns(F.col("text")))


# Heuristic quality thresholds (rule name: fires when).
QUALITY_RULES = {
    "too_short": "n_words < 50",
    "too_long": "n_words > 100000",
    "word_length": "mean_word_len < 3 OR mean_word_len > 10",
    "symbols": "symbol_ratio > 0.1",
    "alpha": "alpha_word_ratio < 0.8",
    "bullets": "bullet_frac > 0.9",
    "ellipsis": "ellipsis_frac > 0.3",
    "dup_lines": "dup_line_frac > 0.3",
    "dup_line_chars": "dup_line_char_frac > 0.2",
    "top_2gram": "top_2gram_char_frac > 0.2",
}


def quality_flags(docs: DataFrame) -> DataFrame:
    """Adds ``reasons`` (fired rule names, ascending; ['empty'] for empty text)
    and ``keep`` to a frame with normalized ``text``."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda x: x != "")
    n_lines = F.size(lines)
    bullets = F.size(F.filter(lines, lambda x: x.rlike("^[•*-]")))
    ellipsis = F.size(F.filter(lines, lambda x: x.rlike(r"(\.\.\.|…)$")))
    staged = docs.select(
        "*", *text_stats_columns(text), *repetition_columns(text),
        (bullets / F.when(n_lines > 0, n_lines)).alias("bullet_frac"),
        (ellipsis / F.when(n_lines > 0, n_lines)).alias("ellipsis_frac"))
    fired = F.array_compact(F.array(*[F.when(F.expr(cond), F.lit(name))
                                      for name, cond in QUALITY_RULES.items()]))
    reasons = F.when(text == "", F.array(F.lit("empty"))).otherwise(F.array_sort(fired))
    return (staged.withColumn("reasons", reasons)
            .withColumn("keep", F.size("reasons") == 0)
            .select(*docs.columns, "reasons", "keep"))


def quality_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the heuristic quality rules each current document breaks."""
    return quality_flags(normalized_documents(spark, data_dir)).select("doc_id", "reasons", "keep")


def clean_and_filter(docs: DataFrame) -> DataFrame:
    """Normalize current documents and mark kept/rejected with reasons."""
    staged = docs.select("doc_id", "source", lang_code(F.col("lang_hint")).alias("lang"),
                         normalized(F.col("text")).alias("text"))
    return quality_flags(staged).select("doc_id", "source", "lang", "text", "keep", "reasons")


def corpus_clean_and_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write kept and rejected documents (with reasons) as two tables and a
    per-source count report; return every document with its decision."""
    out = run_dir(spark, "corpus_clean_and_filter")
    result = materialize(clean_and_filter(current_documents(spark, data_dir, "doc_id", "source", "lang_hint", "text")))
    result.where(F.col("keep")).write.parquet(f"{out}/kept")
    result.where(~F.col("keep")).write.parquet(f"{out}/rejected")
    written = spark.read.parquet(f"{out}/kept").unionByName(spark.read.parquet(f"{out}/rejected"))
    (written.groupBy("source").agg(F.count_if(F.col("keep")).alias("kept"),
                                   F.count_if(~F.col("keep")).alias("rejected"))
     .write.parquet(f"{out}/report"))
    return written.select("doc_id", "source", "lang", "text", "keep", "reasons")


# ---------------------------------------------------------------- licenses and languages

# License notices (case-insensitive phrase -> license id).
LICENSE_PHRASES = [
    ("SPDX-License-Identifier: MIT", "MIT"),
    ("MIT License", "MIT"),
    ("SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
    ("Apache License, Version 2.0", "Apache-2.0"),
    ("CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ("Creative Commons Attribution 4.0", "CC-BY-4.0"),
    ("CC BY 4.0", "CC-BY-4.0"),
    ("GNU General Public License v3 or later", "GPL-3.0-or-later"),
    ("All rights reserved", "all-rights-reserved"),
]


def tag_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in document text, compared with the declared license."""
    docs = current_documents(spark, data_dir, "doc_id", "text", "license")
    low = F.lower(F.col("text"))
    found = F.array_sort(F.array_distinct(F.array_compact(F.array(
        *[F.when(low.contains(phrase.lower()), F.lit(lic)) for phrase, lic in LICENSE_PHRASES]))))
    declared = F.lower(F.regexp_replace(F.col("license"), r"(?U)^\s+|\s+$", ""))
    staged = docs.select("doc_id", found.alias("licenses"), declared.alias("declared"))
    conflict = (F.col("declared").isNotNull() & (F.col("declared") != "unknown") &
                ~F.exists("licenses", lambda x: F.lower(x) == F.col("declared")))
    return staged.where(F.size("licenses") > 0).withColumn("conflict", conflict)


# Frequent function words per language, used as language evidence.
STOP_WORDS = {
    "en": "the and of to in is that it for with as was on are this be by not or have from but "
          "which they you at his her we an",
    "fr": "le la les et des est une un du que qui dans pour pas sur au avec ce il elle nous vous "
          "sont mais ou plus par aux cette ne",
    "de": "der die das und ist nicht ein eine zu den von mit sich des auf für im dem auch es an "
          "als wird bei nach wie aus sie wir ich oder",
    "es": "el los las y es en del que por con para una un se no su al lo como más pero sus le ya "
          "o este ha muy también fue",
}


def language_scores(text: Column) -> Column:
    """Stop-word hits per language over lower-cased letter/digit tokens."""
    spaced = F.concat(F.lit(" "), F.array_join(match_tokens(text), " "), F.lit(" "))
    return F.struct(*[
        F.regexp_count(spaced, F.lit(" (?:" + "|".join(ws.split()) + ")(?= )")).alias(lang)
        for lang, ws in STOP_WORDS.items()])


def detect_languages(docs: DataFrame) -> DataFrame:
    """doc_id, lang and confidence from stop-word evidence in normalized text."""
    langs = list(STOP_WORDS)
    s = docs.select("doc_id", language_scores(F.col("text")).alias("s"))
    total = sum((F.col(f"s.{lang}") for lang in langs), F.lit(0))
    best = F.greatest(*[F.struct(F.col(f"s.{lang}").alias("n"), F.lit(len(langs) - i).alias("p"),
                                 F.lit(lang).alias("lang")) for i, lang in enumerate(langs)])
    return s.select("doc_id",
                    F.when(total > 0, best["lang"]).otherwise(F.lit("und")).alias("lang"),
                    F.when(total > 0, best["n"] / total).otherwise(F.lit(0.0)).cast("double")
                    .alias("confidence"))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each current document from its text, ignoring the stored hint."""
    return detect_languages(normalized_documents(spark, data_dir))


# ---------------------------------------------------------------- exact copies and shared lines

def exact_groups(docs: DataFrame) -> DataFrame:
    """doc_id, dup_of, copies for documents with equal normalized text.

    Only (doc_id, 32-byte digest) pairs are shuffled; the group table joins back
    on the digest, where adaptive execution splits a hot group of copies.
    """
    keyed = docs.select("doc_id", digest(F.col("text")).alias("d"))
    groups = keyed.groupBy("d").agg(F.min("doc_id").alias("dup_of"),
                                    F.count(F.lit(1)).cast("int").alias("copies"))
    return keyed.join(groups, "d").select("doc_id", "dup_of", "copies")


def exact_dedup_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point each current document to the lowest doc_id with the same normalized text."""
    return exact_groups(normalized_documents(spark, data_dir))


def remove_shared_lines(docs: DataFrame, min_docs: int = 5) -> DataFrame:
    """Drop lines found in at least ``min_docs`` distinct documents.

    Lines travel as 128-bit hashes: counting and the join back shuffle hashes,
    never text.  Each document then filters its own lines against its (small)
    list of common-line hashes, keeping the others in order.
    """
    line_keys = (docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
                 .where(F.col("line") != "")
                 .select("doc_id", hash128(F.col("line")).alias("h"))
                 .distinct())
    common = (line_keys.groupBy("h").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_docs).select("h"))
    per_doc = (line_keys.join(common, "h")
               .groupBy("doc_id").agg(F.collect_set("h").alias("common")))
    lines = F.split(F.col("text"), "\n")
    kept = F.filter(lines, lambda x: (x == "") | ~F.array_contains(F.col("common"), hash128(x)))
    joined = docs.join(per_doc, "doc_id", "left")
    return joined.select(
        "doc_id",
        F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("common").isNull(), F.lit(0))
         .otherwise(F.size(lines) - F.size(kept)).cast("int").alias("removed"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by five or more distinct documents."""
    docs = normalized_documents(spark, data_dir)
    groups = exact_groups(docs)
    kept = docs.join(groups.where(F.col("doc_id") == F.col("dup_of")).select("doc_id"), "doc_id")
    return remove_shared_lines(kept)


# ---------------------------------------------------------------- per-source summaries

def docs_above_source_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents longer than their source's average length."""
    docs = current_documents(spark, data_dir, "doc_id", "source", F.length("text").cast("long").alias("n_chars"))
    avg = docs.groupBy("source").agg(F.avg("n_chars").alias("source_avg"))
    return (docs.join(avg, "source").where(F.col("n_chars") > F.col("source_avg"))
            .select("doc_id", "source", "n_chars", "source_avg"))


def corpus_stats_by_source_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, characters, authors and licensed/linked counts per source and language."""
    docs = current_documents(spark, data_dir, "source", "lang_hint", F.length("text").alias("n_chars"), "meta.author", "license", "url")
    return (docs.groupBy("source", lang_code(F.col("lang_hint")).alias("lang"))
            .agg(F.count(F.lit(1)).alias("docs"),
                 F.sum("n_chars").cast("long").alias("chars"),
                 F.count_distinct("author").alias("authors"),
                 F.count("license").alias("with_license"),
                 F.count("url").alias("with_url")))


def doc_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread, exact median and 90th percentile of words per source, and the
    correlation of words with views."""
    docs = current_documents(spark, data_dir, "source", n_ws_tokens(F.col("text")).alias("words"), F.col("meta.views").alias("views"))
    pairs = F.count(F.when(F.col("views").isNotNull(), F.lit(1)))
    corr = F.corr(F.col("words").cast("double"), F.col("views").cast("double"))
    return (docs.groupBy("source")
            .agg(F.count(F.lit(1)).alias("docs"),
                 F.avg("words").alias("mean_words"),
                 F.stddev_samp("words").alias("stddev_words"),
                 F.percentile("words", 0.5).alias("median_words"),
                 F.percentile("words", 0.9).alias("p90_words"),
                 pairs.alias("pairs"), corr.alias("corr"))
            .select("source", "docs", "mean_words", "stddev_words",
                    F.col("median_words").cast("double"), F.col("p90_words").cast("double"),
                    F.when((F.col("pairs") >= 2) & ~F.isnan("corr"), F.col("corr"))
                     .alias("corr_words_views")))


def doc_length_rank_in_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """rank, dense_rank, percent_rank and quartile of document length within a source.

    Ranks come from a histogram of lengths per source, so the only window that
    spans a whole source runs over distinct lengths, not over documents; the
    tie order by doc_id is a window over (source, length) only.
    """
    docs = current_documents(spark, data_dir, "doc_id", "source", F.length("text").cast("long").alias("n_chars"))
    hist = docs.groupBy("source", "n_chars").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("source").orderBy(F.desc("n_chars"))
    ranks = (hist
             .withColumn("longer", F.coalesce(F.sum("cnt").over(
                 w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("dense_rank", F.row_number().over(w))
             .withColumn("n", F.sum("cnt").over(Window.partitionBy("source"))))
    tie = Window.partitionBy("source", "n_chars").orderBy("doc_id")
    p = F.col("longer") + F.row_number().over(tie)
    q, r = F.floor(F.col("n") / 4), F.col("n") % 4
    quartile = F.when(p <= r * (q + 1), F.floor((p - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((p - r * (q + 1) - 1) / q) + 1)
    return (docs.join(ranks, ["source", "n_chars"])
            .select("doc_id", "source", "n_chars",
                    (F.col("longer") + 1).cast("int").alias("rank"),
                    F.col("dense_rank").cast("int"),
                    F.when(F.col("n") > 1, F.col("longer") / (F.col("n") - 1)).otherwise(0.0)
                     .cast("double").alias("percent_rank"),
                    quartile.cast("int").alias("quartile")))


def top_docs_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most viewed current documents of each source."""
    docs = current_documents(spark, data_dir, "source", "doc_id", F.col("meta.views").alias("views")).where("views is not null")
    w = Window.partitionBy("source").orderBy(F.desc("views"), F.asc("doc_id"))
    return (docs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5)
            .select("source", "rank", "doc_id", "views"))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per unordered pair of normalized tags appearing together."""
    docs = current_documents(spark, data_dir, "tags")
    tags = F.array_sort(F.array_distinct(F.filter(
        F.transform("tags", lambda t: F.lower(F.regexp_replace(t, r"(?U)^\s+|\s+$", ""))),
        lambda t: t.isNotNull() & (t != ""))))
    staged = docs.select(tags.alias("t")).where(F.size("t") >= 2)
    n = F.size("t")
    pairs = F.flatten(F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.transform(
        F.slice("t", i + 1, n), lambda b: F.struct(F.element_at("t", i).alias("a"), b.alias("b")))))
    return (staged.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("docs")))


def approx_doc_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of words per source (one pass,
    mergeable summaries with 1/10000 rank error)."""
    docs = current_documents(spark, data_dir, "source", n_ws_tokens(F.col("text")).alias("w"))
    q = F.percentile_approx("w", [0.5, 0.9, 0.99], 10000)
    return (docs.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), q.alias("q"))
            .select("source", "docs", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))


# ---------------------------------------------------------------- chunks, splits, writes

def chunk_docs(spark: SparkSession, data_dir: str, size: int = 512, overlap: int = 64) -> DataFrame:
    """Overlapping word windows of normalized documents."""
    step = size - overlap
    docs = normalized_documents(spark, data_dir).select("doc_id", words(F.col("text")).alias("w"))
    n = F.size("w")
    last = F.greatest(F.lit(0), F.ceil((n - size) / F.lit(step))).cast("int")
    staged = docs.where(n > 0).select("doc_id", "w", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    chunk = F.slice("w", F.col("k") * step + 1, size)
    return staged.select("doc_id", F.col("k").alias("chunk_no"), (F.col("k") * step).alias("start_word"),
                         F.size(chunk).alias("n_words"), F.array_join(chunk, " ").alias("text"))


def split_and_mix(docs: DataFrame, registry: DataFrame) -> DataFrame:
    """doc_id, source, split and in_mix for documents and the source registry.

    Train documents are sampled per source at rate (w_s / n_s) / max_t (w_t / n_t)
    by a hash threshold, so membership is reproducible and needs no shuffle of
    documents: only per-source counts are aggregated and broadcast back.
    """
    bucket = md5_prefix_int(F.col("doc_id").cast("string")) % 100
    split = F.when(bucket < 90, "train").when(bucket < 95, "validation").otherwise("test")
    staged = docs.select("doc_id", "source", split.alias("split"))
    active = registry.where(F.col("active")).select("source", "mix_weight")
    counts = (staged.where(F.col("split") == "train").groupBy("source").agg(F.count(F.lit(1)).alias("n"))
              .join(F.broadcast(active), "source")
              .withColumn("per_doc", F.col("mix_weight") / F.col("n")))
    rates = counts.withColumn("rate", F.col("per_doc") / F.max("per_doc").over(Window.partitionBy()))
    rates = rates.select("source", "rate")
    u = md5_prefix_int(F.concat(F.lit("mix-"), F.col("doc_id").cast("string"))) / F.lit(float(16 ** 15))
    in_mix = (F.when(~F.col("is_active"), False)
              .when(F.col("split") != "train", True)
              .otherwise(F.coalesce(u < F.col("rate"), F.lit(False))))
    return (staged.join(F.broadcast(active.select("source", F.lit(True).alias("is_active"))), "source", "left")
            .join(F.broadcast(rates), "source", "left")
            .withColumn("is_active", F.coalesce("is_active", F.lit(False)))
            .select("doc_id", "source", "split", in_mix.alias("in_mix")))


def dataset_split_and_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign splits, sample train to the registry weights, and write one folder per split."""
    docs = current_documents(spark, data_dir, "doc_id", "source")
    result = split_and_mix(docs, load(spark, data_dir, "source_registry"))
    out = run_dir(spark, "dataset_split_and_mix")
    result.write.partitionBy("split").parquet(out)
    return spark.read.parquet(out).select("doc_id", "source", "split", "in_mix")


def partitioned_doc_write(spark: SparkSession, data_dir: str, max_rows: int = 10_000) -> DataFrame:
    """Write current documents partitioned by source and language, at most
    ``max_rows`` per file; reruns replace the partitions they write."""
    docs = current_documents(spark, data_dir).withColumn("lang", lang_code(F.col("lang_hint")))
    out = run_dir(spark, "partitioned_doc_write")
    write_partitioned(docs, out, ["source", "lang"], max_rows)
    back = spark.read.parquet(out).withColumn("file", F.input_file_name())
    return (back.groupBy("source", "lang")
            .agg(F.count(F.lit(1)).alias("docs"), F.count_distinct("file").cast("int").alias("files")))


def write_partitioned(df: DataFrame, path: str, by: list[str], max_rows: int, key: str = "doc_id") -> None:
    """Partitioned Parquet write with a row cap per file.

    Rewriting a partition on a rerun is the point of this writer, so partitions
    present in ``df`` replace those at ``path``; partitions absent from ``df``
    are left alone.  Each output partition is split into ceil(rows / max_rows)
    hash buckets of ``key`` (sizes come from a per-partition count, a table of
    one row per partition), so a hot partition is written by many tasks, each
    producing files of about ``max_rows`` rows.
    """
    spark = df.sparkSession
    sizes = df.groupBy(*[F.col(c).alias(f"__{c}") for c in by]).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(max_rows)).cast("int").alias("__n"))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by]  # rows without a value have a partition too
    salted = (df.join(F.broadcast(sizes), same).drop(*[f"__{c}" for c in by])
              .withColumn("__b", F.pmod(F.xxhash64(key), F.col("__n")))
              .repartition(*by, "__b").drop("__n", "__b"))
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (salted.write.mode("overwrite").option("maxRecordsPerFile", max_rows)
         .partitionBy(*by).parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def all_text_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document texts and chat contents stacked by column name, every row kept."""
    docs = current_documents(spark, data_dir, "doc_id", "text").select(
        F.lit("doc").alias("origin"), "doc_id", F.col("text"))
    chats = (load(spark, data_dir, "chat_turns").where(~is_blank(F.col("content")))
             .select(F.lit("chat").alias("origin"), "session_id", "turn_index",
                     F.col("content").alias("text")))
    return (docs.unionByName(chats, allowMissingColumns=True)
            .select("origin", "doc_id", "session_id", "turn_index", "text"))


# ---------------------------------------------------------------- DuckDB statements of the simpler jobs

DOC_VERSION_UPSERT_SQL = "WITH " + CURRENT_DOCS_CTE.replace(
    "cur AS (SELECT * FROM latest WHERE NOT is_deleted AND text IS NOT NULL", "cur0 AS (SELECT 1") + """
SELECT doc_id, source, ext_id, url, title, text, lang_hint, license, tags, meta, created_at, ingested_at
FROM latest WHERE NOT is_deleted
"""

DOCS_ABOVE_SOURCE_AVERAGE_SQL = "WITH " + CURRENT_DOCS_CTE + """,
s AS (SELECT doc_id, source, length(text)::BIGINT AS n_chars FROM cur)
SELECT doc_id, source, n_chars, avg_ AS source_avg FROM (
  SELECT *, avg(n_chars) OVER (PARTITION BY source) AS avg_ FROM s) WHERE n_chars > avg_
"""

CORPUS_STATS_BY_SOURCE_LANG_SQL = "WITH " + CURRENT_DOCS_CTE + """,
l AS (SELECT *, regexp_split_to_array(lower(trim(lang_hint)), '[-_]')[1] AS base FROM cur)
SELECT source, CASE WHEN base IN ('en', 'fr', 'de', 'es') THEN base ELSE 'und' END AS lang,
  count(*)::BIGINT AS docs, sum(length(text))::BIGINT AS chars,
  count(DISTINCT meta.author)::BIGINT AS authors, count(license)::BIGINT AS with_license,
  count(url)::BIGINT AS with_url
FROM l GROUP BY ALL
"""

TOP_DOCS_PER_SOURCE_SQL = "WITH " + CURRENT_DOCS_CTE + """
SELECT source, rank::INT AS rank, doc_id, views FROM (
  SELECT source, doc_id, meta.views AS views,
    row_number() OVER (PARTITION BY source ORDER BY meta.views DESC, doc_id) AS rank
  FROM cur WHERE meta.views IS NOT NULL) WHERE rank <= 5
"""

DOC_LENGTH_RANK_IN_SOURCE_SQL = "WITH " + CURRENT_DOCS_CTE + """,
s AS (SELECT doc_id, source, length(text)::BIGINT AS n_chars FROM cur)
SELECT doc_id, source, n_chars,
  rank() OVER w::INT AS rank, dense_rank() OVER w::INT AS dense_rank,
  percent_rank() OVER w AS percent_rank,
  ntile(4) OVER (PARTITION BY source ORDER BY n_chars DESC, doc_id)::INT AS quartile
FROM s WINDOW w AS (PARTITION BY source ORDER BY n_chars DESC)
"""

TAG_COOCCURRENCE_SQL = "WITH " + CURRENT_DOCS_CTE + """,
t AS (SELECT DISTINCT doc_id, lower(trim(x)) AS tag FROM (SELECT doc_id, unnest(tags) AS x FROM cur)
      WHERE x IS NOT NULL AND lower(trim(x)) <> '')
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*)::BIGINT AS docs
FROM t a JOIN t b ON a.doc_id = b.doc_id AND a.tag < b.tag GROUP BY ALL
"""

DOC_LENGTH_STATS_SQL = "WITH " + CURRENT_DOCS_CTE + """,
s AS (SELECT source, len(regexp_extract_all(text, '[^""" + WS + """]+'))::BIGINT AS words,
        meta.views AS views FROM cur)
SELECT source, count(*)::BIGINT AS docs, avg(words) AS mean_words, stddev_samp(words) AS stddev_words,
  quantile_cont(words, 0.5) AS median_words, quantile_cont(words, 0.9) AS p90_words,
  CASE WHEN count(views) >= 2 THEN corr(words, views) END AS corr_words_views
FROM s GROUP BY source
"""

DATASET_SPLIT_AND_MIX_SQL = "WITH " + CURRENT_DOCS_CTE + """,
s AS (SELECT doc_id, source,
        CASE WHEN ('0x' || substr(md5(doc_id::VARCHAR), 1, 15))::BIGINT % 100 < 90 THEN 'train'
             WHEN ('0x' || substr(md5(doc_id::VARCHAR), 1, 15))::BIGINT % 100 < 95 THEN 'validation'
             ELSE 'test' END AS split,
        ('0x' || substr(md5('mix-' || doc_id::VARCHAR), 1, 15))::BIGINT / 16.0 ^ 15 AS u FROM cur),
a AS (SELECT source, mix_weight FROM source_registry WHERE active),
n AS (SELECT source, count(*) AS n FROM s WHERE split = 'train' GROUP BY source),
r AS (SELECT a.source, (mix_weight / n) / max(mix_weight / n) OVER () AS rate FROM a JOIN n USING (source))
SELECT s.doc_id, s.source, s.split,
  CASE WHEN a.source IS NULL THEN false WHEN s.split <> 'train' THEN true
       ELSE coalesce(s.u < r.rate, false) END AS in_mix
FROM s LEFT JOIN a USING (source) LEFT JOIN r USING (source)
"""

ALL_TEXT_UNION_SQL = "WITH " + CURRENT_DOCS_CTE + """
SELECT 'doc' AS origin, doc_id, NULL::BIGINT AS session_id, NULL::INT AS turn_index, text FROM cur
UNION ALL
SELECT 'chat', NULL, session_id, turn_index, content FROM chat_turns
WHERE content IS NOT NULL AND NOT regexp_full_match(content, '[""" + WS + """]*')
"""

DOC_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT doc_id, ingested_at, is_deleted, text FROM source_docs),
h AS (SELECT doc_id, ingested_at AS valid_from,
        lead(ingested_at) OVER (PARTITION BY doc_id ORDER BY ingested_at) AS valid_to, is_deleted,
        lag(text) OVER (PARTITION BY doc_id ORDER BY ingested_at) AS prev_text, text,
        row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at) AS rn FROM v)
SELECT doc_id, valid_from, valid_to, is_deleted, (valid_to IS NULL AND NOT is_deleted) AS is_current,
  CASE WHEN rn = 1 THEN NULL ELSE text IS DISTINCT FROM prev_text END AS text_changed FROM h
"""
