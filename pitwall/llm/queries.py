"""The operators applied to a folder of tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    context_weighting,
    decontaminate,
    html_text,
    language,
    near_dedup,
    packing,
    quality,
    reply_trees,
    resample,
    topk,
    toxicity,
    url_filter,
)
from pitwall.llm import vector_codes as compression
from pitwall.llm.tables import id_remainder, read

URL_RULES = [
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; labels of a quarter of the ids are held out of the fit."""
    documents = read(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = quality.fit(documents, read(spark, data_dir, "labels").where(~held_out))
    return quality.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality.CUT_SCORE).cast("int").alias("predicted"),
    )


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; languages of a fifth of the ids are held out of the training."""
    documents = read(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    trees = language.shared(documents, language.train(documents.where(~held_out)))
    return language.identify(documents, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; labels of a quarter of the ids are held out of the examples."""
    held_out = id_remainder("doc_id", 4) == 2
    labels = read(spark, data_dir, "labels").where(~held_out)
    return toxicity.rate(read(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.CUT_SCORE).cast("int").alias("predicted"), "evidence",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark windows, and which items they come from."""
    marked = decontaminate.find_benchmark(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), keep=["doc_id"])
    found = F.col(decontaminate.FOUND)
    return marked.select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ",").cast("binary"), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"), found["passages"].alias("passages"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read(spark, data_dir, "documents"), path)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate documents that every document belongs to, and the one kept of each."""
    return near_dedup.duplicate_groups(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return topk.top_k(topk.quantised(vectors), F.col("id") % 50 == 0, 5)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = html_text.main_text(read(spark, data_dir, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page may be used, by URL rules and link trust."""
    return url_filter.judge(read(spark, data_dir, "pages"), URL_RULES)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations of a turn table hold, read back from the format.

    ``turns`` has columns conv_id, turn, role and text.
    """
    formatted = reply_trees.conversations(reply_trees.chained(turns))
    read_back = formatted.select("conv_id", "formatted", reply_trees.turns_of(F.col("formatted")).alias("turns"))
    line = F.lit("\n")
    whole = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)))
    loss = F.concat_ws("", reply_trees.learned(F.col("turns")))
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark texts."""
    return resample.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of every document; a tenth of the ids is held out of the training."""
    documents = read(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 10) == 0
    scores = context_weighting.score(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_codes(spark: SparkSession, data_dir: str, parts: int = 4) -> DataFrame:
    """Every vector as one hex byte per part, with its error and that of all vectors with its label."""
    found, book = compression.compress(read(spark, data_dir, "embeddings"), "embedding", "vec_id", parts)
    rows = found.select("row.vec_id", "row.label", "codes", "error")
    by_label = rows.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "its_label")
    digits = F.transform("codes", lambda x: F.lower(F.lpad(F.hex(x), 2, "0")))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("its_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(compression.digest(book, parts)).alias("codebooks_sha256"))
