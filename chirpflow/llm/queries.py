"""Ready-made jobs over a data folder's corpus tables, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm import bpe, chat, jaccard, language, licenses, mixing, neighbours, quality, retrieval, toxicity, urls
from chirpflow.llm.tables import in_fold, read_corpus_table


# Sites and languages that are settled by hand.
URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _digest(values: str) -> F.Column:
    return F.sha2(F.col(values).cast("binary"), 256)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: how likely each document is of good quality.

    Labels of a quarter of the ids are held out and can measure the scores.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_corpus_table(spark, data_dir, "labels").where(~in_fold("doc_id", 4, 2))
    model = quality.fit_quality(documents, labels, metadata=("n_chars",))
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``: the language of each document, learned from three quarters of the ids."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_language(documents.where(~in_fold("doc_id", 4, 2)))
    predicted = language.predict_language(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_shingles, component_id, links``: groups of documents that share four fifths of their shingles."""
    return jaccard.near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: words that a weighted mix of the sources takes of each document."""
    return mixing.mix_report(mixing.plan_mix(read_corpus_table(spark, data_dir, "documents")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of each text's token ids and of the text decoded from them."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = bpe.ByteBpe(vocabulary_file())
    vocabulary.with_lexicon(bpe.frequent_pieces(documents, vocabulary))
    decoded = bpe.decode(bpe.encode(documents, vocabulary).select("doc_id", "ids"), vocabulary)
    joined = decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"), "decoded")
    return joined.select("doc_id", "n_tokens", _digest("ids").alias("ids_sha256"), _digest("decoded").alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page's URL."""
    return urls.judge_urls(read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Lengths and digests of each formatted conversation, read back from the output.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    rendered = chat.render(chat.fold_events(chat.events_of_turns(conversations)))
    rendered = rendered.select("conversation", chat.formatted(F.col("pieces")).alias("text"), chat.loss_text(F.col("pieces")).alias("loss"))
    read = rendered.withColumn("turns", chat.read_back(F.col("text")))
    read = read.withColumn("said", F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""))
    return read.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), _digest("said").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), _digest("loss").alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: how likely each document is toxic; labels of a fifth of the ids are held out."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = toxicity.fit_toxicity(documents, read_corpus_table(spark, data_dir, "labels").where(~in_fold("doc_id", 5, 0)))
    scored = toxicity.score_toxicity(documents, lexicon)
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ten documents that BM25 finds for every twentieth document."""
    return retrieval.search(read_corpus_table(spark, data_dir, "documents"), F.col("doc_id") % 20 == 0)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` of every document.

    The base columns tell where the names of three licenses stand word for word;
    ``labels`` adds those of longer notices, found also when changed a little, and
    ``score`` is the largest share of a notice that is there.
    """
    found = licenses.find_notices(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    named = found.withColumn("named", F.filter("spans", lambda s: s["exact"]))
    starts = F.transform("named", lambda s: s["first_word"])

    def labels(spans: str) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return named.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("named").alias("base_labels"), labels("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
