"""Jobs over a folder of corpus tables: each function takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import (
    archives, language_id, line_frequency, merge_ranks, merkle_manifest, middle_filling, phrase_fingerprint, pieces, secrets,
    shingle_join, source_mixing, toxicity, vector_search,
)
from bidscope.session import fresh_path
from bidscope.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"


def piece_model(folder: str | None = None) -> bytes:
    """The public SentencePiece vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return pieces.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return shingle_join.near_duplicates(read_table(spark, data_dir, "documents"))


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that recur over their source."""
    return line_frequency.drop_frequent_lines(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to compressed web archives and read back from them."""
    path = fresh_path(spark, "archives")
    archives.write_archives(archives.plan_records(read_table(spark, data_dir, "pages")), path)
    return archives.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from fitting."""
    docs = read_table(spark, data_dir, "documents")
    held_out = language_id.fold("doc_id", 5) == 0
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    vocabulary = language_id.Vocabulary([library.id_to_piece(i) for i in range(library.get_piece_size()) if not (
        library.is_control(i) or library.is_unknown(i) or library.is_byte(i))])
    model = language_id.fit(docs.where(~held_out).select(F.col("doc_id").alias("key"), "text", "lang"), vocabulary)
    return language_id.identify(docs, vocabulary, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents sampled to evened-out shares of sources, languages and topics, with their probabilities."""
    return source_mixing.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability")


def _text_digest(text: str | Column) -> Column:
    return F.sha2((F.col(text) if isinstance(text, str) else text).cast("binary"), 256)


def _token_digests(decoded: DataFrame) -> DataFrame:
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          _text_digest(F.array_join("ids", " ")).alias("ids_sha256"), _text_digest("text").alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    model = piece_model()
    return _token_digests(pieces.decode_tokens(pieces.encode_texts(read_table(spark, data_dir, "documents"), model), model))


def document_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same digests for the vocabulary that marks word ends."""
    definition = merge_ranks.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    tokens = merge_ranks.encode_texts(read_table(spark, data_dir, "documents"), definition)
    return _token_digests(merge_ranks.decode_tokens(tokens, definition))


def documents_with_middles_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digest of every document's fill-in-the-middle text, and of the original rebuilt from it."""
    texts = middle_filling.fill_in_middle(read_table(spark, data_dir, "documents"))
    return texts.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                        _text_digest("output").alias("output_sha256"),
                        _text_digest(middle_filling.original_text()).alias("restored_sha256"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle manifest of the documents by language, and whether it notices rows whose texts were put in lower case.

    The texts of a third of the documents are changed in the second reading
    only, to show that such rows no longer lead to the root.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    leaf = lambda text: merkle_manifest.leaf_digest("doc_id", "source", "lang", "n_chars", text)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", leaf("text").alias("leaf"), F.when(
        changed, leaf(F.translate("text", capitals, capitals.lower()))).alias("changed_leaf"))
    listed = merkle_manifest.manifest(leaves, "leaf", "lang", "doc_id").withColumn(
        "folded_root", merkle_manifest.folded_root(F.coalesce("changed_leaf", "leaf")))
    return listed.select("doc_id", "leaf", "subroot", "root", merkle_manifest.witness_digest().alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def labelled_texts(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """(key, text, toxic) of a bounded sample of the labelled documents, none of them from the third that is held out."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).where(language_id.fold("doc_id", 3) != 1)
    sample = toxicity.sample_labels(labels.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "key"))
    return docs.select(F.col("doc_id").alias("key"), "text").join(F.broadcast(sample), "key")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out from fitting."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = toxicity.fit(labelled_texts(spark, data_dir, docs))
    return toxicity.score_texts(docs, model).select(
        "doc_id", (language_id.fold("doc_id", 3) == 1).alias("held_out"), F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"),
                        count("key"), count("endpoint"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprints of every document and its edited version, with their likeness."""
    return phrase_fingerprint.neighbour_likeness(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector id."""
    return vector_search.search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


DOCUMENTS_WITH_MIDDLES_LAST_SQL = (
    "WITH h AS (SELECT doc_id, coalesce(text, '') AS text, sha256('1:' || doc_id) AS h,"
    "  regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS units FROM documents),"
    " drawn AS (SELECT *, len(units) AS n, ('0x' || h[1:8])::BIGINT % (len(units) + 1) AS c1,"
    "  ('0x' || h[9:16])::BIGINT % (len(units) + 1) AS c2, ('0x' || h[17:24])::BIGINT % 100 AS cut,"
    "  ('0x' || h[25:32])::BIGINT % 100 AS turn FROM h),"
    " cuts AS (SELECT *, array_to_string(units[1:least(c1, c2)], '') AS prefix,"
    "  array_to_string(units[least(c1, c2) + 1:greatest(c1, c2)], '') AS middle,"
    "  array_to_string(units[greatest(c1, c2) + 1:n], '') AS suffix,"
    "  CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR cut >= 90 THEN 'plain'"
    "   WHEN turn < 20 THEN 'spm' ELSE 'psm' END AS form FROM drawn)"
    " SELECT doc_id, CAST(n AS BIGINT) AS n, form,"
    "  CASE WHEN form != 'plain' THEN CAST(length(prefix) AS BIGINT) END AS prefix_chars,"
    "  CASE WHEN form != 'plain' THEN CAST(length(middle) AS BIGINT) END AS middle_chars,"
    "  sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle"
    "   ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,"
    "  sha256(text) AS restored_sha256 FROM cuts"
)
