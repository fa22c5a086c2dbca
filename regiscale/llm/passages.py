"""Remove passages that are near-duplicates of text in an earlier document, using compact windows.

1. Each text is reduced to the signatures of its ``compact_windows`` under several hash functions. A signature found in
   several documents is *shared*, and its first occurrence is its *leader*. Windows are paired only with their leader, so
   the number of pairs is linear, not quadratic, in the number of documents that contain a passage.
2. Within each document, the shared windows are interval-joined. A segment on which enough hash functions overlap
   becomes a candidate and is aligned with the earlier leader chosen by most of them.
3. Each candidate is verified against its leader's words using exact Jaccard similarity.
4. A segment may differ from that leader but still match another earlier segment, as in a chain of revisions. Segments
   that fail verification therefore fall back to the exact ``prefix_search`` over all segments with enough shared
   signatures, whether removed or not. Only copies of a leader are excluded, since the leader represents them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscale.llm import leaders, prefix_search, stretches
from regiscale.llm.batches import make_text_udf
from regiscale.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    store,
    text_hash,
    pack_document,
    unpack_document_with_results,
)
from regiscale.llm.stretches import SEGMENTS_PER_BLOCK, HASH_BYTES, PassageRules
from regiscale.operators.skew import join_skewed
from regiscale.sources.scratch import release


def match_passages(docs: DataFrame, rules: PassageRules = PassageRules()) -> DataFrame:
    """Return verified matches of ``length`` words, at ``start`` in a document and at ``source_start`` in its source.

    ``DOC_KEY_COLUMNS`` identify the document, and ``source_id`` and ``source_hash`` identify the source, which has a
    smaller ID. Every segment in a match is a near-duplicate of the aligned source segment. A segment repeated within a
    document is reported only at its first position, and a long match is split across several rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    shared_signatures = store(leaders.find_shared_signatures(texts, rules))

    extract_udf = make_text_udf(
        partial(stretches.extract_excerpts, rules), stretches.EXCERPTS_SCHEMA
    )
    excerpts_col = extract_udf("text", "doc_id", "shared").alias("excerpts")
    excerpts = store(
        texts.join(shared_signatures, "doc_id")
        .select("doc_id", text_hash(), excerpts_col)
        .select(*DOC_KEY_COLUMNS, "excerpts.*")
    )
    release(shared_signatures)
    match_results = store(_verify_candidates(excerpts, rules))

    leader_matches = match_results.select("*", F.inline("similar")).selectExpr(
        *DOC_KEY_COLUMNS,
        "start + offset AS start",
        "length",
        "source_id",
        "source_hash",
        "source_start + offset AS source_start",
    )
    leader_matches = store(leader_matches)
    distinct_excerpts = store(_collect_distinct_excerpts(excerpts, match_results))
    release(excerpts, match_results)
    fallback_matches = prefix_search.match_earlier_excerpts(distinct_excerpts, rules)
    release(distinct_excerpts)
    return leader_matches.unionByName(fallback_matches)


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove from each ``text`` all segments that have a near-duplicate in a document with a smaller ID.

    Words are split on ASCII whitespace and compared with A-Z lowercased. Every input row is returned, with
    ``passages`` (the removed spans, as code point offsets into the original text), ``n_removed_words``, ``source_ids``
    (the source documents), ``n_shared_words`` (removed here, or kept here and removed elsewhere) and ``has_repeats``.

    Null or short texts are left unchanged, as are rows with a null ID, which cannot be ordered. Rows with the same ID
    are treated as one document, and text that is repeated only within a document is kept.
    """
    matches = store(match_passages(docs, rules))

    def collect_spans_by_document(df: DataFrame, output_col: str) -> DataFrame:
        # Aggregate to one row per position first, so a heavily copied document's list is bounded by its text length.
        agg_exprs = F.max("length").alias("length"), F.min("source_id").alias(
            "source_id"
        )
        longest_spans = df.groupBy(*DOC_KEY_COLUMNS, "start").agg(*agg_exprs)
        return longest_spans.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_list(F.struct("start", "length", "source_id")).alias(output_col)
        )

    sources = matches.selectExpr(
        "source_id AS doc_id",
        "source_hash AS text_hash",
        "source_start AS start",
        "length",
        "source_id",
    )
    doc_spans = collect_spans_by_document(matches, "copied").join(
        collect_spans_by_document(sources, "original"), list(DOC_KEY_COLUMNS), "full"
    )
    has_repeats = F.col("copied").isNotNull() | F.col("original").isNotNull()
    remove_udf = make_text_udf(
        partial(stretches.cut, rules), stretches.PASSAGE_REMOVAL_SCHEMA
    )
    removal_result = remove_udf(
        F.when(has_repeats, F.col("document.text")), "copied", "original"
    )
    return unpack_document_with_results(
        select_with_doc_key(docs, pack_document())
        .join(doc_spans, list(DOC_KEY_COLUMNS), "left")
        .withColumn("cut", removal_result),
        text=F.when(has_repeats, F.col("cut.text")).otherwise(F.col("document.text")),
        passages=F.col("cut.passages"),
        n_removed_words=F.col("cut.n_removed_words"),
        source_ids=F.sort_array(
            F.array_distinct(F.coalesce("copied.source_id", F.array()))
        ),
        n_shared_words=F.col("cut.n_shared_words"),
        has_repeats=has_repeats,
    )


def _verify_candidates(excerpts: DataFrame, rules: PassageRules) -> DataFrame:
    """Compare each candidate with its leader and return its runs of ``similar`` segments and its ``variants``."""
    # An alignment may place a candidate's first words before the start of its leader.
    clamped_start = F.greatest("source_start", F.lit(0))
    candidates = excerpts.select(*DOC_KEY_COLUMNS, F.inline("candidates")).withColumn(
        "block", F.floor(clamped_start / SEGMENTS_PER_BLOCK)
    )
    leader_excerpts = (
        excerpts.selectExpr(
            "doc_id AS source_id", "text_hash AS source_hash", "inline(leading)"
        )
        .dropDuplicates(["source_id", "source_hash", "lead_start"])
        .withColumn("block", F.floor(F.col("lead_start") / SEGMENTS_PER_BLOCK))
    )
    pairs = join_skewed(candidates, leader_excerpts, ["source_id", "block"])
    pairs = pairs.filter(
        (F.col("lead_start") <= clamped_start) & (clamped_start < F.col("lead_end"))
    )
    leader_offset = F.col("source_start") - F.col("lead_start")
    aligned_words = F.col("lead_words").substr(
        F.greatest(leader_offset, F.lit(0)) * HASH_BYTES + 1, F.length("words")
    )
    compare_udf = make_text_udf(
        partial(stretches.compare, rules), stretches.MATCH_RESULT_SCHEMA
    )
    match_result = compare_udf(
        "words", aligned_words, F.greatest(-leader_offset, F.lit(0))
    )
    alignment_cols = [
        *DOC_KEY_COLUMNS,
        "start",
        "source_id",
        "source_hash",
        "source_start",
    ]
    return pairs.select(*alignment_cols, match_result.alias("verdict")).select(
        *alignment_cols, "verdict.*"
    )


def _collect_distinct_excerpts(
    excerpts: DataFrame, match_results: DataFrame
) -> DataFrame:
    """Union the originals and variants, assign each an ``excerpt`` ID and deduplicate on it."""
    originals = excerpts.select(
        *DOC_KEY_COLUMNS,
        F.inline("originals"),
        F.array().cast("array<int>").alias("unmatched"),
    )
    variants = match_results.select(*DOC_KEY_COLUMNS, "start", F.inline("variants"))
    combined = originals.unionByName(
        variants.selectExpr(
            *DOC_KEY_COLUMNS, "start + offset AS start", "words", "unmatched"
        )
    )
    return combined.withColumn("excerpt", F.xxhash64(*combined.columns)).dropDuplicates(
        ["excerpt"]
    )
