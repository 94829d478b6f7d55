"""I-Match fingerprints with randomised lexicons, based on Kolcz et al. (KDD 2004).

Very common terms are uninformative, and very rare ones are mostly typos and serial numbers. A
fingerprint hashes the terms in between: once for the full lexicon, and once for each of a series
of increasingly sparse random subsets. An edit changes only the hashes of the subsets that contain
an edited term. Documents are processed with DataFrame functions only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    lit,
    log,
    lower,
    lpad,
    md5,
    rpad,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from blotter.llm.expressions import index_range, let
from blotter.llm.rows import named, spare_name, text_of
from blotter.operators.joins import broadcast_if_small, lookup_join
from blotter.storage.scratch import stage

TERM_DELIMITER_PATTERN = r"[^\p{L}\p{N}]+"

# The first subset is the full lexicon; the sampling rate decays geometrically for the rest.
NUM_SUBSETS = 48
SUBSET_DECAY_RATE = 0.87
# Subsets are hashed in tiers of this size, each pre-filtered to the terms in any of its subsets.
TIER_SIZE = 6

# Texts with a smaller fraction of their terms in the IDF band also use out-of-band terms.
MIN_BAND_SHARE = 0.1

HASH_DIGITS = 8
EMPTY_SUBSET_HASH = "0" * HASH_DIGITS


def build_lexicon(
    docs_df: DataFrame,
    *,
    min_idf: float = 2.0,
    max_idf: float = 7.0,
    text_column: str = "text",
) -> DataFrame:
    """Return the terms whose ``idf``, ln(documents / document frequency), is at most ``max_idf``.

    Terms are lower-cased runs of letters and digits. Each has ``documents``, its document
    frequency; ``subsets``, a bitmask of the random subsets containing it; and ``in_band``, whether
    its IDF is in ``[min_idf, max_idf]``. Texts are deduplicated so that copies do not inflate
    document frequencies, and null is treated as empty text. Regardless of corpus size, the lexicon
    has at most ``exp(max_idf)`` times as many terms as an average document.
    """
    texts_df = docs_df.select(text_of(text_column).alias("text")).withColumn(
        "hash", xxhash64("text")
    )
    hash_counts_df = stage(texts_df.groupBy("hash").count())
    duplicate_hashes_df = broadcast_if_small(
        hash_counts_df.filter("count > 1").select("hash")
    )
    deduplicated_df = texts_df.join(duplicate_hashes_df, "hash", "semi").distinct()
    distinct_df = texts_df.join(duplicate_hashes_df, "hash", "anti").union(
        deduplicated_df
    )

    terms_df = distinct_df.select(explode(_terms(col("text"))).alias("term"))
    doc_freq_df = terms_df.groupBy("term").agg(count("*").alias("documents"))
    idf = log(hash_counts_df.count() / col("documents"))
    new_columns = {
        "idf": idf,
        "in_band": idf >= min_idf,
        "subsets": _subset_bitmask(col("term")),
    }
    return stage(doc_freq_df.filter(idf <= max_idf).withColumns(new_columns))


def fingerprint_documents(
    docs_df: DataFrame,
    lexicon_df: DataFrame,
    *,
    keys: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return ``keys``, ``n_terms``, ``signature`` and ``fingerprint`` for each document.

    ``signature`` is the MD5 of the full text's ``n_terms`` sorted, distinct in-band terms; group by
    it to find duplicates. ``fingerprint`` has eight hex digits per subset, for ``likeness``. If
    less than ``MIN_BAND_SHARE`` of a text's terms are in the band, both also cover a secondary
    lexicon: its too-common or too-rare terms, whichever set is larger. A text with no terms,
    including null or empty text, is hashed directly so that it matches only exact duplicates.

    Identical texts have identical fingerprints, and rows with the same keys and text are
    deduplicated. Null keys are treated as ordinary values. Empty input gives empty output, and
    other columns are ignored. No shuffle occurs if ``docs_df`` is partitioned by a subset of the
    keys and the lexicon is small enough to broadcast.
    """
    text = text_of(text_column)
    term, subsets, in_band, text_hash = map(
        spare_name, ("term", "subsets", "in_band", "text_hash")
    )
    common, rare, n_terms = map(spare_name, ("common", "rare", "n_terms"))
    # Append an empty sentinel term, which is in no subset, so texts without terms keep a row.
    terms_df = docs_df.select(
        *map(named, keys),
        xxhash64(text).alias(text_hash),
        array_append(_terms(text), "").alias(term),
    ).withColumn(term, explode_outer(term))
    lookup_df = lexicon_df.select("term", "subsets", "in_band").toDF(
        term, subsets, in_band
    )
    counts_df = lexicon_df.select(
        col("term").alias(term), col("documents").alias("count")
    )
    joined_df = lookup_join(
        terms_df, lookup_df, [term], [text_hash, *keys], key_counts=counts_df
    )

    def make_entry(word: Column, bitmask: Column) -> Column:
        return struct(word.alias("term"), bitmask.alias("subsets"))

    is_rare = col(in_band).isNull() & (col(term) != "")
    # Group by the hash first: Spark sorts these rows, which is faster with few first-key ties.
    grouped_df = joined_df.groupBy(text_hash, *map(named, keys)).agg(
        collect_set(when(col(in_band), make_entry(col(term), col(subsets)))).alias(
            term
        ),
        collect_set(when(~col(in_band), col(term))).alias(common),
        collect_set(when(is_rare, col(term))).alias(rare),
    )
    enough_in_band = size(term) >= MIN_BAND_SHARE * (
        size(term) + size(common) + size(rare)
    )
    out_of_band = when(size(common) > size(rare), col(common)).otherwise(col(rare))
    secondary = transform(
        out_of_band, lambda word: make_entry(word, _subset_bitmask(word))
    )
    selected = when(enough_in_band, col(term)).otherwise(concat(term, secondary))
    grouped_df = grouped_df.withColumns(
        {n_terms: size(term), term: sort_array(selected)}
    )

    entries, doc_hash = col(term), col(text_hash)
    has_terms = size(entries) > 0
    fallback_input = concat(lit("#"), doc_hash)
    signature_input = when(has_terms, array_join(entries.term, " ")).otherwise(
        fallback_input
    )
    fallback = rpad(_format_hash_hex(F.hash(doc_hash)), NUM_SUBSETS * HASH_DIGITS, "0")
    return grouped_df.select(
        *map(named, keys),
        col(n_terms).cast("long").alias("n_terms"),
        md5(signature_input).alias("signature"),
        lower(when(has_terms, _subset_hashes(entries)).otherwise(fallback)).alias(
            "fingerprint"
        ),
    )


def likeness(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms from their fingerprints.

    With geometrically decaying sampling rates, two sets of similarity J match on about
    ``ln(1 - J) / ln(SUBSET_DECAY_RATE)`` non-empty subsets, regardless of their size. The result is
    1 if they match on the full lexicon, and 0 if they match on no subset.
    """

    def is_match(subset: Column) -> Column:
        left_hash, right_hash = (
            substring(side, subset * HASH_DIGITS + 1, HASH_DIGITS)
            for side in (left, right)
        )
        return (left_hash == right_hash) & (left_hash != EMPTY_SUBSET_HASH)

    n_matches = size(F.filter(index_range(0, lit(NUM_SUBSETS)), is_match))
    return when(is_match(lit(0)), 1.0).otherwise(
        1 - F.pow(lit(SUBSET_DECAY_RATE), n_matches)
    )


def _terms(text: Column) -> Column:
    return array_remove(array_distinct(split(lower(text), TERM_DELIMITER_PATTERN)), "")


def _subset_bitmask(term: Column) -> Column:
    def membership_bit(subset: int) -> Column:
        uniform = shiftrightunsigned(xxhash64(term, lit(subset)), 11) / 2**53
        return shiftleft((uniform < SUBSET_DECAY_RATE**subset).cast("long"), subset)

    return sum(map(membership_bit, range(NUM_SUBSETS)))


def _subset_hashes(entries: Column) -> Column:
    def filter_by_mask(terms: Column, mask: Column) -> Column:
        return F.filter(terms, lambda term: term.subsets.bitwiseAND(mask) != 0)

    def digest(hashes: Column) -> Column:
        return when(size(hashes) > 0, _format_hash_hex(F.hash(hashes))).otherwise(
            EMPTY_SUBSET_HASH
        )

    def hash_tier(terms: Column, bits: Column) -> Column:
        def hash_subsets(tier_terms: Column) -> Column:
            return transform(
                bits, lambda bit: let(filter_by_mask(tier_terms, bit).hash, digest)
            )

        tier_mask = aggregate(bits, bits[0], lambda acc, bit: acc.bitwiseOR(bit))
        return let(
            tier_mask, lambda mask: let(filter_by_mask(terms, mask), hash_subsets)
        )

    def hash_all_tiers(terms: Column) -> Column:
        bits = [lit(1 << subset).cast("long") for subset in range(NUM_SUBSETS)]
        tiers = array(
            *(array(*bits[i : i + TIER_SIZE]) for i in range(0, NUM_SUBSETS, TIER_SIZE))
        )
        return array_join(
            flatten(transform(tiers, lambda tier: hash_tier(terms, tier))), ""
        )

    def hash_entry(entry: Column) -> Column:
        return struct(
            xxhash64(entry.term).alias("hash"), entry.subsets.alias("subsets")
        )

    return let(transform(entries, hash_entry), hash_all_tiers)


def _format_hash_hex(hash_value: Column) -> Column:
    return lpad(F.hex(hash_value.cast("long").bitwiseAND(2**32 - 1)), HASH_DIGITS, "0")
