"""Learn a lexicon of words and stems that indicate toxic text."""

import string
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewright.llm.common.texts import TextBlock, Words, byte_set

FOLDS = 5
MAX_TERMS = 50_000
MILD, STRONG = 1, 2

# Thresholds per tier: the minimum likelihood ratio of toxic to non-toxic text, and the maximum
# probability that a non-toxic term looks this toxic by chance (p-value).
_TIERS = {STRONG: (30, 1e-5), MILD: (10, 2e-3)}
# A stem is a prefix of a longer word, with one of these lengths, followed by the stem marker.
_STEM_LENGTHS = range(3, 10)
_STEM_MARK = "-"

LETTERS = byte_set(string.ascii_letters.encode() + bytes(range(0x80, 0x100)))
_WORD_BYTES = LETTERS | byte_set(string.digits.encode())
# Symbols that mask letters within a word, and the mapping from lookalike symbols and digits to letters.
_MASK_BYTES = byte_set(b"@$*")
_LOOKALIKES = np.frombuffer(bytes.maketrans(b"013457@$", b"oieastas"), np.uint8)


def lower_case_words(texts: TextBlock) -> Words:
    """Tokenize valid UTF-8 texts into lowercase runs of letters and digits, keeping interior masking symbols."""
    texts = TextBlock.of(pc.utf8_lower(texts.to_arrow(pa.large_string())))
    data = texts.data
    is_word_byte = texts.look_up(_WORD_BYTES).copy()
    # Lead bytes C2 and E2 start the punctuation and symbols in Latin-1 and in U+2000 to U+2FFF.
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)
        ] = False
    is_word_byte[1:-1] |= (
        texts.look_up(_MASK_BYTES)[1:-1] & is_word_byte[:-2] & is_word_byte[2:]
    )
    return Words(texts, is_word_byte)


def normalize_lookalikes(vocabulary: TextBlock) -> pa.Array:
    """Replace lookalike symbols and digits (leetspeak) with the corresponding letters."""
    return (
        TextBlock(vocabulary.look_up(_LOOKALIKES), vocabulary.offsets)
        .to_arrow(pa.large_string())
        .cast(pa.string())
    )


@dataclass(frozen=True)
class Lexicon:
    """Words and stems with their tiers. Column k is learned with fold k held out; column `FOLDS` uses all folds."""

    terms: pa.Array
    tiers: np.ndarray

    @classmethod
    def of(cls, tiers: dict[str, list[int]]) -> "Lexicon":
        return cls(
            pa.array(list(tiers), pa.string()),
            np.array(list(tiers.values()), np.int8).reshape(-1, FOLDS + 1),
        )

    def tiers_of(self, words: pa.Array) -> np.ndarray:
        """Return the highest tier of each word and its stems, per column, or 0 if none is in the lexicon."""
        tier_table = np.vstack([self.tiers, np.zeros(FOLDS + 1, np.int8)])

        def look_up(terms: pa.Array) -> np.ndarray:
            return tier_table[pc.index_in(terms, self.terms).fill_null(-1).to_numpy()]

        tiers = look_up(words)
        lengths = pc.utf8_length(words).to_numpy()
        for length in _STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), _STEM_MARK, ""
            )
            tiers = np.maximum(tiers, look_up(stems) * (lengths > length)[:, None])
        return tiers


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn the `MAX_TERMS` most frequent toxic terms from examples with a `label`, a `fold` and distinct `words`."""
    conditions = {
        f"n_{label}_{fold}": f"label = {label} AND fold = {fold}"
        for label in (0, 1)
        for fold in range(FOLDS)
    }
    totals = examples.selectExpr(
        *(
            f"sum(IF({condition}, size(words), 0)) AS {name}"
            for name, condition in conditions.items()
        )
    ).first()
    words_df = examples.select("label", "fold", F.explode("words").alias("word"))
    word_counts_df = words_df.groupBy("word").agg(
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in conditions.items()
        )
    )
    stem_exprs = (
        f"IF(length(word) > {length}, left(word, {length}) || '{_STEM_MARK}', NULL)"
        for length in _STEM_LENGTHS
    )
    terms_df = word_counts_df.withColumn(
        "term", F.explode(F.expr(f"array(word, {', '.join(stem_exprs)})"))
    ).dropna()
    sums = (F.sum(name).alias(name) for name in conditions)
    term_counts_df = (
        terms_df.groupBy("term")
        .agg(*sums, _is_redundant_stem().alias("short"))
        .filter("NOT short")
    )

    def compute_tier(held_out_fold: int) -> Column:
        nontoxic_cols, toxic_cols = (
            [f"n_{label}_{fold}" for fold in range(FOLDS) if fold != held_out_fold]
            for label in (0, 1)
        )
        nontoxic_total, toxic_total = (
            sum(totals[name] or 0 for name in cols) + 1
            for cols in (nontoxic_cols, toxic_cols)
        )
        return _tier(
            F.expr("+".join(toxic_cols)),
            F.expr("+".join(nontoxic_cols)),
            toxic_total / (toxic_total + nontoxic_total),
        )

    n_toxic = F.expr("+".join(f"n_1_{fold}" for fold in range(FOLDS)))
    tiers = F.array(*map(compute_tier, range(FOLDS + 1))).alias("tiers")
    toxic_terms_df = (
        term_counts_df.filter(n_toxic > 1)
        .select("term", tiers, n_toxic.alias("uses"))
        .filter("array_max(tiers) > 0")
    )
    return Lexicon.of(
        dict(
            toxic_terms_df.orderBy(F.desc("uses"), "term")
            .limit(MAX_TERMS)
            .select("term", "tiers")
            .collect()
        )
    )


def _is_redundant_stem() -> Column:
    """Check whether a longer stem covers the same words as `term`, giving equal evidence with fewer false matches."""
    next_length = F.length("term") - len(_STEM_MARK) + 1
    all_have_longer_stem = (next_length <= max(_STEM_LENGTHS)) & (
        F.min(F.length("word")) > next_length
    )
    next_char = F.ascii(F.substring("word", next_length, F.lit(1)))
    return all_have_longer_stem & (F.min(next_char) == F.max(next_char))


def _tier(n_toxic: Column, n_nontoxic: Column, base_rate: float) -> Column:
    """Assign a tier from a term's toxic and non-toxic counts. `base_rate` is the toxic fraction of all word counts."""

    def log_ratio_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0,
            count * F.log(F.try_divide(count, (n_toxic + n_nontoxic) * expected_rate)),
        ).otherwise(0)

    # By the Chernoff bound, such counts occur by chance with probability below exp(-log_likelihood_ratio).
    log_likelihood_ratio = log_ratio_term(n_toxic, base_rate) + log_ratio_term(
        n_nontoxic, 1 - base_rate
    )
    tier_exprs = (
        F.when(
            (log_likelihood_ratio >= -log(max_p_value))
            & (n_toxic * (1 - base_rate) >= n_nontoxic * (min_ratio * base_rate)),
            tier,
        )
        for tier, (min_ratio, max_p_value) in _TIERS.items()
    )
    return F.coalesce(*tier_exprs, F.lit(0))
