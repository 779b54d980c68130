"""Plain Python reference implementations of the corpus operators, for small inputs."""

import base64
import re
import struct
from collections import defaultdict
from itertools import combinations, groupby

import tiktoken

from rulewright.llm.queries import tokenizer_file

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def utf8(text):
    return (text or "").encode()


def pack_uint32(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def build_tiktoken_encoding(ranks=None, pattern=SPLIT_PATTERN):
    if ranks is None:
        lines = tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes().splitlines()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def find_true_runs(flags):
    """Return the (start, end) range of each maximal run of true flags."""
    runs, position = [], 0
    for flag, group in groupby(flags):
        run_length = len(list(group))
        runs += [(position, position + run_length)] * bool(flag)
        position += run_length
    return runs


def find_repeated_spans(texts, min_length):
    """Return each text's spans covered by `min_length`-byte substrings that also start earlier in corpus order."""
    seen, spans = set(), []
    for data in map(utf8, texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans.append(find_true_runs(duplicate_mask))
    return spans


def without(data, spans):
    for start, end in reversed(spans):
        data = data[:start] + data[end:]
    return data


def shingles(text, size=5):
    words = utf8(text).lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_near_duplicate_components(texts_by_id):
    """Map each document ID to its shingle count and the minimum ID in its connected component of near-duplicates."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts_by_id.items()}
    labels = {doc_id: doc_id for doc_id in texts_by_id}
    for a, b in combinations(texts_by_id, 2):
        if (
            labels[a] != labels[b]
            and 4 * min(len(shingle_sets[a]), len(shingle_sets[b]))
            >= 3 * max(len(shingle_sets[a]), len(shingle_sets[b]))
            > 0
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= 75 * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                min_label, max_label = sorted((labels[a], labels[b]))
                labels = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in labels.items()
                }
    return {
        doc_id: (len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in texts_by_id
    }


def compute_contamination(texts, benchmark_items, ngram_size=10):
    """Yield (word count, contaminated word count, matched item IDs, contaminated byte spans) for each text."""
    word_pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = word_pattern.findall(utf8(text).lower())
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, ngram_index))
    for text in texts:
        matches = list(word_pattern.finditer(utf8(text).lower()))
        words, hit_mask, matched_ids = (
            [match[0] for match in matches],
            [False] * len(matches),
            set(),
        )
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_mask[start : start + length] = [True] * length
                    matched_ids |= item_ids
        spans = [
            (matches[start].start(), matches[end - 1].end())
            for start, end in find_true_runs(hit_mask)
        ]
        yield len(words), sum(hit_mask), matched_ids, spans


def nearest(codes, queries, k):
    """Return (query ID, neighbour ID, Hamming distance, rank) for each query's k nearest neighbours.

    `codes` and `queries` map IDs to integer codes.
    """
    return {
        (query_id, neighbour_id, distance, rank)
        for query_id, query_code in queries.items()
        for rank, (distance, neighbour_id) in enumerate(
            sorted(
                ((code ^ query_code).bit_count(), row_id)
                for row_id, code in codes.items()
            )[:k],
            1,
        )
    }
