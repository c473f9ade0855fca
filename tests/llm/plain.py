"""Naive reference implementations used to verify the corpus operators."""

import re
import string
from collections import Counter
from itertools import groupby

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_statistics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fingerprint(text: str | None) -> int:
    tokens = words((text or "").translate(_LOWER))
    shingles = (
        [
            " ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, 1))
        ]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes: list, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using brute-force pairwise checks."""
    roots = {}
    for root in sorted(nodes):
        queue = [root] if roots.setdefault(root, root) == root else []
        for node in queue:
            neighbors = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots |= dict.fromkeys(neighbors, root)
            queue += neighbors
    return roots


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & (2**64 - 1)).bit_count()


def remove_repeated_spans(
    texts: list[str | None], window_size: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Remove repeated byte windows and return each text's remaining bytes and removed spans."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + window_size]
        for data in encoded
        for start in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if window_counts[data[start : start + window_size]] > 1:
                removed_mask[start : start + window_size] = b"\x01" * window_size
        results.append(
            (
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
                runs(removed_mask),
            )
        )
    return results


def find_repeated_passages(
    texts: list[str | None], ngram_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's byte spans covered by word n-grams that occur more than once in ``texts``."""

    def extract_ngrams(data: bytes) -> list[tuple[tuple, int, int]]:
        matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", data))
        windows = (
            matches[start : start + ngram_size]
            for start in range(len(matches) - ngram_size + 1)
        )
        return [
            (tuple(word[0] for word in window), window[0].start(), window[-1].end())
            for window in windows
        ]

    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        ngram for data in encoded for ngram, _, _ in extract_ngrams(data)
    )
    results = []
    for data in encoded:
        repeated_mask = bytearray(len(data))
        for ngram, start, end in extract_ngrams(data):
            if ngram_counts[ngram] > 1:
                repeated_mask[start:end] = b"\x01" * (end - start)
        results.append(runs(repeated_mask))
    return results


def find_benchmark_hits(
    text: str | None, items: list[tuple], ngram_size: int = 13
) -> tuple[int, list[tuple], list]:
    """Return the text's word count, the word spans that match benchmark items, and the matching item ids."""

    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").translate(_LOWER)
        )

    tokens = tokenize(text)
    is_hit, item_ids = [False] * len(tokens), set()
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        size = min(ngram_size, len(item_tokens))
        ngrams = {
            tuple(item_tokens[start : start + size])
            for start in range(len(item_tokens) - size + 1)
        } - {()}
        for start in range(len(tokens)):
            if tuple(tokens[start : start + size]) in ngrams:
                is_hit[start : start + size] = [True] * size
                item_ids.add(item_id)
    return len(tokens), runs(is_hit), sorted(item_ids - {None})


def runs(flags) -> list[tuple[int, int]]:
    spans, start = [], 0
    for flag, run in groupby(flags):
        end = start + len(list(run))
        spans += [(start, end)] if flag else []
        start = end
    return spans
