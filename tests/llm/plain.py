"""Single-machine reference implementations of the corpus operators."""

import re
import string
from itertools import combinations

import numpy as np
import xxhash

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def simhash(text, shingle_size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = (
        [
            " ".join(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        ]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(fingerprints, max_distance):
    """Return the connected components of unsigned fingerprints linked by Hamming distance <= ``max_distance``."""
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= max_distance and components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def benchmark_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def contamination(docs, benchmark, ngram_size=10):
    """Yield each document's id, word count, matched word positions and sorted matching benchmark item ids."""
    items_by_ngram = {}
    for item_id, text in benchmark:
        words = benchmark_words(text)
        for i in range(max(1, len(words) - ngram_size + 1) if words else 0):
            items_by_ngram.setdefault(tuple(words[i : i + ngram_size]), set()).add(
                item_id
            )
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in docs:
        words = benchmark_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if matched_ids := items_by_ngram.get(tuple(words[i : i + length])):
                    hit_positions.update(range(i, i + length))
                    item_ids |= matched_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(item_ids - {None})


def nearest(vectors, query_id, k):
    """Return the ``k`` nearest neighbors of ``query_id`` as (id, cosine similarity) pairs."""
    query = np.array(vectors[query_id], float)
    scores = {
        vec_id: query @ v / np.linalg.norm(query) / np.linalg.norm(np.array(v, float))
        for vec_id, v in vectors.items()
    }
    del scores[query_id]
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]


def bigrams(passage):
    words = re.findall(
        r"[^\W_]+(?:\.[0-9]+)?", passage.lower().replace("licenc", "licens")
    )
    return set(zip(words, words[1:]))


def license_matches(text, templates, min_dice):
    """Compare every passage with every template's bigrams by brute force. Return (license, Dice, passage) matches."""
    text = text or ""
    matches = []
    for passage in {
        text,
        *re.split(r"\n|[.!?][ \t]", text),
        *re.split(r"\n(?:[^\w\n]|_)*\n", text),
    }:
        ngrams = bigrams(passage)
        negative_dice, name = min(
            (-2 * len(ngrams & template) / (len(ngrams) + len(template)), name)
            for name, template in templates
        )
        if -negative_dice >= min_dice:
            matches.append((negative_dice, name, passage))
    return [
        (name, -negative_dice, passage)
        for negative_dice, name, passage in sorted(matches)
    ]
