"""Brute-force reference implementations of the text operators."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(ASCII_LOWER_TABLE)


def ngrams(tokens: list[str], size: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]


def find_repeated_positions(texts: list[str | None], size: int) -> list[set[int]]:
    """Return each text's token positions covered by a previously seen n-gram, scanning the texts in order."""
    seen, repeated_positions = set(), []
    for text in texts:
        repeated_positions.append(set())
        for start, ngram in enumerate(ngrams(words(text), size)):
            if ngram in seen:
                repeated_positions[-1].update(range(start, start + size))
            seen.add(ngram)
    return repeated_positions


def weighted_jaccard(a: dict, b: dict) -> float:
    intersection = sum(min(a[key], b[key]) for key in a.keys() & b.keys())
    return intersection / (sum(a.values()) + sum(b.values()) - intersection)


def tf_idf(texts: dict[int, str | None]) -> dict[int, dict]:
    tokens_by_doc = {doc: words(ascii_lower(text)) for doc, text in texts.items()}
    term_freqs = {
        doc: Counter(ngrams(tokens, 5) or [tuple(tokens)])
        for doc, tokens in tokens_by_doc.items()
    }
    doc_freqs = Counter(shingle for tf in term_freqs.values() for shingle in tf)
    idf = {
        shingle: 1 + math.log1p(math.log((1 + len(texts)) / (1 + n)))
        for shingle, n in doc_freqs.items()
    }
    return {
        doc: {shingle: count * idf[shingle] for shingle, count in tf.items()}
        for doc, tf in term_freqs.items()
    }


def cluster_duplicates(
    vectors: dict[int, dict], threshold: float = 0.8
) -> dict[int, int]:
    """Map each document to the smallest ID in its connected component of the similarity graph."""
    inverted_index = defaultdict(list)
    parent = {doc: doc for doc in vectors}
    for doc, vector in vectors.items():
        for shingle in vector:
            inverted_index[shingle].append(doc)

    def find_root(doc: int) -> int:
        return doc if parent[doc] == doc else find_root(parent[doc])

    for a, b in {
        pair
        for docs in set(map(tuple, inverted_index.values()))
        for pair in combinations(docs, 2)
    }:
        if (
            find_root(a) != find_root(b)
            and weighted_jaccard(vectors[a], vectors[b]) >= threshold - 1e-9
        ):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    return {doc: find_root(doc) for doc in vectors}


def measure_contamination(
    text: str | None, items: list[tuple], size: int
) -> tuple[int, list[int], list]:
    """Return the token count, the contaminated token positions and the IDs of the matching benchmark items."""

    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        length = min(size, len(tokenize(item_text)))
        item_ngrams = set(ngrams(tokenize(item_text), length)) - {()}
        for start, ngram in enumerate(ngrams(tokens, length)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(tokens), sorted(matched_positions), sorted(matched_ids - {None})


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def compute_text_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    eight_grams = ngrams(tokens, 8)
    counts = Counter(eight_grams)
    repeated = {
        start + offset
        for start, ngram in enumerate(eight_grams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )
