"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import html
import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from riskloom.llm.language_model import DEFAULT_DISCOUNT
from riskloom.llm.license_notices import NOTICES, PROPRIETARY_CATEGORY
from tests.llm.corpus import word_ngrams, words_of

BEGIN, END = 0, 1


class KneserNey:
    """Interpolated Kneser-Ney smoothing, implemented from its recursive definition."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.mass = Counter()
        self.followers = Counter()
        self.discounts = {}
        for length, counts in self.counts.items():
            for ngram, count in counts.items():
                self.mass[ngram[:-1]] += count
                self.followers[ngram[:-1]] += 1
            count_freq = Counter(counts.values())
            self.discounts[length] = (
                count_freq[1] / (count_freq[1] + 2 * count_freq[2])
                if count_freq[1] and count_freq[2]
                else DEFAULT_DISCOUNT
            )

    def grams(self, text):
        tokens = [BEGIN] * (self.order - 1) + words_of(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        discount = self.discounts[len(ngram)]
        if not self.mass[context]:
            return lower_order_prob
        discounted_count = max(self.counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * self.followers[context] * lower_order_prob
        ) / self.mass[context]


def find_near_duplicates(
    texts: dict, threshold_pct: int = 75, width: int = 5
) -> list[tuple]:
    """Return each document's ID, shingle count, connected component and degree in the near-duplicate graph."""
    words = {doc_id: words_of(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(word_ngrams(tokens, min(width, len(tokens)))) if tokens else set()
        for doc_id, tokens in words.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees[left] += 1
            degrees[right] += 1
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in texts
    )


def assert_matches_ngram_reference(actual: dict, texts: dict, width: int) -> None:
    """Check deduplicated texts against an exhaustive scan of all ``width``-word n-grams."""
    assert actual.keys() == texts.keys()
    counts = Counter(
        ngram for text in texts.values() for ngram in word_ngrams(words_of(text), width)
    )
    seen = set()
    for doc_id, text in sorted(texts.items()):
        words, repeated, removed = words_of(text), set(), set()
        for start, ngram in enumerate(word_ngrams(words, width)):
            if counts[ngram] > 1:
                repeated.update(range(start, start + width))
                removed.update(range(start, start + width) if ngram in seen else ())
                seen.add(ngram)
        row = actual[doc_id]
        assert (row.repeated_words, row.removed_words) == (len(repeated), len(removed))
        assert words_of(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        for span in reversed(row.removed_spans):
            text = text[: span.start] + text[span.end :]
        assert row.text == text


def _tokenize_license_text(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


_TEMPLATES = [
    (name, category, len(words) * 5 // 4 + 16, set(word_ngrams(words, 3)))
    for name, category, notices in NOTICES
    for words in map(_tokenize_license_text, notices)
]


def find_license_matches(text: str | None) -> list[tuple]:
    """Match every template against every text window, best first, dropping matches covered by a better one."""
    shingles = word_ngrams(_tokenize_license_text(text), 3)
    hits = []
    matches = []
    shingle_set = set(shingles)
    for name, category, window_size, template in _TEMPLATES:
        starts = range(0, len(shingles), 8) if template & shingle_set else [0]
        matched = max(
            (
                template.intersection(shingles[start : start + window_size - 2])
                for start in starts
            ),
            key=len,
        )
        if len(matched) / len(template) >= 0.8:
            sort_key = (
                category == PROPRIETARY_CATEGORY,
                len(template - matched) - len(matched),
                name,
                -len(matched) / len(template),
            )
            hits.append((*sort_key, category, matched))
    hits.sort(key=lambda hit: hit[:4])
    for rank, (_, _, name, neg_score, category, matched) in enumerate(hits):
        is_covered = neg_score > -1 and any(
            len(matched & better[-1]) / len(matched) >= 0.8 for better in hits[:rank]
        )
        if not is_covered and all(better[2] != name for better in hits[:rank]):
            matches.append((name, category, -neg_score))
    return matches


def article_text(page: str) -> str:
    """Extract the text blocks from a sample page's ``article`` element, which contains only the main content."""
    blocks = re.split("(?:<[^>]*>)+", re.search("<article>(.*)</article>", page)[1])
    return "\n".join(html.unescape(block).strip() for block in blocks if block)


def classify_url(url: str | None, rules, is_blocklisted: bool) -> tuple:
    """Return the URL's host, path, longest matching rule and verdict."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = "".join(char.lower() if char.isascii() else char for char in host)
    matches = [
        (domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(
            matches,
            key=lambda rule: len(rule[0]),
            default=(None, "block" if is_blocklisted else "allow"),
        ),
    )


def _tokenize_benchmark_text(text: str | None) -> list[str]:
    def normalize_char(char: str) -> str:
        if char in string.punctuation or unicodedata.category(char)[0] in "PZ":
            return " "
        return (
            f" {char} "
            if unicodedata.name(char, "").startswith("CJK UNIFIED")
            else char
        )

    return words_of("".join(map(normalize_char, (text or "").lower())))


def find_contamination(texts: list, items: list[tuple], criteria) -> list[list[tuple]]:
    """Return each text's benchmark matches by scoring every section against every 128-term passage with BM25."""
    items = [
        (item_id, _tokenize_benchmark_text(question), _tokenize_benchmark_text(answer))
        for item_id, question, answer in set(items)
    ]
    sections = []
    for item_idx, (_, question, answer) in enumerate(items):
        index_separately = min(len(question), len(answer)) >= criteria.min_words
        for field in [question, answer] if index_separately else [question + answer]:
            terms = word_ngrams(field, 2) or word_ngrams(field, 1)
            chunks = defaultdict(Counter)
            for pos, term in enumerate(terms):
                chunks[pos * math.ceil(len(terms) / 64) // len(terms)][term] += 1
            sections += [(item_idx, counts) for counts in chunks.values()]
    doc_freq = Counter(term for _, counts in sections for term in counts)
    mean_length = np.mean([counts.total() for _, counts in sections])

    def compute_bm25_weight(term: tuple, counts: Counter) -> float:
        idf = math.log(
            1 + (len(sections) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        return (
            idf
            * counts[term]
            / (counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / mean_length))
        )

    section_weights = [
        (item_idx, {term: compute_bm25_weight(term, counts) for term in counts})
        for item_idx, counts in sections
    ]

    def count_matched_words(field: list, context: list) -> int:
        width = min(criteria.run_words, len(field))
        ngrams = set(word_ngrams(context, width))
        return len(
            {
                pos + offset
                for pos, ngram in enumerate(word_ngrams(field, width))
                if ngram in ngrams
                for offset in range(width)
            }
        )

    def find_matches(words: list) -> list[tuple]:
        best_scores = Counter()
        context_positions = defaultdict(set)
        for start in range(0, len(words), 64):
            passage = {
                *word_ngrams(words[start : start + 129], 2),
                *word_ngrams(words[start : start + 128], 1),
            }
            for item_idx, weights in section_weights:
                score = sum(weights[term] for term in passage & weights.keys()) / sum(
                    weights.values()
                )
                if score >= criteria.min_score:
                    best_scores[item_idx] = max(best_scores[item_idx], score)
                    context_positions[item_idx].update(
                        range(max(start - 64, 0), min(start + 192, len(words)))
                    )
        verified = []
        for item_idx, score in best_scores.items():
            item_id, *fields = items[item_idx]
            match_counts = [
                count_matched_words(
                    field, [words[pos] for pos in sorted(context_positions[item_idx])]
                )
                for field in fields
            ]
            overlaps = [
                count / len(field) if field else None
                for count, field in zip(match_counts, fields)
            ]
            num_words = sum(map(len, fields))
            overlap = max(overlaps[0] or 0, sum(match_counts) / num_words)
            if (
                sum(match_counts) >= min(criteria.min_words, num_words)
                and overlap >= criteria.min_overlap
            ):
                verified.append((item_id, round(score, 6), *overlaps))
        return sorted(verified, key=lambda match: (match[0] is not None, match))

    return [find_matches(_tokenize_benchmark_text(text)) for text in texts]


def find_exact_neighbours(vectors: dict, query_ids, k: int = 5) -> dict:
    """Return the cosine similarity and rank of each query's exact k nearest neighbours."""
    ids = np.array(list(vectors))
    values = np.array(list(vectors.values()), float)
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    neighbours = {}
    for query_id in query_ids:
        similarities = (values * values[ids == query_id]).sum(axis=1)
        top_k = [
            row
            for row in np.lexsort((ids, -similarities))[: k + 1]
            if ids[row] != query_id
        ][:k]
        neighbours |= {
            (query_id, ids[row]): (similarities[row], rank)
            for rank, row in enumerate(top_k, 1)
        }
    return neighbours


def lloyd_kmeans(
    rows: list[tuple], k: int, rounds: int, seed: int, scale: float = 256
) -> tuple[list[tuple], list[list[int]]]:
    """Run Lloyd's algorithm with Python integers and return (ID, cluster, squared distance) rows and centroids."""
    points = np.array(
        [[math.floor(scale * float(x)) for x in vector] for _, vector in rows], object
    )
    sample_keys = [
        (
            key is None,
            hashlib.sha256(f"{seed}:{key}".encode()).hexdigest(),
            list(vector),
        )
        for key, vector in rows
    ]
    centroids = points[sorted(range(len(rows)), key=sample_keys.__getitem__)[:k]]
    for iteration in range(rounds + 1):
        distances = [
            ((centroids - point) ** 2).sum(axis=1).tolist() for point in points
        ]
        clusters = np.array([dists.index(min(dists)) for dists in distances])
        for cluster in set(clusters) if iteration < rounds else ():
            centroids[cluster] = points[clusters == cluster].sum(axis=0) // int(
                (clusters == cluster).sum()
            )
    return [
        (row[0], cluster, min(dists))
        for row, cluster, dists in zip(rows, clusters, distances)
    ], centroids.tolist()


def collocations(
    rows: list[tuple],
    top_k: int,
    max_words: int,
    min_count: int,
    subsumed_pct: int = 50,
) -> list[tuple]:
    """Return the top-ranked collocations per language from (language, text) rows."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        for words in map(words_of, re.split(r"[.,;:!?\n-\r]", text or "")):
            for width in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    word_ngrams(words, width)
                )

    ranked = []
    for lang, freq in counts.items():
        candidates = [
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        ]
        subphrases = (
            (ngram, phrase)
            for phrase in candidates
            for width in range(2, len(phrase))
            for ngram in word_ngrams(phrase, width)
        )
        subsumed = {
            ngram
            for ngram, parent in subphrases
            if 100 * freq[parent] >= subsumed_pct * freq[ngram]
        }
        scored = []
        for phrase in set(candidates) - subsumed:
            split_counts = [
                (freq[phrase[:split]], freq[phrase[split:]])
                for split in range(1, len(phrase))
            ]
            scores = [
                10**6 * freq[phrase] ** 2 // math.prod(pair) for pair in split_counts
            ]
            scored.append(
                (
                    -min(scores),
                    -freq[phrase],
                    " ".join(phrase),
                    split_counts[scores.index(min(scores))],
                )
            )
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        for rank, (neg_score, neg_count, phrase, pair) in enumerate(
            sorted(scored)[:top_k], 1
        ):
            ranked.append(
                (lang, rank, phrase, -neg_count, *pair, total_words, -neg_score)
            )
    return sorted(ranked)
