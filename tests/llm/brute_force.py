"""Pure-Python reference implementations of the corpus operators. Documents are ``(doc_id, text)``."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import combinations, groupby


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sort_by_doc_id(docs):
    return sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))


def smallest(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def find_strong_credentials(text: str | None) -> list[tuple[str, int, int]]:
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assign_regex, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def _mark_repeated_windows(sequences, length):
    seen = set()
    for sequence in sequences:
        duplicate_mask = [False] * len(sequence)
        for start in range(len(sequence) - length + 1):
            if (window := sequence[start : start + length]) in seen:
                duplicate_mask[start : start + length] = [True] * length
            seen.add(window)
        yield duplicate_mask, [
            item for item, masked in zip(sequence, duplicate_mask) if not masked
        ]


def deduplicate_words(docs, window):
    docs = sort_by_doc_id(docs)
    results = _mark_repeated_windows((tuple(words(doc[1])) for doc in docs), window)
    return [
        (doc[0], len(mask), sum(mask), " ".join(deduped))
        for doc, (mask, deduped) in zip(docs, results)
    ]


def deduplicate_bytes(docs, length):
    docs = sort_by_doc_id(docs)
    results = _mark_repeated_windows(((doc[1] or "").encode() for doc in docs), length)
    return [
        (
            doc[0],
            len(mask),
            sum(mask),
            sum(masked for masked, _ in groupby(mask)),
            bytes(deduped),
        )
        for doc, (mask, deduped) in zip(docs, results)
    ]


def find_exact_duplicates(docs):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in docs:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, smallest(ids), len(ids), doc_id == smallest(ids), sha256(text))
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words(lower(text))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_near_duplicates(docs, threshold_pct=75):
    shingle_sets = [shingles(doc[1]) for doc in docs]
    components = [{index} for index in range(len(docs))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            j not in components[i]
            and a
            and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        ):
            overlap = len(a & b)
            if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                components[i] |= components[j]
                for member in components[j]:
                    components[member] = components[i]
    min_ids = [
        smallest(docs[member][0] for member in members) for members in components
    ]
    return [
        (doc[0], len(s), min_id, doc[0] == min_id)
        for doc, s, min_id in zip(docs, shingle_sets, min_ids)
    ]


def compute_contamination(docs, benchmark_items, window=13):
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        tokens = terms(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            ngram_index[tuple(tokens[start : start + window])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    rows = []
    for doc_id, text, *_ in docs:
        tokens = terms(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if (ngram := tuple(tokens[start : start + length])) in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        sorted_ids = sorted(map(str, item_ids - {None}))
        rows.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted_ids,
                20 * len(hit_positions) >= max(len(tokens), 1),
            )
        )
    return rows


def compute_mix_targets(
    sizes: dict, weight_cycle=(3, 1, 2), ratio=1.5, max_epochs=2
) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }
    targets, budget = {}, ratio * sum(sizes.values())
    while weights:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets
