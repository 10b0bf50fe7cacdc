"""Brute-force reference implementations of the corpus operators."""

import hashlib
import heapq
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import duckdb
from xxhash import xxh64_intdigest

from tests import plain


def lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def rank(doc_id):
    return math.inf if doc_id is None else doc_id


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def compute_shard_loads(sizes, n_shards):
    heap = [(0, shard) for shard in range(n_shards)]
    for size in sorted(sizes, reverse=True):
        load, shard = heapq.heappop(heap)
        heapq.heappush(heap, (load + size, shard))
    return +Counter({shard: load for load, shard in heap})


def compute_base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = sliding_windows(tokens, 5)
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def targets(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source for source in uncapped if shares[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | shares
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def compute_contamination(docs, items, width=13):
    """Yield each document's ID, term count, hit count, sorted item IDs and contamination flag."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        if tokens := terms(text):
            for window in sliding_windows(tokens, min(width, len(tokens))):
                item_ids_by_window[window].add(item_id)
    for doc in docs:
        tokens = terms(doc.text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_window)):
            for start, window in enumerate(sliding_windows(tokens, length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_window[window]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        yield doc.doc_id, len(tokens), len(hit_positions), tuple(
            sorted(item_ids - {None})
        ), contaminated


def find_occurrences(window, tokens, slop):
    """Yield the shortest in-order match of ``window`` from each start, if within ``slop``."""
    for start, first_term in enumerate(tokens):
        remaining = iter(
            enumerate(tokens[start : start + len(window) + slop], start + 1)
        )
        ends = [
            next((end for end, term in remaining if term == query_term), None)
            for query_term in window
        ]
        if first_term == window[0] and ends[-1]:
            yield start, ends[-1]


def remove_duplicate_passages(docs, width=13):
    """Yield each document's ID, word count, removed word count and deduplicated text."""
    first_rank = {}
    for doc in sorted(docs, key=lambda doc: rank(doc.doc_id)):
        for window in sliding_windows(words(doc.text), width):
            first_rank.setdefault(window, rank(doc.doc_id))
    for doc in docs:
        tokens, removed = words(doc.text), set()
        for start, window in enumerate(sliding_windows(tokens, width)):
            if first_rank[window] < rank(doc.doc_id):
                removed.update(range(start, start + width))
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )
        yield doc.doc_id, len(tokens), len(removed), deduped_text


def maximal_repeats(tokens, earlier_texts, width):
    """Yield the maximal spans of at least ``width`` tokens that also occur in an earlier text."""
    search_text = "\n".join(f" {' '.join(text)} " for text in earlier_texts)
    end = 0
    for start in range(len(tokens)):
        prev_end = end = max(end, start)
        while (
            end < len(tokens)
            and f" {' '.join(tokens[start : end + 1])} " in search_text
        ):
            end += 1
        if end > prev_end and end - start >= width:
            yield start, end


def remove_duplicate_lines(docs, width=3):
    """Return each document's ID, line count, removed line count and deduplicated text."""
    seen, results = set(), {}
    for doc_id, text in sorted({doc[:2] for doc in docs}, key=lambda doc: rank(doc[0])):
        lines, removed = text.split("\n") if text else [], set()
        for indices in sliding_windows(
            [i for i, line in enumerate(lines) if words(line)], width
        ):
            content = tuple(lines[i].strip(" \t\r\x0b\x0c") for i in indices)
            if content in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (doc_id, len(lines), len(removed), deduped_text)
    return [results[doc[:2]] for doc in docs]


def fingerprint(text, width=4):
    tokens = words(lower(text))
    shingles = sliding_windows(tokens, min(width, len(tokens))) if tokens else []
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def group_by_hamming_distance(fingerprints, distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    return plain.components(fingerprints, edges)


def find_near_duplicates(docs, distance=4):
    """Yield each document's ID, fingerprint and the smallest ID in its near-duplicate group."""
    fingerprints = [fingerprint(doc.text) for doc in docs]
    group_of = {
        value: group
        for group in group_by_hamming_distance(set(fingerprints), distance)
        for value in group
    }
    ids_by_group = defaultdict(list)
    for doc, value in zip(docs, fingerprints, strict=True):
        ids_by_group[group_of[value]].append(doc.doc_id)
    for doc, value in zip(docs, fingerprints, strict=True):
        yield doc.doc_id, value, min(ids_by_group[group_of[value]], key=rank)


def compute_repair_report(rows, costs=(3, 4, 3, 3)):
    """Compute a conversation's repair report from ``(turn, role, text)`` rows by exhaustive search.

    Partial repairs with the same sequence of role initials have the same valid continuations,
    so only the lowest-cost one is retained.
    """
    rerole_cost, delete_cost, insert_cost, truncation_cost = costs
    filled_rows = [
        (turn, *(" " if v is None else v for v in values)) for turn, *values in rows
    ]
    filled_rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    defects, best = Counter(), {"": (0, "", ())}

    def extend_repairs(edits):
        next_best = {}
        for initials, (cost, audit, lines) in best.items():
            for edit_cost, edit_code, role, text in edits:
                new_initials = (
                    initials if role is None else initials + (role[:1] or "?")
                )
                new_lines = () if role is None else (f"{role}:{text}",)
                repair = (cost + edit_cost, audit + edit_code, lines + new_lines)
                if re.fullmatch("s?(ua)*u?", new_initials):
                    next_best[new_initials] = min(
                        repair, next_best.get(new_initials, repair)
                    )
        return next_best

    insertions = [
        (0, "", None, None),
        (insert_cost, "I", "user", ""),
        (insert_cost, "I", "assistant", ""),
    ]
    for i, (_, role, text) in enumerate(filled_rows):
        edits, stripped = [(delete_cost, "D", None, None)], "".join(words(text))
        if not stripped:
            defects["blank"] += 1
        elif (role, text) in [row[1:] for row in filled_rows[:i]]:
            defects["duplicate"] += 1
        else:
            defects["truncated"] += stripped[-1] not in ".!?"
            penalty = truncation_cost * (stripped[-1] not in ".!?")
            edits += [
                (penalty + rerole_cost, "R", new_role, text)
                for new_role in ("user", "assistant")
            ]
            edits.append((penalty, "K", role, text))
        for step in (insertions, insertions, edits):
            best = extend_repairs(step)
    for step in (insertions, insertions):
        best = extend_repairs(step)

    valid_repairs = (
        repair
        for initials, repair in best.items()
        if re.fullmatch("(s?(ua)+)?", initials)
    )
    cost, audit, lines = min(valid_repairs)
    turns = {turn for turn, _, _ in filled_rows} - {None}
    transitions = [(a[1][:1], b[1][:1]) for a, b in pairwise(filled_rows)]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(defects[name] for name in ("blank", "duplicate", "truncated")),
        sum(pair not in [("s", "u"), ("u", "a"), ("a", "u")] for pair in transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
