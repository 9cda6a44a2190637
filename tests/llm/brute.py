"""Plain single-process versions of what the corpus operators compute."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def base_secrets(text):
    assign = re.compile(
        r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def quality(text):
    words = WORD.findall(text)
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i:i + 5])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def fingerprint(text, size=3):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def simhash_components(fingerprints, max_bits=2):
    """fingerprints: value by id."""
    by_value = defaultdict(list)
    for doc_id, value in fingerprints.items():
        by_value[value].append(doc_id)
    values = np.array(sorted(by_value), np.uint64)
    links = [(i, j) for v in by_value.values() for i, j in zip(v, v[1:])]
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= max_bits) + i + 1:
            links.append((by_value[int(values[i])][0], by_value[int(values[j])][0]))
    return components(fingerprints, links)


def without_repeats(texts, width=50):
    """texts by id; (n_words, n_removed, kept) by id."""
    first = {}
    words = {i: WORD.findall(texts[i]) for i in sorted(texts)}
    for i, w in words.items():
        for k in range(len(w) - width + 1):
            first.setdefault(tuple(w[k:k + width]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k:k + width])] < i:
                gone.update(range(k, k + width))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def contamination(text, items, n=13):
    """(n_words, n_hit, item ids hit); items: (id, text)."""
    def cut(t):
        t = re.sub("[A-Z]", lambda m: m[0].lower(), t)
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)

    words, hit, found = cut(text), set(), set()
    for item_id, item in items:
        w = cut(item)
        size = min(n, len(w))
        windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def word_scores(texts, learned):
    """(tokens, known tokens, log10 probability) of every text under the smoothed word frequencies of the learned ones."""
    tokens = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t)), None] for t in texts]
    counts = Counter(w for own, learn in zip(tokens, learned, strict=True) if learn for w in own)
    total = counts.total() + 0.5 * (len(counts) + 1)
    return [(len(own), sum(w in counts for w in own), sum(math.log10((counts[w] + 0.5) / total) for w in own)) for own in tokens]


def tree_scores(texts, learned, depth):
    """Log10 probabilities under a context-tree-weighted model, node by node."""
    counts = defaultdict(lambda: [0, 0])

    def coded(text):
        """(context, newest first, decisions before, decision) of every bit."""
        data = b"\xff" * depth + text.lower().encode() + b"\xff"
        for i in range(depth, len(data)):
            bits = f"{data[i]:08b}"
            for k in range(8):
                yield data[i - depth:i][::-1], bits[:k], int(bits[k])

    for text, learn in zip(texts, learned, strict=True):
        for context, before, bit in coded(text) if learn else ():
            for d in range(depth + 1):
                counts[context[:d], before][bit] += 1
    children = defaultdict(list)
    for context, before in counts:
        if context:
            children[context[:-1], before].append((context, before))

    @cache
    def weighed(node):
        zeros, ones = counts[node]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(node[0]) == depth:
            return own, 1.0
        both = np.logaddexp(own, sum(weighed(child)[0] for child in children[node])) - math.log(2)
        return both, math.exp(own - math.log(2) - both)

    def one(context, before, d=0):
        zeros, ones = counts.get((context[:d], before), (0, 0))
        estimate = (ones + 0.5) / (zeros + ones + 1)
        if d == depth or (context[:d + 1], before) not in counts:
            return estimate
        share = weighed((context[:d], before))[1]
        return share * estimate + (1 - share) * one(context, before, d + 1)

    scores = []
    for text in texts:
        found = [(one(context, before), bit) for context, before, bit in coded(text)]
        scores.append(sum(math.log10(p if bit else 1 - p) for p, bit in found))
    return scores


def source_divergence(docs, min_docs, top_terms):
    """Rows of the source audit, term by term; docs are (lang, source, text) with nulls as empty text."""
    counts, found_in, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        counts[lang, source].update(words)
        found_in[lang].update(set(words))
        groups[lang].add(source)
    rows = []
    for lang, sources in groups.items():
        kept = [t for t, n in found_in[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def diverge(p, q):
            return {t: (p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        by_source = {s: shares(counts[lang, s]) for s in sources}
        for source, p in by_source.items():
            pairs = {s: sum(diverge(p, q).values()) for s, q in by_source.items() if s != source}
            typical = {t: v for t, v in diverge(p, whole).items() if counts[lang, source][t] and p[t] > whole[t]}
            for part, values, most in (("pair", pairs, None), ("term", typical, top_terms)):
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))[:most]
                rows += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return rows


def whitened(vectors, components):
    """Distinct vectors by eigenvectors of their covariance, and each component's variance."""
    distinct = np.unique(np.array(vectors, float), axis=0)
    centred = distinct - distinct.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    return (np.array(vectors, float) - distinct.mean(axis=0)) @ axes / np.sqrt(variances), variances


def edit_distance(a, b):
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


def first_of_similar(lines, similarity):
    """For every line the number of the first line that a chain of similar lines leads to."""
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if group[i] != group[j] and 1 - edit_distance(a, b) / max(len(a), len(b)) >= similarity:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group
