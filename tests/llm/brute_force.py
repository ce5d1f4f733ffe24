"""Plain Python reference implementations of the operators, written for clarity rather than speed."""

import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def simhash(text, shingle_size=3):
    words = WORD.findall(ascii_lower(text or ""))
    shingles = (
        [
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    roots = {}
    for root in sorted(nodes):
        frontier = [] if root in roots else [root]
        roots.setdefault(root, root)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots.update(dict.fromkeys(neighbors, root))
            frontier += neighbors
    return roots


def base_measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def without_repeated_lines(texts, window_size=3):
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        non_blank_lines = [
            (i, line.strip(" \t\n\x0b\x0c\r"))
            for i, line in enumerate(lines)
            if WORD.search(line)
        ]
        removed = set()
        for start in range(len(non_blank_lines) - window_size + 1):
            positions, window = zip(
                *non_blank_lines[start : start + window_size], strict=True
            )
            if window in seen:
                removed.update(range(positions[0], positions[-1] + 1))
            seen.add(window)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return results


def overlapping_words(text, items, window_size=13, max_substitutions=2, min_words=8):
    """Return the positions of the words in `text` that overlap any benchmark item."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    positions = set()
    for item in items:
        item_words = re.findall(r"[^\W_]+", (item or "").lower())
        length = min(window_size, len(item_words))
        for start in range(len(words) - length + 1) if length >= min_words else []:
            for item_start in range(len(item_words) - length + 1):
                mismatches = sum(
                    words[start + k] != item_words[item_start + k]
                    for k in range(length)
                )
                if mismatches <= max_substitutions * length // window_size:
                    positions.update(range(start, start + length))
    return positions


def passes_luhn(digits):
    values = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def base_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    detectors = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (match.start(), priority, pii_type, match.end())
        for priority, (pii_type, pattern, is_valid) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(pii_type, start, end) for start, _, pii_type, end in sorted(spans)]


def url_verdict(url, rules):
    without_scheme = (url or "").partition("://")[2]
    host, slash, path = re.split("[?#]", without_scheme)[0].partition("/")
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]
